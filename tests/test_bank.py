"""Tests for the bank analyses, using small inputs with hand-calculated expected results."""

import re

import pytest

from tallyloom.bank import (
    allocation,
    balances,
    holdings,
    interest,
    routing,
    stays,
    transactions,
)
from tests.support import assert_rows, configured, get_physical_plan


@pytest.fixture(scope="module")
def regions(table):
    return table("regions", [(1, "north"), (2, "south"), (3, "west")])


@pytest.fixture(scope="module")
def nodes(table):
    rows = [
        (3, 2, 1, "2020-01-01", "9999-12-31"),
        (1, 1, 1, "2020-01-01", "2020-01-02"),
        (1, 1, 1, "2020-01-02", "2020-01-04"),
        (1, 1, 2, "2020-01-04", "2020-01-08"),
        (1, 1, 1, "2020-01-08", "9999-12-31"),
        (2, 1, 2, "2020-01-01", "2020-01-11"),
    ]
    return table("customer_nodes", rows)


@pytest.fixture(scope="module")
def txns(table):
    rows = [
        (1, "2020-01-05", "deposit", 100),
        (1, "2020-01-20", "purchase", 30),
        (1, "2020-02-10", "withdrawal", 20),
        (1, "2020-04-01", "deposit", 5),
        (1, "2021-01-07", "deposit", 50),
        (2, "2020-03-03", "purchase", 40),
    ]
    return table("customer_transactions", rows)


def test_region_counts_are_sorted_descending(nodes, regions):
    distinct_counts_df = allocation.count_nodes_per_region(
        nodes, regions, distinct=True
    )
    assert allocation.count_unique_nodes(nodes).collect() == [(2,)]
    assert allocation.count_nodes_per_region(nodes, regions).collect() == [
        ("north", 5),
        ("south", 1),
    ]
    assert distinct_counts_df.collect() == [("north", 2), ("south", 1)]
    assert allocation.count_customers_per_region(nodes, regions).collect() == [
        ("north", 2),
        ("south", 1),
    ]


def test_avg_reallocation_days_rounds_half_up_and_increases_after_merging_stays(nodes):
    assert_rows(allocation.avg_reallocation_days(nodes), [(4.3,)])
    assert_rows(
        allocation.avg_reallocation_days(stays.merge_node_stays(nodes)), [(5.7,)]
    )


def test_percentiles_interpolate(nodes, regions):
    assert_rows(
        allocation.reallocation_percentiles(nodes, regions), [("north", 3.0, 6.4, 9.1)]
    )


def test_merges_only_consecutive_allocations_to_same_node(nodes):
    expected = [
        (1, 1, 1, 1, "2020-01-01", "2020-01-04", 2),
        (1, 2, 1, 2, "2020-01-04", "2020-01-08", 1),
        (1, 3, 1, 1, "2020-01-08", "9999-12-31", 1),
    ]
    assert_rows(stays.merge_node_stays(nodes).filter("customer_id = 1"), expected)


def test_conflict_detection_uses_max_prior_end_date(table):
    periods = [
        ("01", "20"),
        ("05", "06"),
        ("10", "12"),
        ("20", "21"),
        ("25", "26"),
        ("25", "26"),
    ]
    rows = [(1, 1, 1, f"2020-01-{start}", f"2020-01-{end}") for start, end in periods]
    assert_rows(
        stays.find_stay_conflicts(table("customer_nodes", rows)), [(1, 1, 4, 2, 0)]
    )


def test_node_daily_load_counts_overlapping_stays_once(table):
    rows = [
        (1, 1, 1, "2020-01-01", "2020-01-03"),
        (1, 1, 1, "2020-01-02", "2020-01-04"),
        (2, 1, 1, "2020-01-03", "2020-01-04"),
        (2, 1, 1, "2020-01-06", "9999-12-31"),
    ]
    result = stays.node_daily_load(table("customer_nodes", rows)).drop(
        "region_id", "node_id"
    )
    expected = [
        ("2020-01-01", 1),
        ("2020-01-02", 1),
        ("2020-01-03", 2),
        ("2020-01-06", 1),
    ]
    assert_rows(result, expected)


def test_load_projection_uses_observed_transition_probabilities(nodes):
    expected = [(1, 1, 1, 1.5), (1, 2, 1, 0.5), (2, 1, 1, 1.0)]
    assert_rows(stays.node_load_projection(nodes, reallocations=1), expected)


def test_asof_join_matches_latest_stay_even_if_expired(txns, nodes):
    result = routing.transactions_asof_node(txns, nodes).select(
        "txn_amount", "node_id", "covered"
    )
    open_stay_rows = [(amount, 1, True) for amount in (30, 20, 5, 50)]
    assert_rows(result, [(100, 2, True), *open_stay_rows, (40, 2, False)])


def test_transaction_totals_and_means(txns):
    expected_summary = [("deposit", 3, 155), ("purchase", 2, 70), ("withdrawal", 1, 20)]
    assert_rows(transactions.transaction_summary(txns), expected_summary)
    assert_rows(transactions.avg_customer_deposits(txns), [("deposit", 3.0, 155.0)])


def test_monthly_active_customers_aggregates_across_years_and_sorts_descending(
    txns, table
):
    txn_types = ("deposit", "deposit", "withdrawal")
    may_df = table(
        "customer_transactions",
        [(c, "2020-05-01", t, 1) for c in (7, 8) for t in txn_types],
    )
    result = transactions.monthly_active_customers(txns.union(may_df))
    assert result.collect() == [("may      ", 2), ("january  ", 1)]
    calendar_months_df = transactions.monthly_active_customers(
        txns.union(may_df), calendar_months=True
    )
    assert_rows(calendar_months_df, [("2020-05-01", 2)])


def test_closing_balances_accumulate_in_alphabetical_month_order(txns):
    expected = [
        (1, "april", 5),
        (1, "february", -15),
        (1, "january", 105),
        (2, "march", -40),
    ]
    assert_rows(
        transactions.closing_balances(txns),
        [(c, m.ljust(9), b) for c, m, b in expected],
    )


def test_monthly_net_is_null_only_when_null_amounts_share_one_known_type(table):
    txn_types = {
        1: ["deposit"] * 2,
        2: ["deposit", "purchase"],
        3: ["fee"],
        4: ["deposit", None],
    }
    rows = [
        (customer, "2020-05-01", txn_type, None)
        for customer in txn_types
        for txn_type in txn_types[customer]
    ]
    result = transactions.closing_balances(table("customer_transactions", rows)).drop(
        "month"
    )
    assert_rows(result, [(1, None), (2, 0), (3, 0), (4, 0)])


def test_month_end_balances_forward_fill_inactive_months(txns):
    rows = sorted(balances.month_end_balances(txns).collect())
    assert [row.closing_balance for row in rows] == [
        70,
        50,
        50,
        *[55] * 9,
        105,
        *[-40] * 11,
    ]


def test_balance_growth_threshold_is_exclusive(table):
    balance_changes = {1: (100, 5), 2: (100, 6), 3: (0, 1), 4: (-100, 6)}
    rows = [
        (customer, f"2020-0{month}-01", "deposit", amount)
        for customer, amounts in balance_changes.items()
        for month, amount in enumerate(amounts, 1)
    ]
    assert_rows(
        balances.balance_growth_share(table("customer_transactions", rows)),
        [(4, 3, 75.0)],
    )


def test_average_daily_balance_includes_days_before_first_transaction(txns):
    rows = sorted(balances.average_daily_balance(txns).collect())
    assert_rows(rows[:1], [(1, "2020-01-01", 0, 100, (15 * 100 + 12 * 70) / 31)])
    assert_rows(rows[3:4], [(1, "2020-04-01", 55, 55, 55.0)])


def test_overdraft_ends_at_zero_balance(table):
    rows = [
        (1, f"2020-01-0{day}", "deposit", amount)
        for day, amount in enumerate([-5, -5, 3, 7, 0, -1], 1)
    ]
    expected = [(1, "2020-01-01", "2020-01-04", -10), (1, "2020-01-06", None, -1)]
    assert_rows(
        balances.overdraft_spells(table("customer_transactions", rows)), expected
    )


def test_region_summary_aggregates_merged_stays(nodes, regions):
    north = (1, "north", 2, 2, 3, 17 / 3, 4, 7.6, 9.4)
    south = (2, "south", 1, 1, 0, None, None, None, None)
    assert_rows(stays.region_allocation_summary(nodes, regions), [north, south])


def test_region_summary_scales_partition_count_with_input_size(spark, table, regions):
    parallelism = spark.sparkContext.defaultParallelism
    history = [(1, 7, "2020-01-01", "2020-01-03"), (1, 7, "2020-01-03", "2020-01-06")]
    with configured(spark, {"spark.tallyloom.rowsPerTask": 10}):
        for num_partitions in (2 * parallelism, 3 * parallelism):
            num_customers = 5 * num_partitions
            rows = [
                (customer, *stay)
                for customer in range(num_customers)
                for stay in history
            ]
            summary_df = stays.region_allocation_summary(
                table("customer_nodes", rows), regions
            )
            assert re.search(
                rf"partitioning\(customer_id#\w+, {num_partitions}\)",
                get_physical_plan(summary_df),
            )
            assert_rows(
                summary_df, [(1, "north", 1, num_customers, num_customers, 5, 5, 5, 5)]
            )


def test_region_summary_deduplicates_stays_with_single_sort(nodes, regions):
    summary_df = stays.region_allocation_summary(nodes.union(nodes), regions)
    plan = get_physical_plan(summary_df)
    assert re.findall(r"Sort |Aggregate\(", plan[plan.index("Window ") :]) == ["Sort "]
    assert_rows(summary_df, stays.region_allocation_summary(nodes, regions).collect())


def test_turnover_is_attributed_to_asof_node_even_if_stay_expired(table, txns, nodes):
    extra_rows = [(1, "2020-01-20", "deposit", 8), (9, "2020-01-01", "withdrawal", -3)]
    result = routing.node_turnover(
        txns.union(table("customer_transactions", extra_rows)), nodes
    )
    expected = [
        (1, 2, "2020-01-01", 1, 0, 100, 0),
        (1, 1, "2020-01-01", 2, 0, 8, 30),
        (None, None, "2020-01-01", 1, 1, 3, 0),
        (1, 1, "2020-02-01", 1, 0, 0, 20),
        (1, 2, "2020-03-01", 1, 1, 0, 40),
    ]
    assert_rows(result.filter("month_start < '2020-04-01'"), expected)


def test_overdraft_exposure_carries_forward_inactive_accounts(txns):
    expected = [
        ("2020-01-01", 1, 0, 0, 70),
        ("2020-02-01", 1, 0, 0, 50),
        ("2020-03-01", 2, 1, 40, 50),
        ("2020-04-01", 2, 1, 40, 55),
    ]
    assert_rows(
        balances.overdraft_exposure(txns.filter("txn_date < '2021-01-01'")), expected
    )


def test_interest_uses_daily_balance_sign_and_compounds_monthly(table):
    rows = [
        (1, "2020-01-22", "deposit", 36_500),
        (1, "2020-03-31", "withdrawal", 73_000),
        (2, "2020-03-31", "purchase", 10),
        (2, None, "deposit", 999),
    ]
    # At 6% a year, a balance of 36,500 accrues 6 a day. March has 30 days at 36,734.29 and one at -36,265.71.
    expected = [
        (1, "2020-01-01", 60, 36_560),
        (1, "2020-02-01", 174.29, 36_734.29),
        (1, "2020-03-01", 163.27, -36_102.44),
        (2, "2020-03-01", 0, -10),
    ]
    txns = table("customer_transactions", rows)
    assert_rows(interest.monthly_interest(txns), expected)
    half_cent_df = interest.monthly_interest(
        txns.filter("customer_id = 2"), 0, "0.1825"
    )
    assert_rows(half_cent_df, [(2, "2020-03-01", -0.01, -10.01)])


def test_holding_periods_match_deposits_and_debits_in_fifo_order(table, txns):
    extra_rows = [(2, "2020-03-10", "deposit", 15), (2, "2020-03-03", "purchase", -10)]
    expected = [
        (1, "2020-01-05", "2020-01-20", 30, 15),
        (1, "2020-01-05", "2020-02-10", 20, 36),
        (1, "2020-01-05", None, 50, None),
        (1, "2020-04-01", None, 5, None),
        (1, "2021-01-07", None, 50, None),
        (2, "2020-03-03", "2020-03-03", 10, 0),
        (2, "2020-03-10", "2020-03-03", 15, -7),
        (2, None, "2020-03-03", 15, None),
    ]
    result = holdings.deposit_holding_periods(
        txns.union(table("customer_transactions", extra_rows))
    )
    assert_rows(result, expected)
