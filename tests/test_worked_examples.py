"""Tests for drill-down queries and job summaries on a small dataset with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.catalog import DRILLDOWNS, QUERIES
from tests.odd_tables import PLANS
from tests.support import assert_rows, write_tables

OPEN_END_DATE = "9999-12-31"
# January 6 and February 3 of 2020 are Mondays.
JAN = "2020-01-01"
JAN_6 = "2020-01-06"
JAN_7 = "2020-01-07"
JAN_9 = "2020-01-09"
FEB, FEB_3 = "2020-02-01", "2020-02-03"
OCT_24 = "2020-10-24"
OCT_31 = "2020-10-31"
DEC_20 = "2020-12-20"
NEXT_YEAR = "2021-01-25"

NODE_ALLOCATIONS = [
    (1, 1, 7, JAN, JAN_9),
    (1, 1, 8, JAN_9, OPEN_END_DATE),
    (2, 1, 7, JAN_7, JAN_6),
    (3, 9, 7, JAN, OPEN_END_DATE),
]
TXNS = [
    (1, JAN_6, "deposit", 2000),
    (1, JAN_6, "withdrawal", 1000),
    (1, FEB_3, "deposit", 500),
    (2, JAN_7, "purchase", -5),
    (2, JAN_7, "Deposit", 100),
]
TABLES = {
    "menu": [(1, "tea", 4), (2, "soup", 7.01)],
    "members": [(1, JAN_6), (4, "2021-02-01")],
    "menu_sales": [
        (1, JAN_6, 1),
        (1, JAN_6, 2),
        (1, JAN_7, 1),
        (2, FEB_3, 9),
        (None, FEB_3, 2),
    ],
    "subscription_plans": PLANS,
    "subscriptions": [
        (1, 0, OCT_24),
        (1, 1, OCT_31),
        (1, 2, DEC_20),
        (2, 7, NEXT_YEAR),
    ],
    "regions": [(1, "north")],
    "customer_nodes": NODE_ALLOCATIONS,
    "customer_transactions": TXNS,
}

EXPECTED = {
    "sales_completeness": [(5, 4, 5, 5)],
    "daily_product_sales": [
        (day, product, 1) for _, day, product in TABLES["menu_sales"]
    ],
    "weekly_items": [(JAN_6, 3), (FEB_3, 2)],
    "seasonal_items": [("january  ", 3), ("february ", 2)],
    "strong_days": [(JAN_6, 11.01, 15.01, 2)],
    "monthly_buyers": [(JAN, 1, 3), (FEB, 1, 2)],
    "product_reach": [(1, 1, 50), (2, 1, 50), (9, 1, 50)],
    "weekday_product_ranks": [(1, 2, 2, 1), (1, 1, 1, 2), (1, 9, 1, 2), (2, 1, 1, 1)],
    "points_issued_per_product": [(1, 160), (2, 140.2)],
    "customers_by_spend": [(1, 15.01), (None, 7.01), (2, None)],
    "average_item_price": [(JAN_6, 5.51), (JAN_7, 4), (FEB_3, 7.01)],
    "basket_size_percentiles": [(JAN, 1.5, 1.95), (FEB, 1, 1)],
    "repeat_visitors": [(JAN, 1)],
    "next_visits": [(1, JAN_6, JAN_7), (1, JAN_7, None), (2, FEB_3, None)],
    "second_visits": [(1, JAN_7)],
    "promotion_weeks": [(1, JAN_6, "2020-01-12"), (4, "2021-02-01", "2021-02-07")],
    "membership_lengths": [(1, JAN_6, "2021-01-31", 391)],
    "promotion_visits": [(1, JAN_6, JAN_6), (1, JAN_6, JAN_7)],
    "visits_since_joining": [(1, 1), (4, 0)],
    "member_share_of_visits": [(JAN, 100), (FEB, 0)],
    "member_revenue_per_product": [("tea", 8), ("soup", 7.01)],
    "daily_revenue_table": [(JAN_6, 11.01), (JAN_7, 4), (FEB_3, 7.01)],
    "named_plan_changes": [
        (1, 0, "trial", OCT_24),
        (1, 1, "basic monthly", OCT_31),
        (1, 2, "pro monthly", DEC_20),
        (2, 7, None, NEXT_YEAR),
    ],
    "changes_in_report_year": TABLES["subscriptions"][:3],
    "pro_plan_starts": [(1, 2, DEC_20)],
    "charged_plan_starts": [(1, 1, OCT_31, 10.5), (1, 2, DEC_20, 25)],
    "plan_starts_by_calendar_month": [
        (2020, 10, 0, 1),
        (2020, 10, 1, 1),
        (2020, 12, 2, 1),
        (2021, 1, 7, 1),
    ],
    "numbered_plan_changes": [
        (1, OCT_24, 0, 1),
        (1, OCT_31, 1, 2),
        (1, DEC_20, 2, 3),
        (2, NEXT_YEAR, 7, 1),
    ],
    "days_between_tiers": [(1, 0, 7), (1, 1, 50)],
    "plan_after_first_trial": [(1, 1)],
    "first_renewals": [(1, 1, OCT_31, "2020-11-30"), (1, 2, DEC_20, "2021-01-20")],
    "past_renewals": [(1, 1, "2020-11-30"), (1, 2, "2021-01-20")],
    # The December 20 upgrade costs 14.50 and replaces the December 30 basic renewal.
    "payment_table_refresh": [(1, 2, 1, 1, 35.5)],
    "allocation_log": NODE_ALLOCATIONS,
    "flagged_allocations": [
        (*alloc, flag)
        for alloc, flag in zip(NODE_ALLOCATIONS, [False, True, False, True])
    ],
    "open_allocations": [(1, "north", 8, JAN_9)],
    "closed_allocation_lengths": [
        (*NODE_ALLOCATIONS[0], 8),
        (*NODE_ALLOCATIONS[2], -1),
    ],
    "mean_days_per_node": [(1, 7, 3.5)],
    "allocation_weeks_histogram": [(0, 1), (2, 1)],
    "nodes_in_use": [(1, 7), (1, 8), (9, 7)],
    "busiest_nodes": [(1, 7, 2, 1), (1, 8, 1, 2), (9, 7, 1, 1)],
    "labelled_nodes": [(1, 7, "north/7", 2), (1, 8, "north/8", 1), (9, 7, "7", 1)],
    "allocations_with_unknown_regions": [("north", 3), ("unknown", 1)],
    "customer_timeline": [
        *((txn[0], txn[1], "transaction") for txn in TXNS),
        *((alloc[0], alloc[3], "allocation") for alloc in NODE_ALLOCATIONS),
    ],
    "journal_lines": [
        (1, JAN_6, 2000),
        (1, JAN_6, -1000),
        (1, FEB_3, 500),
        (2, JAN_7, 5),
        (2, JAN_7, 0),
    ],
    "large_withdrawals": [TXNS[1]],
    "reversed_debits": [TXNS[3]],
    "unrecognised_transactions": [TXNS[4]],
    "transaction_type_spellings": [
        ("DEPOSIT", 2, 3),
        ("WITHDRAWAL", 1, 1),
        ("PURCHASE", 1, 1),
    ],
    "transactions_by_size": [("large", 2), ("medium", 2), ("small", 1)],
    "ledger_totals": [(5, 1505)],
    "current_balances": [(1, 1500), (2, 5)],
    "end_of_day_balances": [
        (1, JAN_6, 1000, 1000),
        (1, FEB_3, 500, 1500),
        (2, JAN_7, 5, 5),
    ],
    "numbered_banking_days": [
        (1, JAN_6, "deposit", 1),
        (1, JAN_6, "withdrawal", 1),
        (1, FEB_3, "deposit", 2),
        (2, JAN_7, "purchase", 1),
    ],
    "monthly_cash_flow": [(JAN, 2000, -5, 1000), (FEB, 500, 0, 0)],
    "deposit_trends": [(1, JAN, 2000, None), (1, FEB, 500, 2000)],
    "savings_rates": [(1, 1500, 60), (2, 5, None)],
    "top_depositors": [(1, 2500)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        return QUERIES[name](spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", {**DRILLDOWNS, **EXPECTED})
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


def test_customers_are_sorted_by_spend_then_id_with_nulls_last(spark, tmp_path):
    sales = [(5, 1), (None, 1), (3, 1), (4, 9), (1, 9), (6, 2), (2, 2), (2, 1)]
    tables = TABLES | {
        "menu_sales": [(customer, JAN, product) for customer, product in sales]
    }
    result = QUERIES["customers_by_spend"](
        spark, write_tables(tmp_path, tables, files=3)
    )
    assert [row.customer_id for row in result.collect()] == [2, 6, 3, 5, None, 1, 4]


def test_quality_report_counts_all_violations_per_row(spark, tmp_path):
    data_dir = write_tables(tmp_path, TABLES | {"menu_sales": TABLES["menu_sales"] * 2})
    expected_violations = [
        ("menu_sales", "null_field", 2, 10),
        ("menu_sales", "repeated_row", 5, 10),
        ("menu_sales", "unknown_code", 2, 10),
        ("subscriptions", "unknown_code", 1, 4),
        ("customer_nodes", "unknown_code", 1, 4),
        ("customer_nodes", "ends_before_start", 1, 4),
        ("customer_transactions", "unknown_code", 1, 5),
    ]
    report = QUERIES["input_quality_report"](spark, data_dir).collect()
    assert_rows([row for row in report if row.bad_rows], expected_violations)
    assert len(report) == 13


def test_subscription_report_returns_row_count_per_output(spark, data_dir):
    counts = dict(QUERIES["subscription_report_job"](spark, data_dir).collect())
    overrides = {
        "customer_journeys": 4,
        "payment_schedule": 3,
        "days_to_annual_histogram": 0,
    }
    assert len(counts) == 13 and counts == dict.fromkeys(counts, 1) | overrides
