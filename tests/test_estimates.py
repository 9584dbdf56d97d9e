"""Tests that approximate queries match exact results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyloom.bank import queries as bank
from tallyloom.retail import queries as retail
from tests.support import run_sql, get_sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return get_sample_dir("sf0.1") if request.param == "sample" else odd_dir


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_rolling_buyers_are_within_tolerance_for_every_day(spark, data_dir):
    statement = """
        SELECT order_date, list(DISTINCT customer_id) FROM menu_sales
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    daily_buyers = dict(run_sql(data_dir, statement)[1])
    rows = sorted(retail.approx_rolling_buyers(spark, data_dir).collect())
    days = [
        min(daily_buyers) + timedelta(n)
        for n in range((max(daily_buyers) - min(daily_buyers)).days + 1)
    ]
    assert [row.report_date for row in rows] == days
    for day, *estimates in rows:
        for window_days, estimate in zip((7, 30), estimates):
            exact_buyers = set().union(
                *(daily_buyers.get(day - timedelta(n), ()) for n in range(window_days))
            )
            assert is_within_tolerance(estimate, len(exact_buyers))


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    rows = retail.approx_heavy_hitters(spark, data_dir).collect()
    for kind in ("customer", "product"):
        statement = f"SELECT {kind}_id, count({kind}_id) FROM menu_sales GROUP BY ALL"
        exact_counts = dict(run_sql(data_dir, statement)[1])
        total = sum(exact_counts.values())
        estimated_counts = {
            row.id: row.estimated_rows for row in rows if row.kind == kind
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        } <= set(estimated_counts)
        for key, estimate in estimated_counts.items():
            assert exact_counts[key] >= 0.004 * total
            assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_monthly_and_cumulative_customers_per_region_are_within_tolerance(
    spark, data_dir
):
    statement = """
        SELECT region_id, date_trunc('month', start_date)::DATE, list(DISTINCT customer_id)
        FROM customer_nodes JOIN regions USING (region_id)
        WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    rows = sorted(bank.approx_customers_per_region(spark, data_dir).collect())
    cumulative_customers = defaultdict(set)
    for row, (region, month, customers) in zip(
        rows, run_sql(data_dir, statement)[1], strict=True
    ):
        cumulative_customers[region].update(customers)
        assert (row.region_id, row.month_start) == (region, month)
        assert is_within_tolerance(row.customers_in_month, len(customers))
        assert is_within_tolerance(
            row.customers_to_date, len(cumulative_customers[region])
        )


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    statement = """
        SELECT region_name, list_sort(list(end_date - start_date))
        FROM customer_nodes JOIN regions USING (region_id)
        WHERE start_date IS NOT NULL AND end_date <> DATE '9999-12-31' GROUP BY ALL"""
    durations = dict(run_sql(data_dir, statement)[1])
    rows = bank.approx_reallocation_percentiles(spark, data_dir).collect()
    assert len(rows) == len(durations)
    for region, count, *estimates in rows:
        assert count == len(durations[region])
        for quantile, estimate in zip((0.5, 0.8, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                durations[region][min_rank - 1]
                <= estimate
                <= durations[region][max_rank - 1]
            )
