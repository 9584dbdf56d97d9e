"""Tests for date and numeric column expressions against plain Python arithmetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.functions import dates, numbers
from tests.support import assert_rows, add_one_month

# Consecutive dates spanning a leap year (2020) and February of a non-leap century year (2100).
STARTS = [date(2019, 1, 1) + timedelta(n) for n in range(800)] + [
    date(2099, 12, 1) + timedelta(n) for n in range(100)
]


def generate_date_sequence(start, num_months):
    sequence = [start]
    for _ in range(num_months):
        sequence.append(add_one_month(sequence[-1]))
    return sequence


@pytest.fixture(scope="module")
def starts(spark):
    return spark.createDataFrame(pa.table({"start": STARTS}))


def test_add_months_stepwise_matches_iterative_addition(starts):
    dates_col = F.transform(
        F.sequence(F.lit(0), F.lit(40)),
        lambda n: dates.add_months_stepwise(F.col("start"), n),
    )
    for start, actual_dates in starts.select("start", dates_col).collect():
        assert actual_dates == generate_date_sequence(start, 40)


def test_monthly_steps_before_excludes_end_date(starts):
    gaps = [-40, 0, 1, 28, 29, 30, 31, 32, 58, 59, 60, 61, 364, 365, 366]
    gaps_df = starts.select("start", F.explode(F.lit(gaps)).alias("gap"))
    steps_col = dates.monthly_steps_before(F.col("start"), F.date_add("start", "gap"))
    for start, gap, count in gaps_df.select("*", steps_col).collect():
        assert count == sum(
            day < start + timedelta(gap)
            for day in generate_date_sequence(start, 13)[1:]
        )


def test_add_years_stepwise_permanently_clamps_leap_day_to_feb_28(spark):
    renewal_cols = [
        dates.add_years_stepwise(F.lit(date(2020, 2, 29)), F.lit(n)) for n in (0, 1, 4)
    ]
    assert_rows(
        spark.range(1).select(*renewal_cols),
        [("2020-02-29", "2021-02-28", "2024-02-28")],
    )


def test_month_index_round_trips_to_month_start(starts):
    result = starts.select("start", dates.month_from_index(dates.month_index("start")))
    assert_rows(result, [(start, start.replace(day=1)) for start in STARTS])


def test_month_names_are_padded(spark):
    name_cols = [dates.month_name(F.lit(month).cast("int")) for month in (5, 9, None)]
    assert_rows(spark.range(1).select(*name_cols), [("may      ", "september", None)])


@pytest.mark.parametrize("digits", [0, 1])
def test_percent_rounds_half_away_from_zero(spark, digits):
    pairs = [
        (part, whole) for part in range(-90, 91) for whole in (1, 7, 16, 80, 200, 400)
    ]
    pairs += [(10**12 // 2000 - 1, 10**12), (10**12 // 2000, 10**12)]
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["part", "whole"]))
    rounding_unit = Decimal(10) ** -digits
    result = df.select("*", numbers.percent(df.part, df.whole, digits))
    for part, whole, percent in result.collect():
        assert percent == float(
            (Decimal(100 * part) / whole).quantize(rounding_unit, ROUND_HALF_UP)
        )


def test_percent_is_null_for_zero_denominator(spark):
    assert (
        spark.range(1).select(numbers.percent(F.lit(3), F.lit(0), 1)).first()[0] is None
    )


@pytest.mark.parametrize(
    "amount", ["-0.01", "0.00", "9999999999.99", "92233720368547758.07"]
)
def test_money_is_summed_exactly(spark, amount):
    amount_col = F.lit(amount).cast("decimal(20,2)")
    assert spark.range(3).agg(numbers.money_sum(amount_col)).first()[0] == 3 * Decimal(
        amount
    )
    empty_totals_df = spark.range(0).agg(
        numbers.money_sum(amount_col), numbers.money_total(amount_col)
    )
    assert empty_totals_df.first() == (None, 0)
