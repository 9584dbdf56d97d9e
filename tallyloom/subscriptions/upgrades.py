"""Time to upgrade from a trial to the annual plan, in days.

Both metrics cover every pair of a trial row and an annual row for the same customer, including
negative gaps. Neither materialises the pairs, whose count is quadratic in a customer's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import WIDE_INTEGER, rounded_ratio
from tallyloom.subscriptions.terms import PRO_ANNUAL, TRIAL


def _starts(subs: DataFrame, from_plan: int, to_plan: int) -> DataFrame:
    plan = F.col("plan_id")
    return subs.filter(
        F.col("customer_id").isNotNull() & plan.isin(from_plan, to_plan)
    ).select(
        "customer_id",
        F.unix_date("start_date").alias("day"),
        (plan == from_plan).cast("long").alias("trials"),
        (plan == to_plan).cast("long").alias("annuals"),
    )


def avg_days_to_annual(
    subs: DataFrame, from_plan: int = TRIAL, to_plan: int = PRO_ANNUAL
) -> DataFrame:
    """Return the mean gap in days over all pairs with non-null dates, rounded to one decimal.

    In a customer's sum of gaps, each annual date is added once per trial and each trial date is
    subtracted once per annual plan, so counts and sums of dates are enough.
    """

    def sum_of_products(left: str, right: str) -> Column:
        return F.sum(F.col(left).cast(WIDE_INTEGER) * F.col(right))

    gap_sum = sum_of_products("annual_days", "trials") - sum_of_products(
        "trial_days", "annuals"
    )
    return (
        _starts(subs.filter(F.col("start_date").isNotNull()), from_plan, to_plan)
        .groupBy("customer_id")
        .agg(
            F.sum("trials").alias("trials"),
            F.sum("annuals").alias("annuals"),
            F.sum(F.col("day") * F.col("trials")).alias("trial_days"),
            F.sum(F.col("day") * F.col("annuals")).alias("annual_days"),
        )
        .filter((F.col("trials") > 0) & (F.col("annuals") > 0))
        .agg(
            rounded_ratio(gap_sum, sum_of_products("trials", "annuals"), 1).alias(
                "avg_day"
            )
        )
    )


def days_to_annual_histogram(
    subs: DataFrame,
    from_plan: int = TRIAL,
    to_plan: int = PRO_ANNUAL,
    width: int = 30,
    buckets: int = 12,
) -> DataFrame:
    """Count pairs per bucket of ``width`` days, labelled like ``31-60days``, omitting empty ones.

    An underflow bucket holds gaps under one day, and an overflow bucket holds gaps of at least
    ``width * buckets`` days. Pairs with a null date produce a ``-days`` row with a count of 0.

    For each trial, a running count of annual starts gives the number of pairs up to a bucket's
    upper bound. Each bucket count is the difference between consecutive cumulative counts.
    """
    upper_bounds = [
        *range(0, width * buckets, width),
        width * buckets - 1,
        Window.unboundedFollowing,
    ]
    window = Window.partitionBy("customer_id").orderBy("day")

    def count_pairs_within(days: int, trials: Column, annuals: Column) -> Column:
        return trials * F.sum(annuals).over(
            window.rangeBetween(Window.unboundedPreceding, days)
        )

    def zero_if_null_date(count_col: str) -> Column:
        return F.when(F.col("day").isNotNull(), F.col(count_col)).otherwise(0)

    counts = {
        f"through_{index}": count_pairs_within(
            days, zero_if_null_date("trials"), zero_if_null_date("annuals")
        )
        for index, days in enumerate(upper_bounds)
    }
    cumulative_counts = [F.lit(0), *(F.col(name) for name in counts)]
    counts["pairs"] = count_pairs_within(
        Window.unboundedFollowing, F.col("trials"), F.col("annuals")
    )

    bucket_structs = [
        _build_histogram_bucket(
            "-days", F.col("pairs") - cumulative_counts[-1], shown=F.lit(0)
        )
    ]
    for index in range(len(upper_bounds)):
        pair_count = cumulative_counts[index + 1] - cumulative_counts[index]
        bucket_structs.append(
            _build_histogram_bucket(
                f"{(index - 1) * width + 1}-{index * width}days",
                pair_count,
                shown=pair_count,
            )
        )
    return (
        _starts(subs, from_plan, to_plan)
        .groupBy("customer_id", "day")
        .agg(F.sum("trials").alias("trials"), F.sum("annuals").alias("annuals"))
        .withColumns(counts)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(F.inline(F.array(*bucket_structs)))
        .filter(F.col("pairs") > 0)
        .drop("pairs")
    )


def _build_histogram_bucket(label: str, pair_count: Column, shown: Column) -> Column:
    return F.struct(
        F.lit(label).alias("day_range"),
        pair_count.alias("pairs"),
        shown.alias("customer_count"),
    )
