"""Per-account transaction anomaly detection.

Positive amounts are compared on a log scale within their ``kind``: one of the three known types, or
"other". Each account's baseline uses the medians and quartiles of its own amounts, which are robust
to outliers. The fewer transactions it has, the more the baseline shrinks towards bank-wide priors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.bank.transactions import has_known_type
from tallyloom.functions.nulls import all_not_null
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.skew import annotate_by_key

# Log amounts are binned in steps of 1/50 (about 2%) to keep per-account cardinality low.
_LOG_BINS_PER_UNIT = 50
# Prior weights, as transaction pseudo-counts. The priors are that an account's typical amount matches
# the median account's, that it is the same for every kind, and that its variance is typical of the bank.
_PRIOR_LEVEL = 1
_PRIOR_KIND = 2
_PRIOR_SPREAD = 20
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_STDDEV = 0.1
# Minimum transaction count for an established pattern. Non-positive amounts must also make up this
# share of their kind.
_HABIT_COUNT, _HABIT_SHARE = 3, 0.1


def detect_unusual_transactions(
    txns: DataFrame, amount_threshold: float = 3.5, burst_threshold: float = 8.0
) -> DataFrame:
    """Return transactions flagged for review, each with a ``reason`` and supporting metrics.

    ``amount_score`` is the log-scale z-score of the amount relative to the account's
    ``usual_amount``. It is null for non-positive amounts, which are flagged unless they are common
    for the account. ``burst_ratio`` is the day's transaction count divided by the usual count. Rows
    with a null customer, date or amount are not scored.
    """
    score = F.col("amount_score")
    non_positive_count = F.col("kind_rows") - F.col("kind_sizes")
    is_recurring = non_positive_count >= F.greatest(
        F.lit(_HABIT_COUNT), _HABIT_SHARE * F.col("kind_rows")
    )
    reason = (
        F.when(score >= amount_threshold, "high_amount")
        .when(score <= -amount_threshold, "low_amount")
        .when((F.col("txn_amount") <= 0) & ~is_recurring, "zero_or_negative")
        .when(F.col("burst_ratio") >= burst_threshold, "burst")
    )
    centered = _add_centered_log_amount(
        txns.filter(all_not_null("customer_id", "txn_date", "txn_amount"))
    )
    return (
        annotate_by_key(
            centered,
            "customer_id",
            ["txn_date", "kind", "size"],
            _add_account_stats,
            ["rows"],
        )
        .select("*", *_amount_score_columns(), _burst_ratio())
        .withColumn("reason", reason)
        .select(*txns.columns, "usual_amount", "amount_score", "burst_ratio", "reason")
        .filter(F.col("reason").isNotNull())
    )


def _round_to_log_bin(log_value: Column) -> Column:
    return F.rint(log_value * _LOG_BINS_PER_UNIT) / _LOG_BINS_PER_UNIT


def _add_centered_log_amount(txns: DataFrame) -> DataFrame:
    """Add bank-wide baselines per kind, and ``size``, the binned log amount minus ``bank_level``.

    ``bank_level`` and ``bank_spread`` are the medians across accounts of the log amount's mean and
    standard deviation.
    """
    kind = F.when(has_known_type(), F.col("txn_type")).otherwise("other")
    df = txns.withColumns({"kind": kind, "rows": F.lit(1)})
    log_amount = F.log("txn_amount")
    bank_stats = (
        df.groupBy("customer_id", "kind")
        .agg(F.avg(log_amount).alias("level"), F.stddev(log_amount).alias("spread"))
        .groupBy("kind")
        .agg(
            F.median(_round_to_log_bin(F.col("level"))).alias("bank_level"),
            F.coalesce(F.median(_round_to_log_bin(F.col("spread"))), F.lit(1)).alias(
                "bank_spread"
            ),
        )
    )
    centered_log_amount = _round_to_log_bin(log_amount - F.col("bank_level"))
    return df.join(broadcast_if_small(bank_stats), "kind").withColumn(
        "size", centered_log_amount
    )


def _add_account_stats(rows: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("customer_id")
    kind_window = Window.partitionBy("customer_id", "kind")
    day_window = Window.partitionBy("customer_id", "txn_date")
    row_count = F.col("rows").cast("long")
    positive_count = F.sum(F.when(F.col("size").isNotNull(), row_count).otherwise(0))
    kind_stats = {
        "quartiles": F.percentile("size", [0.25, 0.5, 0.75], row_count),
        "kind_sizes": positive_count,
        "kind_rows": F.sum(row_count),
    }
    account_stats = {
        "account_median": F.percentile("size", 0.5, row_count),
        "account_sizes": positive_count,
        "account_rows": F.sum(row_count),
        "account_day_rows": F.sum(row_count * F.col("day_rows")),
    }
    # Repartition by customer so all three windows share one shuffle.
    return (
        rows.repartition("customer_id")
        .withColumns(
            {name: agg_expr.over(kind_window) for name, agg_expr in kind_stats.items()}
        )
        .withColumn("day_rows", F.sum(row_count).over(day_window).cast("double"))
        .withColumns(
            {
                name: agg_expr.over(account_window)
                for name, agg_expr in account_stats.items()
            }
        )
    )


def _amount_score_columns() -> list[Column]:
    def shrink_to_prior(
        estimate: Column, weight: Column, prior: Column | float, prior_weight: int
    ) -> Column:
        weighted_estimate = F.coalesce(estimate * weight, F.lit(0))
        return (weighted_estimate + prior * prior_weight) / (weight + prior_weight)

    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    account_baseline = shrink_to_prior(
        F.col("account_median"), F.col("account_sizes"), 0, _PRIOR_LEVEL
    )
    baseline = shrink_to_prior(
        median, F.col("kind_sizes"), account_baseline, _PRIOR_KIND
    )
    observed_variance = ((q3 - q1) / _NORMAL_IQR) ** 2
    bank_variance = F.col("bank_spread") ** 2
    variance = shrink_to_prior(
        observed_variance, F.col("kind_sizes"), bank_variance, _PRIOR_SPREAD
    )
    # Widen the standard deviation by the shrinkage bias, so an account's established amounts are not
    # flagged when the priors pull the baseline away from them.
    shrinkage_bias = F.when(
        F.col("kind_sizes") >= _HABIT_COUNT, (baseline - median) / 2
    ).otherwise(0)
    stddev = F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)) + shrinkage_bias**2)
    return [
        F.exp(F.col("bank_level") + baseline).alias("usual_amount"),
        ((F.col("size") - baseline) / stddev).alias("amount_score"),
    ]


def _burst_ratio() -> Column:
    """Divide the day's row count by the mean ``day_rows`` of the account's rows on other days.

    The mean is smoothed with one pseudo-observation of a single-transaction day.
    """
    day_count = F.col("day_rows")
    baseline = (F.col("account_day_rows") - day_count * day_count + 1) / (
        F.col("account_rows") - day_count + 1
    )
    return (day_count / baseline).alias("burst_ratio")
