"""Live tables over the plan change stream. Rows containing a null are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between
from tallyloom.operators.skew import find_skewed_keys, repeat_rows
from tallyloom.sources.folders import Folder
from tallyloom.sources.scratch import checkpoint_to_shared_dir
from tallyloom.sources.sinks import CompactedTable, UpsertTable
from tallyloom.streaming.live_table import LiveTable, store_updates
from tallyloom.streaming.partials import partial_sums
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import BASIC_MONTHLY, PRO_ANNUAL, PRO_MONTHLY, TRIAL


def current_plan(subs: DataFrame, plans: DataFrame, folder: Folder) -> LiveTable:
    """Maintain each customer's latest plan and earliest start date.

    A late-arriving change never overwrites a more recent plan.
    """
    schema = "customer_id bigint, plan_id bigint, plan_name string, start_date date, first_date date"
    table = UpsertTable(folder / "current_plan", schema, ["customer_id"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        store_updates(table, batch_id, history.with_plan_name(batch_df, plans))

    return LiveTable(folder, history.current_plans(subs), process_batch, table.read)


def plan_downgrades(subs: DataFrame, folder: Folder) -> LiveTable:
    """Every step from pro monthly straight to basic monthly, by each day's highest plan id.

    A customer's downgrades are derived anew whenever their history grows, which also removes those
    that a late change disproves.
    """
    schema = "customer_id bigint, downgrade_date date, pro_start_date date, days_on_pro bigint"
    table = UpsertTable(folder / "downgrades", schema, ["customer_id"])
    # All lower plan IDs are equivalent here, as are all higher ones, so clamp them to limit the
    # state to four entries per day.
    clamped_plan_id = F.least(
        F.greatest("plan_id", F.lit(BASIC_MONTHLY - 1)), F.lit(PRO_MONTHLY + 1)
    )
    histories = (
        history.filter_complete_rows(subs)
        .groupBy("customer_id")
        .agg(
            F.collect_set(
                F.struct("start_date", clamped_plan_id.alias("plan_id"))
            ).alias("changes")
        )
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        plan_ids = F.col("changes.plan_id")
        candidates = batch_df.filter(
            F.array_contains(plan_ids, PRO_MONTHLY)
            & F.array_contains(plan_ids, BASIC_MONTHLY)
        )
        transitions = _get_plan_transitions(
            candidates.select("customer_id", F.inline("changes"))
        )
        is_downgrade = (F.col("plan_id") == PRO_MONTHLY) & (
            F.col("next_plan") == BASIC_MONTHLY
        )
        # Include each customer's last row so the upsert deletes customers with no downgrades left.
        updates = transitions.filter(is_downgrade | F.col("next_plan").isNull())
        store_updates(table, batch_id, updates, keep=is_downgrade)

    return LiveTable(folder, histories, process_batch, table.read)


def _get_plan_transitions(subs: DataFrame) -> DataFrame:
    """Pair each daily plan with the next one, using the downgrade table's date column names."""
    next_date = F.lead("start_date").over(history.customer_date_window())
    return history.daily_plans(subs).select(
        "customer_id",
        "plan_id",
        F.lead("plan_id").over(history.customer_date_window()).alias("next_plan"),
        next_date.alias("downgrade_date"),
        F.col("start_date").alias("pro_start_date"),
        days_between("start_date", next_date).alias("days_on_pro"),
    )


def trial_to_annual(subs: DataFrame, folder: Folder) -> LiveTable:
    """Emit one row per pair of a customer's trial and annual rows, regardless of arrival order.

    A pair is appended by the batch in which its second row arrives. Plan starts are joined as daily
    counts and only then expanded into rows, with skewed keys spread across multiple tasks.
    """
    schema = "customer_id bigint, trial_date date, annual_date date, gap_days bigint"
    table = CompactedTable(folder / "conversions", schema)

    def count_plan_starts(plan_id: int, prefix: str) -> DataFrame:
        plan_starts = history.filter_complete_rows(subs).filter(
            F.col("plan_id") == plan_id
        )
        counts = partial_sums(plan_starts, ["customer_id", "start_date"])
        return counts.toDF("customer_id", f"{prefix}_date", f"{prefix}_rows")

    pairs = count_plan_starts(TRIAL, "trial").join(
        count_plan_starts(PRO_ANNUAL, "annual"), "customer_id"
    )
    conversion_counts = pairs.select(
        "customer_id",
        "trial_date",
        "annual_date",
        days_between("trial_date", "annual_date").alias("gap_days"),
        (F.col("trial_rows") * F.col("annual_rows")).alias("copies"),
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Consuming the batch updates the state store, so materialize it once, even on a replay.
        batch_df = checkpoint_to_shared_dir(batch_df)
        skewed_keys = find_skewed_keys(batch_df, "customer_id", F.sum("copies"))
        table.append(batch_id, repeat_rows(batch_df, "copies", skewed_keys))

    return LiveTable(
        folder, conversion_counts, process_batch, table.read, output_mode="append"
    )
