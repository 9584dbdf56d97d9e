"""As-of joins, which match each row to the nearest row in time with the same key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.skew import annotate_by_key


def join_state_as_of(
    events: DataFrame, states: DataFrame, key: str, day: str, state: str
) -> DataFrame:
    """Add to each event the latest ``state`` for its key on or before the event's day.

    ``states`` must have the three named columns, with no nulls and one row per key and day. Events
    with no matching state, a null key or a null day get null. Both sides are unioned and sorted
    into one timeline, which avoids joining each event to all of its candidate states.
    """
    annotate = partial(look_up_state, states=states, key=key, day=day, state=state)
    return annotate_by_key(events, key, [day], annotate)


def look_up_state(
    events: DataFrame, states: DataFrame, key: str, day: str, state: str
) -> DataFrame:
    """Like ``join_state_as_of``, without skew handling: each key is sorted in a single task."""
    window = (
        Window.partitionBy(key)
        .orderBy(F.asc_nulls_first(day), "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(states.select(key, day, state), allowMissingColumns=True)
        .withColumn("_is_event", F.col(state).isNull())
        .withColumn(state, F.last(state, ignorenulls=True).over(window))
        .filter("_is_event")
        .drop("_is_event")
    )


def nearest_value(
    anchors: DataFrame,
    events: DataFrame,
    *,
    key: str,
    anchor_day: str,
    event_day: str,
    value: str,
    after: bool,
) -> DataFrame:
    """Return the ``value`` of the nearest event strictly after or before each key's anchor day.

    Same-day ties resolve to the lowest value, and keys with no matching event get null. Events are
    pre-aggregated before the join, so even a skewed key contributes at most one row per day.
    """
    daily_df = events.groupBy(key, event_day).agg(F.min(value).alias(value))
    distance = F.datediff(event_day, anchor_day) * (1 if after else -1)
    candidates_df = daily_df.join(anchors, key).filter(distance > 0)
    nearest_df = candidates_df.groupBy(key).agg(F.min_by(value, distance).alias(value))
    return anchors.select(key).join(nearest_df, key, "left")
