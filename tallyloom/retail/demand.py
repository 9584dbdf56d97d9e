"""Top-down forecast of daily demand per product.

Most products' daily sales are too sparse to estimate their own level or seasonality. The chain-wide
daily total is therefore forecast first, then allocated by each product's share of recent sales.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.sources.scratch import checkpoint_to_shared_dir

HISTORY_END = date(2021, 1, 31)

_DAYS_PER_WEEK = 7
_SEASONAL_PERIOD_DAYS = 52 * _DAYS_PER_WEEK
_LEVEL_WINDOW_DAYS = 4 * _DAYS_PER_WEEK
_SHARE_HALF_LIFE_DAYS = 90
# Pseudocount added to the numerator and denominator to shrink low-volume ratios towards 1.
_PRIOR_ITEMS = 200


def product_demand_forecast(
    sales: DataFrame, menu: DataFrame, as_of: date = HISTORY_END, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast_items`` per menu product for the ``horizon_days`` after ``as_of``.

    The forecast uses all sales through ``as_of``, weighting recent ones most. Later sales are held
    out and reported as ``actual_items``.
    """
    daily_counts = checkpoint_to_shared_dir(
        sales.filter(F.col("order_date") <= as_of + timedelta(horizon_days))
        .groupBy("product_id", F.datediff("order_date", F.lit(as_of)).alias("day"))
        .count()
        .join(broadcast_lookup(menu), "product_id", "semi")
    )
    day_offset = F.col("day")
    history = daily_counts.filter(day_offset <= 0)
    # Chain-wide daily item totals, indexed by days before ``as_of``, back to the first sale.
    totals_by_lag = dict(history.groupBy(-day_offset).sum("count").collect())
    totals = np.bincount(
        np.array(list(totals_by_lag), np.int64),
        list(totals_by_lag.values()),
        _DAYS_PER_WEEK,
    )
    total_forecast = F.element_at(
        F.lit(_forecast_totals(totals, horizon_days).tolist()), day_offset
    )
    return (
        _compute_weekday_shares(menu.join(history, "product_id", "left"), totals)
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .join(daily_counts.filter(day_offset > 0), ["product_id", "day"], "left")
        .select(
            "product_id",
            F.date_add(F.lit(as_of), day_offset).alias("forecast_date"),
            (
                total_forecast * F.get("shares", F.pmod(day_offset, _DAYS_PER_WEEK))
            ).alias("forecast_items"),
            F.coalesce("count", F.lit(0)).alias("actual_items"),
        )
    )


def _forecast_totals(totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast daily totals as recent level * weekday factor * yearly seasonal factor."""
    history = np.trim_zeros(totals, "b")
    if not history.size:
        return np.zeros(horizon_days)
    weekday = -np.arange(history.size) % _DAYS_PER_WEEK
    day_counts = np.bincount(weekday, minlength=_DAYS_PER_WEEK)
    item_counts = np.bincount(weekday, history, minlength=_DAYS_PER_WEEK)
    weekday_factors = np.where(
        day_counts > 0, item_counts / np.maximum(day_counts, 1) / history.mean(), 1
    )
    level_before = level_after = 0
    for lag in range(_SEASONAL_PERIOD_DAYS, history.size, _SEASONAL_PERIOD_DAYS):
        # Use a prior year only if the chain had sales in the earliest week of its level window.
        if history[
            lag + _LEVEL_WINDOW_DAYS - _DAYS_PER_WEEK : lag + _LEVEL_WINDOW_DAYS
        ].any():
            level_before += history[lag : lag + _LEVEL_WINDOW_DAYS].mean()
            level_after += history[max(lag - horizon_days, 0) : lag].mean()
    seasonal_factor = (level_after * _LEVEL_WINDOW_DAYS + _PRIOR_ITEMS) / (
        level_before * _LEVEL_WINDOW_DAYS + _PRIOR_ITEMS
    )
    return (
        history[:_LEVEL_WINDOW_DAYS].mean()
        * seasonal_factor
        * weekday_factors[np.arange(1, horizon_days + 1) % _DAYS_PER_WEEK]
    )


def _compute_weekday_shares(history: DataFrame, totals: np.ndarray) -> DataFrame:
    """Compute each product's ``shares`` of total items by weekday, with exponential time decay."""
    lags = np.arange(totals.size)
    weekday_totals = np.bincount(
        -lags % _DAYS_PER_WEEK, totals * 0.5 ** (lags / _SHARE_HALF_LIFE_DAYS)
    ).tolist()
    weighted_items = F.col("count") * F.pow(0.5, -F.col("day") / _SHARE_HALF_LIFE_DAYS)
    overall_share = total(weighted_items) / (sum(weekday_totals) or 1)

    def compute_share(weekday: int) -> Column:
        weekday_items = total(
            F.when(F.pmod("day", _DAYS_PER_WEEK) == weekday, weighted_items)
        )
        return (
            overall_share
            * (weekday_items + _PRIOR_ITEMS)
            / (overall_share * weekday_totals[weekday] + _PRIOR_ITEMS)
        )

    return history.groupBy("product_id").agg(
        F.array(*map(compute_share, range(_DAYS_PER_WEEK))).alias("shares")
    )
