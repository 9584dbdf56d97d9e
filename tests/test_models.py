"""Tests for model accuracy on held-out data and for leakage of future data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.bank.anomalies import detect_unusual_transactions
from tallyloom.operators.skew import ROWS_PER_KEY_SETTING
from tallyloom.retail.demand import product_demand_forecast
from tallyloom.retail.recommendations import product_recommendations
from tallyloom.retail.segments import FEATURE_COLUMNS, customer_segments
from tallyloom.sources.tables import Tables
from tallyloom.subscriptions.billing import payment_schedule_until_churn
from tallyloom.subscriptions.churn_risk import churn_risk_scores
from tallyloom.subscriptions.lifetime_value import subscriber_lifetime_value
from tests.odd_tables import MENU, PLANS
from tests.support import assert_rows, configured, run_sql, get_sample_dir

YEAR_END = date(2020, 12, 31)
JANUARY_END = date(2021, 1, 31)


@pytest.fixture(scope="module")
def sample(spark):
    return Tables(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_churn_scores_rank_churned_customers_higher_and_are_calibrated(sample):
    scores = to_pandas(churn_risk_scores(sample.subscriptions, sample.plans))
    churned = scores.churn_probability[scores.churned].to_numpy()[:, None]
    retained = scores.churn_probability[~scores.churned].to_numpy()
    assert (churned > retained).mean() + (churned == retained).mean() / 2 > 0.65
    assert abs(scores.churn_probability.mean() - scores.churned.mean()) < 0.03


def test_churn_scores_cover_paying_customers_and_ignore_future_rows(odd, odd_dir):
    reference_sql = """
        WITH kept AS (SELECT customer_id, start_date, max(plan_id) AS plan_id
                      FROM subscriptions WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
        SELECT customer_id, arg_max(plan_id, start_date) FILTER (year(start_date) <= 2020) AS plan,
               bool_or(plan_id = 4 AND start_date BETWEEN '2021-01-01' AND '2021-03-31')
        FROM kept GROUP BY ALL HAVING plan IN (1, 2, 3)"""
    scores = churn_risk_scores(odd.subscriptions, odd.plans)
    past_only = churn_risk_scores(
        odd.subscriptions.where(F.col("start_date") <= YEAR_END), odd.plans
    )
    assert_rows(scores.drop("churn_probability"), run_sql(odd_dir, reference_sql)[1])
    assert_rows(scores.drop("churned"), past_only.drop("churned").collect())


@pytest.mark.parametrize("begun", ["2020-12-30", "2020-09-01", "2019-01-01"])
def test_churn_scores_work_without_history_or_churn_events(table, begun):
    subs = table("subscriptions", [(1, 1, begun)])
    plans = table("subscription_plans", PLANS)
    assert 0 < churn_risk_scores(subs, plans).first().churn_probability < 0.2


def test_lifetime_value_predicts_six_month_revenue(sample):
    subs, plans = sample.subscriptions, sample.plans
    ltv = subscriber_lifetime_value(subs, plans, YEAR_END, horizon_months=6)
    payments = payment_schedule_until_churn(
        subs, plans, date(2021, 1, 1), date(2021, 6, 30)
    )
    actual = payments.groupBy("customer_id").agg(
        F.sum("amount").cast("double").alias("actual")
    )
    pdf = to_pandas(ltv.join(actual, "customer_id", "left").fillna(0))
    actual_plan_mean = pdf.groupby("plan_id").actual.transform("mean")
    squared_error = ((pdf.horizon_revenue - pdf.actual) ** 2).sum()
    assert pdf.horizon_revenue.sum() == pytest.approx(pdf.actual.sum(), rel=0.1)
    assert squared_error < ((actual_plan_mean - pdf.actual) ** 2).sum()


def test_lifetime_value_matches_geometric_series_for_constant_churn_rate(table):
    # A cohort of 4096 customers churns at 50% per month; one extra customer has just subscribed.
    rows = [(0, 1, "2021-06-01")]
    for customer in range(1, 4097):
        months = (customer & -customer).bit_length() - 1
        churn_date = date(2019 + months // 12, months % 12 + 1, 15)
        rows += [(customer, 1, "2019-01-01"), (customer, 4, churn_date)]
    subs = table("subscriptions", rows)
    plans = table("subscription_plans", PLANS)
    active, churned = (
        subscriber_lifetime_value(subs, plans, yearly_discount=0).sort(1).take(2)
    )
    assert active.paying_months == pytest.approx(1, rel=0.01)
    assert active.lifetime_value == pytest.approx(10.5, rel=0.01)
    assert active.value_at_risk == pytest.approx(active.lifetime_value)
    assert churned.lifetime_value == churned.value_at_risk == 0


def test_first_renewal_churn_rate_is_extrapolated_to_unobserved_renewals(table):
    rows = [(customer, 3, "2020-01-01") for customer in range(2000)]
    rows += [(customer, 4, "2021-01-01") for customer in range(1000, 2000)]
    subs = table("subscriptions", rows)
    plans = table("subscription_plans", PLANS)
    ltv = subscriber_lifetime_value(subs, plans, date(2021, 3, 1), yearly_discount=0)
    assert ltv.sort("customer_id").first().lifetime_value == pytest.approx(
        240, rel=0.02
    )


def test_churned_customer_lifetime_value_decays_to_zero_and_stays_zero(table):
    # Over five years, half of the churned customers reactivate 15 months after churning, and
    # some only after 40 months.
    def month(offset):
        return date(2016 + offset // 12, offset % 12 + 1, 2)

    rows = [
        (n, plan, month(start))
        for n in range(100, 500)
        for plan, start in [(1, 0), (4, 1)]
    ]
    rows += [(n, 1, month(16)) for n in range(100, 300)]
    inactive_months = [13, 14, 15, 23, 24, 25, 26, 38, 60]
    rows += [(months, 4, month(60 - months)) for months in inactive_months]
    late_winbacks = [(n, 1, month(41)) for n in range(300, 400)]
    plans = table("subscription_plans", PLANS)

    def compute_ltv(events):
        result = subscriber_lifetime_value(
            table("subscriptions", events), plans, month(60)
        )
        return [
            row.lifetime_value
            for row in result.sort("customer_id").take(len(inactive_months))
        ]

    baseline = compute_ltv(rows)
    with_late_winbacks = compute_ltv(rows + late_winbacks)
    assert baseline[1] > 10 * baseline[2] > baseline[3] > 0 and baseline[4:] == [0] * 5
    assert with_late_winbacks[2] / with_late_winbacks[1] == pytest.approx(
        baseline[2] / baseline[1]
    )


def test_lifetime_values_are_finite_for_every_known_customer(odd):
    ltv = to_pandas(subscriber_lifetime_value(odd.subscriptions, odd.plans))
    customers = {row.customer_id for row in odd.subscriptions.dropna().collect()}
    assert sorted(ltv.customer_id) == sorted(customers)
    assert np.isfinite(ltv.to_numpy(float)).all()


def test_segments_are_compact_and_converged(sample):
    pdf = to_pandas(customer_segments(sample.sales, sample.menu))
    log_features = np.log1p(pdf[list(FEATURE_COLUMNS)].to_numpy(float).clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = pd.DataFrame(points).groupby(pdf.segment).mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(pdf.segment) == set(range(5))
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert distances[np.arange(len(pdf)), pdf.segment].sum() < 0.35 * (points**2).sum()
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])


def test_segments_report_exact_rfm_metrics(odd, odd_dir):
    reference_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
               count(DISTINCT order_date), coalesce(sum(price), 0)
        FROM menu_sales LEFT JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id"""
    result = customer_segments(odd.sales, odd.menu).drop("segment")
    assert_rows(result, run_sql(odd_dir, reference_sql)[1])


def test_identical_customers_share_a_segment(table):
    sales = table("menu_sales", [(customer, "2020-01-01", 1) for customer in range(7)])
    assert {
        row.segment for row in customer_segments(sales, table("menu", MENU)).collect()
    } == {0}


def test_recommendations_outperform_popularity_baseline(sample):
    sales = to_pandas(sample.sales.dropna().join(sample.menu, "product_id", "semi"))
    past = sales[sales.order_date <= JANUARY_END]
    future = sales[sales.order_date > JANUARY_END]
    train, holdout = (
        pdf.groupby("customer_id").product_id.agg(set) for pdf in (past, future)
    )
    buyer_counts = past.groupby("product_id").customer_id.nunique()
    best_sellers = list((-buyer_counts).sort_values(kind="stable").index)
    result = to_pandas(product_recommendations(sample.sales, sample.menu))
    recommended = result.groupby("customer_id").product_id.agg(set)
    assert list(recommended.index) == list(train.index)
    hits = baseline_hits = 0
    for customer, products in recommended.items():
        assert len(products - train[customer]) == 5
        history, future_purchases = train[customer], holdout.get(customer, set())
        baseline = [product for product in best_sellers if product not in history][:5]
        hits += not future_purchases.isdisjoint(products)
        baseline_hits += not future_purchases.isdisjoint(baseline)
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_limited_to_unpurchased_products_and_ignore_future_sales(
    table,
):
    rows = [(1, JANUARY_END, product) for product in range(1, 9)] + [
        (1, "2021-02-01", 9)
    ]
    rows += [(2, JANUARY_END, product) for product in range(1, 11)]
    rows += [
        (3, "2021-02-01", 1),
        (4, JANUARY_END, 99),
        (5, None, 1),
        (None, JANUARY_END, 1),
    ]
    result = product_recommendations(
        table("menu_sales", rows), table("menu", MENU)
    ).collect()
    assert sorted((row.customer_id, row.rank) for row in result) == [(1, 1), (1, 2)]
    assert {row.product_id for row in result} == {9, 10}


def test_recommends_five_new_products_per_customer_with_large_menu(spark):
    menu = spark.range(300_000).selectExpr("id AS product_id")
    # Each customer buys 12 of their preference group's 20 products, plus one unique to them.
    product_expr = "customer_id % 3 * 1000 + (customer_id div 3 + id % 13) % 20"
    sales = spark.range(13 * 1500).selectExpr("id", "id div 13 AS customer_id")
    sales = sales.selectExpr(
        "customer_id",
        "DATE '2020-01-01' AS order_date",
        f"if(id % 13 = 12, 100000 + id, {product_expr}) AS product_id",
    )
    result = product_recommendations(sales, menu, tastes=3)
    assert result.join(sales, ["customer_id", "product_id"]).isEmpty()
    rows = result.collect()
    assert (
        len({(row.customer_id, row.product_id) for row in rows})
        == len(rows)
        == 5 * 1500
    )
    assert all(row.product_id - row.customer_id % 3 * 1000 in range(20) for row in rows)


def test_old_sales_contribute_to_demand_forecast(table):
    rows = [(1, JANUARY_END - timedelta(n), 2) for n in range(28)] + [
        (1, "2019-07-01", 3)
    ]
    forecast = product_demand_forecast(
        table("menu_sales", rows), table("menu", MENU)
    ).collect()
    assert {row.product_id for row in forecast if row.forecast_items > 0} == {2, 3}


def test_demand_forecast_outperforms_seasonal_naive_baseline(sample):
    rows = product_demand_forecast(sample.sales, sample.menu).collect()
    units_sold = (
        to_pandas(sample.sales).value_counts(["product_id", "order_date"]).to_dict()
    )
    error = naive_error = 0
    for product, day, forecast, actual in rows:
        baseline_date = JANUARY_END - timedelta((JANUARY_END - day).days % 7)
        assert actual == units_sold.get((product, day), 0)
        error += (forecast - actual) ** 2
        naive_error += (units_sold.get((product, baseline_date), 0) - actual) ** 2
    assert len(rows) == 28 * sample.menu.count()
    assert error < 0.6 * naive_error


def test_demand_forecast_ignores_future_sales(odd):
    forecast = (
        product_demand_forecast(odd.sales, odd.menu).drop("actual_items").collect()
    )
    past_only = product_demand_forecast(
        odd.sales.where(F.col("order_date") <= JANUARY_END), odd.menu
    )
    assert_rows(past_only.drop("actual_items"), forecast)
    assert all(0 <= row.forecast_items < float("inf") for row in forecast)


def test_demand_forecast_captures_weekly_seasonality(table):
    days = [JANUARY_END - timedelta(n) for n in range(56)]
    sales = table(
        "menu_sales", [(1, day, 2) for day in days for _ in range(day.isoweekday())]
    )
    for product, day, forecast, _ in product_demand_forecast(
        sales, table("menu", MENU)
    ).collect():
        assert forecast == pytest.approx(day.isoweekday() if product == 2 else 0)


@pytest.mark.parametrize("rows_per_key", [30, 1000], ids=["split", "whole"])
def test_transactions_are_scored_against_account_baseline(spark, table, rows_per_key):
    # Synthetic accounts with stable spending at very different scales, plus injected anomalies.
    rng, start = Random(4), date(2020, 1, 1)
    rows = [
        (
            account,
            start + timedelta(3 * n),
            "purchase",
            round(baseline * rng.uniform(0.8, 1.25)),
        )
        for account, baseline in enumerate([20, 50, 100, 100, 200, 200, 400, 1000])
        for n in range(100)
    ]
    injected = {
        (0, date(2020, 2, 2), "purchase", 1000): ["high_amount"],
        (7, date(2020, 2, 2), "purchase", 20): ["low_amount"],
        (3, date(2020, 2, 2), "purchase", -100): ["zero_or_negative"],
        (3, date(2020, 2, 5), "purchase", 6_000_000_000): ["high_amount"],
        (5, date(2020, 2, 2), "purchase", 200): ["burst"] * 12,
        (9, date(2020, 2, 2), "purchase", 300): [None],
        (1, None, "purchase", 90_000): [None],
    }
    rows += [row for row, reasons in injected.items() for _ in reasons]
    with configured(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        flagged = detect_unusual_transactions(
            table("customer_transactions", rows)
        ).collect()
    expected = [
        (*row, reason)
        for row, reasons in injected.items()
        for reason in reasons
        if reason
    ]
    assert_rows([(*row[:4], row.reason) for row in flagged], expected)
    assert min(flagged).usual_amount == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize("deposits", [6, 100])
def test_learns_large_account_baseline_and_flags_deposit_spike(table, sample, deposits):
    regular = [
        (-7, YEAR_END - timedelta(7 * n), "deposit", 1_000_000) for n in range(deposits)
    ]
    spike = (
        -7,
        date(2020, 6, 1),
        "deposit",
        10_000_000 if deposits == 100 else 500_000_000,
    )
    for injected in ([], [spike]):
        txns = sample.transactions.union(
            table("customer_transactions", regular + injected)
        )
        flagged = detect_unusual_transactions(txns).where("customer_id = -7").collect()
        assert [row[:4] for row in flagged] == injected
    assert deposits < 100 or flagged[0].usual_amount == pytest.approx(
        1_000_000, rel=0.02
    )


def test_detects_injected_spikes_with_high_precision_and_recall(table, sample):
    txns = to_pandas(sample.transactions.dropna().where("txn_amount > 0"))
    group_stats = txns.groupby(["customer_id", "txn_type"]).txn_amount.agg(
        ["median", "size"]
    )
    # For each customer and transaction type with at least ten rows, inject a synthetic spike
    # of 50x the median on an otherwise unused date.
    spikes = [
        (customer, date(2021, 7, 1), txn_type, round(50 * stats["median"]))
        for (customer, txn_type), stats in group_stats[
            group_stats["size"] >= 10
        ].iterrows()
    ]
    spikes_df = table("customer_transactions", spikes)
    flagged = detect_unusual_transactions(sample.transactions.union(spikes_df))
    high_amount_rows = [
        row[:4] for row in flagged.where("reason = 'high_amount'").collect()
    ]
    hits = len(set(high_amount_rows) & set(spikes))
    assert hits > 0.95 * len(spikes) > 500 and hits > 0.95 * len(high_amount_rows)


def reference_scores(txns):
    types = txns.txn_type.where(
        txns.txn_type.isin(["deposit", "purchase", "withdrawal"]), "other"
    )
    log_amounts = np.log(txns.txn_amount.where(txns.txn_amount > 0))
    account_stats = log_amounts.groupby([types, txns.customer_id]).agg(["mean", "std"])
    priors = (np.rint(account_stats * 50) / 50).groupby(level=0).median()
    residuals = np.rint((log_amounts - types.map(priors["mean"])) * 50) / 50
    for row in txns.itertuples():
        txn_type = types[row.Index]
        account_mask = txns.customer_id == row.customer_id
        daily_counts = txns.txn_date[account_mask].value_counts()
        other_days = daily_counts.drop(row.txn_date)
        burst = daily_counts[row.txn_date] / np.mean(
            [1, *other_days.repeat(other_days)]
        )
        score = None
        if row.txn_amount > 0:
            account_resid = residuals[account_mask].dropna()
            type_resid = residuals[account_mask & (types == txn_type)].dropna()
            q1, median, q3 = type_resid.quantile([0.25, 0.5, 0.75])
            account_level = np.average(
                [account_resid.median(), 0], weights=[len(account_resid), 1]
            )
            baseline = np.average([median, account_level], weights=[len(type_resid), 2])
            std_devs = np.array([(q3 - q1) / 1.349, priors["std"][txn_type]])
            variance = max(np.average(std_devs**2, weights=[len(type_resid), 20]), 0.01)
            uncertainty = (baseline - median) / 2 if len(type_resid) >= 3 else 0
            score = (residuals[row.Index] - baseline) / np.sqrt(
                variance + uncertainty**2
            )
        yield *row[1:], score, burst


def test_edge_case_transaction_scores_match_row_by_row_reference(spark, odd):
    txns = to_pandas(
        odd.transactions.dropna(subset=["customer_id", "txn_date", "txn_amount"])
    )
    with configured(spark, {ROWS_PER_KEY_SETTING: 25}):
        scored_df = detect_unusual_transactions(odd.transactions, burst_threshold=0)
        assert_rows(scored_df.drop("usual_amount", "reason"), reference_scores(txns))


def test_sample_flag_rate_is_low_and_all_extreme_amounts_are_flagged(sample):
    flagged = to_pandas(detect_unusual_transactions(sample.transactions))
    txns = to_pandas(sample.transactions.dropna(subset=["customer_id", "txn_date"]))
    assert 0 < len(flagged) < 0.02 * len(txns)
    assert (flagged.txn_amount > 2**31).sum() == (txns.txn_amount > 2**31).sum()
