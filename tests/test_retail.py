"""Tests for the restaurant analyses, using small datasets with hand-calculated results."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import skew
from tallyloom.retail import baskets, loyalty, membership, profiles, purchases
from tallyloom.sources.tables import Tables
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    configured,
    day,
    get_physical_plan,
)

TEA_SCHEME = loyalty.LoyaltyScheme(bonus_names=("tea",))


@pytest.fixture(scope="module")
def menu(table):
    return table("menu", [(1, "tea", 4), (2, "soup", 7), (3, "pie", 9)])


@pytest.fixture(scope="module")
def members(table):
    return table("members", [(1, "2021-01-10"), (2, "2021-01-28"), (4, "2021-01-05")])


@pytest.fixture(scope="module")
def sales(table):
    rows = [
        (1, "2021-01-03", 1),
        (1, "2021-01-03", 2),
        (1, "2021-01-10", 3),
        (1, "2021-01-16", 1),
        (1, "2021-01-17", 2),
        (2, "2021-01-31", 2),
        (2, "2021-02-01", 2),
        (3, "2021-01-02", 99),
    ]
    return table("menu_sales", rows)


def test_spend_is_null_without_a_priced_sale(sales, menu):
    assert_rows(purchases.customer_spend(sales, menu), [(1, 31), (2, 14), (3, None)])


def test_visits_count_rows_by_default_and_days_when_distinct(sales):
    assert_rows(purchases.customer_visits(sales), [(1, 5), (2, 2), (3, 1)])
    assert_rows(
        purchases.customer_visits(sales, distinct=True), [(1, 4), (2, 2), (3, 1)]
    )


def test_first_purchases_include_all_products_on_first_order_date(sales, menu):
    result = purchases.first_purchases(sales, menu)
    assert_rows(result, [(1, "tea"), (1, "soup"), (2, "soup"), (3, None)])


def test_supports_string_customer_ids(sales, menu):
    string_id_sales = sales.withColumn("customer_id", F.char(F.col("customer_id") + 64))
    result = purchases.first_purchases(string_id_sales, menu)
    assert_rows(result, [("A", "tea"), ("A", "soup"), ("B", "soup"), ("C", None)])


def test_tied_best_sellers_are_ordered_by_name_with_nulls_last(sales, menu):
    result = purchases.top_products(sales, menu, k=3).collect()
    assert result == [(4, "soup"), (2, "tea"), (1, "pie")]


def test_favorites_keep_ties(sales, menu):
    result = purchases.favorite_products(sales, menu)
    assert_rows(result, [(1, "tea", 2), (1, "soup", 2), (2, "soup", 2), (3, None, 1)])


def test_sale_on_join_date_is_neither_pre_nor_post_membership(sales, menu, members):
    after = membership.first_purchase_after_joining(members, sales, menu)
    before = membership.last_purchase_before_joining(members, sales, menu)
    assert_rows(after, [(1, "tea"), (2, "soup"), (4, None)])
    assert_rows(before, [(1, "tea"), (2, None), (4, None)])
    assert_rows(membership.pre_membership_spend(sales, menu, members), [(1, 2, 11)])


def test_uplift_window_bounds_are_inclusive(sales, menu, members):
    uplift_7d = membership.membership_uplift(sales, menu, members, days=7)
    uplift_6d = membership.membership_uplift(sales, menu, members, days=6)
    assert_rows(uplift_7d, [("2021-01-01", 3, 1, 4, 11, 25)])
    assert_rows(uplift_6d, [("2021-01-01", 3, 0, 3, 0, 18)])


def test_default_scheme_doubles_points_for_bonus_product(sales, menu):
    result = loyalty.loyalty_points(sales, loyalty.product_points(menu))
    assert_rows(result, [(1, 390), (2, 140), (3, None)])


def test_custom_scheme_sets_rate_multiplier_and_bonus_products(menu):
    scheme = loyalty.LoyaltyScheme(rate=1, multiplier=3, bonus_ids=(2, 3))
    assert_rows(loyalty.product_points(menu, scheme), [(1, 4), (2, 21), (3, 27)])


def test_promotion_bonuses_do_not_stack_and_end_at_the_cutoff(sales, menu, members):
    extended = loyalty.promo_points(
        sales, menu, members, TEA_SCHEME, cutoff=day("2021-02-01")
    )
    assert_rows(
        loyalty.promo_points(sales, menu, members, TEA_SCHEME), [(1, 480), (2, 140)]
    )
    assert_rows(extended, [(1, 480), (2, 280)])


def test_points_ledger_computes_running_total_per_member(sales, menu, members):
    ledger = loyalty.member_points_ledger(sales, menu, members, TEA_SCHEME)
    expected = [
        (1, "2021-01-03", 150, 150),
        (1, "2021-01-10", 180, 330),
        (1, "2021-01-16", 80, 410),
        (1, "2021-01-17", 70, 480),
        (2, "2021-01-31", 140, 140),
        (2, "2021-02-01", 140, 280),
    ]
    assert_rows(ledger, expected)


def test_profiles_cover_buyers_and_members(sales, menu, members):
    expected = [
        (1, True, 4, "2021-01-03", "2021-01-17", 5, 31, 390, 1),
        (2, True, 2, "2021-01-31", "2021-02-01", 2, 14, 140, 2),
        (3, False, 1, "2021-01-02", "2021-01-02", 1, 0, 0, 99),
        (4, True, 0, None, None, 0, 0, 0, None),
    ]
    assert_rows(profiles.customer_profiles(sales, menu, members), expected)


def test_profiles_shuffle_sales_and_members_once_each(spark, odd_dir, table, members):
    sales = table("menu_sales", [(n // 2, "2021-01-03", n % 3) for n in range(400)])
    plan = get_physical_plan(
        profiles.customer_profiles(sales, Tables(spark, odd_dir).menu, members)
    )
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan)
        == ["customer_id"] * 2
    )
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("heavy_share", [0, 0.2, 1])
def test_edge_case_profiles_are_independent_of_skew_threshold(
    table, menu, monkeypatch, heavy_share
):
    monkeypatch.setattr(skew, "HEAVY_SHARE", heavy_share)
    rows = [
        *[(1, "2021-01-03", 3), (1, None, 2)] * 2,
        *[(1, "1969-12-31", None)] * 3,
        *[(None, "2021-01-03", 1)] * 4,
        (2, None, None),
        (3, "2021-01-03", None),
        (3, None, 99),
    ]
    members = table(
        "members", [(1, None), (4, "2021-01-05"), (4, "2021-01-05"), (None, None)]
    )
    expected = [
        (1, True, 2, "1969-12-31", "2021-01-03", 4, 32, 320, 2),
        (2, False, 0, None, None, 0, 0, 0, None),
        (3, False, 1, "2021-01-03", "2021-01-03", 1, 0, 0, 99),
        *[(member, True, 0, None, None, 0, 0, 0, None) for member in (4, 4, None)],
    ]
    assert_rows(
        profiles.customer_profiles(table("menu_sales", rows), menu, members), expected
    )


def test_lift_counts_single_product_baskets(sales):
    assert_rows(baskets.products_bought_together(sales), [(1, 2, 1, 1 * 7 / (2 * 4))])


@pytest.mark.parametrize("small_basket", [0, 2])
def test_bitmask_pair_counts_match_reference_sql(spark, odd_dir, small_basket):
    result = baskets.products_bought_together(
        Tables(spark, odd_dir).sales, small_basket
    )
    assert_matches_reference_sql(result, "products_bought_together", odd_dir)


def test_counts_all_pairs_when_customer_buys_entire_menu_daily(spark):
    n_products, n_days = 120, 130
    sales = spark.range(2 * n_products * n_days).select(
        F.lit(100).alias("customer_id"),
        F.date_from_unix_date((F.col("id") / (2 * n_products)).cast("int") - 65).alias(
            "order_date"
        ),
        F.pmod("id", n_products).alias("product_id"),
    )
    expected = [(a, b, n_days, 1.0) for b in range(n_products) for a in range(b)]
    assert_rows(baskets.products_bought_together(sales), expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_monetary_sums_are_exact_when_cents_overflow_int64(spark, table, members, ansi):
    price = Decimal("9999999999.99")
    menu = table("menu", [(1, "sushi", price)])
    sale_exprs = (
        "1L AS customer_id",
        "DATE '2021-01-02' AS order_date",
        "1L AS product_id",
    )
    sales = spark.range(500_000).selectExpr(*sale_exprs)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = [(1, price * 20 * 500_000)]
        assert_rows(
            loyalty.loyalty_points(sales, loyalty.product_points(menu)), expected
        )
        assert_rows(loyalty.promo_points(sales, menu, members), expected)
        profile_df = profiles.customer_profiles(sales, menu, members).filter(
            "customer_id = 1"
        )
        assert_rows(profile_df.select("customer_id", "points"), expected)


def test_monthly_best_sellers_keep_ties_and_compute_share_of_named_products(
    sales, menu
):
    expected = [
        ("2021-01-01", "soup", 1, 3, 21, 50.0),
        ("2021-01-01", "tea", 2, 2, 8, 100 / 3),
        ("2021-02-01", "soup", 1, 1, 7, 100.0),
    ]
    assert_rows(purchases.monthly_top_products(sales, menu, k=2), expected)
    tied = purchases.monthly_top_products(sales.filter("customer_id = 1"), menu, k=1)
    assert_rows(tied.select("product_name", "rank"), [("tea", 1), ("soup", 1)])
