"""Tests for subscription analytics on small datasets with hand-calculated expected results."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tallyloom.subscriptions import (
    billing,
    forecast,
    growth,
    journeys,
    lifecycle,
    recognition,
    switches,
    upgrades,
)
from tests.odd_tables import PLANS, make_edge_case_tables
from tests.support import assert_rows, day, add_one_month

JOURNEYS = {
    1: [(0, "2020-01-24"), (1, "2020-01-31"), (2, "2020-04-29"), (3, "2020-06-10")],
    2: [(0, "2020-09-24"), (1, "2020-10-01"), (4, "2020-10-15")],
    3: [(0, "2020-10-24"), (2, "2020-10-31"), (1, "2021-01-15")],
    4: [(0, "2020-01-06"), (3, "2020-12-31")],
    5: [(0, "2021-01-02"), (4, "2021-01-09")],
}
# Plans with mismatched names and IDs, null prices and an extra plan.
MISMATCHED_PLANS = [
    (0, "free", 1),
    (1, "basic", None),
    (2, "pro annual", 25),
    (3, None, 9),
    (7, "old", -3),
]


@pytest.fixture(scope="module")
def plans(table):
    return table("subscription_plans", PLANS)


@pytest.fixture(scope="module")
def log(table):
    def make_subscriptions(steps_by_customer):
        rows = [
            (customer, *step)
            for customer, steps in steps_by_customer.items()
            for step in steps
        ]
        return table("subscriptions", rows[::-1])

    return make_subscriptions


@pytest.fixture(scope="module")
def subs(log):
    return log(JOURNEYS)


def test_journeys_are_sorted_by_customer_and_date_with_nulls_last(log, plans):
    subs = log(JOURNEYS | {11: [(9, "2020-01-01"), (0, None)]})
    result = lifecycle.customer_journeys(subs, plans).collect()
    assert [(row.customer_id, row.plan_id) for row in result] == [
        *(
            (customer, plan_id)
            for customer in (1, 2)
            for plan_id, _ in JOURNEYS[customer]
        ),
        (11, 9),
        (11, 0),
    ]


def test_trial_starts_group_by_month_across_years(subs):
    expected = [(1, "JANUARY  ", 3), (9, "SEPTEMBER", 1), (10, "OCTOBER  ", 1)]
    assert_rows(lifecycle.trial_starts_by_month(subs), expected)


def test_trial_starts_can_group_by_calendar_month(subs):
    expected = [
        ("2020-01-01", 2),
        ("2020-09-01", 1),
        ("2020-10-01", 1),
        ("2021-01-01", 1),
    ]
    assert_rows(lifecycle.trial_starts_by_month(subs, calendar_months=True), expected)


def test_plan_events_after_year_are_sorted_by_count_ascending(subs, plans):
    result = lifecycle.plan_events_after_year(subs, plans, year=2019).collect()
    assert [row.count_of_events for row in result] == [2, 2, 2, 3, 5]
    expected = [(0, "trial", 1), (1, "basic monthly", 1), (4, "churn", 1)]
    assert_rows(lifecycle.plan_events_after_year(subs, plans), expected)


def test_churn_rates(subs, plans):
    assert_rows(lifecycle.subscriber_count(subs), [(5,)])
    assert_rows(lifecycle.churn_rate(subs, plans), [(2, 5, 40.0)])
    assert_rows(lifecycle.post_trial_churn(subs, plans), [(1, 5, 20.0)])


def test_churn_rates_are_null_without_churn(log, plans):
    subs = log({1: JOURNEYS[1]})
    assert_rows(lifecycle.churn_rate(subs, plans), [(None, 1, None)])
    assert_rows(lifecycle.post_trial_churn(subs, plans), [(None, 1, None)])


def test_post_trial_conversion_skips_rank_one_ties_and_counts_rank_two_ties(log, plans):
    subs = log(
        {
            1: [(0, "2020-01-01"), (0, "2020-01-01"), (1, "2020-01-08")],
            2: [
                (0, "2020-01-01"),
                (2, "2020-01-08"),
                (2, "2020-01-08"),
                (4, "2020-01-08"),
            ],
            3: [(1, "2020-01-01"), (None, None)],
        }
    )
    expected = [
        (2, "pro monthly", 2, 66.7),
        (4, "churn", 1, 33.3),
        (None, None, 0, 0.0),
    ]
    assert_rows(lifecycle.post_trial_conversion(subs, plans), expected)


def test_plan_mix_ignores_rows_after_cutoff_and_sorts_by_count_descending(subs, plans):
    result = lifecycle.plan_mix_as_of(subs, plans).collect()
    assert result[0] == ("pro annual", 2, 50.0)
    assert_rows(result[1:], [("churn", 1, 25.0), ("pro monthly", 1, 25.0)])


def test_days_to_annual_upgrade(subs):
    assert_rows(lifecycle.annual_upgrades(subs), [(2,)])
    assert_rows(upgrades.avg_days_to_annual(subs), [(249.0,)])
    assert_rows(
        upgrades.days_to_annual_histogram(subs),
        [("121-150days", 1), ("361-390days", 1)],
    )


def test_days_to_annual_includes_all_trial_annual_pairs(log):
    annual_rows = [(3, "2020-01-11"), (3, "2020-01-11"), (3, "2020-01-21"), (3, None)]
    subs = log({1: [(0, "2020-01-01"), (0, "2020-01-20"), *annual_rows]})
    histogram = upgrades.days_to_annual_histogram(subs, width=10, buckets=2)
    assert_rows(upgrades.avg_days_to_annual(subs), [(3.8,)])
    assert_rows(
        histogram, [("-9-0days", 2), ("1-10days", 3), ("21-30days", 1), ("-days", 0)]
    )


def test_downgrade_is_attributed_to_pro_plan_start_year(subs):
    assert_rows(lifecycle.plan_downgrades(subs), [(1,)])
    assert_rows(lifecycle.plan_downgrades(subs, by_transition_date=True), [(0,)])


def make_payment_rows(payments):
    return [
        (customer, f"2020-{month_day}", amount, payment_order)
        for customer, amounts in payments.items()
        for payment_order, (month_day, amount) in enumerate(amounts.items(), 1)
    ]


def test_payments_keep_clamped_day_credit_upgrades_and_continue_after_churn(
    subs, plans
):
    payments = {
        1: {
            "01-31": 10.5,
            "02-29": 10.5,
            "03-29": 10.5,
            "04-29": 14.5,
            "05-29": 25,
            "06-10": 240,
        },
        2: {"10-01": 10.5, "11-01": 10.5, "12-01": 10.5},
        3: {"10-31": 25, "11-30": 25, "12-30": 25},
        4: {"12-31": 240},
    }
    result = billing.payment_schedule(subs, plans).drop("plan_id", "plan_name")
    assert_rows(result, make_payment_rows(payments))
    assert_rows(
        billing.payments_after_churn(subs, plans),
        [(2, 2, 21, "2020-11-01", "2020-12-01")],
    )


def test_corrected_payments_preserve_billing_day_and_stop_at_churn(log, plans):
    subs = log(JOURNEYS | {6: [(3, "2018-03-05")]})
    payments = {
        1: {
            "01-31": 10.5,
            "02-29": 10.5,
            "03-31": 10.5,
            "04-29": 14.5,
            "05-29": 25,
            "06-10": 240,
        },
        2: {"10-01": 10.5},
        3: {"10-31": 25, "11-30": 25, "12-31": 25},
        4: {"12-31": 240},
        6: {"03-05": 240},
    }
    result = billing.payment_schedule_until_churn(subs, plans).drop("plan_id")
    assert_rows(result, make_payment_rows(payments))


def reference_payment_schedule(changes, plans, start, end):
    billable = {
        plan[0]: plan[1:] for plan in plans if plan[1] not in (None, "trial", "churn")
    }
    changes_by_customer = defaultdict(list)
    for customer, plan_id, change_date in changes:
        if plan_id in billable and change_date and start <= change_date <= end:
            changes_by_customer[customer].append((change_date, plan_id))
    for customer, rows in changes_by_customer.items():
        rows.sort()
        payments = []
        for (due, plan_id), (plan_end, _) in zip(rows, [*rows[1:], (end, None)]):
            payments.append((due, plan_id))
            while (
                billable[plan_id][0] != "pro annual"
                and (due := add_one_month(due)) < plan_end
            ):
                payments.append((due, plan_id))
        for (due, plan_id), (_, prev_plan_id) in zip(
            payments, [(None, None), *payments]
        ):
            name, price = billable[plan_id]
            credit = (
                billable[1][1]
                if plan_id in (2, 3) and prev_plan_id == 1
                else Decimal(0)
            )
            amount = None if None in (price, credit) else price - credit
            yield customer, plan_id, name, due, amount, 1 + sum(
                other < due for other, _ in payments
            )


@pytest.mark.parametrize(
    "plan_rows", [PLANS, MISMATCHED_PLANS], ids=["usual", "shuffled"]
)
def test_three_year_payment_schedule_matches_reference_implementation(table, plan_rows):
    subs = table("subscriptions", make_edge_case_tables(seed=5)["subscriptions"])
    plans = table("subscription_plans", plan_rows)
    period = day("2019-01-31"), day("2021-12-28")
    expected = reference_payment_schedule(subs.collect(), plans.collect(), *period)
    assert_rows(billing.payment_schedule(subs, plans, *period), expected)


def test_renewal_calendar_keeps_clamped_billing_day(log, plans):
    subs = log({1: [(1, "2020-01-31")], 2: [(3, "2020-02-29")], 3: JOURNEYS[2]})
    expected = [
        ("2021-01-29", 1, 1, 10.5),
        ("2021-02-28", 1, 1, 10.5),
        ("2021-02-28", 3, 1, 240),
        ("2021-03-28", 1, 1, 10.5),
    ]
    assert_rows(billing.renewal_calendar(subs, plans, months=3), expected)


def test_growth_fills_missing_months_and_nets_out_same_period_reactivations(log):
    subs = log({1: [(1, "2020-11-05"), (4, "2021-01-10"), (2, "2021-02-01")]})
    expected = [
        ("month", "2020-11-01", 1, 1, 0, None),
        ("month", "2020-12-01", 1, 0, 0, 0.0),
        ("month", "2021-01-01", 0, 0, 1, -100.0),
        ("month", "2021-02-01", 1, 1, 0, None),
        ("year", "2020-01-01", 1, 1, 0, None),
        ("year", "2021-01-01", 1, 0, 0, 0.0),
    ]
    assert_rows(growth.subscriber_growth(subs), expected)


def test_survival_counts_censored_subscribers_as_at_risk(subs, plans):
    assert_rows(growth.subscriber_survival(subs, plans), [(1, 14, 2, 1, 0.5)])


def test_survival_requires_churn_event_after_subscription_start(log, table):
    plans = table("subscription_plans", [(1, "churn", 5), (4, "churn", None)])
    subs = log({1: [(1, "2020-01-01"), (4, "2020-01-11")]})
    assert_rows(growth.subscriber_survival(subs, plans), [(1, 10, 1, 1, 0.0)])


def test_journey_paths_keep_highest_plan_per_day_and_drop_consecutive_duplicates(log):
    steps = [
        (0, "2020-01-01"),
        (1, "2020-01-08"),
        (12, "2020-01-08"),
        (12, "2020-03-01"),
    ]
    assert_rows(journeys.journey_paths(log({1: steps})), [("0>12", 2, 1, 7.0)])


def test_win_back_is_attributed_once_to_churn_from_paid_plan(log, plans):
    steps = [(1, "2020-01-01"), (4, "2020-02-01"), (0, "2020-03-01"), (4, "2020-03-08")]
    result = journeys.win_backs(
        log({1: [*steps, (2, "2020-04-01"), (4, "2020-05-01")]}), plans
    )
    expected = [
        ("2020-02-01", 1, 1, 1, 60),
        ("2020-03-01", 0, 1, 0, None),
        ("2020-05-01", 2, 1, 0, None),
    ]
    assert_rows(result, expected)


@pytest.fixture(scope="module")
def quarter(log):
    """Return Q4 subscriptions: one upgrades, one churns, and one starts a month later and downgrades."""
    return log(
        {
            1: [(0, "2020-10-01"), (1, "2020-10-08"), (2, "2020-11-20")],
            2: [(0, "2020-10-05"), (1, "2020-10-08"), (4, "2020-12-02")],
            3: [(2, "2020-11-01"), (1, "2020-12-15")],
        }
    )


def test_monthly_revenue_counts_payments_and_payers_and_applies_upgrade_credit(
    quarter, plans
):
    expected = [
        ("2020-10-01", 1, 2, 2, 21, 21),
        ("2020-11-01", 1, 2, 2, 21, 42),
        ("2020-12-01", 1, 2, 2, 21, 63),
        ("2020-11-01", 2, 2, 2, 39.5, 39.5),
        ("2020-12-01", 2, 2, 2, 50, 89.5),
    ]
    assert_rows(billing.monthly_revenue(quarter, plans).drop("plan_name"), expected)


def test_recurring_revenue_splits_into_new_expansion_contraction_and_churn(
    quarter, plans
):
    movements = [
        ("2020-10-01", 252, 0, 0, 0, 252),
        ("2020-11-01", 300, 174, 0, 0, 726),
        ("2020-12-01", 0, 0, -174, -126, 426),
    ]
    scorecard = [
        ("2020-10-01", 2, 252, 126, None, None),
        ("2020-11-01", 3, 726, 242, 0, 169.0),
        ("2020-12-01", 2, 426, 213, 33.3, 58.7),
    ]
    assert_rows(growth.recurring_revenue_movements(quarter, plans), movements)
    assert_rows(growth.subscription_scorecard(quarter, plans), scorecard)


def test_cohort_retention_extends_to_last_observed_month(quarter):
    october = [
        ("2020-10-01", age, 2, active, 50 * active)
        for age, active in enumerate([2, 2, 1])
    ]
    november = [("2020-11-01", 0, 1, 1, 100), ("2020-11-01", 1, 1, 1, 100)]
    assert_rows(growth.cohort_retention(quarter), october + november)


def test_funnel_and_transitions_report_days_between_plans(quarter, plans):
    assert_rows(journeys.trial_funnel(quarter, plans), [("2020-10-01", 2, 2, 0, 1, 5)])
    expected = [
        ("2020-10-01", 0, 1, 2, 2, 5),
        ("2020-11-01", 1, 2, 1, 1, 43),
        ("2020-12-01", 1, 4, 1, 1, 55),
        ("2020-12-01", 2, 1, 1, 1, 44),
    ]
    assert_rows(journeys.plan_transitions(quarter), expected)


def test_forecast_applies_observed_transition_probabilities(quarter):
    # Basic: 1/3 each stayed, upgraded and churned. Pro: 1/2 stayed and 1/2 downgraded.
    first_month = [(1, 1, 5 / 6), (1, 2, 5 / 6), (1, 4, 4 / 3)]
    second_month = [(2, 1, 25 / 36), (2, 2, 25 / 36), (2, 4, 29 / 18)]
    assert_rows(
        forecast.plan_mix_forecast(quarter, months=2), first_month + second_month
    )


def test_revenue_is_recognised_daily_and_rounded_per_payment(log, plans):
    # Two 10.50 payments cover 31 days from Dec 31; each recognises 0.34 then, the rest in January.
    subs = log({1: [(1, "2020-12-31")] * 2, 2: [(3, "2020-02-29")]})
    payments = billing.payment_schedule_with_counts(subs, plans)
    report = recognition.recognised_revenue(recognition.recognition_schedule(payments))
    expected_basic = [
        ("2020-12-01", 1, 21, 0.68, 20.32),
        ("2021-01-01", 1, 0, 20.32, 0),
    ]
    assert_rows(report.filter("plan_id = 1"), expected_basic)
    first, *middle, last = report.filter("plan_id = 3").sort("month_start").collect()
    assert_rows([first], [("2020-02-01", 3, 240, 0.66, 239.34)])
    assert_rows([last], [("2021-02-01", 3, 0, 17.75, 0)])
    assert len(middle) == 11


def test_plan_switches_are_compared_with_controls_in_same_stratum(log, plans):
    basic = (1, "2020-01-10")
    upgrade = (2, "2020-02-10")
    subs = log(
        {
            1: [basic, upgrade, (4, "2020-05-29")],
            2: [basic, upgrade, (4, "2020-05-30")],
            3: [basic, (4, "2020-03-01")],
            4: [basic, upgrade, (1, "2020-02-29")],
            5: [basic],
            6: [basic],
            7: [(1, "2019-12-10"), upgrade],
        }
    )
    assert_rows(switches.plan_switch_churn_effect(subs, plans), [(1, 2, 2, 50, 25)])
    assert (
        switches.plan_switch_churn_effect(subs, plans, days=91).first().churn_rate
        == 100
    )
    assert switches.plan_switch_churn_effect(subs, plans, days=92).isEmpty()
