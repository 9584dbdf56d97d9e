"""Small synthetic tables covering ties, duplicates, nulls and unknown codes.

Each fact table is skewed: about a third of its rows belong to one customer, and a tenth duplicate one row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from random import Random

from tallyloom.functions.dates import OPEN_END

HOT_CUSTOMER_ID = 11
CUSTOMERS = [*range(-1, 70), 5_000_000_001]

PLANS = [
    (0, "trial", 0),
    (1, "basic monthly", 10.5),
    (2, "pro monthly", 25),
    (3, "pro annual", 240),
    (4, "churn", None),
]
MENU = [
    (1, "sushi", 12.35),
    (2, "sushi", 7),
    (3, "Sushi ", 9.99),
    (4, None, 3.5),
    (5, "", 0),
    (6, "coupon", -5),
    (7, "café", None),
    (8, "café", 9_999_999_999.99),
    (9, "\U0001f336 bun", 4.01),
    (10, "never sold", 1),
]
REGIONS = [(1, "north"), (2, "north"), (3, "North "), (4, None), (5, "unused")]
TXN_TYPES = (
    ["deposit"] * 6
    + ["purchase", "withdrawal"] * 3
    + ["Deposit", "deposit ", "fee", ""]
)

# Month ends, leap days and the days around the standard cutoffs.
BOUNDARY_DATES = """
    2019-01-31 2019-02-28 2019-08-31 2019-12-31 2020-01-01 2020-01-30 2020-01-31 2020-02-29
    2020-03-29 2020-03-31 2020-05-31 2020-06-30 2020-07-31 2020-10-31 2020-11-30 2020-12-01
    2020-12-26 2020-12-31 2021-01-01 2021-01-25 2021-01-31 2021-02-01 2021-03-31 2021-09-15
""".split()


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def generate_date() -> date:
        boundary_date = date.fromisoformat(rng.choice(BOUNDARY_DATES))
        return boundary_date + timedelta(rng.choice([0, 0, 0, 0, 1, -1, 6, 7, 30, 31]))

    def generate_customer_id() -> int:
        return HOT_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(CUSTOMERS)

    def generate_fact_rows(
        count: int, make_row: Callable[[], tuple], duplicate_row: tuple
    ) -> list[tuple]:
        rows = [
            tuple(
                None if rng.random() < 0.06 else value
                for value in (generate_customer_id(), *make_row())
            )
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 8) + [duplicate_row] * (count // 8)
        rng.shuffle(rows)
        return rows

    def generate_sale() -> tuple:
        return generate_date(), rng.choice([*range(1, 10), 99])

    def generate_plan_change() -> tuple:
        return rng.choice([0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 7, -1]), generate_date()

    def generate_transaction() -> tuple:
        amount = rng.choice([0, -30, 20, 20, 21, 100, 105, 6_000_000_000, None])
        return generate_date(), rng.choice(TXN_TYPES), amount

    def generate_node_allocation() -> tuple:
        start = generate_date()
        duration = timedelta(rng.choice([1, 30]))
        end = rng.choice([OPEN_END, start, generate_date(), start + duration])
        return rng.choice([1, 1, 1, 2, 3, 4, 99]), rng.choice([1, 1, 2]), start, end

    members = [
        (customer_id, generate_date()) for customer_id in (*CUSTOMERS[::2], 777)
    ] + [(2, None)]
    return {
        "menu": MENU,
        "members": members,
        "subscription_plans": PLANS,
        "regions": REGIONS,
        "menu_sales": generate_fact_rows(700, generate_sale, (3, "2020-03-29", 1)),
        "subscriptions": generate_fact_rows(
            500, generate_plan_change, (3, 2, "2020-03-29")
        ),
        "customer_transactions": generate_fact_rows(
            1200, generate_transaction, (3, "2020-03-29", "purchase", 20)
        ),
        "customer_nodes": generate_fact_rows(
            600, generate_node_allocation, (3, 1, 1, "2020-03-29", "2020-05-31")
        ),
    }
