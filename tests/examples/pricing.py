"""Example inputs and expected outputs for the base price plans."""

from datetime import date

from marginbook.plans.pricing import lookup, review
from marginbook.policy import GENERIC, SPECIALTY
from tests.examples import DEFAULT_DATE, DEC, FEB, JAN, MAR, Example

EXAMPLES = {
    lookup.prior_month_base_price: Example(
        {
            "source_lines": [
                "cperiod drugstype material_code cinvoicecustid by_customer",
                (JAN, GENERIC, "A", "K", None),
                (JAN, GENERIC, "A", "K", True),
                (JAN, GENERIC, "A", "M", True),
                (FEB, GENERIC, "A", "K", False),
                ("2025/01", GENERIC, "A", "K", False),
                (JAN, SPECIALTY, "A", "K", False),
            ],
            "base_prices": [
                "period item_code customer_id price_date unit_base_price",
                (DEC, "A", None, date(2024, 12, 9), 10),
                (DEC, "A", "L", date(2024, 12, 9), 11),
                (DEC, "A", "K", date(2024, 12, 1), None),
                (DEC, "A", "K", None, 13),
            ],
        },
        "id bigint, outcome string, price_id bigint, unit_base_price amount",
        [
            (1, "matched", 2, 11),
            (2, "matched", 3, None),
            (3, "no_candidate", None, None),
            (4, "no_candidate", None, None),
            (5, "bad_period", None, None),
            (6, "not_generic", None, None),
        ],
    ),
    lookup.base_price_fallback: Example(
        {
            "source_lines": [
                "cperiod drugstype material_code",
                *((MAR, GENERIC, item) for item in "ABC"),
            ],
            "base_prices": [
                "period item_code unit_base_price",
                *[(DEC, "A", 10), (JAN, "A", None), (MAR, "A", 12), (FEB, "B", None)],
            ],
        },
        "id bigint, price_id bigint, price_period string, unit_base_price amount, months_back int",
        [(1, 1, DEC, 10, 3), (3, None, None, None, None)],
    ),
    lookup.pick_price_winner: Example(
        {
            "base_prices": [
                "period item_code customer_id price_date unit_base_price",
                *[
                    (JAN, "A", None, DEFAULT_DATE, 5),
                    (JAN, "A", "K", None, 5),
                    (JAN, "A", "K", None, None),
                ],
                (None, "A", "K", DEFAULT_DATE, 6),
            ]
        },
        "grain string, period string, item_code string, customer_id string, price_id bigint, price_date date, "
        "unit_base_price amount, candidates bigint, distinct_prices bigint",
        [
            ("item", JAN, "A", None, 1, DEFAULT_DATE, 5, 3, 1),
            ("customer", JAN, "A", "K", 3, None, None, 2, 1),
        ],
    ),
    review.base_price_recheck: Example(
        {
            "ledger_lines": [
                "period product_class item_code source_id qty unit_base_price base_revenue_factored",
                *[
                    (JAN, GENERIC, "A", "1", 10, 9, 80),
                    (JAN, GENERIC, "A", "1", None, None, None),
                ],
                *[
                    (JAN, GENERIC, "A", "1", 10, 10, 80),
                    (JAN, GENERIC, "A", "2", 10, 9, 80),
                ],
            ],
            "source_lines": ["by_customer", (False,)],
            "base_prices": ["period item_code unit_base_price", (DEC, "A", 10)],
        },
        "row_id bigint, old_price amount, new_price amount, base_amount amount, base_revenue_factored amount, "
        "revenue_change total",
        [(1, 9, 10, 100, "87.115", "7.115"), (2, None, 10, None, None, 0)],
    ),
    review.base_price_history: Example(
        {
            "base_prices": [
                "period item_code customer_id unit_base_price",
                *[
                    (DEC, "A", "K", 5),
                    (JAN, "A", "K", 5),
                    (FEB, "A", "K", None),
                    (FEB, "A", None, 5),
                ],
                (MAR, "A", "K", 5),
            ]
        },
        "item_code string, customer_id string, first_period string, last_period string, month_count int, "
        "unit_base_price amount, previous_price amount",
        [("A", "K", DEC, JAN, 2, 5, None), ("A", "K", MAR, MAR, 1, 5, 5)],
    ),
    review.below_base_price_sales: Example(
        {
            "ledger_lines": [
                "customer_id qty discounted_unit_price unit_base_price",
                *[
                    ("K", 1, 10, 10),
                    ("K", 3, 8, 10),
                    ("K", 2, 7, 10),
                    ("K", -1, 1, 10),
                    ("L", 1, 11, 10),
                ],
            ]
        },
        "sales_rep string, customer_id string, item_code string, priced_rows bigint, below_rows bigint, "
        "shortfall total, worst_row_id bigint",
        [(None, "K", None, 3, 2, 12, 2)],
    ),
    review.unit_price_outliers: Example(
        {
            "ledger_lines": [
                "period item_code gross_unit_price",
                *((JAN, "A", p) for p in (9, 10, 10, 11, 15, 99, 0)),
            ]
        },
        "row_id bigint, period string, item_code string, gross_unit_price amount, median_price fine, "
        "median_deviation fine",
        [(6, JAN, "A", 99, "10.5", 1)],
    ),
}
