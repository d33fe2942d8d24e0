"""Example inputs and expected outputs for the report plans."""

from marginbook.plans.reports import customers, lines, statements, trends
from marginbook.policy import GENERIC
from tests.examples import DEFAULT_DATE, DEC, FEB, JAN, MAR, Example

EXAMPLES = {
    customers.price_volume_cost_bridge: Example(
        {
            "ledger_lines": [
                "period customer_id item_code qty restored_revenue cogs",
                *[
                    (DEC, "K", "A", 3, 100, 40),
                    (JAN, "K", "A", 4, 140, 50),
                    (JAN, "K", "B", 1, 9, 2),
                ],
            ]
        },
        "customer_id string, gross_profit_before total, volume_effect total, price_effect total, cost_effect total, "
        "other_effect total, gross_profit_after total",
        [("K", 60, 20, "6.67", "3.33", 7, 97)],
    ),
    customers.top_bottom_customers: Example(
        {
            "ledger_lines": [
                "customer_id restored_revenue",
                (None, 9),
                ("Z", 2),
                *((name, 1) for name in "ABCDEFGHIJ"),
            ]
        },
        "period string, product_class string, side string, place int, customer_id string, revenue total, profit total",
        [
            (None, None, "top", 1, "Z", 2, 2),
            *(
                (None, None, "top", rank, name, 1, 1)
                for rank, name in enumerate("ABCDEFGHI", 2)
            ),
            *(
                (None, None, "bottom", rank, name, 1, 1)
                for rank, name in enumerate("ABCDEFGHIJ", 1)
            ),
        ],
    ),
    customers.customer_profit_concentration: Example(
        {
            "ledger_lines": [
                "customer_id restored_revenue",
                ("K", 80),
                ("L", 15),
                ("M", 5),
                ("N", -50),
                (None, 999),
            ]
        },
        "customer_id string, revenue total, profit total, place bigint, cumulative_profit total, "
        "cumulative_share double, tier string",
        [
            ("K", 80, 80, 1, 80, 0.8, "A"),
            ("L", 15, 15, 2, 95, 0.95, "B"),
            ("M", 5, 5, 3, 100, 1, "C"),
            ("N", -50, -50, 4, 50, 0.5, "loss"),
        ],
    ),
    lines.report_loss_lines: Example(
        {
            "ledger_lines": [
                "invoice_date cogs agri_deduction",
                (DEFAULT_DATE, 5, 1),
                (None, 6, None),
                (None, 0, 10),
            ]
        },
        "row_id bigint, list_no bigint, invoice_date date, item_code string, period string, product_class string, "
        "customer_name string, profit total, agri_deduction_total total",
        [
            (1, 2, DEFAULT_DATE, None, None, None, None, -5, 11),
            (2, 1, None, None, None, None, None, -6, 11),
        ],
    ),
    statements.sales_org_rollup: Example(
        {
            "ledger_lines": [
                "period region_class sales_rep customer_id restored_revenue cogs",
                *[
                    (JAN, "west", "Li", "K", 50, 40),
                    (JAN, "west", "Wu", "K", 25, 5),
                    (JAN, "west", None, None, 25, 5),
                ],
            ]
        },
        "period string, depth int, region_class string, sales_dept string, sales_rep string, revenue total, "
        "profit total, customers bigint, revenue_share double, profit_rank int",
        [
            (JAN, 0, None, None, None, 100, 50, 1, None, 1),
            (JAN, 1, "west", None, None, 100, 50, 1, 1, 1),
            (JAN, 2, "west", None, None, 100, 50, 1, 1, 1),
            (JAN, 3, "west", None, "Li", 50, 10, 1, 0.5, 3),
            (JAN, 3, "west", None, "Wu", 25, 20, 1, 0.25, 1),
            (JAN, 3, "west", None, None, 25, 20, 0, 0.25, 1),
        ],
    ),
    statements.two_invoice_settlement: Example(
        {
            "ledger_lines": [
                "period province markup_revenue two_inv_away_adj two_inv_fee_final",
                *[
                    (JAN, "重庆市", 60, 10, 45),
                    (JAN, "重庆", 30, None, None),
                    (FEB, None, 5, None, 1),
                ],
            ],
            "fee_rates": ["period two_invoice_rate", (JAN, "0.5")],
        },
        "period string, channel_rep string, home_revenue total, away_revenue total, away_adj total, "
        "revenue_total total, fee_booked total, fee_due total, fee_gap total",
        [
            (JAN, None, 60, 30, 10, 100, 45, 50, 5),
            (FEB, None, 0, 5, 0, 5, 1, None, None),
        ],
    ),
    statements.agri_deduction_statement: Example(
        {
            "ledger_lines": [
                "period item_code agri_deduction",
                (JAN, "A", 3),
                (JAN, "a", 1),
                (None, "A", None),
            ],
            "drug_catalog": ["item_code product", ("A", "balm")],
        },
        "period string, product_class string, product string, goods_cost total, agri_base total, "
        "agri_deduction total, agri_deduction_total total, share_of_total double",
        [
            (JAN, None, "balm", 0, 0, 3, 4, 0.75),
            (JAN, None, None, 0, 0, 1, 4, 0.25),
            (None, None, "balm", 0, 0, 0, 0),
        ],
    ),
    statements.profit_sensitivity: Example(
        {"ledger_lines": ["restored_revenue cogs selling_expense", (100, 75, 20)]},
        "scenario string, period string, product_class string, profit fine, profit_change fine, loss_rows bigint, "
        "newly_loss_rows bigint",
        [
            ("booked", None, None, 5, 0, 0, 0),
            ("revenue_down", None, None, 0, -5, 0, 0),
            ("cost_up", None, None, "-2.5", "-7.5", 1, 1),
            ("selling_up", None, None, 3, -2, 0, 0),
            ("combined", None, None, "-9.5", "-14.5", 1, 1),
        ],
    ),
    statements.income_statement: Example(
        {
            "ledger_lines": [
                "period product_class restored_revenue base_revenue_factored discount_total cogs surtax",
                *[
                    (JAN, GENERIC, 100, 60, 7, 20, 1),
                    (JAN, None, None, None, None, 10, 2),
                ],
            ]
        },
        "depth int, period string, product_class string, line_count bigint, restored_revenue total, "
        "base_revenue_factored total, discount_total total, cogs total, selling_expense total, other_expenses total, "
        "base_margin total, base_margin_rate total, sales_profit total, profit total",
        [
            (2, JAN, GENERIC, 1, 100, 60, 7, 20, 0, 1, 40, "0.66666667", 80, 79),
            (2, JAN, None, 1, 0, 0, 0, 10, 0, 2, -10, None, -10, -12),
            (1, JAN, None, 2, 100, 60, 7, 30, 0, 3, 30, "0.5", 70, 67),
            (0, None, None, 2, 100, 60, 7, 30, 0, 3, 30, "0.5", 70, 67),
        ],
    ),
    statements.margin_band_cube: Example(
        {
            "ledger_lines": [
                "channel base_revenue_factored cogs",
                *(("shop", 100, cogs) for cogs in (55, 70, 100, -1)),
            ]
        },
        "rolled_up int, product_class string, channel string, business_format string, margin_band string, "
        "line_count bigint, base_revenue_factored total, base_margin total, line_share double",
        [
            (grouping_id, None, None if grouping_id & 2 else "shop", None, *band)
            for grouping_id in range(8)
            for band in [
                ("中", 2, 200, 75, 0.5),
                (None, 1, 100, 0, 0.25),
                ("负", 1, 100, 101, 0.25),
            ]
        ],
    ),
    trends.item_profit_trend: Example(
        {
            "ledger_lines": [
                "period item_code restored_revenue",
                (DEC, "A", 5),
                (FEB, "A", 7),
                ("2025-13", "A", 9),
            ]
        },
        "item_code string, province string, period string, profit total, previous_month total, previous_year total, "
        "year_to_date total, trailing_12 total",
        [
            ("A", None, DEC, 5, None, None, 5, 5),
            ("A", None, JAN, 0, 5, None, 0, 5),
            ("A", None, FEB, 7, 0, None, 7, 12),
        ],
    ),
    trends.trailing_fee_rates: Example(
        {
            "ledger_lines": [
                "period item_code restored_revenue surtax",
                *[("2024-01", "A", 100, 25), (JAN, "A", 40, 20), (FEB, "A", 1, 1)],
            ]
        },
        "item_code string, period string, basis_months int, basis_revenue total, routine_rate double, "
        "surtax_rate double, admin_rate double, rnd_rate double, finance_rate double",
        [
            ("A", "2024-01", 0, 0),
            ("A", JAN, 1, 100, 0, 0.25, 0, 0, 0),
            ("A", FEB, 1, 40, 0, 0.5, 0, 0, 0),
        ],
    ),
    trends.margin_band_migration: Example(
        {
            "ledger_lines": [
                "period customer_id item_code base_revenue_factored cogs",
                *[
                    (DEC, "K", "A", 100, 50),
                    (JAN, "K", "A", 50, 10),
                    (MAR, "K", "A", 50, 70),
                ],
                ("2025-07", "K", "A", 100, 50),
            ]
        },
        "to_quarter string, from_band string, to_band string, pairs bigint, margin_change total",
        [("2025-Q1", "高", "低", 1, -30)],
    ),
    trends.loss_making_streaks: Example(
        {
            "ledger_lines": [
                "period customer_id item_code cogs",
                *((period, "K", "A", 2) for period in (DEC, JAN, FEB)),
                *((period, "K", "B", 2) for period in (DEC, JAN, MAR)),
            ]
        },
        "customer_id string, item_code string, first_period string, last_period string, month_count int, "
        "profit total, ongoing boolean",
        [("K", "A", DEC, FEB, 3, -6, False)],
    ),
}
