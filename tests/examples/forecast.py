"""Test cases for the forecast checks and stages."""

from marginbook.plans.forecast import checks, stages
from marginbook.policy import GENERIC, SPECIALTY
from tests.examples import DEC, FEB, JAN, Example

EXAMPLES = {
    checks.check_run_scope: Example(
        {
            "ledger_lines": [
                "period product_class source_id unit_base_price",
                *[
                    (JAN, GENERIC, "1", 5),
                    (JAN, GENERIC, "1", None),
                    (JAN, SPECIALTY, "", 5),
                    (JAN, SPECIALTY, "", 5),
                ],
                (DEC, GENERIC, "1", 5),
            ],
            "source_lines": [
                "id cperiod drugstype material_code",
                *[
                    (1, JAN, GENERIC, "A"),
                    (2, JAN, GENERIC, "B"),
                    (2, JAN, GENERIC, "B"),
                    (3, None, None, "B"),
                ],
            ],
            "base_prices": ["period item_code", (DEC, "A")],
        },
        "period string, product_class string, ledger_rows bigint, rows_without_base_price bigint, "
        "repeated_source_ids bigint, source_rows bigint, unpriced_lines bigint, in_scope boolean",
        [
            (JAN, GENERIC, 2, 1, 1, 2, 1, True),
            (JAN, SPECIALTY, 2, 0, 0, 0, 0, True),
            (DEC, GENERIC, 1, 0, 0, 0, 0, False),
            (None, None, 0, 0, 0, 1, 0, False),
        ],
    ),
    checks.reconcile_ledger: Example(
        {
            "ledger_lines": [
                "period source_id qty restored_revenue",
                *[
                    (JAN, " 01", 2, 11),
                    (JAN, "1", None, 10),
                    (JAN, "x", 1, 1),
                    (DEC, "2", 1, 0),
                ],
            ],
            "source_lines": [
                "cperiod nnum norigmny1 net_amount_adj",
                (JAN, 2, 10, 1),
                (JAN, 1, None, None),
            ],
        },
        "id bigint, row_id bigint, finding string, differing string",
        [
            (1, 2, "different", "qty,restored_revenue"),
            (None, 3, "extra", None),
            (2, None, "missing", None),
        ],
    ),
    checks.preview_forecast: Example(
        {
            "ledger_lines": [
                "period product_class restored_revenue cogs",
                (JAN, GENERIC, 80, 5),
                (DEC, GENERIC, 9, 9),
            ],
            "source_lines": [
                "cperiod drugstype material_code nnum norigmny1",
                (JAN, GENERIC, "A", 2, 100),
            ],
            "item_costs": ["period item_code unit_cost", (JAN, "A", 15)],
            "fee_rates": ["period surtax_rate", (JAN, "0.02")],
        },
        "period string, product_class string, figure string, booked total, forecast total, change total",
        [
            (JAN, GENERIC, *values)
            for values in [
                *[
                    ("restored_revenue", 80, 100, 20),
                    ("cogs", 5, 30, 25),
                    ("surtax", 0, 2, 2),
                    ("profit", 75, 68, -7),
                ],
                *(
                    (f"{name}_expense", 0, 0, 0)
                    for name in ("selling", "admin", "rnd", "finance")
                ),
                ("discount_total", 0, 0, 0),
            ]
        ],
    ),
    stages.current_discount: Example(
        {
            "ledger_lines": [
                "invoice_id item_code qty offset_amount base_revenue",
                *[
                    ("F", "A", 3, 226, 500),
                    ("F", "A", -1, None, None),
                    (None, "A", 0, 7, 9),
                ],
            ]
        },
        "row_id bigint, cur_discount_per_unit amount, cur_discount amount, cur_discount_ex_tax amount, "
        "base_revenue_pre_cross amount",
        [(1, 113, 339, 300, 200), (2, 113, -113, -100, 100), (3, 0, 0, 0, 9)],
    ),
    stages.allocate_freight: Example(
        {
            "ledger_lines": [
                "period product_class qty",
                *((JAN, GENERIC, qty) for qty in (2, 1, 0)),
                (JAN, None, 1),
            ],
            "freight_bills": [
                "period product_class amount",
                (JAN, GENERIC, 3),
                (JAN, GENERIC, -2),
                (JAN, None, 9),
            ],
        },
        "row_id bigint, freight_pool amount, freight amount",
        [(1, 1, "0.66666666"), (2, 1, "0.33333334"), (3, 1, 0), (4, None, 0)],
    ),
    stages.cost_of_sales: Example(
        {
            "ledger_lines": [
                "period product_class item_code qty",
                (JAN, GENERIC, "A", 4),
                (JAN, GENERIC, "B", 1),
            ],
            "item_costs": [
                "period item_code unit_cost agri_share",
                (JAN, "A", 9, 1),
                (JAN, "A", 50, "0.5"),
            ],
            "freight_bills": ["period product_class amount", (JAN, GENERIC, 10)],
        },
        "row_id bigint, unit_cost amount, goods_cost amount, agri_base amount, agri_deduction amount, freight amount, "
        "cogs amount",
        [(1, 50, 200, 100, 1, 8, 207), (2, None, None, None, None, 2, 2)],
    ),
    stages.selling_expense: Example(
        {
            "ledger_lines": [
                "period product_class item_code qty base_revenue two_inv_fee_final selling_expense",
                *[
                    (JAN, GENERIC, "A", 2, 200, 3, 99),
                    (JAN, SPECIALTY, "A", 2, 200, 3, 99),
                ],
            ],
            "routine_fees": ["period item_code amount", (JAN, "A", 8)],
            "drug_catalog": ["item_code routine_rate", ("A", "0.1")],
        },
        "row_id bigint, routine_fee_subledger amount, routine_fee_other amount, routine_fee_total amount, "
        "selling_expense amount",
        [(1, 8, 20, 28, 31), (2, None, None, None, 99)],
    ),
    stages.period_fees: Example(
        {
            "ledger_lines": [
                "period restored_revenue surtax_rate",
                (JAN, "-0.5", 9),
                (FEB, 100, 9),
            ],
            "fee_rates": [
                "period surtax_rate admin_rate rnd_rate",
                (JAN, "0.00000001", "0.2", 0),
            ],
        },
        "row_id bigint, surtax_rate amount, surtax amount, admin_rate amount, admin_expense amount, rnd_rate amount, "
        "rnd_expense amount, finance_rate amount, finance_expense amount",
        [(1, "0.00000001", "-0.00000001", "0.2", "-0.1", 0, 0), (2,)],
    ),
}
