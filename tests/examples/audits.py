"""Test cases for the audit jobs."""

from datetime import date

from marginbook.plans.audits import documents, entries, figures, subledgers
from marginbook.policy import GENERIC, SPECIALTY
from tests.examples import DEFAULT_DATE, JAN, Example

EXAMPLES = {
    documents.tax_invoice_audit: Example(
        {
            "ledger_lines": [
                "tax_invoice_no invoice_id",
                ("01", "F"),
                ("1", "G"),
                ("5", "H"),
                ("5", "H"),
                ("3 ", "I"),
            ]
        },
        "finding string, first_no bigint, last_no bigint, how_many bigint",
        [("reused", 1, 1, 2), ("gap", 2, 4, 3)],
    ),
    documents.match_returns_to_sales: Example(
        {
            "ledger_lines": [
                "customer_id item_code invoice_date qty discounted_unit_price",
                *[
                    ("K", "A", date(2025, 1, 5), 1, 7),
                    ("K", "A", date(2025, 1, 5), 1, 8),
                    ("K", "A", DEFAULT_DATE, -3, 10),
                ],
                *[("K", "A", date(2025, 1, 16), 1, 9), ("K", "A", None, -1, 10)],
            ]
        },
        "row_id bigint, sale_row_id bigint, days_since_sale int, excess_refund total",
        [(3, 2, 10, 6), (5, None, None, None)],
    ),
    documents.correction_chain_roots: Example(
        {
            "source_lines": [
                "vbillcode firstvbillcode norigmny1",
                *[
                    ("A", "gone", 100),
                    ("B", "A", -100),
                    ("C", "B", 90),
                    ("X", "Y", 1),
                    ("Y", "X", None),
                ],
            ]
        },
        "doc_no string, root_doc_no string, depth int, net_amount total, chain_net_amount total",
        [
            *[("A", "A", 0, 100, 90), ("B", "A", 1, -100, 90), ("C", "A", 2, 90, 90)],
            *[("X", None, None, 1, None), ("Y", None, None, 0, None)],
        ],
    ),
    entries.unusable_keys: Example(
        {
            "ledger_lines": [
                "period product_class item_code restored_revenue",
                *[
                    (JAN, GENERIC, "A", 1),
                    ("2025/01", f"{GENERIC} ", "a", 10),
                    ("2025-13", GENERIC, "a", 100),
                ],
            ],
            "drug_catalog": ["item_code", ("A",)],
        },
        "column_name string, value string, repaired string, line_count bigint, revenue total",
        [
            ("period", "2025/01", JAN, 1, 10),
            ("period", "2025-13", None, 1, 100),
            ("product_class", f"{GENERIC} ", GENERIC, 1, 10),
            ("item_code", "a", "A", 2, 110),
        ],
    ),
    entries.repeated_discount_pools: Example(
        {
            "discount_pools": [
                "period customer_id amount",
                *((JAN, "K", amount) for amount in (5, 6, 5, 0, 0, 5)),
            ]
        },
        "pool_id bigint, first_pool_id bigint, times_entered bigint, period string, customer_id string, "
        "item_code string, kind string, earned_period string, amount amount",
        [(pool_id, 1, 3, JAN, "K", None, None, None, 5) for pool_id in (3, 6)],
    ),
    entries.compare_staging_with_ledger: Example(
        {
            "staging_lines": [
                "cperiod srcid nnum",
                (JAN, "1", "5"),
                (JAN, "1", "5"),
                (JAN, "2", "x"),
                (JAN, "3", "9"),
            ],
            "ledger_lines": [
                "source_id qty create_time",
                ("1", 4, 2),
                ("1", 5, 1),
                ("2", None, 1),
            ],
        },
        "period string, column_name string, staged_rows bigint, posted_rows bigint, differing_rows bigint, "
        "net_gap total",
        [
            (JAN, "qty", 4, 3, 2, 2),
            (JAN, "unit_base_price", 4, 3, 0, 0),
            *(
                (JAN, f"{name}_amount", 4, 3, 0, 0)
                for name in ("net", "gross", "offset", "base")
            ),
        ],
    ),
    figures.ledger_footing_check: Example(
        {
            "ledger_lines": [
                "goods_cost agri_deduction freight cogs net_amount",
                (9, 2, 1, 8, 3),
                (9, 2, 1, 10, None),
            ]
        },
        "row_id bigint, column_name string, stored_value amount, expected_value total, gap total",
        [(1, "restored_revenue", None, 3, -3), (2, "cogs", 10, 8, 2)],
    ),
    figures.revenue_cutoff_check: Example(
        {
            "ledger_lines": [
                "period invoice_id invoice_date ship_date restored_revenue",
                *[
                    (JAN, "F", DEFAULT_DATE, date(2024, 12, 31), 5),
                    (JAN, "F", DEFAULT_DATE, date(2024, 12, 1), 6),
                ],
            ]
        },
        "period string, date_column string, month_gap int, line_count bigint, invoices bigint, revenue total",
        [(JAN, "ship_date", -1, 2, 1, 11), (JAN, "tax_invoice_date", None, 2, 1, 11)],
    ),
    subledgers.reconcile_subledgers: Example(
        {
            "ledger_lines": [
                "period product_class customer_id item_code freight routine_fee_subledger cross_item",
                *[
                    (JAN, GENERIC, "K", "A", 4, 1, 2),
                    (JAN, SPECIALTY, "K", "A", 3, 9, None),
                ],
            ],
            "freight_bills": [
                "period product_class amount",
                (JAN, GENERIC, 4),
                (None, GENERIC, 6),
            ],
            "routine_fees": ["period item_code amount", (JAN, "A", 1)],
            "discount_pools": [
                "period customer_id item_code kind amount",
                *[
                    (JAN, "K", "A", "cross", 2),
                    (JAN, "K", None, "catchup", 5),
                    (JAN, "K", None, "gift", 8),
                ],
            ],
        },
        "column_name string, period string, product_class string, customer_id string, item_code string, "
        "entry_count bigint, line_count bigint, entered total, posted total, gap total",
        [
            ("freight", JAN, SPECIALTY, None, None, 0, 1, 0, 3, -3),
            ("freight", None, GENERIC, None, None, 1, 0, 6, 0, 6),
            ("catchup_shared", JAN, None, "K", None, 1, 2, 5, 0, 5),
        ],
    ),
}
