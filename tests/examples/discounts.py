"""Test cases for the discount pool and offset jobs."""

from marginbook.plans.discounts import limits, offsets, pools
from tests.examples import DEC, FEB, JAN, MAR, Example

EXAMPLES = {
    limits.discount_carry_forward: Example(
        {
            "ledger_lines": [
                "period customer_id gross_amount",
                (DEC, "K", 30),
                (JAN, "K", -5),
                (MAR, "K", 90),
            ],
            "discount_pools": [
                "period customer_id kind amount",
                *[
                    (DEC, "K", "cross", 100),
                    (FEB, "K", "catchup", -10),
                    (FEB, "K", "gift", 999),
                ],
            ],
        },
        "customer_id string, period string, opening total, granted total, capacity total, applied total, closing total",
        [
            ("K", DEC, 0, 100, 30, 30, 70),
            ("K", JAN, 70, 0, 0, 0, 70),
            ("K", FEB, 70, -10, 0, 0, 60),
            ("K", MAR, 60, 0, 90, 60, 0),
        ],
    ),
    limits.capped_discount_allocation: Example(
        {
            "ledger_lines": [
                "period customer_id qty gross_amount",
                *[
                    (JAN, "K", 2, 10),
                    (JAN, "K", 1, 500),
                    (JAN, "K", 3, 500),
                    (JAN, "K", -1, 9),
                    (JAN, "L", 1, 7),
                ],
            ],
            "discount_pools": [
                "period customer_id kind amount",
                (JAN, "K", "cross", 90),
                (JAN, "L", "catchup", 10),
            ],
        },
        "row_id bigint, discount double, unallocated total",
        [(1, 10, 0), (2, 20, 0), (3, 60, 0), (5, 7, 3)],
    ),
    offsets.offset_totals: Example(
        {
            "ledger_lines": [
                "order_no invoice_id item_code qty offset_amount",
                *[
                    ("O", "F", "A", 1, 5),
                    ("O", "G", "A", 2, None),
                    (None, "F", "A", 4, 1),
                    ("P", "F", None, None, 3),
                ],
            ]
        },
        "row_id bigint, order_offset amount, order_qty amount, invoice_item_offset amount, invoice_item_qty amount",
        [
            (1, 5, 3, 6, 5),
            (2, 5, 3, 0, 2),
            (3, None, None, 6, 5),
            (4, 3, 0, None, None),
        ],
    ),
    offsets.order_invoice_clusters: Example(
        {
            "ledger_lines": [
                "invoice_id order_no qty",
                *[
                    ("F3", "O", 1),
                    ("F2", "O", 2),
                    ("F2", "P", 4),
                    ("F1", "P", 8),
                    ("F1", None, 16),
                    ("G", None, 32),
                ],
            ]
        },
        "invoice_id string, cluster_id string, invoice_count bigint, order_count bigint, cluster_offset total, "
        "cluster_qty total",
        [
            *((invoice, "F1", 3, 2, 0, 31) for invoice in ("F1", "F2", "F3")),
            ("G", "G", 1, 0, 0, 32),
        ],
    ),
    pools.discount_accrual: Example(
        {
            "ledger_lines": ["period gross_amount", (JAN, 100), (FEB, 200)],
            "discount_pools": [
                "period earned_period kind amount",
                (JAN, JAN, "cross", 3),
                (FEB, JAN, "cross", 25),
            ],
        },
        "earned_period string, age_months int, gross_sales total, booked total, pending_rate double, accrual double",
        [(JAN, 1, 100, 28, 0, 0), (FEB, 0, 200, 0, 0.25, 50)],
    ),
    pools.discount_pool_balance: Example(
        {
            "ledger_lines": [
                "period customer_id item_code qty",
                (JAN, "K", "A", 2),
                (JAN, "K", "B", -2),
            ],
            "discount_pools": [
                "period customer_id item_code kind amount",
                *[
                    (JAN, "K", "A", "cross", 1),
                    (JAN, "K", "A", "cross", 1),
                    (JAN, "K", None, "catchup", 3),
                ],
                *[(JAN, "K", "C", "cross", 4), (JAN, "K", "A", None, 5)],
            ],
        },
        "period string, customer_id string, item_code string, kind string, pool_amount total, line_count bigint, "
        "total_qty total, outcome string, allocated total, unallocated total",
        [
            (JAN, "K", "A", "cross", 2, 1, 2, "spread", 2, 0),
            (JAN, "K", None, "catchup", 3, 2, 0, "zero_qty", 0, 3),
            (JAN, "K", "C", "cross", 4, 0, 0, "no_lines", 0, 4),
            (JAN, "K", "A", None, 5, 1, 2, "unknown_kind", 0, 5),
        ],
    ),
    pools.discount_lag_triangle: Example(
        {
            "ledger_lines": ["period gross_amount", (DEC, 40)],
            "discount_pools": [
                "period earned_period amount",
                (FEB, DEC, 10),
                (JAN, JAN, 3),
                (JAN, MAR, 99),
            ],
        },
        "earned_period string, lag_months int, amount total, cumulative_amount total, gross_sales total, "
        "cumulative_rate double",
        [
            *[(DEC, 0, 0, 0, 40, 0), (DEC, 1, 0, 0, 40, 0), (DEC, 2, 10, 10, 40, 0.25)],
            *[(JAN, 0, 3, 3, 0, None), (JAN, 1, 0, 3, 0, None)],
        ],
    ),
    pools.gross_to_net_waterfall: Example(
        {
            "ledger_lines": [
                "period customer_id line_discount offset_amount gross_amount",
                (JAN, "K", 4, 6, 90),
            ],
            "discount_pools": [
                "period earned_period customer_id kind amount",
                *[
                    (MAR, JAN, "K", "cross", 15),
                    (MAR, FEB, "K", "catchup", 2),
                    (JAN, JAN, "K", "gift", 9),
                ],
            ],
        },
        "customer_id string, period string, list_value total, line_discount total, offset_amount total, "
        "invoiced total, cross_pools total, catchup_pools total, pocket_amount total, pocket_rate double",
        [
            ("K", JAN, 100, 4, 6, 90, 15, 0, 75, 0.75),
            ("K", FEB, 0, 0, 0, 0, 0, 2, -2, None),
        ],
    ),
}
