"""Small synthetic input tables of edge cases that the schemas allow.

Keys have low cardinality to force collisions and ties. Nullable columns contain random nulls, amounts
use all eight decimal places, and some periods, ids and numbers are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources import schemas

PERIODS = [
    "2023-11",
    "2024-01",
    "2024-11",
    "2024-12",
    "2025-01",
    "2025-02",
    "2025-03",
    "2025-06",
]
OPEN_PERIODS = PERIODS[4:]
INVALID_PERIODS = [
    "",
    "2025-13",
    "2025/03",
    "2025-01\n",
    " 2025-02",
    "２０２５-01",
    "other",
]
CLASSES = [GENERIC] * 6 + [SPECIALTY] * 4 + ["其他", f"{SPECIALTY} ", ""]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
CUSTOMERS = ["K1"] * 5 + ["K2", "K3", "k1", "", 'K"4,', "～", "😀"]
ITEMS = ["A"] * 5 + ["B"] * 3 + ["C", "a", "A ", ""]
PROVINCES = ["四川省", "重庆市", "四川", "北京市"]
QUANTITIES = [
    "1",
    "1",
    "3",
    "7",
    "-1",
    "-3",
    "0",
    "0.5",
    "-0.5",
    "2.33333333",
    "0.00000007",
    "120000",
]
VALID_NUMBERS = [
    "",
    "1",
    " 12 ",
    "\t-3.5\n",
    ".5",
    "12.",
    "+1e3",
    "2.5E-2",
    "-0.000000005",
    "0.123456784999",
]
INVALID_NUMBERS = [
    " ",
    "1,000",
    "NaN",
    "12d",
    "１２",
    "1e16",
    "9999999999999999.999999995",
    ".",
    "1e",
    " 1",
]
DATE_STRINGS = ["2025-01-31", "2024-02-29 10:00", "2025-03-01 \nlate", ""] * 6
DATE_STRINGS += ["2025-02-29", "2025-1-5", "2025-01-05T1"]
START = datetime(2025, 1, 1)


def generate_edge_case_rows(seed, size=500):
    """Generate rows for every input table, with `size` rows in the ledger."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_amount(digits=4):
        return Decimal(rng.randrange(-(10 ** (digits + 7)), 10 ** (digits + 8))).scaleb(
            -8
        ) * pick([1] * 9 + [0])

    def random_rate():
        return abs(random_amount(0))

    def random_period(choices=PERIODS):
        return pick(INVALID_PERIODS if rng.random() < 0.08 else choices)

    def random_date():
        return date(2024, 12, 30) + timedelta(days=pick([0, 1, 2, 2, 33, 70]))

    def make_code_generator(prefix, cardinality):
        return lambda: f"{prefix}{rng.randrange(cardinality)}"

    def random_id_string():
        number = rng.randrange(-3, size // 2)
        return pick(
            [str(number)] * 8
            + [f" {number}\t", f"{number:+05d}", "", " ", "1.5", "１", "9" * 19]
        )

    def random_epoch_seconds():
        return 1735689600 + pick([0, 1, 1123199, 1123200, 1296000, 7776000, 7776001])

    def generate_rows(table_name, ids, **generators):
        key_field, *fields = schemas.INPUT_SCHEMAS[table_name]
        defaults = {
            schemas.NUMBER: random_amount,
            schemas.DATE: random_date,
            schemas.TEXT: make_code_generator("t", 3),
        }
        defaults |= {
            schemas.INTEGER: random_epoch_seconds,
            schemas.FLAG: lambda: pick([0, 0, 0, 1]),
        }
        defaults[schemas.TIMESTAMP] = lambda: START + timedelta(hours=rng.randrange(12))
        generators = {
            f.name: generators.get(f.name)
            or shared_generators.get(f.name)
            or defaults[f.dataType]
            for f in fields
        }
        return [
            {key_field.name: row_id}
            | {
                column: generate()
                for column, generate in generators.items()
                if rng.random() > 0.06
            }
            for row_id in ids
        ]

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    shared_generators = {
        "period": random_period,
        "product_class": lambda: pick(CLASSES),
        "customer_id": lambda: pick(CUSTOMERS),
        "item_code": lambda: pick(ITEMS),
        "province": lambda: pick(PROVINCES),
        "invoice_id": make_code_generator("F", size // 3),
        "order_no": make_code_generator("D", size * 2),
        "qty": lambda: pick(QUANTITIES),
        "unit_base_price": lambda: pick(
            ["9.99999999", "9.99999999", "9.99999999", "12.5", "0"]
        ),
    }
    shared_generators |= {
        alias: shared_generators[name]
        for alias, name in schemas.SOURCE_TO_LEDGER_NAMES.items()
        if name in shared_generators
    }
    row_ids = [
        -(2**63),
        2**63 - 1,
        2**62 + 1,
        2**62 + 2,
        2**62 + 3,
        *range(-5, size - 10),
    ]

    def generate_staging_rows(cperiod, raw_values):
        ids = [
            pick(
                ["7", " +8 ", "", None]
                + raw_values[-1:] * (raw_values is not VALID_NUMBERS)
            )
            for _ in range(12)
        ]
        measure_generators = {
            name: lambda: pick(raw_values) for name in schemas.STAGING_MEASURES.names
        }
        return [
            row | {"cperiod": cperiod}
            for row in generate_rows("staging_lines", ids, **measure_generators)
        ]

    return {
        "ledger_lines": generate_rows(
            "ledger_lines",
            row_ids,
            source_id=random_id_string,
            tax_invoice_no=lambda: pick(
                [f"{rng.randrange(size):04d}"] * 6
                + ["7", "9" * 18, "9" * 19, "12\n", "-4"]
            ),
            gross_unit_price=lambda: pick(
                ["10", "10", "10.00000001", "11.33333333", "9", "15", "100", "0"]
            ),
            restored_revenue=lambda: random_amount(pick([4, 4, 5])),
            base_revenue_factored=lambda: pick([100, 100, -100, random_amount()]),
            cogs=lambda: pick(
                [55, 70, 100, -60, "54.99999999", "70.00000001", random_amount()]
            ),
        ),
        "source_lines": add_duplicates(
            generate_rows(
                "source_lines",
                range(-2, size // 2 + 30),
                cperiod=lambda: random_period(OPEN_PERIODS),
                vbillcode=make_code_generator("X", size // 6),
                firstvbillcode=lambda: pick(
                    [None, make_code_generator("X", size // 5)()]
                ),
                vdef__2=lambda: pick(DATE_STRINGS),
                vdef__3=lambda: pick(DATE_STRINGS),
                by_customer=lambda: pick([True, False]),
            )
        ),
        "staging_lines": add_duplicates(
            generate_staging_rows("2025-01", VALID_NUMBERS)
            + generate_staging_rows(None, VALID_NUMBERS)
            + generate_staging_rows("", VALID_NUMBERS * 20 + INVALID_NUMBERS)
            + generate_staging_rows("2025-02", VALID_NUMBERS + INVALID_NUMBERS)
        ),
        "base_prices": generate_rows("base_prices", range(size // 2)),
        "discount_pools": generate_rows(
            "discount_pools",
            range(size // 3),
            item_code=lambda: pick([None, pick(ITEMS)]),
            kind=lambda: pick(["cross"] * 5 + ["catchup"] * 4 + ["CROSS"]),
            earned_period=random_period,
        ),
        "freight_bills": generate_rows("freight_bills", range(40)),
        "routine_fees": generate_rows("routine_fees", range(40)),
        "ledger_revisions": add_duplicates(
            generate_rows(
                "ledger_revisions",
                range(size // 2),
                row_id=lambda: pick([pick(row_ids[:20]), pick(row_ids), 10**9]),
            )
        ),
        "drug_catalog": generate_rows(
            "drug_catalog",
            ["A", "B", "C", ""],
            routine_rate=lambda: pick([None, random_rate(), random_rate()]),
        ),
        "item_costs": generate_rows(
            "item_costs",
            range(60),
            unit_cost=lambda: random_amount(2),
            agri_share=random_rate,
        ),
        "fee_rates": generate_rows(
            "fee_rates",
            [*PERIODS[:-1], "2025-13"],
            **{name: random_rate for name in schemas.INPUT_SCHEMAS["fee_rates"].names},
        ),
    }
