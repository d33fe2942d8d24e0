"""Test cases for the ledger lookup and update jobs."""

from marginbook.plans.ledger import access, changes
from tests.examples import JAN, Example

EXAMPLES = {
    access.link_source: Example(
        {
            "ledger_lines": [
                "source_id",
                (" +007 ",),
                ("8",),
                ("7.0",),
                (str(2**63),),
                ("",),
                (None,),
            ],
            "source_lines": [
                "id fapiaoqijian area_class2 vbillcode",
                *[(7, JAN, "west", "D7")] * 2,
            ],
        },
        "row_id bigint, source_key bigint, link_status string, invoice_period string, dept_region string, "
        "doc_no string, origin_doc_no string",
        [
            (1, 7, "linked", JAN, "west", "D7", None),
            *[
                (2, 8, "unmatched"),
                (3, None, "invalid"),
                (4, None, "invalid"),
                (5, None, "blank"),
                (6, None, "blank"),
            ],
        ],
    ),
    access.lookup_ledger_lines: Example(
        {
            "ledger_lines": [
                "source_id invoice_id item_code",
                ("7", "F", "B"),
                ("07", "G", "A"),
                ("", None, "a"),
            ],
            "staging_lines": ["srcid", ("7",), ("7",), ("",)],
            "source_lines": ["csaleinvoiceid isvoid", ("F", 1), ("G", 0), (None, 1)],
            "drug_catalog": ["item_code routine_rate", ("A", 0), ("B", None)],
        },
        "looked_up_by string, row_id bigint, source_id string, invoice_id string, item_code string, period string, "
        "product_class string, qty amount, restored_revenue amount",
        [
            ("source_id", 1, "7", "F", "B"),
            ("invoice_id", 1, "7", "F", "B"),
            ("item_code", 2, "07", "G", "A"),
        ],
    ),
    changes.remove_duplicate_postings: Example(
        {
            "ledger_lines": [
                "source_id create_time qty",
                ("7", 5, 1),
                (" 07", 5, 1),
                ("7", None, 2),
                *[("x", 1, 1)] * 2,
            ]
        },
        "row_id bigint, source_key bigint, kept_row_id bigint, period string, restored_revenue amount, "
        "same_figures boolean",
        [(1, 7, 2, None, None, True), (3, 7, 2, None, None, False)],
    ),
}
