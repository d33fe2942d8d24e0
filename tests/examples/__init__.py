"""Small test cases with hand-calculated results, grouped by job package."""

from datetime import date
from typing import NamedTuple

DEC = "2024-12"
JAN = "2025-01"
FEB = "2025-02"
MAR = "2025-03"
DEFAULT_DATE = date(2025, 1, 15)


class Example(NamedTuple):
    """Input tables, each a header followed by rows, with the expected output schema and rows.

    Ids omitted from a header are assigned sequentially from 1. Omitted trailing values in an expected row are null.
    """

    tables: dict
    columns: str
    rows: list
