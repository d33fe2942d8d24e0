"""Helpers for building small synthetic test corpora from random syllables."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Synthetic edge cases: empty and blank texts, unusual whitespace, non-ASCII characters and special-token lookalikes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nIt's  THEY'RE 1234 -- we'll\u00a0see\u2003now\x85?!\x00\x1c\n",
    "e\u0301 \u0301x İSTANBUL ΟΔΟΣ ẞ ﬁn",
    "底价和高开，两票制。こんにちは 😀👩\u200d👩\u200d👧 \U0001d400",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
]

_SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ur",
    "the",
    "ing",
    "sé",
    "po",
    "ran",
    "ti",
    "zu",
    "bel",
]


def generate_random_words(seed, count):
    """Return a list of `count` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed, count):
    return " ".join(generate_random_words(seed, count))


def words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def documents(spark, texts, sources=("web",)):
    """Create a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, value, sources[n % len(sources)]) for n, value in enumerate(texts)],
    )


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's own, each set to the literal `mine`."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "id", "a.b", *names))
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
