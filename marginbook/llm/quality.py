"""Quality rules: per-document metrics and removal of boilerplate lines repeated across a host's documents.

Menus, footers and cookie notices appear as lines shared by many documents from one host. Only line hashes are
shuffled to count lines and find the texts that contain frequent ones. Each document is then joined to the list
of its own frequent lines, so row size does not grow with host size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marginbook.functions.columns import alias_columns
from marginbook.llm.arrays import (
    to_list_array,
    to_byte_array,
    factorize,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    combine_codes,
    sum_segments,
    split_words,
    slice_texts,
)
from marginbook.llm.columns import pack_rows, text_or_empty, unpacked
from marginbook.llm.tasks import map_texts, sanitize_text
from marginbook.operators.joins import join_skewed_lookup, semi_join
from marginbook.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_REMOVAL_METRICS = ("n_removed_lines", "n_removed_words")
_REPEAT_WINDOW = 3
_WHITE_SPACE = b" \t\v\f\r"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        min_words: The minimum word count required to pass the base rules.
        max_repeat_percent: The maximum percentage of words in repeated trigrams allowed by the base rules.
        line_documents: A line is removed only if it appears in more than this many of its host's documents.
        line_share: The line must also appear in more than this fraction of them, or in more than `line_ceiling`.
        max_removed_percent: A document that loses more than this percentage of its words is flagged `depleted`.
        line_ceiling: The cap on the document count derived from `line_share`, regardless of host size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 5
    line_share: float = 0.01
    max_removed_percent: int = 50
    line_ceiling: int = 200


DEFAULT_THRESHOLDS = QualityThresholds()


def find_frequent_lines(
    docs: DataFrame,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the lines above the frequency thresholds: `host` hash, `line` hash and number of `documents`.

    Line comparison ignores case, whitespace and digit values; blank lines are never counted. Documents with
    identical text count once, since duplication alone does not make a text boilerplate. A null host is treated
    like any other host.
    """
    return _find_lines_above_threshold(
        _hash_distinct_texts(docs, host_column, text_column), thresholds
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics for the original text, the text without its host's frequent lines, and filter flags.

    `n_words`, `word_chars` and `n_symbols` count words, code points in words and symbols. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated trigrams.
    `n_removed_lines` and `n_removed_words` count what was removed to produce `cleaned_text`. A document is `kept`
    unless it is `base_failed` or `depleted`.

    All rows are returned, including duplicates. A null or empty text has 0 for every metric and so fails the base
    rules; its `cleaned_text` is the unchanged input.
    """
    texts = materialize(_hash_distinct_texts(docs, host_column, text_column))
    lines = texts.select("host", "digest", F.explode("lines").alias("line"))
    frequent = semi_join(
        lines,
        _find_lines_above_threshold(texts, thresholds).select("host", "line"),
        identity="digest",
    )
    by_text = materialize(
        frequent.groupBy("host", "digest").agg(
            F.collect_list(_mask_line_hash(F.col("line"))).alias("lines")
        )
    )
    rows = pack_rows(
        docs,
        host=_host_key(host_column),
        digest=_text_key(text_column),
        id=id_column,
        text=text_column,
    )
    rows = join_skewed_lookup(rows, by_text, ["host", "digest"], identity="id")

    result_type = ", ".join(
        [
            *(f"{name} bigint" for name in (*QUALITY_METRICS, *_REMOVAL_METRICS)),
            "changed_text string",
        ]
    )
    metrics_udf = F.arrow_udf(_measure_and_clean, result_type).asNondeterministic()
    rows = rows.select(
        "row",
        "text",
        metrics_udf(sanitize_text("text"), F.transform("lines", _mask_line_hash)).alias(
            "found"
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = 100 * F.col("n_removed_words") > thresholds.max_removed_percent * n_words
    return unpacked(
        rows.select("row", "text", "found.*"),
        *QUALITY_METRICS,
        *_REMOVAL_METRICS,
        cleaned_text=F.coalesce("changed_text", "text"),
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def _host_key(host_column: str) -> Column:
    return F.xxhash64(F.isnull(host_column), host_column)


def _text_key(text_column: str) -> Column:
    return F.xxhash64(text_or_empty(text_column))


def _mask_line_hash(line: Column) -> Column:
    """XOR a line hash with the text digest so it differs per text. Masking again restores the original hash.

    Otherwise Parquet would compress the repeated hashes so well that a table too large for memory could be broadcast.
    """
    return line.bitwiseXOR(F.col("digest"))


def _hash_distinct_texts(
    docs: DataFrame, host_column: str, text_column: str
) -> DataFrame:
    """Return one row of hashes per distinct host and text: `host`, the text `digest` and its distinct `lines`."""
    hashes = map_texts(
        docs.sparkSession, _distinct_line_hashes, text_column, "array<bigint>"
    )
    return docs.select(
        *alias_columns(
            host=_host_key(host_column), digest=_text_key(text_column), lines=hashes
        )
    ).distinct()


def _find_lines_above_threshold(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    # Append a null sentinel line to every text, so its count gives the host's document count.
    lines = texts.select(
        "host",
        F.explode(F.array_append("lines", F.lit(None).cast("bigint"))).alias("line"),
    )
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
    counts = materialize(counts.filter(F.col("documents") > thresholds.line_documents))
    host_counts = counts.filter(F.isnull("line")).select(
        "host", F.col("documents").alias("host_documents")
    )
    line_counts = join_skewed_lookup(
        counts.filter(F.isnotnull("line")), host_counts, ["host"], "inner", "line"
    )
    threshold = F.least(
        thresholds.line_share * F.col("host_documents"), F.lit(thresholds.line_ceiling)
    )
    return line_counts.filter(F.col("documents") > threshold).drop("host_documents")


def _line_hashes(texts: pa.Array) -> list[list[int | None]]:
    """Return a 63-bit hash of each normalised line in each text, with None for blank lines."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    normalised = (text.translate(_DIGITS_TO_ZERO, _WHITE_SPACE) for text in lowercased)
    return [
        [xxh3_64_intdigest(line) >> 1 if line else None for line in text.split(b"\n")]
        for text in normalised
    ]


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sorted(set(hashes) - {None}) for hashes in _line_hashes(texts)],
        pa.list_(pa.int64()),
    )


def _measure_and_clean(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, frequent_lines in batches:
        for span in slice_texts(texts):
            yield _measure_slice(
                texts[span], _is_frequent(texts[span], frequent_lines[span])
            )


def _is_frequent(texts: pa.Array, frequent_lines: pa.Array) -> np.ndarray:
    """Return a mask of the lines that are in their text's frequent-line list. A null list is treated as empty."""
    hash_sets = (set(hashes or ()) for hashes in frequent_lines.to_pylist())
    return np.array(
        [
            line in hash_set
            for hash_set, lines in zip(hash_sets, _line_hashes(texts))
            for line in lines
        ],
        bool,
    )


def _measure_slice(texts: pa.Array, is_removed: np.ndarray) -> pa.StructArray:
    """Compute each text's metrics and, if any of its lines are removed, the cleaned text."""
    lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    words, line_word_offsets = split_words(lines)
    words_per_line = np.diff(line_word_offsets)
    word_offsets = line_word_offsets[line_offsets]

    line_codes = combine_codes(offsets_to_segment_ids(line_offsets), factorize(lines))
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_codes, return_index=True)[1]] = False
    content, byte_offsets = to_byte_array(texts)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([content == symbol for symbol in SYMBOLS])
    )
    n_removed_lines = sum_segments(is_removed, line_offsets)
    remaining = to_list_array(
        lines.filter(~is_removed).cast(pa.string()),
        lengths_to_offsets(~is_removed)[line_offsets],
    )
    fields = {
        "n_words": np.diff(word_offsets),
        "word_chars": sum_segments(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        "n_dup_lines": sum_segments(is_duplicate & (words_per_line > 0), line_offsets),
        "n_repeat_words": sum_segments(
            _in_repeated_window(factorize(words), offsets_to_segment_ids(word_offsets)),
            word_offsets,
        ),
        "n_removed_lines": n_removed_lines,
        "n_removed_words": sum_segments(words_per_line * is_removed, line_offsets),
        "changed_text": pc.if_else(
            n_removed_lines > 0, pc.binary_join(remaining, "\n"), None
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _in_repeated_window(word_codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within their text. N-grams are compared exactly."""
    starts = np.flatnonzero(texts[: 1 - _REPEAT_WINDOW] == texts[_REPEAT_WINDOW - 1 :])
    ngrams = texts[starts]
    for shift in range(_REPEAT_WINDOW):
        ngrams = combine_codes(ngrams, word_codes[starts + shift])
    sorted_ngrams = np.sort(ngrams)
    duplicates = pa.array(sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]])
    repeat_starts = starts[
        pc.is_in(pa.array(ngrams), duplicates).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered
