"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in DataFrame functions.

A k-mer is a sequence of k lowercased words; each Chinese or Japanese character counts as a word. It is a closed
syncmer if its first or last s-mer has the minimum hash among its s-mers. Selection depends only on the k-mer itself,
so a passage produces the same anchors in every text that contains it. About 2 in `k - s + 1` k-mers are selected,
and every passage of `2k - s - 1` words contains at least one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, to_column, alias_columns
from marginbook.llm.columns import let, text_or_empty

# Kana and common CJK ideographs are written without spaces.
_CJK_RANGE = r"\u3040-\u9fff"
_TOKEN_PATTERN = rf"[^\x09-\x0D\x20{_CJK_RANGE}]+|[{_CJK_RANGE}]"
_HASH_BITS = 48


def anchors(text: ColumnOrName, k: int = 6, s: int = 2) -> Column:
    """Return the closed syncmers of the full text, in order, as structs of 0-based word `position` and `hash`.

    A text too short to contain a syncmer, including null or empty text, gets one anchor at 0 covering all its words.
    """
    if not 0 < s < k:
        raise ValueError("s must be between 1 and k - 1")
    tokens = F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(_TOKEN_PATTERN), 0
    )

    def build_anchor(position: Column, words: Column) -> Column:
        return F.struct(
            *alias_columns(
                position=position,
                hash=F.shiftrightunsigned(F.xxhash64(words), 64 - _HASH_BITS),
            )
        )

    def find_syncmer_starts(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            return F.least(smers[start], smers[start + (k - s)]) == F.array_min(
                F.slice(smers, start + 1, k - s + 1)
            )

        return F.filter(_index_range(F.size(smers) - (k - s)), is_closed)

    def select_anchors(words: Column) -> Column:
        smers = F.transform(
            _index_range(F.size(words) - (s - 1)),
            lambda start: F.xxhash64(F.slice(words, start + 1, s)),
        )
        syncmers = F.transform(
            let(smers, find_syncmer_starts),
            lambda start: build_anchor(start, F.slice(words, start + 1, k)),
        )
        return let(
            syncmers,
            lambda arr: F.when(F.size(arr) > 0, arr).otherwise(
                F.array(build_anchor(F.lit(0), words))
            ),
        )

    return let(F.transform(tokens, lambda token: F.xxhash64(token)), select_anchors)


def anchor_set(anchors_column: ColumnOrName) -> Column:
    """Return the distinct hashes of an `anchors` array in ascending order."""
    return F.sort_array(F.array_distinct(to_column(anchors_column)["hash"]))


def anchors_to_hex(hashes: ColumnOrName) -> Column:
    """Encode an `anchor_set` as a string with 12 hex digits per anchor."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), _HASH_BITS // 4, "0")),
        "",
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two anchor sets, an estimate of k-mer similarity, or null if either is null."""
    total_size = F.array_size(left) + F.array_size(right)
    return let(
        F.array_size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def align_anchors(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Align two `anchors` arrays by the most common word offset, from left to right, between matching anchors.

    Returns a struct with the offset (`shift`), the number of matches at that offset (`anchors`), and their `first`
    and `last` positions in the left text. Ties resolve to the lowest shift. Anchors that repeat within a text are
    ambiguous and ignored; the result is null if no matches remain.
    """

    def tag_side(anchors_column: ColumnOrName, side: int) -> Column:
        return F.transform(
            anchors_column,
            lambda x: F.struct(
                *alias_columns(hash=x.hash, side=F.lit(side), at=x.position)
            ),
        )

    def find_matches(tagged: Column) -> Column:
        def is_unique_pair(i: Column) -> Column:
            unique = [
                ~F.get(tagged, neighbor).hash.eqNullSafe(tagged[i].hash)
                for neighbor in (i - 1, i + 2)
            ]
            return (
                (tagged[i].hash == tagged[i + 1].hash)
                & (tagged[i].side < tagged[i + 1].side)
                & unique[0]
                & unique[1]
            )

        pairs = F.filter(_index_range(F.size(tagged) - 1), is_unique_pair)
        return F.transform(
            pairs,
            lambda i: F.struct(
                *alias_columns(shift=tagged[i + 1].at - tagged[i].at, at=tagged[i].at)
            ),
        )

    def update_longest_run(acc: Column, match: Column) -> Column:
        same_shift = acc.run["shift"] == match["shift"]
        count = F.when(same_shift, acc.run.anchors + 1).otherwise(1)
        first = F.when(same_shift, acc.run["first"])
        run = F.struct(
            *alias_columns(
                shift=match["shift"],
                anchors=count,
                first=F.coalesce(first, match.at),
                last=match.at,
            )
        )
        return F.struct(
            *alias_columns(
                run=run, best=F.when(acc.best.anchors >= count, acc.best).otherwise(run)
            )
        )

    null_run = F.lit(None).cast(
        "struct<shift: int, anchors: int, first: int, last: int>"
    )
    by_shift = F.sort_array(
        let(F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), find_matches)
    )
    return F.aggregate(
        by_shift,
        F.struct(*alias_columns(run=null_run, best=null_run)),
        update_longest_run,
        lambda acc: acc.best,
    )


def with_fingerprints(
    docs: DataFrame, k: int = 6, s: int = 2, text_column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `anchors`, `anchor_set` and hex-encoded `fingerprint` columns, prefixed with `prefix`, without a shuffle.

    Texts that differ only in case or whitespace have equal fingerprints, as do null and empty texts. All rows are
    preserved, including duplicates. Compare rows with `jaccard_similarity` and `align_anchors`.
    """
    anchors_column = f"{prefix}anchors"
    set_column = f"{prefix}anchor_set"
    docs = docs.withColumn(anchors_column, anchors(text_column, k, s)).withColumn(
        set_column, anchor_set(anchors_column)
    )
    return docs.withColumn(f"{prefix}fingerprint", anchors_to_hex(set_column))


def _index_range(count: Column) -> Column:
    """Return the indices 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
