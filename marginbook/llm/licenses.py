"""License notice detection: MinHash LSH over sliding windows finds candidates, and exact containment verifies them.

A text matches a template if some span, at most 25% longer than the template, contains enough of the template's word
shingles. Windows overlap enough that every such span falls entirely within one of them. This gives a lower bound on
the Jaccard similarity between the template and that window, and the number of bands is chosen to reach the target
recall at that bound. Templates of similar length share the same windows.

The template index is broadcast to avoid a shuffle.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marginbook.llm.arrays import (
    distinct,
    normalize_code_points,
    hash_segments,
    hash_windows,
    minhash_multipliers,
    lengths_to_offsets,
)
from marginbook.llm.license_notices import STANDARD_TEMPLATES, Template
from marginbook.llm.tasks import map_texts

# Limit on the combined length of all templates, because the index is broadcast.
MAX_TEMPLATE_CHARS = 5_000_000

_ROWS_PER_BAND = 2
_MATCHES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "template": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
            "containment": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.9999,
    shingle_words: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text for license notices and add `matches` and `licenses` (distinct license names) columns.

    Each match has the `license`, the `template` index, the earliest best-scoring span as 0-based code point offsets
    [`start`, `end`), and the fraction of the template's shingles in that span. Case and punctuation are ignored.
    Matches are found with probability at least `recall`, with no false positives. Null or empty text has no matches.
    All rows are preserved, including duplicates.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    if not (0 < containment <= 1 and 0 < recall < 1):
        raise ValueError("containment and recall must lie between 0 and 1")
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(
        TemplateIndex(templates, containment, recall, shingle_words)
    )
    result_type = from_arrow_type(_MATCHES).simpleString()
    matches = map_texts(
        spark, lambda texts: index.value.scan(texts), text_column, result_type
    )
    licenses = F.sort_array(F.array_distinct(F.col("matches.license")))
    return docs.withColumn("matches", matches).withColumn("licenses", licenses)


def min_bands_for_recall(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach `recall` at the given Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**_ROWS_PER_BAND)))
    )


class _Shingles:
    """Word shingles over a concatenated batch of texts. Shingles that cross a text boundary never match."""

    def __init__(self, texts: list[str], width: int):
        self._points, self._offsets = normalize_code_points(
            [f"{text} " for text in texts]
        )
        self._starts, self._ends = (
            np.flatnonzero(np.diff(self._points > 0, prepend=False)).reshape(-1, 2).T
        )
        self._width = width
        word_hashes = hash_segments(
            self._points[self._points > 0],
            lengths_to_offsets(self._ends - self._starts),
        )
        self.hashes = hash_windows(word_hashes, width).astype(np.uint32)

    def words(self, position: int) -> tuple[bytes, ...]:
        """Return the words of the shingle at `position`, for exact comparison."""
        return tuple(
            self._points[self._starts[i] : self._ends[i]].tobytes()
            for i in range(position, position + self._width)
        )

    def locate(self, positions: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, shingle position, start in text, end in text) for shingles within a single text."""
        starts = self._starts[positions]
        ends = self._ends[positions + self._width - 1]
        rows = np.searchsorted(self._offsets, starts, "right") - 1
        locations = np.stack(
            [rows, positions, starts - self._offsets[rows], ends - self._offsets[rows]],
            axis=1,
        )
        return map(tuple, locations[ends < self._offsets[rows + 1]].tolist())


@dataclass(frozen=True)
class _IndexedTemplate:
    """A preprocessed template. A match requires `needed` of its shingles within a span of `stretch` text shingles."""

    number: int
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    needed: int
    stretch: int

    @property
    def window(self) -> tuple[int, int]:
        """The window stride (a power of two) and the number of strides per window needed to cover any span."""
        stride = 1 << max(max(self.stretch - 2, 0).bit_length() - 1, 0)
        return stride, -(-(self.stretch - 1) // stride) + 1

    @property
    def lowest_similarity(self) -> float:
        """The lower bound on Jaccard similarity between the template and a window containing a match."""
        return self.needed / (math.prod(self.window) + len(self.shingles) - self.needed)


class TemplateIndex:
    """An LSH index of template band keys, grouped by window shape."""

    def __init__(
        self,
        templates: Sequence[Template],
        containment: float,
        recall: float,
        shingle_words: int,
    ):
        self._width = shingle_words
        self._entries = [
            self._entry(template_id, template, containment)
            for template_id, template in enumerate(templates)
        ]
        shapes = sorted({entry.window for entry in self._entries})
        self._members = {
            shape: [entry for entry in self._entries if entry.window == shape]
            for shape in shapes
        }
        self._bands = {
            shape: min_bands_for_recall(
                min(entry.lowest_similarity for entry in members), recall
            )
            for shape, members in self._members.items()
        }
        num_hashes = max(self._bands.values(), default=0) * _ROWS_PER_BAND
        self._multipliers = minhash_multipliers(num_hashes, seed=0).reshape(
            -1, _ROWS_PER_BAND, 1
        )
        self._keys = {
            shape: np.array(
                [
                    _band_keys((self._multipliers * entry.hashes).min(axis=2).T)
                    for entry in members
                ]
            ).T
            for shape, members in self._members.items()
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text, in template order."""
        shingles = _Shingles(texts.to_pylist(), self._width)
        matches = [[] for _ in range(len(texts))]
        for template_id, positions in sorted(self._retrieve(shingles.hashes).items()):
            for row, match in _verify(self._entries[template_id], shingles, positions):
                matches[row].append(match)
        return pa.array(matches, _MATCHES)

    def _entry(
        self, template_id: int, template: Template, containment: float
    ) -> _IndexedTemplate:
        stream = _Shingles([template.text], self._width)
        shingles = frozenset(map(stream.words, range(len(stream.hashes))))
        if not shingles:
            raise ValueError(
                f"a template needs at least {self._width} words: {template.text!r}"
            )
        min_overlap = math.ceil(Fraction(str(containment)) * len(shingles))
        return _IndexedTemplate(
            template_id,
            template.license,
            shingles,
            stream.hashes,
            min_overlap,
            len(stream.hashes) * 5 // 4,
        )

    def _retrieve(self, hashes: np.ndarray) -> dict[int, np.ndarray]:
        """Map each template index to the shingle positions of all windows that collide with it in any band."""
        padding = max(map(math.prod, self._members), default=0)
        padded = np.pad(hashes, (0, padding), constant_values=1)
        candidates = defaultdict(list)
        for band, multipliers in enumerate(self._multipliers):
            # Reduce the per-stride minima pairwise as the stride grows, so each shingle is hashed once per band row.
            minima, current_stride = multipliers * padded, 1
            for shape in (
                shape for shape, num_bands in self._bands.items() if band < num_bands
            ):
                stride, num_strides = shape
                while current_stride < stride:
                    minima = np.minimum(minima[:, :-1:2], minima[:, 1::2])
                    current_stride = current_stride * 2
                signatures = minima
                for _ in range(num_strides - 1):
                    signatures = np.minimum(signatures[:, :-1], signatures[:, 1:])
                window_keys = _band_keys(signatures)
                template_keys = self._keys[shape][band]
                if len(
                    windows := np.flatnonzero(
                        np.isin(window_keys, template_keys, kind="sort")
                    )
                ):
                    for window, member in np.argwhere(
                        window_keys[windows, None] == template_keys
                    ).tolist():
                        candidates[self._members[shape][member].number].append(
                            windows[window] * stride
                        )
        positions_by_template = {
            template_id: distinct(
                (
                    np.unique(starts)[:, None]
                    + np.arange(math.prod(self._entries[template_id].window))
                ).ravel()
            )
            for template_id, starts in candidates.items()
        }
        return {
            template_id: positions[positions < len(hashes)]
            for template_id, positions in positions_by_template.items()
        }


def _band_keys(rows: np.ndarray) -> np.ndarray:
    return rows.sum(axis=0, dtype=np.uint32)


def _verify(
    entry: _IndexedTemplate, shingles: _Shingles, positions: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, best match) for each text whose candidate windows meet the containment threshold."""
    locations = shingles.locate(
        positions[np.isin(shingles.hashes[positions], entry.hashes)]
    )
    hits = [
        (*hit, words)
        for hit in locations
        if (words := shingles.words(hit[1])) in entry.shingles
    ]
    for row, group in groupby(hits, itemgetter(0)):
        _, hit_positions, starts, ends, words = zip(*group)
        stops = [
            bisect_left(hit_positions, position + entry.stretch)
            for position in hit_positions
        ]
        counts = list(_distinct_counts(words, stops))
        if (max_overlap := max(counts)) >= entry.needed:
            best = counts.index(max_overlap)
            yield row, (
                entry.license,
                entry.number,
                starts[best],
                ends[stops[best] - 1],
                max_overlap / len(entry.shingles),
            )


def _distinct_counts(
    values: Sequence[tuple[bytes, ...]], stops: list[int]
) -> Iterator[int]:
    """Yield the distinct count of each window `values[i:stops[i]]` in one pass. `stops` must be non-decreasing."""
    window_counts, prev_stop = Counter(), 0
    for value, stop in zip(values, stops):
        window_counts.update(values[prev_stop:stop])
        prev_stop = stop
        yield len(window_counts)
        window_counts[value] -= 1
        if not window_counts[value]:
            del window_counts[value]
