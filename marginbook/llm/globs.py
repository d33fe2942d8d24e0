"""Multi-pattern glob matching with a multiword Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern occupies a segment of a shared bit vector: a start bit plus one bit per literal byte or `?`. A bit is set
while the input read so far matches the pattern up to that position. Each input byte shifts the vector by one,
carrying between its 64-bit words, and retains the bits with a matching transition or a wildcard self-loop. There is
no backtracking, so the cost per byte does not depend on the content of the patterns or the text.

Syntax: `*` matches any sequence without a slash, `**` any sequence, and `?` one character other than a slash. A
backslash escapes the next character. A pattern must match the entire text.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marginbook.llm.arrays import to_byte_array

_TOKEN_PATTERN = re.compile(r"\\.|\*\*+|.", re.DOTALL)
_BYTES = np.arange(256)
_CONTINUATION = _BYTES >> 6 == 2
_NOT_SLASH = _BYTES != ord("/")
_ONE, _TOP = np.uint64(1), np.uint64(63)

# Total state size per batch of texts, in 64-bit words. Sized to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 15


def escape(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches `text` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class GlobAutomaton:
    """Glob patterns compiled into bitmasks over UTF-8 bytes."""

    def __init__(self, patterns: Sequence[str]):
        num_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._steps, self._loops = np.zeros((2, 256, num_words), np.uint64)
        self._starts, self._ends = np.zeros((2, num_words), np.uint64)
        self._pattern_ending_at = np.full(num_words * 64, -1, np.int32)
        bit = 0
        for pattern_index, pattern in enumerate(patterns):
            _set_bit(self._starts, ..., bit)
            for token in _TOKEN_PATTERN.findall(pattern):
                if token.startswith("*"):
                    _set_bit(self._loops, _NOT_SLASH if token == "*" else _BYTES, bit)
                elif token == "?":
                    bit += 1
                    _set_bit(self._steps, _NOT_SLASH & ~_CONTINUATION, bit)
                    _set_bit(self._loops, _CONTINUATION, bit)
                else:
                    for byte in token[-1].encode():
                        bit += 1
                        _set_bit(self._steps, byte, bit)
            _set_bit(self._ends, ..., bit)
            self._pattern_ending_at[bit] = pattern_index
            bit += 1

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        content, offsets = to_byte_array(texts)
        lengths = np.diff(offsets)
        matches = np.full(len(texts), -1, np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _WORDS_PER_BATCH // len(self._starts))
        for batch_start in range(0, len(texts), batch_size):
            batch = longest_first[batch_start : batch_start + batch_size]
            accepted = self._run(content, offsets[batch], lengths[batch]) & self._ends
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_set_bit = word_index * 64 + np.bitwise_count(~bits & (bits - _ONE))
            matches[batch[bits != 0]] = self._pattern_ending_at[
                lowest_set_bit[bits != 0]
            ]
        return matches

    def _run(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state. Texts must be sorted longest first so that active ones form a prefix."""
        states = np.tile(self._starts, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = content[starts[:num_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            state[:] = shifted & self._steps[byte] | state & self._loops[byte]
        return states


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
