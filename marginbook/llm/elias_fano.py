"""Elias-Fano coding of a non-decreasing sequence, with select.

Of n values up to u, the low floor(log2(u / n)) bits are stored as they are. The rest of value i sets bit
`(value >> low_bits) + i` of a bit vector, which takes two to three bits per value. Value i is then found from the
place of the i-th set bit. The place of every 256th is kept, so that only the bytes between two samples are read.

Layout, little-endian: count (u32), low bits (u8), the samples and the bit vector's length (u32 each), the low
bits, the bit vector.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """The code of fewer than 2**30 unsigned 64-bit values in non-decreasing order."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count >= 2**30 or (values[1:] < values[:-1]).any():
        raise ValueError("expected fewer than 2**30 values in non-decreasing order")
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    high = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
    high[positions] = 1
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), 1, low_bits, "little"
    )
    samples = np.append(positions[::_SAMPLE_INTERVAL], len(high)).astype("<u4")
    parts = [
        samples,
        np.packbits(low, bitorder="little"),
        np.packbits(high, bitorder="little"),
    ]
    return _HEADER.pack(count, low_bits) + b"".join(part.tobytes() for part in parts)


class EliasFano:
    """Provides random access to an encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_INTERVAL) + 1, _HEADER.size
        )
        bits = np.frombuffer(encoded, np.uint8)[_HEADER.size + self._samples.nbytes :]
        self._low, self._high = np.split(bits, [-(-self._count * self._low_bits // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `[start, stop)`. Running time is independent of the range's position."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"{start} to {stop} is outside a sequence of {self._count}"
            )
        start_bit, stop_bit = (
            int(self._samples[index])
            for index in (start // _SAMPLE_INTERVAL, -(-stop // _SAMPLE_INTERVAL))
        )
        positions = (
            np.flatnonzero(_bits(self._high, start_bit, stop_bit))[
                start % _SAMPLE_INTERVAL :
            ][: stop - start]
            + start_bit
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self._low_bits
        )
        low = _bits(self._low, start * self._low_bits, stop * self._low_bits).reshape(
            stop - start, self._low_bits
        )
        return high | low @ (np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64))


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
