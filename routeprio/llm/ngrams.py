"""Character n-grams of many texts at once, as hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeprio.llm.pieces import text_groups

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def lower_code_points(texts: pa.Array, most_bytes: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of texts as offsets and lower-case code points; null counts as empty."""
    texts = pc.fill_null(texts, "")
    for group in text_groups(texts, most_bytes):
        lower = pc.utf8_lower(group)
        offsets = np.append(0, np.cumsum(pc.utf8_length(lower).to_numpy(zero_copy_only=False), dtype=np.int64))
        yield offsets, np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), np.uint32)


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of the n-gram that starts at each code point, but for the last few of all."""
    count = max(0, len(codes) - length + 1)
    mixed = np.full(count, length, np.uint32)
    for place in range(length):
        mixed += codes[place:place + count] * _FACTORS[place]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(16)
    return mixed


def gram_bounds(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the first of its n-grams and the end of them; those across two texts belong to none."""
    return offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)


def _odd_powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    factors = np.full(count, base & (1 << 64) - 1, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class SpanHasher:
    """64-bit hashes of many spans of a sequence in one pass.

    A span's hash is a polynomial in an odd base over its scattered symbols; the
    difference of two running sums gives it, whatever the span's place.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def hashes(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(symbols) > len(self._up):
            self._up = _odd_powers(self.BASE, len(symbols))
            self._down = _odd_powers(pow(self.BASE, -1, 1 << 64), len(symbols))
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(scatter(symbols) * self._up[:len(symbols)], out=sums[1:])
        return scatter((sums[ends] - sums[starts]) * self._down[starts])


def scatter(values: np.ndarray) -> np.ndarray:
    """Spreads integers over 64 bits, different ones to different values."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(29)


_WORD_LETTERS = np.array([chr(code).isalnum() for code in range(1 << 16)])


def word_bounds(offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of letters and digits start and end; none spans two texts."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = _WORD_LETTERS[np.minimum(codes, (1 << 16) - 1)] | (codes >= 1 << 16)
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first = offsets[:-1][offsets[:-1] < len(codes)]
    starts[first] = inside[first + 1]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last + 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1
