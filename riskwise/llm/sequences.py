"""Vectorised hashing of byte spans, words and word windows inside a task."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A 64-bit number for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 1 << 22:
            _powers[base] = known
    return known[:count]


class SpanHasher:
    """Hashes of any spans of a sequence of 64-bit values from one pass over it."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by their start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[:len(self.sums) - length])


class Words:
    """The words of a block of texts: ``starts`` and ``ends`` in ``data``, hashes, and the
    ranges of words of each text in ``first`` (one entry more than texts)."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        if lower:
            data = LOWER[data]
        blank = SPACE[data]
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.data = data
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = SpanHasher(BYTE_VALUES[data]).spans(self.starts, self.ends)
        offsets = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(text) + 1 for text in texts], out=offsets[1:])
        self.first = np.searchsorted(self.starts, offsets)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` consecutive values, by the first one's index."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = (total + hashes[i:len(hashes) - width + 1 + i]) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return mix(total)
