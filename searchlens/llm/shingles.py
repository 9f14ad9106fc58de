"""Hashed word shingles of many texts at a time.

Words are runs without ASCII white space, A-Z in lower case. Whole batches of
text are hashed as arrays of bytes; only making each document's shingles
distinct happens one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomial and mixing hashes, all modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(MIXERS[0])
    h = (h ^ (h >> np.uint64(27))) * np.uint64(MIXERS[1])
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Shingler:
    """Distinct ``size``-word shingles of texts, as ascending signed 64-bit hashes."""

    def __init__(self, size: int):
        self.size = size
        self.up = self.down = np.zeros(0, np.uint64)

    def of_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array per text, in order; a text with fewer words than ``size`` is one shingle, without words none."""
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            # As many texts as fit a chunk, but at least one.
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
            yield from self._chunk(data[ends[at]:ends[upto]], ends[at:upto + 1] - ends[at])
            at = upto

    def _chunk(self, data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        if len(self.up) < len(data):
            n = max(len(data), CHUNK_BYTES)
            self.up, self.down = _powers(BASE, n), _powers(BASE_INVERSE, n)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        before = np.concatenate([[False], in_word[:-1]])[:len(data)] & ~edge[:-1]
        after = np.concatenate([in_word[1:], [False]])[:len(data)] & ~edge[1:]
        starts, lasts = np.flatnonzero(in_word & ~before), np.flatnonzero(in_word & ~after)
        lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        sums = np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], dtype=np.uint64)
        words = mix((sums[lasts] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * self.down[starts])
        # A shingle starts at every word; those that would run into the next text are left out below.
        shingles = np.zeros(len(words), np.uint64)
        for k in range(self.size):
            part = words[k:] * np.uint64(pow(BASE, k + 1, 1 << 64))
            shingles[:len(part)] += part
        shingles = mix(shingles).view(np.int64)
        first = np.searchsorted(starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= self.size:
                yield np.unique(shingles[a:b - self.size + 1])
            elif b > a:
                yield mix(np.array([sum(int(w) * pow(BASE, k + 1, 1 << 64) for k, w in enumerate(words[a:b])) % (1 << 64)],
                                   np.uint64)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
