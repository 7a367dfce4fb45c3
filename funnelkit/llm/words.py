"""Word positions and word hashes of many texts at once, in numpy.

A word is a run of characters other than space and the controls 0x09-0x0D.
Texts are handled as UTF-8 bytes, where those separators cannot be part of
another character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text hashed together; a longer text is hashed alone, never cut.
CHUNK_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15 | 5
_GRAM_BASE = 0xC2B2AE3D27D4EB4F | 5
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base % 2**64, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up[:n], self.down[:n]


_byte_powers, _gram_powers = _PowerTable(_BASE), _PowerTable(_GRAM_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: a polynomial of byte values, taken
    from prefix sums so that the cost does not depend on word lengths."""
    up, down = _byte_powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive words, from the words' hashes."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    return range_hashes(words, np.arange(len(words) - n + 1), np.arange(n, len(words) + 1))


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words of each range [start, end)."""
    up, down = _gram_powers.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hashed_texts(texts: list[str | bytes | None]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """(index, UTF-8 bytes, word starts, word ends, word hashes) of every text,
    given as a string or its UTF-8 bytes.

    Short texts are hashed together, which spares numpy's cost per call."""
    group: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        group.append(text if isinstance(text, bytes) else (text or "").encode())
        size += len(group[-1])
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            yield from _hashed_group(group, first)
            group, first, size = [], i + 1, 0


def _hashed_group(group: list[bytes], first: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    data = np.frombuffer(b"\n".join(group), dtype=np.uint8)
    starts, ends = word_bounds(data)
    hashes = word_hashes(data, starts, ends)
    offsets = np.cumsum([0] + [len(t) + 1 for t in group])
    cuts = np.searchsorted(starts, offsets)
    for k, text in enumerate(group):
        a, b = cuts[k], cuts[k + 1]
        yield first + k, text, starts[a:b] - offsets[k], ends[a:b] - offsets[k], hashes[a:b]
