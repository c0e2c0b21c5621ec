"""Stable 64-bit hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def word_bytes(pattern_of_separators: str) -> np.ndarray:
    """Which UTF-8 bytes belong to words, for an ASCII set of separators."""
    inside = np.ones(256, dtype=bool)
    inside[[ord(c) for c in pattern_of_separators]] = False
    return inside


def powers(n: int, cache: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(cache.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
    return cache["up"][:n], cache["down"][:n]


POWERS: dict[str, np.ndarray] = {}


def hashed_words(texts: pa.StringArray, inside: np.ndarray, block: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, with A-Z lower-cased and nulls as empty texts.

    Yields (first, ends, hashes) for runs of texts of about `block` bytes:
    text first + i has the hashes from ends[i] to ends[i + 1].
    """
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block, "right")) - 1
        last = min(len(texts), max(first + 1, last))
        raw = data[offsets[first] : offsets[last]]
        starts_of_texts = offsets[first : last + 1] - offsets[first]
        word = inside[raw]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        cuts = starts_of_texts[(starts_of_texts > 0) & (starts_of_texts < len(raw))]
        begins[cuts] |= word[cuts]
        stops[cuts - 1] |= word[cuts - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = powers(max(1, len(raw)), POWERS)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((LOWERED[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        hashes = mixed((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
        yield first, np.searchsorted(start, starts_of_texts), hashes
        first = last


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words, in order; empty for fewer words."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(BASE) + hashes[i : i + count] + np.uint64(i))
    return out
