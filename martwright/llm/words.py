"""Hashes of the words of many texts at once, straight from Arrow's text buffers.

Words are what lies between white space (space and the signs from tab to carriage
return), with A-Z in lower case. A word's hash depends on its bytes alone, so it is the same
in every batch, task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed at a time, which bounds the memory for long texts.
BLOCK = 1 << 20

_rng = np.random.default_rng(20240229)
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP = _powers(_STEP, BLOCK)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), BLOCK)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words start (one entry more than texts).

    Null texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1

    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(int(np.searchsorted(ends, low + BLOCK, side="right")), first + 1)
        high = ends[last - 1]
        if high - low > BLOCK:  # one word longer than a block
            hashes[first] = _long_word(data[low:high])
        else:
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(_LETTER[data[low:high]] * _UP[: high - low], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = (sums[b] - sums[a]) * _DOWN[a]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def _long_word(data: np.ndarray) -> np.uint64:
    total, shift = 0, 1
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        total += int(np.sum(_LETTER[part] * _UP[: len(part)], dtype=np.uint64)) * shift
        shift = shift * pow(_STEP, len(part), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def combine(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash for each window of words that starts at each position, from the words at ``places``.

    The last positions, where a window would not fit, are left out. Windows take no notice of
    where a text ends; callers drop those that reach into the next one.
    """
    size = len(hashes) - places[-1]
    if size <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(size, dtype=np.uint64)
    for i, place in enumerate(places):
        total += hashes[place : place + size] * _PLACE[i]
    return mix(total)
