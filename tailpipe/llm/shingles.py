"""Word shingles of whole texts as 64-bit hashes, computed array-wise."""

from __future__ import annotations

import numpy as np


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FACTORS = _mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def _factors(n: int) -> np.ndarray:
    """The first ``n`` odd factors, one per place in a word or shingle."""
    return _FACTORS[:n] if n <= len(_FACTORS) else _mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z as a-z, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not data.size:
        return np.empty(0, np.uint64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not starts.size:
        return np.empty(0, np.uint64)
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    data, inside, starts = data[starts[0] :], inside[starts[0] :], starts - starts[0]
    place = np.arange(data.size) - np.repeat(starts, np.diff(np.append(starts, data.size)))
    terms = (data.astype(np.uint64) + np.uint64(1)) * _factors(int(place.max()) + 1)[place] * inside
    return _mix(np.add.reduceat(terms, starts))


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted distinct hashes of the shingles; fewer words are one shingle together, none give none."""
    found = word_hashes(text)
    if not found.size:
        return found
    width = min(words, found.size)
    factors = _factors(width)
    count = found.size - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += found[i : i + count] * factors[i]
    return np.unique(_mix(total))
