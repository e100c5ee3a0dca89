"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays."""

from __future__ import annotations

import numpy as np

WORDS = 5
PIECE = 1 << 20  # bytes hashed at once
RATIO = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes() -> np.ndarray:
    """A random number per byte; A-Z as a-z, and zero for the white space between words."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * RATIO)
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


CODES = byte_codes()


POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse modulo 2**64, kept for the next call."""
    if not POWERS or len(POWERS[0]) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(RATIO), -1, 1 << 64))
        POWERS[:] = [np.cumprod(np.full(size, base)) for base in (RATIO, inverse)]
    return POWERS[0][:n], POWERS[1][:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are what stands between spaces and the control characters 9 to 13."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(raw):
        end = start + PIECE
        while end < len(raw) and CODES[raw[end]]:
            end += 1
        codes = CODES[raw[start:end]]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes != 0, [False]))))
        begins, ends = edges[::2], edges[1::2]
        # Sums of code times power of place, divided by the power of the word's first place.
        place, back = powers(len(codes))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * place)))
        found.append(mixed((sums[ends] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64)))
        start = end
    return np.concatenate(found)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer; none without words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        total = total * RATIO + words[i:i + n]
    total = np.sort(mixed(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
