"""Vectorised hashes of words, word shingles and byte windows.

Strings are hashed as polynomials over random byte values, modulo 2**64, so
that prefix sums over a whole block give the hash of any substring in a few
operations.  All values depend on the bytes alone: every task, run and
machine finds the same hash for the same text.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}

EXACT = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
#: A-Z count as a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
#: Besides, ASCII punctuation after a word does not count.
LOOSE = FOLDED.copy()
LOOSE[[c for c in range(33, 127) if not chr(c).isalnum()]] = 0

#: Bytes that separate words: blank, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


def prefix_sums(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, stop)`` of the data behind ``sums``."""
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block start and stop; none crosses documents."""
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[edges[1:] - 1] = word[edges[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a block, and the offsets of each document's words."""
    starts, stops = word_spans(data, offsets)
    hashes = substring_hashes(prefix_sums(data, table), starts, stops)
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and each document's offsets among them.

    A document of fewer words has one shingle of all of them; one without
    words has none.
    """
    counts = np.diff(offsets)
    stops = np.repeat(offsets[1:], counts)
    at = np.arange(len(hashes))
    start = at + np.minimum(size, np.repeat(counts, counts)) <= stops
    at, stops = at[start], stops[start]
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < stops
        factor = np.uint64(pow(_BASE, 2 * k + 3, 2**64))
        total += np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)] * factor, np.uint64(0)) if len(at) else total
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total), np.concatenate([[0], np.cumsum(n)])
