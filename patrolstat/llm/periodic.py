"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal) that
holds at least ``MIN_REPEATS`` periods.  It is found by internal pattern
matching.  Blocks of 4, 8, 16, ... words are looked up in a suffix array, in
which the places of equal blocks lie side by side.  A wavelet tree over the
array then tells where each block occurs next.  If that is within the window of
one block length, both occurrences start a progression, whose step is a
candidate period.  A run of period ``q`` holds a block that is at least ``q``
and less than ``2 * q`` words long, which can't recur sooner than ``q`` words
later, so no run is missed.

Each task searches its own texts, many at once, with whole-array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.corpus import spread, text_blocks
from patrolstat.llm.hashing import EXACT, mix, prefix_sums, substring_hashes, word_spans

MIN_REPEATS = 4
MIN_WORDS = 6
#: The shortest block; it serves all periods up to its length.
BLOCK = 4


def suffix_ranges(letters: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffix array of ``letters``, and for each block size the blocks that occur more than once.

    Those come as (place, first, stop): the suffixes that begin like the block
    at ``place`` are those from ``first`` to ``stop`` in the array.  Blocks of
    ``BLOCK`` words start at every second place, larger ones at every half
    block.  Suffixes are sorted by their first 1, 2, 4, ... letters; only those
    not alone with their beginning are sorted again.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    fresh = np.r_[[True] * min(n, 1), np.diff(letters[order]) != 0]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    size, blocks = 1, {}
    while True:
        # Places in the array, and where their group of equal beginnings ends.
        first = np.flatnonzero(fresh)
        stop = np.append(first[1:], n)[: len(first)]
        open_ = np.repeat(stop - first > 1, stop - first)
        if size >= BLOCK:
            places = order[open_]
            group = np.searchsorted(first, rank[places], "right") - 1
            chosen = (places % (size // 2) == 0) & (places + size <= n)
            blocks[size] = places[chosen], first[group[chosen]], stop[group[chosen]]
        if not open_.any():
            return order, blocks
        at = np.flatnonzero(open_)
        places = order[at]
        after = np.where(places + size < n, rank[np.minimum(places + size, n - 1)], -1)
        again = np.lexsort((after, rank[places]))
        places, after = places[again], after[again]
        order[at] = places
        fresh[at[1:]] |= after[1:] != after[:-1]
        start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank[places] = start[at]
        size *= 2


class WaveletTree:
    """Order statistics of any range of an array of the whole numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.bits = len(values).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.r_[0, np.cumsum(zero, dtype=np.int64)])
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, first: np.ndarray, stop: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of each range are less than ``value``."""
        count = np.zeros(len(first), np.int64)
        for level, zeros in enumerate(self.zeros):
            left, right = zeros[first], zeros[stop]
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            count += np.where(one, right - left, 0)
            first, stop = np.where(one, first - left + zeros[-1], left), np.where(one, stop - right + zeros[-1], right)
        return count

    def smallest(self, first: np.ndarray, stop: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number that ``k`` others of its range are less than."""
        value = np.zeros(len(first), np.int64)
        for zeros in self.zeros:
            left, right = zeros[first], zeros[stop]
            one = k >= right - left
            k = np.where(one, k - (right - left), k)
            value = 2 * value + one
            first, stop = np.where(one, first - left + zeros[-1], left), np.where(one, stop - right + zeros[-1], right)
        return value


def candidate_periods(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of all blocks that occur again within their own length."""
    order, blocks = suffix_ranges(letters)
    tree, found = None, [np.zeros((2, 0), np.int64)]
    for size, (place, first, stop) in blocks.items():
        if len(place):
            tree = tree or WaveletTree(order)
            earlier = tree.below(first, stop, place + 1)
            more = earlier < stop - first
            place, first, stop, earlier = place[more], first[more], stop[more], earlier[more]
            period = tree.smallest(first, stop, earlier) - place
            found.append(np.stack([place, period])[:, period <= size])
    return tuple(np.concatenate(found, 1))


def runs(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (document, start, length, period) of all runs, in that order.

    ``letters`` holds a number for each word, equal only for equal words of one
    document.
    """
    found = [np.zeros((0, 4), np.int64)]
    place, period = candidate_periods(letters)
    if not len(place):
        return found[0]
    doc = np.searchsorted(offsets, place, "right") - 1
    order = np.lexsort((place, period, doc))
    place, period, doc = place[order], period[order], doc[order]
    cuts = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(period) != 0)])
    for a, b in zip(cuts, np.append(cuts[1:], len(doc)), strict=True):
        own, q = letters[offsets[doc[a]] : offsets[doc[a] + 1]], period[a]
        start, stop = np.flatnonzero(np.diff(np.r_[False, own[q:] == own[:-q], False])).reshape(-1, 2).T
        # Only stretches around a candidate have this as their smallest period.
        hit = np.unique(np.searchsorted(start, place[a:b] - offsets[doc[a]], "right") - 1)
        start, length = start[hit], stop[hit] - start[hit] + q
        long = length >= max(MIN_WORDS, MIN_REPEATS * q)
        found.append(np.stack([np.broadcast_to(x, long.sum()) for x in (doc[a], start[long], length[long], q)], 1))
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


_RUN = "struct<start: long, length: long, period: long>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) of every row: its runs, and its words with each run cut to its first period.

    Words are what white space separates (blank, and tab to carriage return),
    compared as they are; ``start`` counts words from 0.  A word goes if any run
    holds it after that run's first period; the others are joined by single
    blanks.  Null and empty texts have no runs and give an empty text.  Rows
    that repeat a doc_id are searched once each.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, stops = word_spans(data, offsets)
            hashes, bounds = substring_hashes(prefix_sums(data, EXACT), starts, stops), np.searchsorted(starts, offsets)
            counts = np.diff(bounds)
            owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            _, letters = np.unique(mix(hashes + owner * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True)
            found = runs(letters, bounds)
            gone = np.zeros(len(hashes) + 1, np.int64)
            begin = bounds[found[:, 0]] + found[:, 1]
            np.add.at(gone, begin + found[:, 3], 1)
            np.add.at(gone, begin + found[:, 2], -1)
            keep = np.cumsum(gone[:-1]) == 0
            texts = _joined(data, starts[keep], stops[keep], np.r_[0, np.cumsum(keep)][bounds])
            ends = np.searchsorted(found[:, 0], np.arange(rows.num_rows + 1))
            spans = pa.StructArray.from_arrays([pa.array(x) for x in found[:, 1:].T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, texts], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapsed, f"doc_id long, runs array<{_RUN}>, text string")


def _joined(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of words joined by blanks; those of each text lie between its ``bounds``."""
    sizes = stops - starts + 1
    ends = np.r_[0, np.cumsum(sizes)]
    out = np.full(ends[-1], 32, np.uint8)
    inner = np.ones(len(out), bool)
    inner[ends[1:] - 1] = False
    out[inner] = data[spread(starts, sizes - 1)]
    # The blank after a text's last word is no part of it.
    some = np.diff(bounds) > 0
    out = np.delete(out, ends[bounds[1:][some]] - 1)
    at = ends[bounds] - np.r_[0, np.cumsum(some)]
    return pa.Array.from_buffers(pa.large_string(), len(some), [None, pa.py_buffer(at), pa.py_buffer(out)]).cast(pa.string())
