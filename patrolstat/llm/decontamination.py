"""Benchmark decontamination by greedy string tiling.

Words of a document and of a benchmark item that start the same run of
``MIN_WORDS`` words are seeds.  Seeds on one diagonal join into maximal
matches; the longest match whose words are all free is marked as a tile,
again and again, until no match of ``MIN_WORDS`` free words is left.  The
share of an item's words under tiles is its coverage, however its passages
were reordered.  Rolling hashes over whole blocks of text find the seeds, so
only documents that hold some are looked at one by one.

The benchmark is read to the driver in blocks of bounded size; each block is
one more pass over the documents' words within the same task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, text_blocks, text_bytes
from patrolstat.llm.hashing import LOOSE, SHINGLE_WORDS, shingles, words

MIN_WORDS = SHINGLE_WORDS
COVERAGE = 0.5
#: Characters of benchmark text that one block holds at most (one item more, if it is longer).
BLOCK_CHARS = 1 << 24


def tiles(item_at: np.ndarray, doc_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling (item start, document start, length) from seeds of ``size`` words."""
    order = np.lexsort((item_at, doc_at - item_at))
    i, j = item_at[order], doc_at[order]
    cut = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
    firsts, stops = np.r_[0, cut], np.r_[cut, len(i)]
    heap = [(-int(b - a) - size + 1, int(j[a]), int(i[a])) for a, b in zip(firsts, stops, strict=True)]
    heapq.heapify(heap)
    in_item, in_doc, found = set(), set(), []
    while heap:
        length, j0, i0 = heapq.heappop(heap)
        free = [k for k in range(-length) if i0 + k not in in_item and j0 + k not in in_doc]
        if len(free) == -length:
            found.append((i0, j0, -length))
            in_item.update(range(i0, i0 - length))
            in_doc.update(range(j0, j0 - length))
            continue
        start = 0
        for n in range(1, len(free) + 1):
            if n == len(free) or free[n] != free[n - 1] + 1:
                if n - start >= size:
                    heapq.heappush(heap, (start - n, j0 + free[start], i0 + free[start]))
                start = n
    return found


class Benchmark:
    """Seeds of one block of benchmark items, ready to be looked up."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None]):
        hashes, offsets = words(*text_bytes(pa.array(texts, pa.string())), LOOSE)
        seeds, ends = shingles(hashes, offsets)
        item = np.repeat(np.arange(len(texts)), np.diff(ends))
        order = np.argsort(seeds, kind="stable")
        self.ids, self.words = item_ids, np.diff(offsets)
        self.seeds, self.item, self.at = seeds[order], item[order], (np.arange(len(seeds)) - ends[item])[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[(self.seeds & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def find(self, seeds: np.ndarray, ends: np.ndarray, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(document, item, coverage, tiles) of each sufficient coverage; documents by their place in the block."""
        at = np.flatnonzero(self.known[(seeds & np.uint64((1 << 22) - 1)).astype(np.int64)])
        left, right = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
        n = right - left
        entry = np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        doc, item, item_at = np.searchsorted(ends, at, "right") - 1, self.item[entry], self.at[entry]
        order = np.lexsort((item_at, item, doc))
        doc, item, item_at, doc_at = doc[order], item[order], item_at[order], (at - ends[doc])[order]
        cut = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip(np.r_[0, cut], np.r_[cut, len(doc)], strict=True):
            if a == b:
                continue
            total = int(self.words[item[a]])
            size = min(MIN_WORDS, total)
            # Each seed covers at most `size` words, and neighbours overlap.
            if np.minimum(np.diff(item_at[a:b]), size).sum() + size < coverage * total:
                continue
            found = tiles(item_at[a:b], doc_at[a:b], size)
            share = sum(x[2] for x in found) / total
            if share >= coverage:
                yield int(doc[a]), int(item[a]), share, len(found)


def caseless(text: Column) -> Column:
    """``text`` in capitals of all alphabets, where ``ß`` equals ``SS``."""
    return F.upper(text)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Benchmark]:
    """Seeds of all items, in blocks of bounded size; items without words hold none."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", caseless(F.col("text")).alias("text")).distinct().toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= block_chars:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def contaminations(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) of every document that holds enough of an item.

    Upper and lower case and punctuation after words don't count.  Null,
    empty and blank texts match nothing; an item of fewer than ``MIN_WORDS``
    words matches only a text that is equal to it.  Repeated rows repeat
    their results, repeated items count once.
    """
    schema, spark = "doc_id long, item_id long, coverage double, n_tiles long", docs.sparkSession
    out = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches):
                hits = list(shared.value.find(*shingles(*words(data, offsets, LOOSE)), coverage))
                if hits:
                    doc, item, share, n = zip(*hits, strict=True)
                    columns = [rows.column(0).take(pa.array(doc)), pa.array([shared.value.ids[i] for i in item], pa.int64()), pa.array(share), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "n_tiles"])

        out = out.union(docs.select(F.col("doc_id").cast("long"), caseless(F.col("text")).alias("text")).mapInArrow(found, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold too little of every item, with all their columns."""
    columns, matched = docs.columns, "matched_text"
    while matched in columns:
        matched += "_"
    docs = docs.withColumn(matched, caseless(F.col("text")))
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches, matched):
                keep = np.ones(rows.num_rows, bool)
                keep[[hit[0] for hit in shared.value.find(*shingles(*words(data, offsets, LOOSE)), coverage)]] = False
                yield rows.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs.select(columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminations(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
