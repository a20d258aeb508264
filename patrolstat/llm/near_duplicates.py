"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of 0.75 or more, and groups are the connected components
of those links.  The steps:

1. Every distinct set gets a fast similarity sketch (Dahlgaard, Knudsen and
   Thorup): rounds hash all shingles into bins until each bin is filled, and
   from round ``BINS`` on each round fills the bin of its own number, so every
   coordinate fills, however small the set.  Equal sets are merged first.
2. Bands of coordinates make buckets.  A pair at similarity 0.75 misses all
   buckets with a probability below one in 100,000.
3. Each set is checked against the bucket leader it meets most often, so a
   group of copies costs one check a member, not one a pair.  Sets that share
   a bucket but not a component after that are matched by their rarest
   shingles, which finds every further link among them (:func:`_further`).
4. A check compares the full sets of both documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, text_blocks, text_bytes
from patrolstat.llm.hashing import mix, shingles, words
from patrolstat.operators.graph import components
from patrolstat.session import stored

SIMILARITY_PERCENT = 75
BANDS, ROWS = 60, 6
BINS = BANDS * ROWS
#: Logarithm of the ratio between neighbouring classes of set sizes.
SIZE_STEP = float(np.log(1.05))


def document_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document in a block."""
    hashes, ends = shingles(*words(data, offsets))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield np.unique(hashes[a:b])


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    Coordinate ``b`` is the least (round, value) that fell into bin ``b``;
    two sets agree in a coordinate with a probability of their similarity.
    """
    out = np.full(bins, 2**64 - 1, np.uint64)
    step = max(1, 3 * bins // len(items))
    for start in range(0, 2 * bins, step):
        rounds = np.arange(start, min(start + step, 2 * bins), dtype=np.uint64)[:, None]
        value = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        bin_of = np.where(rounds < bins, value % np.uint64(bins), rounds % np.uint64(bins))
        # The round counts first, then the value; its low bits chose the bin.
        np.minimum.at(out, bin_of.ravel().astype(np.int64), ((rounds << np.uint64(48)) | (value >> np.uint64(16))).ravel())
        if (out != 2**64 - 1).all():
            break
    return out


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of coordinates."""
    rows = mix(coordinates).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + rows[:, k])
    return keys.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "key_a", "key_b", "bands"]
    for rows, data, offsets in text_blocks(batches):
        n, a, b, keys = [], [], [], []
        for items in document_sets(data, offsets):
            n.append(len(items))
            a.append(int(items.sum().view(np.int64)))
            b.append(int(mix(items).sum().view(np.int64)))
            keys.append(bands(sketch(items)) if len(items) else None)
        columns = [rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text_a"):
        left, right = document_sets(data, offsets), document_sets(*text_bytes(rows.column("text_b")))
        linked = []
        for x, y in zip(left, right, strict=True):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(bool(shared) and 100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
        yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        sets = list(document_sets(data, offsets))
        n = np.array([len(x) for x in sets])
        ids, parts = (np.repeat(rows.column(c).to_numpy(), n) for c in ("a", "c"))
        columns = [pa.array(x) for x in (ids, parts, np.repeat(n, n), np.concatenate(sets).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["a", "c", "n", "shingle"])


def _further(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) among ``sets`` (a, c) of different components ``c``.

    With each set's shingles in one order, rarest first, the first shingle
    that two linked sets share must leave enough room behind it for their
    whole overlap, which is at least 3/7 of both sizes together.  A shingle of
    the smaller set thus only meets those of larger sets for which that can
    hold, by classes of size.  An edited copy's own words come first and use
    up its room, so the common text of a group pairs up nothing.
    """
    # A repeated row must not list its shingles twice.
    once = sets.join(texts.withColumnRenamed("doc_id", "a"), "a").groupBy("a").agg(F.min("c").alias("c"), F.max("text").alias("text"))
    rows = once.mapInArrow(_listed, "a long, c long, n long, shingle long")
    rows = stored(rows, "near-duplicates")
    order = Window.partitionBy("a").orderBy("count", "shingle")
    ranked = rows.join(rows.groupBy("shingle").count(), "shingle").withColumn("room", F.col("n") + 1 - F.row_number().over(order))
    ranked = ranked.where("count > 1 and 4 * room >= 3 * n").withColumn("k", F.floor(F.log("n") / SIZE_STEP))
    small = ranked.where("7 * room >= 6 * n").select("shingle", "k", "a", "c", "n", "room")
    sizes = F.explode(F.sequence(F.floor(F.log(0.75 * F.col("n")) / SIZE_STEP), "k"))
    large = ranked.select("shingle", sizes.alias("k"), F.col("a").alias("b"), F.col("c").alias("d"), F.col("n").alias("m"), F.col("room").alias("space"))
    large = large.where(7 * F.col("space") >= 3 * (F.col("m") + 0.999 * F.exp(F.col("k") * SIZE_STEP)))
    key = ["shingle", "k"]
    parts = small.select(*key, "c").distinct().join(large.select(*key, "d").distinct(), key).where("c <> d")
    pairs = parts.join(small, [*key, "c"]).join(large, [*key, "d"]).where("n <= m and 7 * least(room, space) >= 3 * (n + m)")
    return pairs.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``n_shingles`` is the number of distinct shingles: a text of one to four
    words has one, a null, empty or blank text has none and no links.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the row that carries it.  Rows without a doc_id take no part: their
    component is null and they are kept.  Rows that repeat a doc_id repeat
    its result.
    """
    texts = docs.select("doc_id", "text")
    sets = stored(texts.mapInArrow(_sketched, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"), "near-duplicates")
    same = ["n_shingles", "key_a", "key_b"]
    equal = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("leader"))
    leaders = sets.join(equal.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    buckets = leaders.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a")).distinct()
    heads = buckets.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(buckets.join(heads, "band"), "near-duplicates")

    met = members.where("a <> b").groupBy("a", "b").count()
    first = met.groupBy("a").agg(F.max(F.struct("count", -F.col("b"))).alias("m")).select("a", (-F.col("m.col2")).alias("b"))
    links = stored(_confirmed(first, texts), "near-duplicates")
    group = components(links).select(F.col("id").alias("a"), F.col("component_id").alias("c"))
    placed = members.select("band", "a").join(group, "a", "left").select("band", "a", F.coalesce("c", "a").alias("c"))
    mixed = placed.groupBy("band").agg(F.min("c").alias("x"), F.max("c").alias("y")).where("x < y").select("band")
    rest = stored(_further(placed.join(mixed, "band").select("a", "c").distinct(), texts), "near-duplicates")
    links = links.union(_confirmed(rest, texts))

    copies = sets.select("doc_id", *same).join(equal, same, "left").select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader"))
    groups = components(links).withColumnRenamed("id", "leader")
    component = F.coalesce("component_id", "leader")
    return copies.join(groups, "leader", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is kept, with all their columns; rows without a doc_id stay."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
