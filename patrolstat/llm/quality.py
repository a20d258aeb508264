"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted: one of labelled good
text, one of all raw text.  A document's importance weight is the ratio of
its probabilities under the two, and Gumbel top-k draws documents without
replacement in proportion to their weights.  Tokens are words and runs of
punctuation; a word that repeats the one before it makes one n-gram of its
own, so text that loops looks alike whatever it repeats.

Insults are too few to show in such a ratio over a whole text.  Words that
give away toxic documents are therefore learned on their own, and a single one
lowers the weight of a document, however long and well written it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from patrolstat.llm.corpus import read_corpus, text_blocks
from patrolstat.llm.hashing import EXACT, LOOSE, SPACE, mix, prefix_sums, substring_hashes, words
from patrolstat.session import stored

BUCKETS = 1 << 16
#: Labelled good documents that the target model learns from, at most.
TARGET_DOCUMENTS = 100_000
#: Standard errors of doubt that each n-gram has the benefit of.
ERRORS = 2.0
#: Labelled documents that toxic words are learned from, at most.
TOXICITY_DOCUMENTS = 100_000
#: A word is toxic if so many labelled documents that hold it are toxic for each one that is not.
TOXIC_ODDS = 12.0
SEED = 17
#: Scores are whole multiples of this many nats, so sums don't depend on their order.
UNIT = 2.0**-20
#: Keys that are sorted on the driver to find the last one drawn.
SORTED_KEYS = 10_000

_KIND = np.full(256, 1, np.uint8)
_KIND[[c for c in range(128) if not chr(c).isalnum()]] = 2
_KIND[SPACE] = 0


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each token and of each pair it starts, and the documents' offsets; a last token pairs with nothing."""
    kind = _KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(data))[kind[starts] > 0]
    starts = starts[kind[starts] > 0]
    token = substring_hashes(prefix_sums(data, EXACT), starts, stops)
    after = np.append(token[1:], np.uint64(0))
    pair = np.where(token == after, np.uint64(1), mix(token * np.uint64(3) + after))
    ends = np.searchsorted(starts, offsets)
    pair[ends[1:][ends[1:] > ends[:-1]] - 1] = 0
    return (token % np.uint64(BUCKETS)).astype(np.int64), (pair % np.uint64(BUCKETS)).astype(np.int64), ends


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, data, offsets in text_blocks(batches):
        token, pair, ends = ngrams(data, offsets)
        good = np.repeat(rows.column("good").to_numpy(zero_copy_only=False), np.diff(ends))
        for buckets in (token, pair):
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[good], minlength=BUCKETS)
    some = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (np.arange(BUCKETS), raw, target)], ["bucket", "raw", "target"])


def weight_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share of good text and of all text, in units of ``UNIT``.

    ``labels`` holds (doc_id, good) of some documents; the model learns from
    up to ``TARGET_DOCUMENTS`` good ones.  All text includes the good text, so
    no ratio exceeds one over the share of good documents; each is taken at
    the upper end of what its counts allow, below that bound.  Without any
    good document, all ratios are one.
    """
    good_share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 1.0
    good = labels.where("good and doc_id is not null").select("doc_id").distinct()
    sample = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    flagged = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("good", F.lit(True))), "doc_id", "left")
    flagged = flagged.select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = flagged.mapInArrow(_counted, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, m in counts.collect():
        raw[bucket], target[bucket] = n, m
    # What good text would hold of each n-gram if it were like all text.
    expected = raw * target.sum() / max(raw.sum(), 1)
    error = np.sqrt(1 / (target + 1) + 1 / (expected + 1))
    ratio = np.minimum(np.log((target + 1) / (expected + 1)) + ERRORS * error, -np.log(good_share))
    return np.round(ratio / UNIT).astype(np.int64)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        hashes, ends = words(data, offsets, LOOSE)
        each = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        toxic = np.repeat(rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool), [len(x) for x in each])
        word, at = np.unique(np.concatenate(each), return_inverse=True)
        n = [np.bincount(at[some], minlength=len(word)) for some in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, n)], ["word", "toxic", "clean"])


def toxic_words(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of toxic words, and the log odds that a document holding one is toxic.

    ``labels`` holds (doc_id, toxic) of some documents.  Each document counts
    once for a word.  A word needs odds of ``TOXIC_ODDS``, and more toxic
    documents than chance would give to any of all the words.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXICITY_DOCUMENTS)
    share = known.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    if not 0 < share < 1:
        return np.zeros(0, np.uint64), np.zeros(0)
    holders = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").mapInArrow(_holders, "word long, toxic long, clean long")
    counts = stored(holders.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "quality")
    total = F.col("toxic") + F.col("clean")
    # Log likelihood ratio of the word's own share of toxic documents and the share among all.
    surplus = F.col("toxic") * F.log(F.col("toxic") / total / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - share))).otherwise(0.0)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))
    found = counts.where("toxic > 0").where((F.col("toxic") > share * total) & (surplus > float(np.log(max(counts.count(), 1)))) & (odds >= float(np.log(TOXIC_ODDS))))
    rows = found.select("word", odds).collect()
    word, value = np.array([x[0] for x in rows], np.int64).view(np.uint64), np.array([x[1] for x in rows], float)
    order = np.argsort(word)
    return word[order], value[order]


def toxicity(data: np.ndarray, offsets: np.ndarray, toxic: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log odds of the most toxic word in each document; 0 without any."""
    found, (known, odds) = np.zeros(len(offsets) - 1), toxic
    if len(known):
        hashes, ends = words(data, offsets, LOOSE)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        at = np.flatnonzero(known[place] == hashes)
        np.maximum.at(found, np.searchsorted(ends, at, "right") - 1, odds[place[at]])
    return found


def with_scores(docs: DataFrame, model: np.ndarray, column: str, toxic: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``docs`` with the log importance weight of each text; an empty text has weight one.

    A text with words of ``toxic`` weighs one at most, divided by their odds.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, toxic or (np.zeros(0, np.uint64), np.zeros(0))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, toxic = shared.value
        for rows, data, offsets in text_blocks(batches):
            token, pair, ends = ngrams(data, offsets)
            sums = np.append(0, np.cumsum(ratios[token] + ratios[pair]))
            score, odds = (sums[ends[1:]] - sums[ends[:-1]]) * UNIT, toxicity(data, offsets, toxic)
            score = np.where(odds > 0, np.minimum(score, 0) - odds, score)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], [*rows.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of a one-column table, by ever finer histograms."""
    keys = keys.toDF("key")
    low, high, total = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= total:
        return -np.inf
    while total > SORTED_KEYS and low < high:
        step = (high - low) / 1000
        # The values of a bin are bounded by what it holds, so equal keys end the search.
        bins = keys.where(F.col("key").between(low, high)).groupBy(F.floor((F.col("key") - low) / step).alias("bin"))
        for row in sorted(bins.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect(), reverse=True):
            if k <= row.n:
                low, high, total = row.low, row.high, row.n
                break
            k -= row.n
    if low == high:
        return low
    return keys.where(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """``k`` rows of ``docs`` drawn by Gumbel top-k on their importance weights, with all their columns.

    By default ``k`` is the number of documents that the weights support: each
    counts with its weight, and with one at most.  Text that is as likely
    among good text as in the corpus thus stays, and the rest goes.  If
    ``labels`` has a column ``toxic``, toxic words lower the weights.  Null and
    empty texts have weight one; rows that repeat a doc_id share their noise,
    and all rows that tie with the last one drawn are kept.
    """
    score = "log_weight"
    while score in docs.columns:
        score += "_"
    uniform = (F.xxhash64("doc_id", F.lit(SEED)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    model = weight_model(docs, labels)
    toxic = toxic_words(docs, labels) if "toxic" in labels.columns else None
    key = F.col(score) - F.log(-F.log(uniform))
    keys = stored(with_scores(docs.select("doc_id", "text"), model, score, toxic).select(F.col(score), key.alias("key")), "quality")
    if k is None:
        k = round(keys.agg(F.sum(F.exp(F.least(F.col(score), F.lit(0.0))))).first()[0] or 0)
    return with_scores(docs, model, score, toxic).where(key >= kth_largest(keys.select("key"), k)).drop(score) if k else docs.limit(0)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, good, toxic) of the labelled documents; toxic ones aren't good."""
    return read_corpus(spark, data_dir, "labels").selectExpr("doc_id", "quality = 1 and coalesce(toxic, 0) = 0 as good", "toxic = 1 as toxic")


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn from the whole corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return resample(docs, quality_labels(spark, data_dir)).select("doc_id", "lang", "source", F.length("text").alias("n_chars"))
