"""Removal of long byte strings that occur more than once in a corpus.

A string counts as repeated if it starts anywhere else too.  As in induced
sorting, a sample of locally minimal positions is named first and settles most
others; since only equality matters here, suffixes are never put in order:

1. Each window of ``WINDOW`` bytes is filed under its anchor, the least hash
   of ``ANCHOR`` bytes within it.  Neighbouring windows with one anchor form a
   segment, so there are far fewer segments than bytes.
2. A segment whose whole text occurs elsewhere is repeated in full.  One whose
   anchor occurs nowhere else holds no repeated window.
3. The few segments in between, where a copied passage starts, ends or was
   edited, are compared window by window.  They are dealt out by anchor;
   those of an anchor with very many go by each window's own hash instead.

Hashes and positions of segments are shuffled, and only those texts that a step
may change: a bitmap of fixed size tells them from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, spread, text_blocks
from patrolstat.llm.hashing import EXACT, prefix_sums, substring_hashes
from patrolstat.session import stored

WINDOW = 400
ANCHOR = 64
#: Bytes that are hashed at once; meanwhile they take about 100 times as much memory.
PIECE = 1 << 18
#: Segments that are compared in one group, about; an anchor with more is split by window.
GROUP_SEGMENTS = 10_000
#: Rows have so many places in the bitmap, as a power of two; it takes 8 MB.
MARKS = 26
_BITMAP = 15
_PLACE = np.uint64((1 << 30) - 1)
_ROW = ["id", "mark"]
_SPAN = "id long, mark int, start long, stop long"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and text hash of each segment in a block."""
    wide = WINDOW - ANCHOR + 1
    n = len(data) - WINDOW + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_sums(data, EXACT)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = substring_hashes(sums, at, at + ANCHOR)
    # Of equal hashes the first counts; its place rides in the low bits.
    keys = np.append(anchors & ~_PLACE | at.astype(np.uint64), np.full(-len(at) % wide, 2**64 - 1, np.uint64)).reshape(-1, wide)
    ahead = np.minimum.accumulate(keys, 1).ravel()
    behind = np.minimum.accumulate(keys[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[wide - 1 : wide - 1 + n]) & _PLACE).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    windows = np.flatnonzero(np.arange(n) + WINDOW <= offsets[doc + 1])
    place, doc = place[windows], doc[windows]
    first = np.flatnonzero(np.r_[np.ones(min(len(doc), 1), bool), (np.diff(place) != 0) | (np.diff(doc) != 0)])
    count = np.diff(np.append(first, len(doc)))
    start, doc = windows[first], doc[first]
    whole = substring_hashes(sums, start, start + count - 1 + WINDOW)
    return doc, start - offsets[doc], count, anchors[place[first]].view(np.int64), whole.view(np.int64)


def _segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, size=PIECE):
        # Only a text that came alone takes several pieces; each of its windows lies whole in one.
        for at in range(0, len(data), PIECE):
            piece = data[at : at + PIECE + WINDOW - 1]
            doc, start, *found = segments(piece, np.clip(offsets - at, 0, len(piece)))
            ids = [rows.column(c).take(pa.array(doc)) for c in _ROW]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (start + at, *found))], [*_ROW, "start", "n", "anchor", "whole"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of the segments listed with each text."""
    for rows, data, offsets in text_blocks(batches):
        listed = rows.column("segments")
        if listed.null_count == len(listed):
            continue
        doc = np.repeat(np.arange(rows.num_rows), np.diff(listed.offsets.to_numpy()))
        found = [x.to_numpy() for x in listed.flatten().flatten()]
        several = PIECE // (2 * WINDOW)
        for k in range(0, len(doc), several):
            of, (start, n, anchor, copies) = doc[k : k + several], (x[k : k + several] for x in found)
            # The bytes of these segments alone, one after the other.
            size = n + WINDOW - 1
            sums = prefix_sums(data[spread(offsets[of] + start, size)], EXACT)
            at = spread(np.cumsum(size) - size, n)
            hashes = substring_hashes(sums, at, at + WINDOW).view(np.int64)
            ids = [rows.column(c).take(pa.array(of)) for c in _ROW]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)].astype(np.int32)), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (start, anchor, copies)), lists], [*_ROW, "start", "anchor", "copies", "hashes"])


def _compared(group: pa.Table) -> pa.Table:
    """Spans of windows that occur in more than one of the group's segments."""
    lists = group.column("hashes").combine_chunks()
    hashes = lists.flatten().to_numpy()
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    hit = np.flatnonzero(twice)
    begins = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    row = np.searchsorted(begins, hit, "right") - 1
    single = group.column("copies").to_numpy()[row] == 1
    row, hit = row[single], hit[single]
    at = hit - begins[row] + group.column("start").to_numpy()[row]
    first = np.flatnonzero(np.r_[np.ones(min(len(at), 1), bool), (np.diff(at) != 1) | (np.diff(row) != 0)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    ids = group.select(_ROW).take(pa.array(row[first]))
    return ids.append_column("start", pa.array(at[first])).append_column("stop", pa.array(at[last] + WINDOW))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        out = []
        for at, spans in enumerate(rows.column("spans").to_pylist()):
            text, runs, kept, last = data[offsets[at] : offsets[at + 1]], [], [], 0
            for span in sorted((x["start"], x["stop"]) for x in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append([*span])
            for start, stop in runs:
                kept.append(text[last:start].tobytes())
                last = stop
            kept.append(text[last:].tobytes())
            out.append((len(text), [{"start": a, "stop": b} for a, b in runs], b"".join(kept)))
        size, removed, kept = zip(*out, strict=True)
        columns = [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, _RUNS), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _marked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with a column ``marked``: true for all of ``rows``, and for few others as long as those aren't many."""
    place = F.xxhash64(*_ROW).bitwiseAND((1 << MARKS) - 1)
    part, bit = F.shiftright(place, _BITMAP), place.bitwiseAND((1 << _BITMAP) - 1)
    # At most 2 ** (MARKS - _BITMAP) bitmaps of 4 kB.
    bitmaps = rows.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bitmaps), part == F.col("part"), "left").select(docs.columns + [marked.alias("marked")])


def remove_repeated_text(docs: DataFrame, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of each row: its size, the runs removed and the UTF-8 bytes left.

    Every byte goes that a string of ``WINDOW`` bytes covers which also starts
    elsewhere, in this or any other text; matches never cross texts.  Null and
    empty texts keep nothing and lose nothing.  A repeated row is one more
    text, so its long strings go in all copies.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", F.coalesce("doc_id", F.lit(0)).alias("id"), F.hash("doc_id", "text").alias("mark"))
    found = stored(docs.select(*_ROW, "text").mapInArrow(_segmented, "id long, mark int, start long, n long, anchor long, whole long"), "repeated-text")

    place = F.struct(*_ROW, "start", "n")
    texts = stored(found.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "repeated-text")
    repeated = found.join(texts.where("copies > 1").select("whole", "anchor"), ["whole", "anchor"], "left_semi")
    full = repeated.select(*_ROW, "start", (F.col("start") + F.col("n") - 1 + WINDOW).alias("stop"))

    mixed = texts.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    partial = stored(texts.join(mixed, "anchor").select("at.*", "anchor", "copies", (F.col("texts") > group_segments).alias("split")), "repeated-text")
    windows = {}
    for split in (False, True):
        part = partial.where(F.col("split") == split)
        listed = part.groupBy(*_ROW).agg(F.collect_list(F.struct("start", "n", "anchor", "copies")).alias("segments"))
        hashed = _marked(docs, part).where("marked").join(listed, _ROW).select(*_ROW, "text", "segments")
        windows[split] = hashed.mapInArrow(_hashed, "id long, mark int, start long, anchor long, copies long, hashes array<long>")
    groups = partial.count() // group_segments + 1
    spans = full.union(windows[False].groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(_compared, _SPAN))
    if not partial.where("split").isEmpty():
        each = stored(windows[True].select(*_ROW, "start", "copies", F.posexplode("hashes").alias("k", "hash")), "repeated-text")
        twice = each.groupBy("hash").count().where("count > 1")
        start = F.col("start") + F.col("k")
        spans = spans.union(each.where("copies = 1").join(twice, "hash", "left_semi").select(*_ROW, start, start + WINDOW))
    spans = stored(spans, "repeated-text")
    marked = _marked(docs, spans)
    lists = spans.groupBy(*_ROW).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = marked.where("marked").join(lists, _ROW, "left").select("doc_id", "text", "spans")
    whole = marked.where("not marked").select("doc_id", "text", F.lit(None).cast(lists.schema["spans"].dataType).alias("spans"))
    removed = "array<struct<start: long, stop: long>>"
    return cut.union(whole).mapInArrow(_kept, f"doc_id long, n_bytes long, removed {removed}, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated text leaves of each document; where it cuts a character, ``text`` has a replacement."""
    cleaned = remove_repeated_text(read_corpus(spark, data_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run.stop - run.start)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
