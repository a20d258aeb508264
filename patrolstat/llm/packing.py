"""Packing token sequences into training windows by best-fit decreasing.

Each task packs its own documents, in pools of bounded size, so nothing is
shuffled and no task holds more than one pool.  An overlong document is first
cut into full windows; what remains of it, and every shorter document, then
goes, longest first, into the open window with the least room that fits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.llm.corpus import read_corpus

WINDOW = 2048
END_ID = 1
#: Tokens that are packed together.
POOL_TOKENS = 1 << 22
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary in the form of another library, slower but able to split any text.
FULL_VOCABULARY = "byte_bpe_50k.json"
#: Tokens that stand for a whole string.
SPECIAL = {"<|endoftext|>": 50256}
#: Longer runs of white space are beyond the faster library.
MAX_SPACE = 100_000
#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def _fast(tokenizer_dir: str) -> tiktoken.Encoding:
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def _full(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, FULL_VOCABULARY))


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """Ids of a text in the byte-level vocabulary of ``tokenizer_dir``."""
    if len(text) > MAX_SPACE and re.search(rf"\s{{{MAX_SPACE}}}", text):
        return np.array(_full(tokenizer_dir).encode(text, add_special_tokens=False).ids, np.uint32)
    return _fast(tokenizer_dir).encode_to_numpy(text, allowed_special="all")


class OpenWindows:
    """Windows with room left, in a segment tree indexed by that room."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room that ``need`` fits into."""
        at = need + self.size
        while not self.count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, and the number of windows; pieces are at most ``window`` long."""
    open_windows, used = OpenWindows(window), 0
    place, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        room, place[i] = found or (window, used)
        used += found is None
        offset[i] = window - room
        if room > lengths[i]:
            open_windows.put(room - lengths[i], place[i])
    return place, offset, used


def _pack(pool: list[tuple[int | None, np.ndarray]], window: int, first: int) -> tuple[pa.RecordBatch, int]:
    doc_id, start, ids, total = [], [], [], []
    for doc, tokens in pool:
        for at in range(0, len(tokens), window):
            doc_id.append(doc)
            start.append(at)
            ids.append(tokens[at : at + window])
            total.append(len(tokens))
    lengths = [len(x) for x in ids]
    place, offset, used = best_fit(lengths, window)
    columns = [
        pa.array(doc_id, pa.int64()),
        pa.array(start, pa.int64()),
        pa.array(lengths, pa.int64()),
        pa.array([x.tobytes() for x in ids], pa.binary()),
        pa.array(total, pa.int64()),
        pa.array(np.array(place, np.int64) + first),
        pa.array(offset, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), first + used


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all texts, each with its place in a sequence of at most ``window`` tokens.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers.
    Every document ends with ``END_ID``, so a null or empty text is one piece
    of that id alone.  Rows that repeat a doc_id are packed once each.
    ``sequence_id`` counts from a start of its own in each partition.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        pool, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py() or "", tokenizer_dir)
                pool.append((doc, np.append(ids, END_ID).astype("<u4")))
                size += len(ids) + 1
                if size >= POOL_TOKENS:
                    out, sequence = _pack(pool, window, sequence)
                    pool, size = [], 0
                    yield from _sliced(out)
        if pool:
            yield from _sliced(_pack(pool, window, sequence)[0])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def _sliced(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
