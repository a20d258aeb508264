"""Encoding texts into the pieces of a sentencepiece vocabulary, and decoding them.

Byte-pair merges run on whole blocks of text at once.  A block's distinct words
lie in one flat array of symbols.  Each round finds the best pair of every word
and merges its occurrences, from the left, in all words together; words without
a pair left drop out.  The ids equal those of the sentencepiece library, which
only reads the vocabulary file here.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, spread, text_blocks, text_bytes
from patrolstat.llm.hashing import EXACT, prefix_sums, substring_hashes

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
_NONE = np.iinfo(np.int32).max

# Each byte that can't be read becomes one replacement character.
codecs.register_error("replace-bytes", lambda e: ("\ufffd", e.start + 1))


class Pieces:
    """A vocabulary's merges and surfaces as arrays."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.size = size = model.get_piece_size()
        if model.normalize(" ﬁ  b") != f"{BLANK * 2}ﬁ{BLANK * 2}b":
            raise ValueError(f"{model_path} changes texts before it encodes them, which is not supported")
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        # Characters that are no piece have no place in a longer one either.
        self.characters = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        #: A run of blanks is completed from the left, up to the longest piece of blanks.
        self.blanks = max((len(name) for name in ids if not name.strip(BLANK)), default=1)
        _, ranks = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)
        self.rank = np.append(ranks, _NONE).astype(np.int32)
        halves = [(ids[name[:k]] * size + ids[name[k:]], i) for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
        self.pairs, self.merged = np.array(sorted([*halves, (size * size, size)])).T
        self.merged = self.merged.astype(np.int32)

        surfaces = [b"" if model.is_control(i) else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
        surfaces[self.unknown] = " ⁇ ".encode()
        for value, i in enumerate(self.bytes):
            surfaces[i] = bytes([value])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_size = np.array([len(s) for s in surfaces])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.starts_blank = np.array([name.startswith(BLANK) for name in names])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``size``."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], self.size)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words; ``word`` numbers each symbol's word, in order.

        Returns the remaining symbols and the place where each began.
        """
        out = np.full(len(symbols), -2, np.int32)
        at = np.arange(len(symbols))
        pair = np.full(len(symbols), self.size, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        pair[same] = self.join(symbols[same], symbols[same + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.append(first, len(word)))
            rank = self.rank[pair]
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = best == _NONE
            if done.any():
                out[at[done]] = symbols[done]
                symbols, word, at, pair, rank, best = (x[~done] for x in (symbols, word, at, pair, rank, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Of overlapping pairs, every other one merges.
            run = np.flatnonzero(np.r_[True, np.diff(hits) != 1])
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
            hits = hits[self._undisturbed(symbols, word, pair, hits, best[hits])]
            symbols[hits] = pair[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, word, at, pair = (x[keep] for x in (symbols, word, at, pair))
            for left in (moved - 1, moved):
                left = left[(left >= 0) & (left + 1 < len(word))]
                left = left[word[left] == word[left + 1]]
                pair[left] = self.join(symbols[left], symbols[left + 1])
            last = np.append(word[1:] != word[:-1], True)
            pair[last] = self.size
        kept = np.flatnonzero(out != -2)
        return out[kept], kept

    def _undisturbed(self, symbols: np.ndarray, word: np.ndarray, pair: np.ndarray, hits: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which hits merge in this round: those of a word up to the first one that makes a pair as good or better.

        Such a pair is next in line, before any hit to its right.
        """
        end = len(symbols) - 1
        after, before = np.minimum(hits + 2, end), np.maximum(hits - 1, 0)
        right = np.where((hits + 2 <= end) & (word[after] == word[hits]), self.join(pair[hits], symbols[after]), self.size)
        chained = np.r_[False, np.diff(hits) == 2]
        previous = np.where(chained, pair[np.maximum(hits - 2, 0)], symbols[before])
        left = np.where((hits > 0) & (word[before] == word[hits]), self.join(previous, pair[hits]), self.size)
        trouble = np.minimum(self.rank[right], self.rank[left]) <= best
        if not trouble.any():
            return np.ones(len(hits), bool)
        troubles = np.cumsum(trouble) - trouble
        start = np.flatnonzero(np.r_[True, np.diff(word[hits]) != 0])
        return troubles == np.repeat(troubles[start], np.diff(np.append(start, len(hits))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with begin and end, and the offsets of each text's ids."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), BLANK, " ")
        # A blank goes before each text that isn't empty.
        data, offsets = text_bytes(pc.replace_substring_regex(texts, r"\A([\s\S])", r" \1"))
        starts, distinct, which = self._words(data, offsets)
        ids, ends = self._encode_words(data, *distinct)
        sizes = np.diff(ends)[which]
        first = np.searchsorted(starts, offsets)
        counts = np.diff(np.r_[0, np.cumsum(sizes)][first]) + 2
        out = np.full(counts.sum(), self.begin, np.int32)
        bounds = np.r_[0, np.cumsum(counts)]
        out[bounds[1:] - 1] = self.end
        inner = np.ones(len(out), bool)
        inner[bounds[:-1]] = inner[bounds[1:] - 1] = False
        out[inner] = ids[spread(ends[which], sizes)]
        return out, bounds

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Where words start, the (start, size) of each distinct one, and which of them each word is.

        No piece holds a blank after another character, so words begin at runs of blanks.
        """
        blank = data == 32
        fresh = blank.copy()
        fresh[1:] &= ~blank[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        fresh[edges] = True
        starts = np.flatnonzero(fresh)
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        stop = np.flatnonzero(~blank)
        run_end = np.append(stop, len(data))[np.searchsorted(stop, starts)]
        in_run = np.arange(len(data)) < np.repeat(run_end, np.diff(np.append(starts, len(data))))
        starts = np.flatnonzero(fresh | (in_run & (place % self.blanks == 0)))
        stops = np.append(starts[1:], len(data))[: len(starts)]
        hashes = substring_hashes(prefix_sums(data, EXACT), starts, stops)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        return starts, (starts[one], stops[one] - starts[one]), which

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = data[spread(starts, sizes)]
        word = np.repeat(np.arange(len(starts)), sizes)[(data & 0xC0) != 0x80]
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
        points[points == 32] = ord(BLANK)
        symbols, place = self.merge(self.characters[points], word)
        # A character without a piece is spelt out in bytes.
        lost = symbols < 0
        width = np.ones(len(symbols), np.int64)
        spelt = points[place[lost]]
        width[lost] = 1 + (spelt > 0x7F) + (spelt > 0x7FF) + (spelt > 0xFFFF)
        ids = np.repeat(symbols, width)
        ids[np.repeat(lost, width)] = self.bytes[np.frombuffer(spelt.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.r_[0, np.cumsum(np.bincount(word[place], width, len(starts)).astype(np.int64))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of id sequences; the blank put before each text goes again."""
        sizes = self.surface_size[ids]
        data = self.surface[spread(self.surface_start[ids], sizes)]
        ends = np.r_[0, np.cumsum(sizes)]
        shown = np.append(np.flatnonzero(sizes), len(ids))
        head = shown[np.searchsorted(shown, bounds[:-1])]
        skip = (head < bounds[1:]) & self.starts_blank[np.append(ids, 0)[head]]
        starts, stops = ends[bounds[:-1]] + skip, ends[bounds[1:]]
        # Bytes on both sides of a control piece make no character together.
        cuts = np.unique(ends[np.flatnonzero(sizes == 0)])
        inner = zip(np.searchsorted(cuts, starts, "right"), np.searchsorted(cuts, stops), strict=True)
        parts = ([a, *cuts[i:j], b] for a, b, (i, j) in zip(starts, stops, inner, strict=True))
        return ["".join(data[a:b].tobytes().decode(errors="replace-bytes") for a, b in pairwise(part)) for part in parts]


@cache
def vocabulary(model_path: str) -> Pieces:
    """The vocabulary of a file, read once in each Python process."""
    return Pieces(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids) of every row; ``ids`` holds little-endian unsigned 32-bit numbers, begin and end included.

    Null and empty texts have only these two.  Rows that repeat a doc_id are
    encoded once each.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path)
        for rows, _, _ in text_blocks(batches):
            ids, bounds = pieces.encode(rows.column("text"))
            data = pa.py_buffer(ids.astype("<u4"))
            binary = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(4 * bounds), data])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), binary.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, text) of rows of (doc_id, ids); null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path)
        for rows, data, offsets in text_blocks(batches, "ids"):
            texts = pieces.decode(data.view("<u4").astype(np.int32), offsets // 4)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces each document has, with checksums of them and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    rows = decode_documents(encode_documents(read_corpus(spark, data_dir, "documents"), model), model)
    return rows.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
