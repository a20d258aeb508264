"""Language identification by cross-parsing entropy.

Each language is a suffix automaton of labelled sample passages.  Reading a
text with it cuts the text into the longest phrases that the passages hold;
the language that needs the fewest phrases wins.  The automata are complete
transition tables, where a missing step ends a phrase and starts the next, so
thousands of text pieces are read side by side, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, text_blocks

UNKNOWN = "und"
#: Passages per language and their length in characters: the sample that automata are built from.
PASSAGES, PASSAGE_CHARS = 48, 400
#: Long texts are read in pieces of so many bytes; each piece ends a phrase in every language alike.
PIECE = 512

#: Bytes as symbols: letters fold to lower case, ASCII punctuation and digits to a blank.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads all substrings of ``text``, from state 0."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new, state = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            old = steps[state][symbol]
            if length[old] == length[state] + 1:
                link[new] = old
            else:
                copy = len(steps)
                steps.append(dict(steps[old]))
                link.append(link[old])
                length.append(length[state] + 1)
                while state >= 0 and steps[state].get(symbol) == old:
                    steps[state][symbol] = copy
                    state = link[state]
                link[old] = link[new] = copy
        last = new
    return steps


class Languages:
    """Transition tables of all languages over one set of symbols."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        texts = [_FOLD[np.frombuffer(samples[name].encode(), np.uint8)].tobytes() for name in self.names]
        used = sorted(set(b"".join(texts)))
        # The last two symbols stand for bytes of no language, and for nothing.
        self.symbol = np.full(256, len(used), np.int32)
        self.symbol[used] = np.arange(len(used))
        self.symbol = self.symbol[_FOLD]
        self.nothing, self.width = len(used) + 1, len(used) + 2
        self.bits = np.log(max(map(len, texts), default=1) + 1)
        self.tables = [self._table(suffix_automaton(text)) for text in texts]

    def _table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """For each state and symbol: the next state's row, doubled, plus one where a phrase ends."""
        restart = np.ones(self.width, np.int32)
        for byte, state in steps[0].items():
            restart[self.symbol[byte]] = 2 * state * self.width + 1
        table = np.tile(restart, (len(steps), 1))
        for row, known in zip(table, steps, strict=True):
            for byte, state in known.items():
                row[self.symbol[byte]] = 2 * state * self.width
        table[:, self.nothing] = 0
        return table.ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases of each text of a block (rows) in each language (columns)."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        start = offsets[doc] + PIECE * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(offsets[doc + 1] - start, PIECE)
        order = np.argsort(-length, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        symbols = self.symbol[data]
        out = np.zeros((len(sizes), len(self.names)))
        state = np.zeros((len(self.names), len(doc)), np.int32)
        ends = np.ones((len(self.names), len(doc)), np.int32)
        # Pieces are in order of length, so those still being read come first.
        reading = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for at, n in enumerate(reading):
            symbol = symbols[start[:n] + at]
            for k, table in enumerate(self.tables):
                step = table[state[k, :n] + symbol]
                ends[k, :n] += step & 1
                state[k, :n] = step >> 1
        for k in range(len(self.names)):
            out[:, k] = np.bincount(doc, ends[k], len(sizes))
        return out


def learn_languages(docs: DataFrame) -> Languages:
    """Automata of the languages in ``lang``, from passages of a sample of ``docs``; rows without text or lang teach nothing."""
    docs = docs.where("lang is not null and text rlike '\\\\p{L}'")
    draw = F.xxhash64("doc_id")
    some = docs.groupBy("lang").agg((F.lit(4.0 * PASSAGES) / F.count("*")).alias("part"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    near = docs.join(F.broadcast(some), "lang").where(draw.bitwiseAND((1 << 30) - 1) < F.col("part") * (1 << 30))
    passages = near.select("lang", draw.alias("draw"), F.substr("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    samples: dict[str, str] = {}
    for row in passages.withColumn("k", first).where(F.col("k") <= PASSAGES).orderBy("lang", "k").collect():
        samples[row.lang] = samples.get(row.lang, "") + row.passage + "\n"
    return Languages(samples)


def predict_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) of each row; the score is the language's share of likelihood.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learnt.  Of tied languages the first by name
    wins.  Repeated rows repeat their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in text_blocks(batches):
            readable = rows.column("readable").to_numpy(zero_copy_only=False).astype(bool) & bool(known.names)
            name, score = np.full(len(readable), UNKNOWN, object), np.zeros(len(readable))
            if readable.any():
                cost = known.phrases(data, offsets) * known.bits
                best = cost.argmin(1)
                share = 1 / np.exp(cost.min(1, keepdims=True) - cost).sum(1)
                name[readable], score[readable] = np.array(known.names, object)[best[readable]], share[readable]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(name, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable")
    return docs.select(F.col("doc_id").cast("long"), "text", readable).mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; the rest is held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
