"""Personal data in texts: patterns, extended by a skip-chain random field.

Patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers.  A conditional random field over all tokens with a digit or an
``@`` then finds further mentions, such as a number written again without its
prefix: neighbouring tokens are linked in a chain, and each token is also
linked to the next similar one, however far away, so that both tend to take
the same label.  Loopy message passing runs over all documents of a block at
once.  The field learns from the patterns' own matches in a sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus, text_blocks

KINDS = ["email", "ip", "card", "phone"]
#: Documents that the field learns from, about.
TRAINING_DOCUMENTS = 5000
FEATURES = 1 << 12
ROUNDS = 8
#: How sure the field must be of a token's label.
CERTAINTY = 0.8
SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"

# A digit run is only entered at its start, so long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all well-formed personal data, by kind and start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        local = _LOCAL.match(text[last : m.start()][::-1]).end() if m.start() - last < 1000 else _local_length(text, last, m.start())
        if local:
            last = m.end()
            found.append((0, m.start() - local, last))
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


class Field:
    """Tokens of many documents, with their features and links."""

    def __init__(self):
        self.tokens: list[tuple[int, int, int]] = []
        self.features: list[list[int]] = []
        self.labels: list[int] = []
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, doc: int, text: str, base: list[tuple[int, int, int]]) -> None:
        spans = sorted((start, end, kind + 1) for kind, start, end in base)
        seen: dict[str, int] = {}
        shapes, before, k, first = [], -2, 0, len(self.tokens)
        for m in _TOKEN.finditer(text):
            here, token = len(self.tokens), m[0]
            while k < len(spans) and spans[k][1] <= m.start():
                k += 1
            self.labels.append(spans[k][2] if k < len(spans) and spans[k][0] < m.end() else 0)
            self.tokens.append((doc, *m.span()))
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token[:40]))
            shapes.append(shape)
            if before == m.start() - 1:
                self.chain.append((here - 1, here))
            before = m.end()
            key = _digits(token)[-7:]
            key = key if len(key) == 7 and "@" not in token else token.lower().strip(".,;:!?()<>\"'")
            if len(key) > 6:
                if key in seen:
                    self.skip.append((seen[key], here))
                seen[key] = here
        near = {v: u for u, v in self.chain[-len(shapes) :]} if shapes else {}
        left = [shapes[near[first + i] - first] if near.get(first + i, -1) >= first else "" for i in range(len(shapes))]
        right = [shapes[i + 1] if near.get(first + i + 1) == first + i else "" for i in range(len(shapes))]
        for shape, a, b in zip(shapes, left, right, strict=True):
            texts = (f"s{shape}", f"c{_class(shape)}", f"l{_class(a)}", f"r{_class(b)}", "bias")
            self.features.append([crc32(x.encode()) % FEATURES for x in texts])


def _class(shape: str) -> str:
    """A shape without the lengths of its runs."""
    return re.sub(r"(.)\1+", r"\1", shape)


def _local_length(text: str, low: int, at: int) -> int:
    start = at
    while start > low and _LOCAL.fullmatch(text[start - 1]):
        start -= 1
    return at - start


def label_field(field: Field, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest label of each token and its probability, by loopy message passing."""
    own = model["weights"][np.array(field.features)].sum(1)
    links = np.array(field.chain + field.skip, np.int64).reshape(-1, 2)
    pair = np.concatenate([np.broadcast_to(model[k], (len(x), 5, 5)) for k, x in (("chain", field.chain), ("skip", field.skip))])
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(links))
    message = np.zeros((len(source), 5))
    for _ in range(ROUNDS if len(links) else 0):
        belief = own.copy()
        np.add.at(belief, target, message)
        new = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + pair, axis=1)
        message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
    np.add.at(own, target, message)
    own = np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])
    return own.argmax(1), own.max(1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and label of each token, and the labels at both ends of each link (link 1: chain, 2: skip)."""
    for batch in batches:
        field = Field()
        for text in batch.column(0).to_pylist():
            field.add(0, text or "", pattern_spans(text or ""))
        labels = field.labels
        ends = [(k, labels[u], labels[v]) for k, links in ((1, field.chain), (2, field.skip)) for u, v in links]
        rows = [(0, x, y, 0) for x, y in zip(field.features, labels, strict=True)] + [(k, None, a, b) for k, a, b in ends]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, _EXAMPLE, strict=True)], ["link", "features", "a", "b"])


_EXAMPLE = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64()]


def train_field(docs: DataFrame) -> dict[str, np.ndarray]:
    """Potentials of the field, learnt piece by piece from pattern matches in a sample.

    Tokens get a softmax regression on their features.  Links get the log
    ratio of how often two labels meet to how often they would by chance.
    """
    part = TRAINING_DOCUMENTS / max(docs.count(), 1)
    sample = docs.where((F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1)) < part * (1 << 30)).select("text")
    counts = sample.mapInArrow(_examples, "link long, features array<long>, a long, b long").groupBy("link", "features", "a", "b").count().collect()
    pairs = np.zeros((3, 5, 5))
    for row in counts:
        pairs[row.link, row.a, row.b] += row["count"]
    model = {}
    for k, name in ((1, "chain"), (2, "skip")):
        both = pairs[k] + pairs[k].T if k == 2 else pairs[k]
        both = both + np.eye(5)
        chance = both.sum(1, keepdims=True) * both.sum(0) / both.sum()
        model[name] = np.log((both + 0.1) / (chance + 0.1))
    tokens = sorted((row.features, row.a, row["count"]) for row in counts if row.link == 0)
    weights = np.zeros((FEATURES, 5))
    if tokens:
        x, y, n = (np.array(v) for v in zip(*tokens, strict=True))
        for step in range(300):
            score = weights[x].sum(1)
            error = np.exp(score - np.logaddexp.reduce(score, axis=1)[:, None])
            error[np.arange(len(y)), y] -= 1
            slope = np.zeros_like(weights)
            np.add.at(slope, x, (error * n[:, None])[:, None, :])
            weights -= slope / (np.bincount(x.ravel(), np.repeat(n, x.shape[1]), FEATURES)[:, None] + 1) + 1e-4 * weights
    return model | {"weights": weights}


def _plausible(kind: int, found: str) -> bool:
    """Whether a mention can be of this kind at all, however it is written."""
    digits = _digits(found)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return "@" in found if KINDS[kind] == "email" else len(digits) >= (4 if KINDS[kind] == "ip" else 7)


def personal_spans(texts: list[str | None], model: dict[str, np.ndarray]) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, found by a pattern) in each text, by kind and start."""
    field, spans = Field(), []
    for i, text in enumerate(texts):
        base = pattern_spans(text or "")
        field.add(i, text or "", base)
        spans.append([(*x, True) for x in base])
    if field.tokens:
        before = (-1, 0, 0)
        for (doc, start, end), base, label, sure in zip(field.tokens, field.labels, *label_field(field, model), strict=True):
            if base or not label or sure < CERTAINTY:
                continue
            if before == (doc, label, start - 1):
                start = spans[doc].pop()[1]
            before = (doc, label, end)
            while not (texts[doc][end - 1].isalnum() or end - 1 == start):
                end -= 1
            spans[doc].append((int(label) - 1, start, end, False))
    return [sorted(x for x in found if x[3] or _plausible(x[0], texts[i][x[1] : x[2]])) for i, found in enumerate(spans)]


def find_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """(doc_id, spans) of each row: kind, start and end in code points, and whether a pattern found it.

    Null and empty texts have no spans; repeated rows repeat their result.
    """
    model = model or train_field(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches):
            spans = personal_spans(rows.column(1).to_pylist(), model)
            named = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in x] for x in spans]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(named, _SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, spans {SPANS}")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the name of its first kind."""
    out, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def without_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and all other columns; null texts stay null."""
    model = model or train_field(docs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches):
            at = rows.schema.get_field_index("text")
            texts = rows.column(at).to_pylist()
            new = [text and redact(text, spans) for text, spans in zip(texts, personal_spans(texts, model), strict=True)]
            yield rows.set_column(at, rows.schema.field(at), pa.array(new, rows.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of pattern matches, and all spans."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.base)
    counts = [_counted(base, kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
