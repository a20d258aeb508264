"""Piece ids and decoded texts, compared with the sentencepiece library on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from patrolstat.llm import pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def odd_texts():
    draw = random.Random(1)
    marks = " \t\n▁é中²ﬁ'’sT😀́_-abcinrthe"
    out = ["".join(draw.choices(marks, k=draw.randint(0, 60))) for _ in range(2000)]
    out += [" " * k + "to" + " " * k for k in range(60)]
    out += ["".join(draw.choices("etaoinrs", k=draw.randint(1, 4))) * 500 for _ in range(60)]
    return [*out, None, "", " ", "a", "\x00", " " * 2_000_000, "\n" * 2_000_000, "a" * 300_000]


def test_ids_and_texts_equal_the_library(spark, model_path, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.decode_documents(pieces.encode_documents(docs, model_path), model_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids)


def test_any_ids_decode_as_in_the_library(model_path, library):
    draw, known = random.Random(2), pieces.vocabulary(model_path)
    for _ in range(3000):
        ids = [draw.choice([0, 1, 2, draw.randint(3, 258), draw.randint(3, 258), draw.randint(259, 31_999)]) for _ in range(8)]
        assert known.decode(np.array(ids), np.array([0, 8])) == [library.decode(ids)], ids


def test_checksums_of_documents(spark, library, tmp_path):
    texts = {1: "two  words", 2: None, 3: "été 😀"}
    rows = [(k, t, None, None, None) for k, t in [*texts.items(), (1, texts[1])]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = pieces.encoded_documents(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 2, 3]
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        sums = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *sums]


def test_no_rows(spark, model_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_documents(pieces.encode_documents(none, model_path), model_path).count() == 0
