"""What the document queries return, checksums included, compared with plain versions on texts made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from patrolstat.llm import near_duplicates, packing, repeated_text
from tests.llm.test_documents import plain_repeats, shingle_set, texts, words


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """The texts as a documents table, the first ones twice."""
    rows = [(3 * k + 1, t, None, None, None) for k, t in [*enumerate(texts), *enumerate(texts[:5])]]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_packed_pieces(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for t in texts]
    rows = packing.packed_documents(spark, folder).collect()
    for row in rows:
        own = ids[row.doc_id // 3]
        assert (row.doc_tokens, row.ids_crc32) == (len(own), zlib.crc32(own[row.start : row.start + row.length].tobytes()))
    assert sum(r.length for r in rows) == sum(map(len, ids + ids[:5]))
    room = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == room.get(row.sequence_id, 0)
        room[row.sequence_id] = row.offset + row.length
    assert max(room.values()) <= packing.WINDOW


def test_documents_without_repeats(spark, folder, texts):
    data = [(t or "").encode() for t in texts]
    want = list(plain_repeats(data + data[:5]))
    rows = repeated_text.documents_without_repeats(spark, folder).collect()
    assert len(rows) == len(want)
    for row in rows:
        runs, kept = want[row.doc_id // 3]
        size = len(data[row.doc_id // 3])
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (size, size - len(kept), runs, hashlib.sha256(kept).hexdigest())
        assert row.text == kept.decode(errors="replace")


def test_repeated_rows_keep_all_links(spark):
    """Chains of edited copies, each row twice: most links are found by the search for rare shingles alone."""
    rows, k = [], 0
    for chain in range(12):
        text = words(chain + 300, 60)
        for step in range(6):
            text = [*text]
            text[10 * step % 60] = f"new{chain}{step}"
            rows += [(k, " ".join(text))] * 2
            k += 1
    sets = {doc: shingle_set(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(group)
