"""Operators on documents, compared with plain versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.llm import decontamination, fingerprints, language, near_duplicates, packing, personal_data, quality, repeated_text, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, a long, score double"


def words(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, shared passages, repeated lines, and odd texts."""
    base = [words(k, 90) for k in range(12)]
    out = [" ".join(x) for x in base]
    out += [out[0], out[0].upper(), f"{out[1]}\n{out[2]}", out[3][:300] + " new " + out[3][300:]]
    for k in range(8):
        edited = list(base[4])
        for at in random.Random(k).sample(range(90), k):
            edited[at] = f"edit{k}"
        out.append(" ".join(edited))
    passage = " ".join(words(99, 80))
    out += [f"{' '.join(words(50 + k, 40))} {passage} {' '.join(words(70 + k, 40))}" for k in range(5)]
    return [*out, None, "", "  \n\t", "one two", "One two", "x", "é" * 500, "ab" * 600, " ".join(words(7, 9000)), "\n".join([out[5]] * 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * k + 1, t, ("en", "de", None)[k % 3], f"s{k % 4}", len(t or ""), k, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, a repeated row, and a row that shares its doc_id with another text."""
    rows = [(None,) * 7, (None, "some text of no document at all", "en", None, None, None, None), *[(5, "the same row twice in one table", "en", "s", 1, 2, 0.1)] * 2, (5, "another text of five", None, "s", 1, 2, 0.1)]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    parent = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    for k, group in enumerate(parent):
        row = got[3 * k + 1]
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[k]), 3 * group + 1, group == k)


def test_sketches_fill_and_estimate_similarity():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, 400).astype(np.uint64)
    b = np.concatenate([a[:300], draw.integers(0, 2**63, 100).astype(np.uint64)])
    agree = np.mean([(near_duplicates.sketch(np.sort(a + np.uint64(k))) == near_duplicates.sketch(np.sort(b + np.uint64(k)))).mean() for k in range(5)])
    assert abs(agree - 0.6) < 0.06
    assert (near_duplicates.sketch(a[:1]) < 2**64 - 1).all()


def plain_repeats(data):
    size, starts = repeated_text.WINDOW, Counter()
    for text in data:
        starts.update(text[i : i + size] for i in range(len(text) - size + 1))
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if starts[text[i : i + size]] > 1:
                gone[i : i + size] = True
        yield int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("group_segments", [10_000, 1])
def test_repeated_text_matches_every_window(docs, texts, group_segments):
    want = list(plain_repeats([(t or "").encode() for t in texts]))
    rows = repeated_text.remove_repeated_text(docs, group_segments).collect()
    assert {r.doc_id: (len(r.removed), bytes(r.kept)) for r in rows} == {3 * k + 1: x for k, x in enumerate(want)}


def test_repeated_text_in_long_texts(spark):
    passage = " ".join(words(21, 120_000))
    rows = [(1, f"1{passage}2"), (2, f"345{passage}678"), (3, passage[100_000:500_000])]
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(passage) > 2 * repeated_text.PIECE
    assert {k: [(x.start, x.stop) for x in r.removed] for k, r in got.items()} == {1: [(1, 1 + len(passage))], 2: [(3, 3 + len(passage))], 3: [(0, 400_000)]}
    assert [bytes(got[k].kept) for k in (1, 2, 3)] == [b"12", b"345678", b""]


@pytest.mark.parametrize("lengths", [[3_000_000], [3000] * 1000])
def test_memory_for_repeated_text_is_bounded(lengths):
    text = " ".join(words(22, 600_000))
    batch = pa.RecordBatch.from_pydict({"id": [*range(len(lengths))], "mark": [0] * len(lengths), "text": [text[k : k + n] for k, n in enumerate(lengths)]})
    tracemalloc.start()
    try:
        found = sum(sum(out.column("n").to_pylist()) for out in repeated_text._segmented(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == sum(n - repeated_text.WINDOW + 1 for n in lengths)
    assert peak < 64 << 20


def test_packing_returns_every_token_once(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, folder, window=256).toPandas()
    for k, text in enumerate(texts):
        own = pieces[pieces.doc_id == 3 * k + 1].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256


def test_best_fit_takes_the_tightest_window():
    place, offset, used = packing.best_fit([6, 5, 4, 3, 2], 10)
    assert (place, offset, used) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_tokens_agree_on_unusual_text():
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(3)
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marks = [*" \t\n\r \u0085 　a1é中²½Ⅷ'’sT😀́_-", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choices(marks, k=30)) for _ in range(300)]
    texts += [f"a{c * 2_000_000}{end}" for c in " \n" for end in ("", "b")] + ["x" * 200_000, "<|endoftext|>"]
    for text in texts:
        assert packing.token_ids(text, folder).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_tiling_catches_reordered_passages(spark):
    item = words(5, 40)
    moved = " ".join([*words(6, 20), *item[20:], *words(8, 9), *item[:20]]) + "!"
    docs = spark.createDataFrame([(1, moved), (2, " ".join(item[:12])), (3, None), (4, " ".join(words(9, 500)))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (7, " ".join(item).upper()), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminations(docs, bench).collect()] == [(1, 7, 1.0, 2)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()) == [2, 3, 4]


def test_copies_in_capitals_match_in_every_alphabet(spark):
    item = "el niño comió después und die Straße führt über Ödland où l'été s'achève"
    docs = spark.createDataFrame([(1, item.upper()), (2, item), (3, "ÉTÉ " * 20)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.contaminations(docs, bench).collect()) == [(1, 7, 1.0, 1), (2, 7, 1.0, 1)]
    assert [tuple(r) for r in decontamination.without_benchmark(docs, bench).collect()] == [(3, "ÉTÉ " * 20)]


def test_longest_tile_goes_first():
    pairs = np.array([(i, i + 10) for i in range(6)] + [(i, i + 30) for i in range(4)])
    assert decontamination.tiles(pairs[:, 0], pairs[:, 1], 5) == [(0, 10, 10)]


def test_pattern_spans_match_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(x) < 256 for x in found.split("."))
        if kind == 2:
            return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    draw = random.Random(2)
    parts = ["a.b", "@", "x-1", ".com", "1.2.3.4", "300", ".", " ", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-0000", "+", "-", "7", "é", "@@", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        want = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.pattern_spans(text) == want, text


def test_random_field_finds_repeated_number(spark):
    """The numbers and names are made up for the test."""
    rows = [(k, f"{' '.join(words(k, 9))} +1 ({200 + k}) 555-{1000 + k} {' '.join(words(k + 900, 5))} {k}") for k in range(300)]
    text = "call +1 (212) 555-0187 today, or write down (212) 555-0187 for later"
    odd = "number 4111 1111 1111 1112 and 4111111111111112 of 2024"
    rows += [(998, odd), (999, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train_field(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end, s.base) for s in r.spans] for r in personal_data.find_personal_data(docs.where("doc_id > 900"), model).collect()}
    assert found[999] == [("phone", 5, 22, True), ("phone", 44, 58, False)]
    assert found[998] == []
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs.where("doc_id > 900"), model).collect()}
    assert clean[999] == "call [PHONE] today, or write down [PHONE] for later" and clean[998] == odd


def test_personal_data_columns(spark, tmp_path):
    """The addresses and numbers are made up for the test."""
    text = "é a.b@x-1.org, 1.2.3.4, 4111 1111 1111 1111, +1 (555) 010-0000"
    docs = [(1, text), (2, None), (1, text), (3, "nothing here")]
    spark.createDataFrame([(k, t, None, None, None) for k, t in docs], SCHEMA.rsplit(", a", 1)[0]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    spans = "email:2:13,ip:15:22,card:24:43,phone:45:62"
    for row in rows:
        full = row.doc_id == 1
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (full,) * 4
        assert row.base_sha256 == hashlib.sha256(spans.encode() if full else b"").hexdigest() and row.spans == (spans if full else "")
    assert sorted(r.doc_id for r in rows) == [1, 1, 2, 3]


def test_quality_keeps_good_text_and_drops_junk(spark):
    rows = [(k, " ".join(words(k, 80)) if k % 5 else " | ".join(words(k, 80)), k % 5 > 0) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    kept = quality.resample(docs, docs.where("doc_id % 3 = 0").select("doc_id", "good"))
    assert kept.columns == docs.columns
    found = [r.good for r in kept.collect()]
    assert all(found) and len(found) > 470
    assert quality.resample(docs, docs.limit(0).select("doc_id", "good"), k=17).count() == 17


def test_quality_drops_long_clean_prose_with_one_toxic_word(spark):
    """The toxic word is made up for the test."""
    rows = [(k, " ".join([*words(k, 150), *(["Zzyx,"] if k % 6 == 0 else []), *words(-k, 150)]), k % 6 == 0) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    kept = quality.resample(docs, docs.where("doc_id % 2 = 0").selectExpr("doc_id", "not bad as good", "bad as toxic")).collect()
    assert sum(r.bad for r in kept) <= 5 and sum(not r.bad for r in kept) >= 495


def test_kth_largest_is_exact(spark):
    keys = spark.range(50_000).select((F.xxhash64("id") % 20_000).cast("double").alias("key"))
    ordered = sorted((r.key for r in keys.collect()), reverse=True)
    assert [quality.kth_largest(keys, k) for k in (1, 777, 49_999)] == [ordered[0], ordered[776], ordered[49_998]]


def test_languages_are_told_apart_on_held_out_text(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "жзик"}
    rows = [(k, " ".join(words(k, 30, letters[lang])), lang) for k in range(300) for lang in [("aa", "bb", "cc")[k % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34!", "bb"), (902, "zz", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows[150:]]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred in letters
    assert language.predict_languages(docs, language.Languages({})).where("lang_pred <> 'und'").isEmpty()


def test_cross_parsing_counts_longest_phrases():
    sample = "".join(words(3, 60))
    known = language.Languages({"x": sample})
    text, at, phrases = "".join(words(4, 40)), 0, 0
    while at < len(text):
        size = next(n for n in range(len(text) - at, -1, -1) if text[at : at + n] in sample)
        at, phrases = at + max(size, 1), phrases + 1
    data = np.frombuffer(text.encode(), np.uint8)
    assert known.phrases(data, np.array([0, len(data)]))[0, 0] == phrases


def exact_shingles(text):
    """Runs of five words as they are written, upper case included."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_fingerprints_estimate_likeness_and_containment(spark):
    long = words(1, 12_000)
    part, half = long[4000:4400], long[:6000] + words(2, 6000)
    rows = [(" ".join(a), " ".join(b)) for a, b in ((part, long), (half, long), (words(3, 400), long), (long, long), (part, part[:200]))]
    compared = fingerprints.compare_texts(spark.createDataFrame(rows, "text string, other string"), "text", ["other"]).collect()
    for row in compared:
        a, b = exact_shingles(row.text), exact_shingles(row.other)
        assert abs(row.near_other - len(a & b) / len(a | b)) < 0.08
        assert abs(row.in_other - len(a & b) / len(a)) < 0.15
    assert compared[0].in_other == compared[3].near_other == 1 and compared[0].near_other < 0.1


def test_fingerprints_merge(spark):
    """Two merged fingerprints equal that of a text with the shingles of both, however few there are."""
    for size in (5, 6, 9, 300):
        rows = [(" ".join(words(k, size)), " ".join(words(k + 500, size))) for k in range(40)]
        table = spark.createDataFrame([*rows, (None, rows[0][0]), ("", " "), ("a b", "a b")], "a string, b string")
        prints = [fingerprints.fingerprint(F.col(c)) for c in "ab"]
        each = table.select(*prints, fingerprints.merged(*prints)).collect()
        for a, b, both in each:
            low = sorted({h for h in [*a, *b] if h >= 0})
            assert both == (low or sorted({*a, *b})[-1:])
    assert each[-1][0] and not each[-2][0]


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://example.com/en/", "https://a.b.com/x", "http://x.net/es/1", "http://notexample.com", "no url", None]
    urls += [f"http://bad.site.org/{k}" for k in range(40)] + [f"http://h{k}.fine.org/{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = pages.select("page_id", F.coalesce(F.col("url").contains("bad."), F.lit(False)).alias("bad"))
    got = {r.page_id: r for r in url_filter.judge_pages(pages, outcomes).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/en/", "example.com/en/", "block"),
        ("a.b.com", "/x", "com/", "allow"),
        ("x.net", "/es/1", "net/es/", "block"),
        ("notexample.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert {got[k].verdict for k in range(7, 47)} == {"block"} and {got[k].verdict for k in range(47, 87)} == {"allow"}


def test_odd_rows_and_empty_tables(odd, spark):
    labels = odd.selectExpr("doc_id", "a = 2 as good")
    bench = spark.createDataFrame([(None, "another text of five"), (1, None)], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for rows in (odd, odd.limit(0)):
        n = rows.count()
        assert near_duplicates.near_duplicate_groups(rows).count() == n
        assert near_duplicates.one_of_each_group(rows).columns == rows.columns
        assert repeated_text.remove_repeated_text(rows).count() == n
        assert packing.pack_documents(rows, folder).count() == n
        assert decontamination.without_benchmark(rows, bench).count() == max(n - 1, 0)
        assert personal_data.without_personal_data(rows).count() == n
        assert quality.resample(rows, labels).columns == rows.columns
        assert language.predict_languages(rows, language.learn_languages(rows)).count() == n
        assert fingerprints.compare_texts(rows, "text", ["lang"]).count() == n
