"""Runs of repeated words, compared with a search of every period on texts made up for the tests."""

import random
import re

import numpy as np

from patrolstat.llm import periodic


def plain_runs(words):
    """Every (start, length, period), found by trying each period at each place."""
    out = []
    for q in range(1, len(words) // periodic.MIN_REPEATS + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            run = words[start : stop + q]
            if stop > start and len(run) >= max(periodic.MIN_WORDS, periodic.MIN_REPEATS * q):
                if not any(run[p:] == run[:-p] for p in range(1, q)):
                    out.append((start, len(run), q))
            start = stop + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_rest(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    draw = random.Random(4)
    out = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "la\tla\nla la  la la é é é", "ab " * 70_000, "x" * 100_000]
    for _ in range(1500):
        words = draw.choices("ab" if draw.random() < 0.4 else "abcdé", k=draw.randint(0, 50))
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(words))
            words[at:at] = draw.choices("abc", k=draw.randint(1, 9)) * draw.randint(2, 7)
        out.append(draw.choice([" ", "\n", " \r"]).join(words))
    return out


def test_runs_match_a_search_of_every_period(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == plain_rest(words, runs)


def test_wavelet_tree_finds_the_next_number():
    draw = np.random.default_rng(1)
    for n in (1, 2, 17, 64):
        values = draw.permutation(n)
        tree = periodic.WaveletTree(values)
        first = draw.integers(0, n, 200)
        stop = draw.integers(first + 1, n + 1)
        value = draw.integers(0, n + 1, 200)
        k = draw.integers(0, stop - first)
        assert tree.below(first, stop, value).tolist() == [int((values[a:b] < v).sum()) for a, b, v in zip(first, stop, value, strict=True)]
        assert tree.smallest(first, stop, k).tolist() == [int(np.sort(values[a:b])[j]) for a, b, j in zip(first, stop, k, strict=True)]


def test_repeated_rows_and_no_rows(spark):
    rows = [(5, "no no no no no no")] * 2 + [(None, "no no no no no no")]
    got = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.text, len(r.runs)) for r in got] == [("no", 1)] * 3
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
