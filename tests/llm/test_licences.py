"""Licence notices among ordinary paragraphs made up for the test."""

from patrolstat.llm import licences
from tests.llm.test_documents import words


def test_notices_are_found_and_other_lines_left_alone(spark):
    notices = {
        3: "Released under the MIT License.",
        9: "This work is licensed under the GNU General Public License, version 3.",
        14: "Licensed under the Apache License, Version 2.0 (the License);",
    }
    rows = [(k, "\n".join([" ".join(words(k, 30)), notices.get(k, "the end of all"), "", " ".join(words(-k, 8))])) for k in range(60)]
    docs = spark.createDataFrame([*rows, (70, None), (71, ""), (72, "a licence of some other kind")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(docs).collect()}
    assert found == {(3, 1): "MIT", (9, 1): "GPL", (14, 1): "Apache-2.0"}


def test_reserved_rights_and_unlisted_licences_are_returned(spark):
    lines = {3: "All rights reserved.", 9: "This work is licensed under the Eclipse Public License, version 2.0."}
    docs = spark.createDataFrame([(k, "\n".join([" ".join(words(k, 30)), lines.get(k, "the end of all")])) for k in range(60)], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(docs).collect()}
    assert found == {(3, 1): "All-Rights-Reserved", (9, 1): "unknown"}


def test_wrapped_notice_is_one_result_and_ordinary_sentences_none(spark):
    wrapped = [
        "Permission is hereby granted, free of charge, to any person",
        "obtaining a copy of this software and associated documentation",
        "files (the Software), to deal in the Software without restriction,",
        "including without limitation the rights to use, copy and modify it.",
    ]
    ordinary = [
        "The committee defended the right of every person to use the library for free.",
        "After the update the software no longer asks for permission to open files.",
        "They sold copies of the report to anyone who wanted to read the full text.",
        "The conditions under which the work was done were hard.",
    ]
    prose = [" ".join(words(k, 30)) for k in range(60)]
    rows = [(k, text) for k, text in enumerate(prose)]
    rows += [(100, "\n".join([prose[1], *wrapped, prose[2]])), *((200 + k, f"{prose[k]}\n{text}") for k, text in enumerate(ordinary))]
    rows += [(300, f"Released under the MIT License.\n{prose[5]}\n{prose[6]}\n{prose[7]}\nAll rights reserved.\nLicensed under CC BY 4.0.")] * 2
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id, r.paragraph, r.family) for r in found)
    assert got == [(100, 1, "MIT"), (300, 0, "MIT"), (300, 4, "All-Rights-Reserved"), (300, 5, "CC-BY")]
    assert max(r.lines for r in found if r.doc_id == 100) >= 3


def test_no_rows_and_nulls(spark):
    rows = [(None, None, "x"), (None, "All rights reserved.", None), (1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    assert licences.licence_notices(docs.limit(0)).count() == 0
    assert [(r.doc_id, r.family) for r in licences.licence_notices(docs).collect()] == [(None, "All-Rights-Reserved")]


def test_every_paragraph_counts_for_the_marker_words(spark):
    # Of 12,000 made-up lines, a bit less than one in a hundred holds each rare word, and a bit more each usual one.
    rare, usual = ["sublicense", "merge", "waived", "extent", "creative"], ["obtaining", "distribute", "attribution", "copyright"]
    lines = [word for words_, n in ((rare, 117), (usual, 124)) for word in words_ for _ in range(n)]
    lines += ["so"] * (12_000 - len(lines))
    docs = spark.createDataFrame([(k, f"{word} it goes on") for k, word in enumerate(lines)], "doc_id long, text string")
    markers = licences.train_licences(docs).markers
    assert set(rare) <= set(markers) and not set(usual) & set(markers)
