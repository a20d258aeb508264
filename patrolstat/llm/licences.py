"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression on runs of one to three words tells licence
families apart, with ordinary paragraphs as one more class.  It learns from
the notices below, whole and in parts, and from all ordinary paragraphs.  How
likely a family must be is set on held-out ordinary paragraphs, and the
paragraph must also agree with a notice of its family word for word.  One that
reads as a licence but agrees with no notice is returned as ``unknown``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import once, read_corpus
from patrolstat.session import stored, task_count

#: Customary notices of each licence family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "To deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "All-Rights-Reserved": ["All rights reserved.", "Copyright by the authors. All rights reserved."],
}
#: Ordinary sentences with words that notices use too, which general text may hold too seldom to learn from.
ORDINARY = [
    "The new version of the program is free and works on every computer.",
    "She asked for permission to leave the meeting before the end.",
    "Everyone has the right to a fair hearing under the law.",
    "The library is open to the public from nine to five and reading is free of charge.",
    "The software copies all files to the server every night.",
    "Our source told the paper that the terms of the contract were changed.",
    "You can return the work to your teacher in any form you like.",
    "He lost his driving license and had to take the test again.",
    "The foundation gave money for research, provided that the results are published.",
    "The company sold the rights to the film without any conditions.",
    "Please use the documentation to find out how to install the program.",
    "The university grants a license to teach after two years of practice.",
    "The notice on the door said that the office was closed for the holiday.",
    "A general rule is to keep copies of important documents at home.",
    "The author of the book holds a public reading in the library.",
    "Users can modify the settings of the software in the main menu.",
    "The government released a report on the use of public land.",
    "Redistribution of wealth was the subject of the lecture.",
    "Human rights groups asked the court to limit the powers of the police.",
    "The mozilla browser and the apache server are both well known.",
    "The commons behind the village belongs to everybody who lives there.",
    "It is not permitted to park in front of the building without a permit.",
    "The following conditions make it hard to work in the open.",
    "Any person who wants to vote must be registered in the city.",
]
#: Lines of a notice may have so many others between them.
LINE_GAP = 2
NONE = "none"
UNKNOWN = "unknown"
#: Share of ordinary paragraphs that may pass the calibrated threshold.
FALSE_RATE = 0.001
#: Share of a notice's, or a paragraph's, word pairs that the other must hold.
AGREEMENT = 0.6
#: A word marks a possible notice if notices use it and less than this share of ordinary paragraphs does.
MARKER_RATE = 0.01


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_runs(words: Column, size: int) -> Column:
    """Distinct runs of ``size`` words."""

    def runs(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.concat_ws(" ", *(F.get(w, i + k) for k in range(size))))
        return F.when(F.size(w) >= size, F.array_distinct(each)).otherwise(F.array().cast("array<string>"))

    return once(words, runs)


def terms_of(words: Column) -> Column:
    """What the classifier counts: runs of one to three words."""
    return once(words, lambda w: F.concat(*(word_runs(w, size) for size in (1, 2, 3))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, words) of each line; paragraphs count from 0."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", F.col("paragraph").cast("long"), words_of(F.col("line")).alias("words"))


class LicenceModel:
    """A fitted classifier with its marker words and calibrated thresholds: of one family, and of any licence."""

    def __init__(self, pipeline: PipelineModel, labels: list[str], markers: list[str], threshold: float, any_threshold: float):
        self.pipeline, self.labels, self.markers, self.threshold, self.any_threshold = pipeline, labels, markers, threshold, any_threshold

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the likeliest family, its probability, and that of any licence."""
        rows = self.pipeline.transform(rows.withColumn("terms", terms_of(F.col("words"))))
        label = F.element_at(F.array(*map(F.lit, self.labels)), F.col("prediction").cast("int") + 1)
        each = vector_to_array("probability")
        return rows.withColumn("family", label).withColumn("any_licence", 1 - each[0]).withColumn("probability", F.array_max(each)).drop("terms", "counts", "rawPrediction", "prediction")


def _notices(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, texts in NOTICES.items() for text in texts]
    notices = spark.range(1).select(F.inline(F.array(*rows)))
    return notices.select("family", words_of(F.col("text")).alias("words"))


def _marked(lines: DataFrame, markers: list[str]) -> DataFrame:
    return lines.where(F.arrays_overlap("words", F.array(*map(F.lit, markers)).cast("array<string>")))


def train_licences(docs: DataFrame) -> LicenceModel:
    """Fit the classifier on the notices and on the ordinary paragraphs of all ``docs``.

    All ordinary paragraphs count for the marker words.  Those with a marker
    word, the only ones that are ever classified, are learned from and
    calibrated on, half of them each.  They weigh as much as the notices
    together, so the model doesn't lean to one side as the corpus grows.
    """
    spark = docs.sparkSession
    notices = _notices(spark)
    known = [run for (run,) in notices.select(F.explode(word_runs(F.col("words"), 3))).distinct().collect()]
    used = [word for (word,) in notices.select(F.explode("words").alias("word")).distinct().orderBy("word").collect()]
    taught = spark.range(1).select(F.lit(None).cast("long").alias("doc_id"), F.explode(F.array(*map(F.lit, ORDINARY))).alias("text"))
    lines = paragraphs(docs.select("doc_id", "text").union(taught)).where(F.size("words") > 0)
    lines = lines.withColumn("used", F.array_intersect("words", F.array(*map(F.lit, used))))
    # Only a line with several words of notices can hold a part of one.
    reads_as_notice = F.when(F.size("used") > 1, F.arrays_overlap(word_runs(F.col("words"), 3), F.array(*map(F.lit, known)))).otherwise(False)
    ordinary = lines.where(~reads_as_notice)

    # The empty word stands for the paragraph itself.
    counts = dict(ordinary.select(F.explode(F.concat("used", F.array(F.lit("")))).alias("word")).groupBy("word").count().collect())
    total = counts.get("", 0)
    markers = [word for word in used if len(word) > 1 and counts.get(word, 0) < max(MARKER_RATE * total, 2)]
    ordinary = stored(_marked(ordinary, markers).select(F.lit(NONE).alias("family"), "words"), "licences")

    # Notices are often cut or embedded: learn from every run of six words or more.
    cut = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.transform(F.array(F.lit(6), F.lit(9), F.lit(99)), lambda n: F.slice("words", i, n)))))
    parts = notices.select("family", cut.alias("words")).where("size(words) >= 5").union(notices).union(notices).union(notices)
    held_out = F.pmod(F.xxhash64("words"), F.lit(2)) == 0
    learned = ordinary.where(~held_out)
    weight = parts.count() / max(learned.count(), 1)
    labels = [NONE, *NOTICES]
    rows = parts.withColumn("weight", F.lit(1.0)).union(learned.withColumn("weight", F.lit(weight)))
    rows = rows.withColumn("label", F.array_position(F.array(*map(F.lit, labels)), F.col("family")).cast("double") - 1)
    rows = stored(rows.withColumn("terms", terms_of(F.col("words"))), "licences")
    # Terms of the texts above, however rare they are among all paragraphs.
    vocabulary = notices.select("words").union(taught.select(words_of(F.col("text")))).select(F.explode(terms_of(F.col("words"))).alias("term")).distinct().orderBy("term")
    counter = CountVectorizerModel.from_vocabulary([term for (term,) in vocabulary.collect()], inputCol="terms", outputCol="counts")
    counter.setBinary(True)
    regression = LogisticRegression(featuresCol="counts", weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial")
    fitted = regression.fit(counter.transform(rows.repartition(task_count(rows))))
    model = LicenceModel(PipelineModel([counter, fitted]), labels, markers, 0.5, 0.5)

    # Paragraphs without a marker word never pass, so more of the others may.
    share = min(1.0, FALSE_RATE * total / max(ordinary.count(), 1))
    wrong = model.scored(ordinary.where(held_out)).select(F.when(F.col("family") == NONE, 0.0).otherwise(F.col("probability")).alias("p"), "any_licence")
    # An exact percentile keeps each different value: few, if rounded.
    limits = wrong.agg(*(F.percentile(F.floor(F.col(c) * 100_000) / 100_000, 1 - share) for c in ("p", "any_licence"))).first()
    model.threshold, model.any_threshold = (max(0.5, limit or 0.0) for limit in limits)
    return model


def licence_notices(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """(doc_id, paragraph, lines, family, probability, agreement) of each licence notice.

    Lines are classified one by one.  Those of one family that follow each other
    are one notice, which starts at line ``paragraph`` and spans ``lines``.  The
    family is ``unknown`` if no known notice agrees; the probability is then that
    of any licence.  A line without any marker word is no notice.  Null and empty
    texts hold none; rows that share a doc_id are read as one document.
    """
    model = model or train_licences(docs)
    marked = _marked(paragraphs(docs), model.markers)
    # The few marked lines are stored, so that no later step is planned into the scan of all texts.
    scored = model.scored(stored(marked, "licences"))
    likely, any_licence = (F.col("family") != NONE) & (F.col("probability") > model.threshold), F.col("any_licence") > model.any_threshold
    scored = scored.where(likely | any_licence)
    pairs = word_runs(F.col("words"), 2)
    notices = _notices(docs.sparkSession).select("family", pairs.alias("notice")).groupBy("family").agg(F.collect_list("notice").alias("notices"))
    # Licences share much wording, so a family also needs a word pair that only its own notices hold.
    holders = _notices(docs.sparkSession).select("family", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.min("family").alias("family"), F.max("family").alias("last"))
    notices = notices.join(holders.where("family = last").groupBy("family").agg(F.collect_list("pair").alias("own")), "family")
    agreement = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, "pairs")) / F.least(F.size(n), F.size("pairs"))))
    confirmed = scored.withColumn("pairs", pairs).where("size(pairs) > 0").join(F.broadcast(notices), "family", "left").withColumn("agreement", F.coalesce(agreement, F.lit(0.0)))
    named = F.coalesce(likely & (F.col("agreement") >= AGREEMENT) & F.arrays_overlap("own", "pairs"), F.lit(False))
    family, probability = F.when(named, F.col("family")).otherwise(UNKNOWN), F.when(named, F.col("probability")).otherwise(F.col("any_licence"))
    return _joined_lines(confirmed.where(named | any_licence).select("doc_id", "paragraph", family.alias("family"), probability.alias("probability"), "agreement"))


def _joined_lines(found: DataFrame) -> DataFrame:
    """Notices made of neighbouring lines; lines of an unknown licence go with the family beside them."""
    order = Window.partitionBy("doc_id").orderBy("paragraph")
    apart = (F.col("paragraph") - F.lag("paragraph").over(order) > LINE_GAP + 1).cast("int")
    found = found.withColumn("apart", apart).withColumn("block", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    within = Window.partitionBy("doc_id", "block").orderBy("paragraph")
    named = F.when(F.col("family") != UNKNOWN, F.col("family"))
    before = F.last(named, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("changes", (named != before).cast("int")).withColumn("part", F.coalesce(F.sum("changes").over(within), F.lit(0)))
    first, last = F.min("paragraph"), F.max("paragraph")
    return found.groupBy("doc_id", "block", "part").agg(
        first.alias("paragraph"),
        (last - first + 1).alias("lines"),
        F.coalesce(F.max(named), F.lit(UNKNOWN)).alias("family"),
        F.max("probability").alias("probability"),
        F.max("agreement").alias("agreement"),
    ).drop("block", "part")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read_corpus(spark, data_dir, "documents"))
