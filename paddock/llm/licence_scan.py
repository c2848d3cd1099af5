"""Find licence notices in documents and name their families.

Notices are looked for in single lines and in whole paragraphs, the runs of lines
between blank ones, as a notice may be wrapped over several lines.  A logistic regression over word pairs
names the family; a prediction that is not sure enough is an unknown licence,
and a comparison with the family's template confirms the others.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The usual short notices of each family; "unknown" has wording that any licence may use.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.", "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.", "Released under the MIT License.",
        "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.", "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    **{f"{short}-{version}.{minor}": [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public "
        f"License as published by the Free Software Foundation, either version {number} of the License, or any later version.",
        f"This work is licensed under the GNU {name}General Public License, version {number}.",
        f"SPDX-License-Identifier: {short.upper()}-{version}.{minor}-only", f"SPDX-License-Identifier: {short.upper()}-{version}.{minor}-or-later"]
       for short, name, version, minor in (("gpl", "", 2, 0), ("gpl", "", 3, 0), ("lgpl", "Lesser ", 2, 1), ("lgpl", "Lesser ", 3, 0),
                                           ("agpl", "Affero ", 3, 0)) for number in [f"{version}.{minor}" if minor else version]},
    **{f"cc-{short.lower()}": [
        f"Licensed under CC {short.upper()} 4.0.", f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License.",
        f"SPDX-License-Identifier: CC-{short.upper()}-4.0"]
       for short, name in (("by", ""), ("by-sa", "-ShareAlike"), ("by-nd", "-NoDerivatives"), ("by-nc", "-NonCommercial"),
                           ("by-nc-sa", "-NonCommercial-ShareAlike"), ("by-nc-nd", "-NonCommercial-NoDerivatives"))},
    "unknown": [
        "Licensed under the terms of the agreement.", "Released under the following license.",
        "This software is licensed under a proprietary license.", "See the license file for the license terms.",
        "Use of this work is subject to the license.", "Distributed under the license of the publisher."],
}
#: Word pairs that set families apart which share their other wording: a confirmed notice holds a pair of each of its family's groups.
MARKS = {
    "apache-2.0": ["apache license|apache 2", "version 2|apache 2"], "mpl-2.0": ["mozilla public|mpl 2", "v 2|version 2|mpl 2"],
    "gpl-2.0": ["gnu general|identifier gpl", "version 2|gpl 2"], "gpl-3.0": ["gnu general|identifier gpl", "version 3|gpl 3"],
    "lgpl-2.1": ["gnu lesser|identifier lgpl", "2 1"], "lgpl-3.0": ["gnu lesser|identifier lgpl", "version 3|lgpl 3"],
    "agpl-3.0": ["gnu affero|identifier agpl", "version 3|agpl 3"], "cc-by": ["by 4|attribution 4"], "cc-by-sa": ["by sa|attribution sharealike"],
    "cc-by-nd": ["by nd|attribution noderivatives"], "cc-by-nc": ["nc 4|noncommercial 4"],
    "cc-by-nc-sa": ["nc sa|noncommercial sharealike"], "cc-by-nc-nd": ["nc nd|noncommercial noderivatives"],
}
#: Word pairs of which an unknown licence must hold one, so that talk of a driver's licence is none.
GRANTS = ["licensed under", "released under", "distributed under", "license identifier", "license file", "license terms",
          "following license", "proprietary license"]
#: Every notice speaks of a licence, or grants permission or redistribution; texts without these words hold none.
ROOTS = ["licen", "permission", "redistribution"]
NOTHING = "none"


def _pairs(paragraph: Column) -> Column:
    """Neighbouring words, lower-cased, joined by a blank."""
    words = F.split(F.trim(F.regexp_replace(F.lower(paragraph), "[^a-z0-9]+", " ")), " ")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))


def _training_rows(spark: SparkSession) -> DataFrame:
    """``(family, text, pairs)``: every template, whole and with its beginning or end cut off at each word."""
    whole = spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("template"))
                                                     for family, texts in TEMPLATES.items() for text in texts))))
    words = F.split("template", " ")
    spans = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 4, F.lit(0))), lambda cut: F.array(
        F.array_join(F.slice(words, cut + 1, F.size(words)), " "), F.array_join(F.slice(words, 1, F.size(words) - cut), " ")))
    short = F.array("template")
    return whole.select("family", F.explode(F.when(F.size(words) >= 4, F.flatten(spans)).otherwise(short)).alias("text")).distinct() \
        .withColumn("pairs", _pairs(F.col("text")))


class LicenceModel:
    """The classifier, its vocabulary of word pairs, and the least probability that names a family."""

    def __init__(self, spark: SparkSession, right: float = 0.99):
        rows = _training_rows(spark).cache()
        self.vocabulary = sorted(r.pair for r in rows.select(F.explode("pairs").alias("pair")).dropna().distinct().collect())
        self.families = [*TEMPLATES, NOTHING]
        # Ordinary prose shares a pair or two with a notice at most.
        prose = spark.range(1).select(F.lit(NOTHING), F.lit(""), F.explode(F.concat(
            F.transform(F.lit([pair for pair in self.vocabulary if pair not in GRANTS]), lambda pair: F.array(pair)),
            F.array_repeat(F.array().cast("array<string>"), 50))))
        named = spark.range(1).select(F.lit("unknown"), F.lit(""), F.explode(F.flatten(F.transform(F.lit(GRANTS), lambda pair: F.array(
            F.array(pair), F.array(pair, F.lit("under the")), F.array(pair, F.lit("under a")))))))
        codes = F.array_position(F.lit(self.families), F.col("family")) - 1
        every = self._vectors(rows.union(prose).union(named)).withColumn("label", codes.cast("double")) \
            .coalesce(1).cache()  # some thousand short rows, whatever the corpus
        held = F.pmod(F.xxhash64("text", "pairs"), F.lit(5)) == 0
        trained = LogisticRegression(regParam=0.001, maxIter=60)
        self.threshold = self._calibrated(trained.fit(every.where(~held)).transform(every.where(held)), right)
        self.classifier: LogisticRegressionModel = trained.fit(every)
        every.unpersist()
        rows.unpersist()

    def _vectors(self, rows: DataFrame) -> DataFrame:
        counts = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="known", outputCol="features")
        counts.setBinary(True)
        return counts.transform(rows.withColumn("known", F.filter("pairs", lambda p: p.isNotNull())))

    @staticmethod
    def _calibrated(held: DataFrame, right: float) -> float:
        """The lowest probability from which a share ``right`` of the held-out predictions are correct."""
        sure = held.select(F.array_max(vector_to_array("probability")).alias("p"), (F.col("prediction") == F.col("label")).alias("ok"))
        steps = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95]
        shares = sure.agg(*(F.avg(F.when(F.col("p") >= s, F.col("ok").cast("int"))).alias(str(s)) for s in steps)).first()
        return next((s for s, share in zip(steps, shares) if share is not None and share >= right), steps[-1])

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Adds ``family`` and ``probability`` to ``paragraphs`` with ``pairs``; rows without a notice go."""
        scored = self.classifier.transform(self._vectors(paragraphs)).withColumn("chances", vector_to_array("probability"))
        best = F.get(F.lit(self.families), F.col("prediction").cast("int"))
        return scored.where(best != NOTHING).withColumn("probability", F.array_max("chances")) \
            .withColumn("family", F.when(F.col("probability") >= self.threshold, best).otherwise("unknown"))


def _likeness(pairs: str, family: str) -> Column:
    """The largest share of a template's word pairs, over the family's templates, that a paragraph holds."""
    known = F.create_map(*(x for k, texts in TEMPLATES.items() if k != "unknown" for x in (
        F.lit(k), F.array(*(F.array_compact(F.array_distinct(_pairs(F.lit(t)))) for t in texts)))))
    return F.array_max(F.transform(F.try_element_at(known, F.col(family)), lambda template: F.size(
        F.array_intersect(template, F.col(pairs))) / F.size(template)))


def _marked(pairs: str, family: str) -> Column:
    """Whether a notice holds what sets its family apart from similar ones."""
    groups = F.create_map(*(x for k, marks in MARKS.items() for x in (F.lit(k), F.array(*(F.array(*map(F.lit, m.split("|"))) for m in marks)))))
    return F.forall(F.coalesce(F.try_element_at(groups, F.col(family)), F.array().cast("array<array<string>>")),
                    lambda marks: F.arrays_overlap(marks, F.col(pairs)))


def _openings() -> str:
    """A pattern for the places where a notice begins: before the first three words of any template."""
    first = {tuple(re.findall(r"[a-z0-9]+", text.lower())[:3]) for texts in TEMPLATES.values() for text in texts}
    return r"(?i)(?=\b(?:" + "|".join("[^a-z0-9]+".join(words) for words in sorted(first)) + r")\b)"


def _passages(text: str, vocabulary: list[str]) -> Column:
    """Every line with known word pairs, and every notice in a paragraph of several lines, with the line where that starts."""
    def passage(line, start, whole, words):
        return F.struct(line.cast("int").alias("paragraph"), start.cast("int").alias("start"), F.lit(whole).alias("whole"),
                        F.array_intersect(_pairs(words), F.lit(vocabulary)).alias("pairs"))

    def within(lines):
        def edges(step):  # lines with a letter or digit beside one without; comment marks alone are blank
            def filled(at):
                return F.coalesce((at >= 0) & F.get(lines, at).rlike(r"[\p{L}\p{N}]"), F.lit(False))
            return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: filled(at) & ~filled(at + step))

        def both(start, end):
            own = F.slice(lines, start + 1, end - start + 1)
            notices = F.when(end > start, F.split(F.array_join(own, " "), _openings())).otherwise(F.array().cast("array<string>"))
            return F.concat(F.transform(own, lambda line, at: passage(start + at, start, False, line)),
                            F.transform(notices, lambda notice: passage(start, start, True, notice)))
        return F.flatten(F.zip_with(edges(-1), edges(1), both))

    # The array of one element lets the text be split once.
    found = F.flatten(F.transform(F.array(F.split(text, "\n")), within))
    return F.filter(found, lambda p: F.size(p["pairs"]) > 0)


def licence_notices(docs: DataFrame, likeness: float = 0.6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for every licence notice: ``doc_id, paragraph, family, probability, likeness, confirmed``.

    ``paragraph`` is the line, counted from 0, that holds the notice, or where the
    paragraph starts over whose lines it is wrapped.  ``family`` is "unknown"
    for a notice that no family explains well enough; the others are confirmed
    if they hold a share ``likeness`` of a template's word pairs and the version
    and terms that set the family apart.  Paragraphs
    without any word pair of the notices are no notices, which is what the
    classifier would say.  NULL and empty texts have none.  Repeated rows return
    each; other input columns are ignored.
    """
    model = LicenceModel(docs.sparkSession)
    mentions = reduce(lambda a, b: a | b, (F.contains(F.lower(text), F.lit(root)) for root in ROOTS))
    found = docs.where(mentions).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .withColumn("row", F.monotonically_increasing_id()) \
        .select("doc_id", "row", F.inline(_passages("text", model.vocabulary)))
    judged = model.classify(found).where((F.col("family") != "unknown") | F.arrays_overlap("pairs", F.lit(GRANTS))) \
        .withColumn("likeness", _likeness("pairs", "family")) \
        .withColumn("confirmed", F.coalesce((F.col("likeness") >= likeness) & _marked("pairs", "family"), F.lit(False)))
    # Confirmed notices over several lines replace the fragments in these, unless one line confirms the same family by itself.
    paragraph = Window.partitionBy("row", "start")
    known = F.create_map(*(x for family, texts in TEMPLATES.items() for x in (
        F.lit(family), F.flatten(F.array(*(F.array_compact(_pairs(F.lit(t))) for t in texts))))))
    explained = F.flatten(F.transform("joined", lambda family: F.try_element_at(known, family)))
    kept = F.when(F.col("whole"), F.col("confirmed") & ~F.array_contains("in_lines", F.col("family"))).otherwise(
        F.col("confirmed") | (F.size("joined") == 0) | (F.size(F.array_except("pairs", explained)) > 0))
    return judged.withColumn("joined", F.collect_set(F.when(F.col("whole") & F.col("confirmed"), F.col("family"))).over(paragraph)) \
        .withColumn("in_lines", F.collect_set(F.when(~F.col("whole") & F.col("confirmed"), F.col("family"))).over(paragraph)) \
        .where(kept).select("doc_id", "paragraph", "family", "probability", "likeness", "confirmed")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice of the documents."""
    return licence_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
