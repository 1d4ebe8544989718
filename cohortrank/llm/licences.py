"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A logistic regression over hashed one- and two-word grams gives each paragraph the probability of
every licence family and of none.  It learns from notices made of licence names and common
phrases, from characteristic sentences of the licences themselves, and from ordinary paragraphs of
the corpus.  A family counts if it is likelier than none by more than ordinary paragraphs kept
aside reach, and if the paragraph holds nearly all of one of its templates.  One paragraph can name
several families.  Long paragraphs are judged sentence by sentence, so that a notice isn't lost
among other words.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm import samples

#: Licence families and the names by which notices call them.
FAMILIES = {
    "apache": ["Apache License", "Apache Licence", "Apache License, Version 2.0", "Apache-2.0", "Apache 2 license", "ASL 2.0"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license", "New BSD license"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0", "Creative Commons Attribution License",
              "Creative Commons Attribution International License"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0", "Creative Commons Zero", "Universal Public Domain Dedication"],
    "gpl": ["GNU General Public License", "GNU General Public Licence", "GNU GPL", "GPL license", "GPL-3.0", "GPL-2.0", "GPLv3", "GPLv2", "GPL v3", "GPL v2"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL license", "LGPL-3.0", "LGPL-2.1", "LGPLv3", "LGPLv2"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL license", "AGPL-3.0", "AGPLv3"],
    "mit": ["MIT License", "MIT Licence", "MIT-style license", "License-Identifier: MIT", "license: MIT"],
    "mpl": ["Mozilla Public License", "Mozilla Public Licence", "MPL-2.0", "MPL 1.1"],
}
#: Sentences by which licence texts and their standard notices are known, where they don't name the licence.
SENTENCES = {
    "apache": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
}
PHRASES = [
    "{}", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This work is licensed under {}.", "This program is free software under the terms of the {}.", "Distributed under the {}.",
    "You may use this file under the terms of the {}.", "See the {} for details.", "SPDX-License-Identifier: {}",
    "Copyright (c) the authors. All content is available under the {}.",
]
#: Sentences with words of notices that grant no licence.
OTHERS = [
    "A driver's license is required.", "The general public is welcome.", "The software is free.", "See version 2.0 of the report.",
    "This work is released in spring.", "The terms of the contract are public.", "Copyright law is complex.", "He studied at MIT.",
    "The Apache tribe lived here.", "Mozilla makes a browser.", "Creative people work in common rooms.", "All rights reserved.",
]
NONE, FEATURES, SAMPLE_DOCS, LEAST = "none", 1 << 14, 200, 0.5
#: The share of a template's word pairs that a paragraph must hold, and that of ordinary paragraphs below the threshold.
LEAST_TEMPLATE, CLEAN = 0.8, 0.99

#: Every template holds one of these words, so a paragraph without them can't fit one.  Checking
#: this first spares the classifier such paragraphs and changes no result.
NEEDED = r"(?i)licen[cs]e|gpl|cc0|hereby|redistribution|creative|dedication|(?<![\p{L}\p{N}])(?:cc|apache|asl|bsd|mpl)(?![\p{L}\p{N}])"
#: Paragraphs end at blank lines, sentences at a mark before a space; other line breaks are spaces.
BREAK = r"\n\s*\n|(?<=[.!?;])\s+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; inner dots stay, as in version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), 0)


def grams(found: Column) -> Column:
    """All words and all pairs of neighbouring words."""
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(found, F.filter(pairs, lambda p: p.contains(" ")))


def templates(*families: str) -> Column:
    """The word pairs of each name and sentence of these families, as literals; of a single word, the word."""
    listed = []
    for text in (t for f in families for t in FAMILIES[f] + SENTENCES.get(f, [])):
        found = re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())
        listed.append(sorted({f"{a} {b}" for a, b in zip(found, found[1:])}) or found)
    return F.expr("array(" + ",".join("array(" + ",".join(f"'{pair}'" for pair in pairs) + ")" for pairs in listed) + ")")


def fits(found: Column, *families: str) -> Column:
    """Whether the grams hold nearly all of a template of these families."""
    return F.exists(templates(*families), lambda pairs: F.size(F.array_intersect(pairs, found)) >= LEAST_TEMPLATE * F.size(pairs))


def made_notices(spark: SparkSession) -> DataFrame:
    """Labelled notices, each name in each phrase, sentences of licences, and sentences that are none."""
    rows = [(f, p.format(n)) for f, names in FAMILIES.items() for n in names for p in PHRASES]
    rows += [(f, s) for f, known in SENTENCES.items() for s in known for _ in PHRASES] + [(NONE, s) for s in OTHERS]
    listed = ",".join("('" + f + "','" + text.replace("'", "\\'") + "')" for f, text in rows)
    return spark.sql(f"SELECT * FROM VALUES {listed} AS notices(family, paragraph)")


def odds(place: int) -> Column:
    """The probability of a class if only it and none were possible."""
    chances = vector_to_array("probability")
    return F.get(chances, F.lit(place)) / (F.get(chances, F.lit(place)) + F.get(chances, F.lit(0)))


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[PipelineModel, float]:
    """The classifier and the least probability of a licence.

    Ordinary paragraphs come from at most ``SAMPLE_DOCS`` documents, without those that fit a
    template; every fourth is kept aside to set the least probability.
    """
    families = [NONE, *FAMILIES]
    some = samples.rows_by_label(docs.withColumn("_all", F.lit(1)), doc_id, "_all", SAMPLE_DOCS)
    plain = some.select(F.explode(F.split(text, BREAK)).alias("paragraph"))
    plain = plain.where(~F.col("paragraph").rlike(NEEDED) | ~fits(grams(words(F.col("paragraph"))), *FAMILIES)).select(F.lit(NONE).alias("family"), "paragraph")
    rows = made_notices(docs.sparkSession).unionByName(plain).select(
        (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label"),
        grams(words(F.col("paragraph"))).alias("grams"), (F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).alias("aside"))
    rows = rows.withColumn("aside", F.col("aside") & (F.col("label") == 0)).coalesce(2).persist()
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=20)]).fit(rows.where("not aside"))
    likeliest = F.greatest(*(odds(i) for i in range(1, len(families))))
    reached = model.transform(rows.where("aside")).agg(F.percentile_approx(likeliest, CLEAN, 10_000)).first()[0]
    rows.unpersist()
    return model, max(LEAST, reached or 0.0)


def notices(docs: DataFrame, trained: tuple[PipelineModel, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence family that a sentence names: ``doc_id``, ``sentence`` (counted from 0), ``family``, ``probability``.

    Null and empty texts have none.  Repeated rows give repeated notices.
    """
    model, least = trained
    sentences = docs.where(F.col(text).rlike(NEEDED)).select(
        F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, BREAK)).alias("sentence", "line")).where(F.col("line").rlike(NEEDED))
    found = sentences.select("doc_id", "sentence", grams(words(F.col("line"))).alias("grams")).where(fits(F.col("grams"), *FAMILIES))
    judged = model.transform(found).select("doc_id", "sentence", F.inline(F.array(*(
        F.struct(F.lit(f).alias("family"), odds(i).alias("probability"), fits(F.col("grams"), f).alias("fits")) for i, f in enumerate(FAMILIES, 1)))))
    return judged.where(F.col("fits") & (F.col("probability") >= least)).drop("fits")


def by_document(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Every document with its families, sorted, and its number of notices; rows with one id share them."""
    per = found.groupBy("doc_id", "family").agg(F.count(F.lit(1)).alias("n")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list("family")).alias("families"), F.sum("n").alias("n_notices"))
    return docs.select(F.col(doc_id).alias("doc_id")).join(per, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
