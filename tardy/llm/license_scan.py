"""Licence notices in documents: a logistic regression on word n-grams of paragraphs, confirmed by notice templates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual wordings of licence notices, by family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the Apache License.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", "SPDX-License-Identifier: MIT"],
    "bsd": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted.", "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "You can redistribute it under the terms of the GNU General Public License.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": ["This program is licensed under the GNU Affero General Public License.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives License."],
    "public-domain": ["This work is released into the public domain.", "Dedicated to the public domain under CC0."],
    "reserved": ["All rights reserved.", "Copyright 2020. All rights reserved.", "No part may be reproduced without written permission of the copyright holder."],
}
UNKNOWN = "unknown"
#: Words in the longest n-gram.
LONGEST = 3
#: Names of licences that are also everyday words: they tell nothing on their own.
EVERYDAY = {"mit"}
#: Words that tell of a licence wherever they stand, and words at which a telling phrase neither starts nor ends.
NAMES = set("agpl apache bsd cc cc0 copyright gnu gpl lgpl license licensed mozilla mpl redistribute redistribution spdx".split())
FILLERS = set("0 a all and any are be by can except for in into is may no not of or the this to under with without you".split())


class LicenseModel(NamedTuple):
    """Weights of each n-gram for every family, the words and phrases of which a notice holds one, and the least probability that counts."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    signals: list[str]
    least: float


def _words(text: Column) -> Column:
    """Lower-cased words of a paragraph, with every number written as 0."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[^\p{L}0-9]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Runs of one to LONGEST words."""
    run = lambda n: F.transform(F.slice(words, F.lit(n), F.greatest(F.size(words) - n + 1, F.lit(0))), lambda w, i: F.array_join(F.slice(words, i + 1, F.lit(n)), " "))
    return F.concat(words, *map(run, range(2, LONGEST + 1)))


def _runs(words: list[str], least: int = 1) -> list[str]:
    """Runs of `least` to LONGEST words, as text."""
    return [" ".join(words[i : i + n]) for n in range(least, LONGEST + 1) for i in range(len(words) - n + 1)]


def _sign(signals: list[str]) -> str:
    """Pattern of a text that holds one of the words and phrases, whatever separates the words of a phrase."""
    return r"(?i)(?<![\p{L}0-9])(?:" + "|".join(s.replace(" ", r"[^\p{L}0-9]+") for s in signals) + r")(?![\p{L}0-9])"


def _paragraphs(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.explode(F.split(F.col(f"`{text}`"), r"[\r\n]+")).alias("paragraph")).where("paragraph != ''")


def train(docs: DataFrame, text: str = "text", penalty: float = 0.002) -> LicenseModel:
    """Fit the classifier on the notice templates against paragraphs of the corpus.

    The names of licences and the phrases of the templates are signs of a licence in any corpus. Other words of the templates
    are signs only if no ordinary paragraph uses them. Those are the paragraphs of all documents without a name or phrase.
    """
    spark: SparkSession = docs.sparkSession
    notices = [(family, line) for family, lines in NOTICES.items() for line in lines]
    known = spark.createDataFrame(notices, "family string, paragraph string").select("family", _words(F.col("paragraph")).alias("words")).collect()
    vocabulary = sorted({w for r in known for w in r.words if w != "0"})
    phrases = sorted({run for r in known for run in _runs(r.words, 2) if not FILLERS & {run.split()[0], run.split()[-1]}})
    plain = _paragraphs(docs, text).where(~F.col("paragraph").rlike(_sign(["licence", *sorted(NAMES), *phrases])))
    plain = plain.select(_words(F.col("paragraph")).alias("words"))
    usual = {r[0] for r in plain.select(F.explode("words").alias("w")).where(F.col("w").isin(vocabulary)).distinct().collect()}
    telling = [w for w in vocabulary if (w in NAMES or w not in usual) and len(w) > 1 and w not in EVERYDAY]
    signals = telling + [p for p in phrases if not set(p.split()) & set(telling)]
    features = sorted({run for r in known for run in _runs(r.words) if any(f" {s} " in f" {run} " for s in signals)})

    families = [UNKNOWN, *NOTICES]
    counted = CountVectorizerModel.from_vocabulary(features, "grams", "features", minTF=1, binary=True)
    rows = [(families.index(r.family), w) for r in known for w in [r.words]] * 4 + [(0, [w]) for w in telling] + [(0, ["0"])] * len(known)
    table = spark.createDataFrame(rows, "label int, words array<string>").withColumn("grams", _grams(F.col("words"))).repartition(1)
    fitted = LogisticRegression(family="multinomial", regParam=penalty, elasticNetParam=0.5, maxIter=60).fit(counted.transform(table))
    matrix = fitted.coefficientMatrix.toArray()
    weights = {g: [float(x) for x in matrix[:, k]] for k, g in enumerate(features) if matrix[:, k].any()}
    model = LicenseModel(families, [float(x) for x in fitted.interceptVector], weights, signals, 0.5)
    # Calibrate: a family must be likelier than it is for any lone word that tells of a licence, and than for a paragraph without
    # words of the model, which is what every ordinary paragraph is: a word or phrase that one of them uses is no sign.
    lone = spark.createDataFrame([([w],) for w in telling] + [([],)], "words array<string>")
    judged = lone.select(_sums(model, F.col("words")).alias("sums")).select(F.array_max(F.slice("sums", 2, len(families))).alias("best"), "sums")
    false = judged.select(F.max(_chance(F.col("sums"), F.col("best")))).first()[0]
    return model._replace(least=min(0.9, max(0.5, false or 0.0)))


def _sums(model: LicenseModel, words: Column) -> Column:
    """Sum of the weights of a paragraph's n-grams for each family, the unknown one first."""
    numbers = lambda values: F.array(*map(F.lit, values))
    table = F.map_from_arrays(F.array(*map(F.lit, model.weights)), F.array(*map(numbers, model.weights.values())))
    known = F.filter(F.transform(F.array_distinct(_grams(words)), lambda g: F.try_element_at(table, g)), lambda w: w.isNotNull())
    return F.aggregate(known, numbers(model.bias), lambda a, w: F.zip_with(a, w, lambda x, y: x + y))


def _chance(sums: Column, one: Column) -> Column:
    """Probability of the family whose sum is `one`."""
    return 1 / F.aggregate(sums, F.lit(0.0), lambda a, x: a + F.exp(F.least(x - one, F.lit(500.0))))


def find_licenses(docs: DataFrame, model: LicenseModel, text: str = "text", output: str = "licenses", confirmed: float = 0.6) -> DataFrame:
    """Add the licence notices of each document, as an array of (paragraph, family, probability, similarity).

    Paragraphs are lines, counted from 0. A paragraph without a sign of a licence isn't listed. One whose best family is
    less likely than the model's limit, or holds less than `confirmed` of the words of every notice template of that
    family, is `unknown`. A null text has no notices. All rows and other columns stay; a column named `output` is replaced.
    """
    sign = _sign(model.signals)
    column = F.col(f"`{text}`")
    lines = F.transform(F.split(column, r"[\r\n]+"), lambda p, i: F.struct(i.alias("paragraph"), p.alias("text")))
    marked = F.filter(lines, lambda p: p["text"].rlike(sign))
    read = F.transform(marked, lambda p: F.struct(p["paragraph"].alias("paragraph"), _words(p["text"]).alias("words")))
    judged = F.transform(read, lambda p: F.struct(p["paragraph"].alias("paragraph"), p["words"].alias("words"), _sums(model, p["words"]).alias("sums")))
    templates = F.array(*(F.array(*(F.array_distinct(_words(F.lit(line))) for line in NOTICES.get(f, [""]))) for f in model.families))
    families = F.array(*map(F.lit, model.families))

    def best(p: Column) -> Column:
        most = F.array_max(p["sums"])
        place = F.array_position(p["sums"], most).cast("int")
        shares = F.transform(F.element_at(templates, place), lambda t: F.size(F.array_intersect(t, p["words"])) / F.greatest(F.size(t), F.lit(1)))
        return F.struct(p["paragraph"].alias("paragraph"), place.alias("place"), _chance(p["sums"], most).alias("probability"), F.array_max(shares).alias("similarity"))

    def name(p: Column) -> Column:
        sure = (p["probability"] >= model.least) & (p["similarity"] >= confirmed)
        return F.struct(p["paragraph"].alias("paragraph"), F.when(sure, F.element_at(families, p["place"])).otherwise(UNKNOWN).alias("family"), p["probability"].alias("probability"), p["similarity"].alias("similarity"))

    named = F.transform(F.transform(judged, best), name)
    none = F.array().cast("array<struct<paragraph:int,family:string,probability:double,similarity:double>>")
    return docs.drop(output).withColumn(output, F.when(column.rlike(sign), named).otherwise(none))
