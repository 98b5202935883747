"""Licence statements in texts, found by a trained paragraph classifier.

Every line is a paragraph.  A multinomial logistic regression over its words
and word pairs gives each licence family, and "none", a probability; L1
regularisation keeps few features.  It is trained on sentences that grant each
licence under its names, versions and identifiers, and on all other lines of
the corpus, which are first counted by the terms that matter.  A line states a
licence if "none" is less likely than the rest together, and its family is the
likeliest one.  The family is "unknown" where the probability of any licence is
under a cut, which hardly any line that states none exceeds, or where no
template of that family (a name with its version, an identifier, or the words
of the licence itself) confirms it.

Training and scoring are DataFrame functions; the model is a few hundred
numbers, held in the scoring expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read, text_or_empty, written


#: For each family: its names, its versions as written (empty: none), and its SPDX identifiers.
NAMES = {
    "Apache-2.0": (["Apache License", "Apache Software License", "Apache"], ["2.0", "2"], ["Apache-2.0"]),
    "BSD": (["BSD License", "3-Clause BSD License", "2-Clause BSD License", "BSD-style License"], [], ["BSD-3-Clause", "BSD-2-Clause"]),
    "GPL-2.0": (["GNU General Public License", "General Public License", "GNU GPL", "GPL"], ["2", "2.0"], ["GPL-2.0-only", "GPL-2.0-or-later", "GPLv2"]),
    "GPL-3.0": (["GNU General Public License", "General Public License", "GNU GPL", "GPL"], ["3", "3.0"], ["GPL-3.0-only", "GPL-3.0-or-later", "GPLv3"]),
    "LGPL-2.1": (["GNU Lesser General Public License", "Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1"], ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPLv2.1"]),
    "LGPL-3.0": (["GNU Lesser General Public License", "Lesser General Public License", "GNU LGPL", "LGPL"], ["3", "3.0"], ["LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3"]),
    "AGPL-3.0": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], ["3", "3.0"], ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"]),
    "MPL-2.0": (["Mozilla Public License", "MPL"], ["2.0", "2"], ["MPL-2.0"]),
    "MIT": (["MIT License", "MIT/X11 License"], [], ["MIT"]),
    "ISC": (["ISC License"], [], ["ISC"]),
    "CC0-1.0": (["CC0", "CC0 1.0 Universal"], [], ["CC0-1.0"]),
    "Unlicense": (["Unlicense"], [], ["Unlicense"]),
    "CC-BY-4.0": (["CC BY", "Creative Commons Attribution"], ["4.0"], ["CC-BY-4.0"]),
    "CC-BY-SA-4.0": (["CC BY-SA", "Creative Commons Attribution-ShareAlike"], ["4.0"], ["CC-BY-SA-4.0"]),
    "CC-BY-NC-4.0": (["CC BY-NC", "Creative Commons Attribution-NonCommercial"], ["4.0"], ["CC-BY-NC-4.0"]),
    "reserved": ([], [], []),
}
#: What licences themselves say.
BODIES = {
    "BSD": ["Redistribution and use in source and binary forms"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "ISC": ["Permission to use, copy, modify, distribute this software for any purpose"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "reserved": ["All rights reserved"],
}
#: Ways to write a name with its version, and sentences that grant a licence.
VERSIONED = ["{name}, version {v}", "{name} v{v}", "{name} {v}", "version {v} of the {name}"]
GRANTS = ["{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under the terms of the {}."]
#: Words too common to tell anything, and those that only link a name with its version.
COMMON = "a all an and any are as at be by for from if in into is it may of on or the this that to with without you".split()
LINKING = {"version", "of", "the"}
_WORD = r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"


def own_words(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def full_names(family: str) -> list[str]:
    """The family's names with their versions, in every way to write them."""
    names, versions, _ = NAMES[family]
    return [how.format(name=n, v=v) for n in names for v in versions for how in VERSIONED] if versions else names


def statements(family: str) -> list[str]:
    """Sentences that grant or refuse this licence."""
    return ([how.format(name) for name in full_names(family) for how in GRANTS] + [f"SPDX-License-Identifier: {x}" for x in NAMES[family][2]]
            + [how.format(x) for x in NAMES[family][2] if x[-1].isdigit() for how in GRANTS] + BODIES.get(family, []))


def templates(family: str) -> list[list[str]]:
    """Sets of words that confirm the family."""
    ids = [x if re.search(r"\d", x) else f"SPDX-License-Identifier: {x}" for x in NAMES[family][2]]
    named = {tuple(sorted(set(own_words(x)) - LINKING)) for x in full_names(family) + ids}
    return [*map(list, sorted(named)), *(sorted(set(own_words(x))) for x in BODIES.get(family, []))]


CLASSES = [*NAMES, "none"]
#: Lines that state no licence; with them a corpus of licence lines alone still has examples of "none".
OTHER_LINES = ["The bridge was closed for repairs in the spring.", "She opened the letter and read it twice.", "Click here to see all results.",
               "Version 2 of the timetable starts on Monday.", "Heat the oil, then add the onions.", "Members of the public may attend the meeting."]
#: Lines that may state a licence, and so are no examples of lines that state none.
GRANTING = ("licen[sc]|rights reserved|copyright|permission (?:is hereby|to use)|redistribution and use|unencumbered software|creative commons|cc0|cc by"
            r"|gplv?\d?\b|\bmpl\b|mozilla|\bapache\b|\bbsd\b")
#: Total weight of a family's statements, and at most of all lines that state no licence.
FAMILY_WEIGHT, OTHERS_WEIGHT = 300.0, 2000.0
#: Share of the lines that state no licence which may exceed the cut.
ABOVE_CUT = 1 / 2000
#: Share of a template's words that a line must hold: all of a name's, all but one of a long sentence's.
LEAST_OVERLAP = 0.9


def words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(f"({_WORD})"), F.lit(1))


def terms(words: Column) -> Column:
    """Words and pairs of neighbouring words, common words left out."""
    words = F.filter(words, lambda w: ~w.isin(COMMON))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, pairs)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def lines(docs: DataFrame, text_col: str) -> DataFrame:
    carried = [c for c in docs.columns if c != text_col]
    return (docs.select(F.struct(*carried).alias("row"), F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("line_no", "line"))
            .where("line != ''").withColumn("words", words(F.col("line"))))


@dataclass
class Model:
    """Weights per term (one per class), the classes' intercepts, and the least probability of a licence that counts."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    cut: float

    def telling_words(self) -> list[str]:
        """Words without any of which a line is "none", whatever else it holds.

        The others are those that together cannot lift all families over "none".
        """
        terms = {t: np.maximum(0, np.array(w[:-1]) - w[-1]) for t, w in self.weights.items()}
        start, others = np.array(self.intercepts[:-1]) - self.intercepts[-1], set()
        words = {w: max(terms[t].max() for t in terms if w in t.split()) for t in terms for w in t.split()}
        for word in sorted(words, key=lambda w: (words[w], w)):
            trial = others | {word}
            if np.exp(start + sum(m for t, m in terms.items() if trial.issuperset(t.split()))).sum() < 1:
                others = trial
        return sorted(words.keys() - others)

    def probabilities(self, words: Column) -> Column:
        """Probability of each class for a line with these words."""
        known = F.array(*map(F.lit, self.weights))
        table = F.create_map(*(x for t, w in self.weights.items() for x in (F.lit(t), F.array(*map(F.lit, w)))))
        start = F.array(*map(F.lit, self.intercepts))
        score = F.aggregate(F.array_intersect(terms(words), known), start, lambda sums, t: F.zip_with(sums, F.element_at(table, t), lambda a, b: a + b))
        share = lambda powers: bound(F.aggregate(powers, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(powers, lambda p: p / total))
        return bound(F.transform(score, F.exp), share)


def fit(docs: DataFrame, text_col: str = "text") -> Model:
    """Train on the known statements and on all lines of ``docs`` that grant nothing."""
    spark = docs.sparkSession
    stated = {family: list(dict.fromkeys(statements(family))) for family in NAMES}
    telling = [[w for w in own_words(x) if w not in COMMON] for family in stated for x in stated[family]]
    vocabulary = sorted({t for w in telling for t in (*w, *map(" ".join, zip(w, w[1:])))})
    other = lines(docs, text_col).where(~F.lower("line").rlike(GRANTING))
    own = F.when(F.arrays_overlap("words", F.array(*map(F.lit, sorted({w for t in vocabulary for w in t.split()})))),
                 F.array_sort(F.array_distinct(F.filter(terms(F.col("words")), lambda t: t.isin(vocabulary))))).otherwise(F.array().cast("array<string>"))
    # Lines with the same known terms are one example that weighs as much as all of them.
    kinds = written(other.groupBy(own.alias("terms")).agg(F.count("*").alias("n")), "licence-lines")
    every = kinds.agg(F.sum("n")).first()[0] or 0
    others = kinds.select(F.lit(len(CLASSES) - 1).cast("double").alias("label"), "terms", (F.col("n") * F.lit(min(1.0, OTHERS_WEIGHT / max(1, every)))).alias("weight"), "n")
    stated_lines = [(i, x, FAMILY_WEIGHT / len(stated[c])) for i, c in enumerate(stated) for x in stated[c]] + [(len(CLASSES) - 1, x, 1.0) for x in OTHER_LINES]
    known = (spark.createDataFrame([(float(i), own_words(x), weight) for i, x, weight in stated_lines], "label double, words array<string>, weight double")
             .select("label", terms(F.col("words")).alias("terms"), "weight", F.lit(0).cast("long").alias("n")))
    features = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    rows = features.transform(known.union(others)).select("label", "weight", "n", "features").cache()
    fitted = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60).fit(rows)
    licence = 1 - F.element_at(vector_to_array("probability"), -1)
    cut = fitted.transform(rows.where("n > 0")).agg(F.percentile(F.greatest(licence, F.lit(0.5)), F.lit(1 - ABOVE_CUT), F.col("n"))).first()[0]
    rows.unpersist()
    columns = fitted.coefficientMatrix.toArray().T
    return Model({t: w.tolist() for t, w in zip(vocabulary, columns) if w.any()}, fitted.interceptVector.toArray().tolist(), cut or 0.5)


def find_licences(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """One row per line that states a licence: the other columns of ``docs``, ``line_no``, ``family``, ``probability``, ``overlap``.

    ``probability`` is that of any licence.  Empty and null texts state nothing.  Columns named like a result are replaced.
    """
    docs = docs.drop("line_no", "family", "probability", "overlap")
    families = F.slice("p", 1, len(NAMES))
    likeliest = F.element_at(F.array(*map(F.lit, NAMES)), F.array_position(families, F.array_max(families)).cast("int"))
    found = (lines(docs, text_col).where(F.arrays_overlap("words", F.array(*map(F.lit, model.telling_words())))).withColumn("p", model.probabilities(F.col("words")))
             .where(F.element_at("p", -1) < 0.5).withColumn("probability", 1 - F.element_at("p", -1)).withColumn("best", likeliest))
    confirming = F.create_map(*(x for c in NAMES for x in (F.lit(c), F.array(*(F.array(*map(F.lit, t)) for t in templates(c))))))
    overlap = F.array_max(F.transform(F.element_at(confirming, F.col("best")), lambda t: F.size(F.array_intersect("words", t)) / F.size(t)))
    sure = (F.col("probability") >= model.cut) & (F.col("overlap") >= LEAST_OVERLAP)
    return found.withColumn("overlap", overlap).select(
        "row.*", "line_no", F.when(sure, F.col("best")).otherwise("unknown").alias("family"), "probability", "overlap")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document that states a licence, with the licence's family."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs, fit(docs))
