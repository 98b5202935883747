"""Quality grades by ordinal regression on graded ratings.

The ratings order documents by grade: 0 for harmful text, 1 for junk, 2 for
good text.  One weight per hashed text feature gives a document's
score ``s``; ordered thresholds ``t1 < t2`` turn it into the probabilities
``P(grade >= k) = sigmoid(s - tk)`` (a cumulative-link model).  A document is
kept when grade 2 is at least as likely as not.

Features are the distinct words of the whole text, ignoring case and
punctuation after them, the distinct mixtures of punctuation within words,
whether words are written in capitals, and whether a word stands three times
in a row.  Only features that are clearly more or less frequent in some grade
get a weight.

The model is fitted on at most about ``SAMPLE`` rated documents, picked by a
hash of their id.  Each round trains one model per fold where its rows are,
and averages them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read, written
from roadstats.llm.words import _BYTE_CODE, _PUNCTUATION, document_of_word, mix, slices

SAMPLE = 20_000
FOLDS = 8
ROUNDS = 3
EPOCHS = 6
LEAST_DOCUMENTS = 3
LEAST_DEVIATION = 3.0
GRADES = 3

_PUNCTUATION_CODE = np.where(_PUNCTUATION, _BYTE_CODE, np.uint64(0))
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_IN_CAPITALS, _REPEATED = np.uint64(1), np.uint64(2)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(document, feature, documents)`` for slices of a text column: each distinct feature of each document."""
    for _, _, w in slices(texts, "loose"):
        doc = document_of_word(w)
        marks = np.concatenate(([np.uint64(0)], np.cumsum(_PUNCTUATION_CODE[w.data])))
        marks = marks[w.end] - marks[w.start]
        capitals = np.concatenate(([0], np.cumsum(_UPPER[w.data])))
        shouted = capitals[w.end] - capitals[w.start] >= np.maximum(2, (w.end - w.start) // 2)
        again = np.zeros(len(doc), bool)
        again[2:] = (w.hashes[2:] == w.hashes[1:-1]) & (w.hashes[2:] == w.hashes[:-2]) & (doc[2:] == doc[:-2])
        doc = np.concatenate([doc, doc[marks != 0], doc[shouted], doc[again]])
        feature = np.concatenate([w.hashes, mix(marks[marks != 0]), np.full(shouted.sum(), _IN_CAPITALS), np.full(again.sum(), _REPEATED)])
        order = np.lexsort((feature, doc))
        doc, feature = doc[order], feature[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
        yield doc[new], feature[new], len(w.first) - 1


@dataclass
class Model:
    """Weights of known features (sorted by hash) and the thresholds between grades."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 on, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))

    def place(self, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which features are known, and the places of those in ``weights``."""
        if not len(self.known):
            return np.zeros(len(feature), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, feature), len(self.known) - 1)
        found = self.known[at] == feature
        return found, at[found]


def learn(model: Model, rows: list[np.ndarray], grades: np.ndarray, epochs: int, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Adaptive stochastic ascent of the log-likelihood; rows hold places in ``model.weights``."""
    w, t = model.weights.astype(np.float64), model.thresholds.astype(np.float64)
    seen_w, seen_t = np.full(len(w), 1.0), np.full(len(t), 10.0)
    order, gaps = np.random.default_rng(0), np.arange(len(t)) * 1e-3
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            x, y = rows[i], grades[i]
            p = np.concatenate(([1.0], 1 / (1 + np.exp(np.clip(t - w[x].sum(), -40, 40))), [0.0]))
            slope = 1 - p[y] - p[y + 1]
            seen_w[x] += slope * slope
            w[x] += rate * (slope / np.sqrt(seen_w[x]) - decay * w[x])
            change = np.zeros(len(t))
            between = max(p[y] - p[y + 1], 1e-6)
            if y > 0:
                change[y - 1] = -p[y] * (1 - p[y]) / between
            if y < len(t):
                change[y] = p[y + 1] * (1 - p[y + 1]) / between
            seen_t += change * change
            t += rate * change / np.sqrt(seen_t)
            t = np.maximum.accumulate(t - gaps) + gaps
    return Model(model.known, w, t)


def fit(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Model:
    """Fit on rated documents; ``ratings`` has the id and ``grade``.

    Of several ratings of a document the lowest counts; null ratings are
    ignored.  Without any ratings the model keeps everything.
    """
    rated = ratings.where(F.col("grade").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(round(share * (1 << 20))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for doc, feature, n in features(batch.column(3)):
                lists = pa.LargeListArray.from_arrays(np.searchsorted(doc, np.arange(n + 1)), pa.array(feature.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, n) for i in range(3)), lists.cast(pa.list_(pa.int64()))],
                                                 ["fold", "nth", "grade", "features"])
                at += n

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    nth = F.xxhash64("id", F.lit(1))
    rows = written(texts.join(chosen, "id").select(F.pmod(nth, F.lit(FOLDS)).alias("fold"), nth.alias("nth"), "grade", "text")
                   .mapInArrow(extract, "fold long, nth long, grade int, features array<long>"), "ratings")
    rated_rows = {r.grade: r["count"] for r in rows.groupBy("grade").count().collect()}
    shares = {g: n / sum(rated_rows.values()) for g, n in rated_rows.items()}
    differs = F.lit(False)
    for g, share in shares.items():
        differs |= F.abs(F.col(f"n{g}") - F.col("n") * share) > LEAST_DEVIATION * F.sqrt(F.col("n") * share * (1 - share))
    telling = (rows.select("grade", F.explode("features").alias("f")).groupBy("f")
               .agg(F.count("*").alias("n"), *(F.count_if(F.col("grade") == g).alias(f"n{g}") for g in shares))
               .where((F.col("n") >= LEAST_DOCUMENTS) & differs).select("f").toPandas())
    known = np.sort(telling["f"].to_numpy(np.int64).view(np.uint64))
    model = Model(known, np.zeros(len(known)), np.arange(1.0 - GRADES, 0.0))

    def trainer(start: Model) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def train(fold: pd.DataFrame) -> pd.DataFrame:
            fold = fold.sort_values(["nth", "grade"])
            places = [start.place(np.asarray(f, np.int64).view(np.uint64))[1] for f in fold["features"]]
            done = learn(start, places, fold["grade"].to_numpy(), EPOCHS)
            return pd.DataFrame({"n": [len(fold)], "weights": [done.weights.tobytes()], "thresholds": [done.thresholds.tolist()]})
        return train

    for _ in range(ROUNDS):
        parts = rows.groupBy("fold").applyInPandas(trainer(model), "n long, weights binary, thresholds array<double>").collect()
        if not parts:
            break
        share = np.array([p.n for p in parts]) / sum(p.n for p in parts)
        model = Model(known, share @ np.array([np.frombuffer(p.weights) for p in parts]), share @ np.array([p.thresholds for p in parts]))
    return model


def grade(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_harmless`` (grade 1 or more), ``p_good`` (grade 2) and ``kept``.

    Null and empty texts have no features and get the score 0.  Columns with
    the names of the results are replaced.
    """
    names = ["expected_grade", "p_harmless", "p_good", "kept"]
    docs = docs.drop(*names)
    columns = docs.columns
    place = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, feature, n in features(batch.column(place)):
                known, at = model.place(feature)
                found.append(np.bincount(doc[known], model.weights[at], n))
            p = model.at_least(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(p.sum(axis=1)), pa.array(p[:, 0]), pa.array(p[:, -1]), pa.array(p[:, -1] >= 0.5)], [*columns, *names])

    schema = docs.withColumns({n: F.lit(n == "kept") if n == "kept" else F.lit(0.0) for n in names}).schema
    return docs.mapInArrow(score, schema)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: toxic is 0, else bad quality 1 and good quality 2."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, its tail probabilities, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return grade(docs, fit(docs, ratings_from_labels(read(spark, folder, "labels")))).drop("text")
