"""A hidden Markov language model that scores texts.

Tokens are lower-cased (A-Z) words and an end after every text.  The model
has ``STATES`` latent states.  The ``SYMBOLS`` most frequent words have a
probability of their own in each state; all other words share one symbol,
within which a word counts by its frequency, and unseen words by one more.

Word counts cover every training text.  Baum-Welch runs over all of them in
``SLICES`` parts, the expected counts of each part being summed across
partitions before the model is updated.  A text's score is the exact
likelihood, from the scaled forward recursion.

At most ``LOOKUP`` frequent words are sent to the tasks; the few tokens beyond
them find their counts through a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read, written
from roadstats.llm.words import slices
from roadstats.session import new_run_dir

STATES = 8
SYMBOLS = 1 << 15
LOOKUP = 1 << 18
SLICES = 8
ROUNDS = 2
END = np.uint64(0xE0D)
TOKENS_AT_ONCE = 1 << 19
TINY = 1e-30


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from_row, to_row, token hashes, first token of each row and the end)`` of slices of a text column."""
    for a, b, w in slices(texts, "lower"):
        yield a, b, np.insert(w.hashes, w.first[1:], END), w.first + np.arange(len(w.first))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, c)``: how often each token occurs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [t for _, _, t, _ in tokens(batch.column(0))]
            word, c = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(c)], ["word", "c"])

    return texts.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Lookup:
    """Counts of frequent words, sorted by hash, and the symbol of each: its own, or the one for all other words."""

    word: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    other: int

    @classmethod
    def of(cls, counts: pd.DataFrame) -> Lookup:
        counts = counts.sort_values(["c", "word"], ascending=False)
        other = min(SYMBOLS, len(counts))
        symbol = np.minimum(np.arange(len(counts)), other)
        word = counts["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(word)
        return cls(word[order], counts["c"].to_numpy(np.int64)[order], symbol[order].astype(np.int32), other)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and counts of words; the count is -1 where it has to be looked up elsewhere."""
        distinct, which = np.unique(words, return_inverse=True)
        if not len(self.word):
            return np.full(len(words), self.other, np.int32), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.word, distinct), len(self.word) - 1)
        known = self.word[at] == distinct
        return np.where(known, self.symbol[at], self.other).astype(np.int32)[which], np.where(known, self.count[at], -1)[which]


def encode(docs: DataFrame, lookup: Lookup) -> DataFrame:
    """``(id, slice, text)`` rows as symbols, with log10 sums of the counts that are known here and the words that are not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, first in tokens(batch.column(2)):
                symbol, count = lookup.find(words)
                total = lambda x: np.add.reduceat(x, first[:-1])
                log = np.log10(np.maximum(count, 0) + 1.0)
                rest = count < 0
                rest_first = np.concatenate(([0], np.cumsum(rest)))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(np.diff(first)), pa.array(total((count > 0).astype(np.int64))),
                     pa.array(total(log)), pa.array(total(np.where(symbol == lookup.other, log, 0.0))), pa.array(total((symbol == lookup.other).astype(np.int64))),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(symbol)),
                     pa.ListArray.from_arrays(pa.array(rest_first), pa.array(words[rest].view(np.int64)))], names)

    names = ["id", "slice", "n_tokens", "n_known", "log_counts", "log_other", "n_other", "symbols", "rest"]
    return docs.mapInArrow(run, "id long, slice int, n_tokens long, n_known long, log_counts double, log_other double, n_other long, "
                                "symbols array<int>, rest array<long>")


@dataclass
class Model:
    """Start, transition and emission probabilities; emissions have one row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, usual: np.ndarray) -> Model:
        """From expected counts laid out as start, transitions, emissions; ``usual`` are the symbols' overall shares."""
        k = STATES
        start, move, emit = counts[:k] + 1, counts[k:k + k * k].reshape(k, k) + 0.1, counts[k + k * k:].reshape(-1, k)
        emit = emit + 100 * usual[:, None]
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def forward(self, symbols: np.ndarray, first: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list, np.ndarray]:
        """Natural log-likelihood of each sequence, all sequences moving on together, longest first."""
        n = np.diff(first)
        order = np.argsort(-n, kind="stable")
        start, n = first[:-1][order], n[order]
        going = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0))
        found, steps, state = np.zeros(len(n)), [], None
        for t, m in enumerate(going):
            state = (self.start if t == 0 else state[:m] @ self.move) * self.emit[symbols[start[:m] + t]]
            scale = state.sum(axis=1) + TINY
            state /= scale[:, None]
            found[:m] += np.log(scale)
            if keep:
                steps.append((state, scale))
        out = np.empty(len(n))
        out[order] = found
        return out, steps, start

    def expected(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected counts of one set of sequences, laid out as for ``of``."""
        _, steps, start = self.forward(symbols, first, keep=True)
        share = np.zeros((len(symbols), STATES))
        moves, after = np.zeros((STATES, STATES)), np.ones((0, STATES))
        for t in range(len(steps) - 1, -1, -1):
            state, scale = steps[t]
            back = np.ones_like(state)
            back[:len(after)] = after @ self.move.T
            moves += state[:len(after)].T @ after
            share[start[:len(state)] + t] = state * back
            after = self.emit[symbols[start[:len(state)] + t]] * back / scale[:, None]
        emit = np.stack([np.bincount(symbols, share[:, z], len(self.emit)) for z in range(STATES)], axis=1)
        return np.concatenate([share[first[:-1]].sum(axis=0), (moves * self.move).ravel(), emit.ravel()])


def _sequences(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols and bounds of groups of sequences of similar length."""
    first, flat = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy()
    order = np.argsort(-np.diff(first), kind="stable")
    n = np.diff(first)[order]
    group = (np.cumsum(n) - n) // TOKENS_AT_ONCE
    for g in np.unique(group):
        own = order[group == g]
        length = np.diff(first)[own]
        bounds = np.concatenate(([0], np.cumsum(length)))
        yield flat[np.repeat(first[own] - bounds[:-1], length) + np.arange(bounds[-1])], bounds


def train(encoded: DataFrame, usual: np.ndarray) -> Model:
    """Baum-Welch over the slices of encoded texts; the first one starts from texts grouped by their commonest symbol."""
    size = STATES + STATES * STATES + len(usual) * STATES

    def expect(model: Model | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for symbols, first in _sequences(batch.column(0)):
                    if model:
                        total += model.expected(symbols, first)
                        continue
                    top = np.array([np.bincount(symbols[a:b - 1]).argmax() if b - a > 1 else 0 for a, b in zip(first[:-1], first[1:])], np.int64) % STATES
                    state = np.repeat(top, np.diff(first))
                    total[:STATES] += np.bincount(top, minlength=STATES)
                    total[STATES:STATES + STATES ** 2] += (np.eye(STATES) * np.bincount(state, minlength=STATES)).ravel()
                    total[STATES + STATES ** 2:] += np.bincount(symbols * STATES + state, minlength=len(usual) * STATES)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])
        return run

    def gather(part: int, model: Model | None) -> np.ndarray:
        found = (encoded.where(F.col("slice") == part).select("symbols").mapInArrow(expect(model), "at long, n double")
                 .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
        total = np.zeros(size)
        total[found["at"].to_numpy()] = found["n"].to_numpy()
        return total

    counts = gather(0, None)
    model = Model.of(counts, usual)
    for round_no in range(ROUNDS):
        counts = counts * 0.0 if round_no else counts
        for part in range(SLICES):
            counts = counts * (1.0 if round_no else 0.5) + gather(part, model)
            if not round_no or part == SLICES - 1:
                model = Model.of(counts, usual)
    return model


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under single word frequencies.

    Learns from the rows where the column ``held_out`` is false.  Null and
    empty texts are a lone end.  Rows with equal ids are scored on their own.
    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    part = F.when(F.col(held_out), SLICES).otherwise(F.pmod(F.xxhash64(id_col), F.lit(SLICES))).cast("int")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), part.alias("slice"), F.col(text_col).alias("text"))
    counts = written(count_tokens(rows.where(F.col("slice") < SLICES)), "word-counts")
    by_count = counts.groupBy("c").agg(F.count("*").alias("n")).toArrow().to_pandas().sort_values("c", ascending=False)
    train_tokens, distinct = int((by_count["c"] * by_count["n"]).sum()), int(by_count["n"].sum())
    fits = by_count["c"][by_count["n"].cumsum() <= LOOKUP]
    lookup = Lookup.of(counts.where(F.col("c") >= int(fits.min() if len(fits) else 1 << 62)).toArrow().to_pandas())
    own = lookup.symbol < lookup.other
    usual = np.zeros(lookup.other + 1)
    usual[lookup.symbol[own]] = lookup.count[own]
    others = train_tokens - int(usual.sum()) + distinct - int(own.sum()) + 1
    usual[-1] = others
    path = new_run_dir(spark, "encoded")
    encoded = encode(rows, lookup)
    encoded.write.partitionBy("slice").parquet(path)
    encoded = spark.read.schema(encoded.schema).parquet(path)
    model = train(encoded, usual / usual.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            found = model.forward(column.values.to_numpy(), column.offsets.to_numpy().astype(np.int64))[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*names, "forward"])

    names = ["nth", "id", "slice", "n_tokens", "n_known", "log_counts", "log_other", "n_other", "rest"]
    schema = "nth long, id long, slice int, n_tokens long, n_known long, log_counts double, log_other double, n_other long, rest array<long>, forward double"
    scored = written(encoded.withColumn("nth", F.monotonically_increasing_id()).select(*names, "symbols").mapInArrow(score, schema), "scores")
    rest = (scored.select("nth", F.explode("rest").alias("word")).join(counts, "word")
            .groupBy("nth").agg(F.sum(F.log10(F.col("c") + 1)).alias("log_rest"), F.count("*").alias("known_rest")))
    extra = F.coalesce("log_rest", F.lit(0.0))
    return scored.join(rest, "nth", "left").select(
        F.col("id").alias(id_col), (F.col("slice") == SLICES).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known_rest", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + extra - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("forward") + F.col("log_other") + extra - F.col("n_other") * float(np.log10(others))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2), "held")
