"""Mixing sources to target weights with a curriculum that changes over training time.

Each source has a share of the mix and a schedule: its weight runs linearly
from ``start`` to ``end`` over training time 0..1.  The integral of the
schedule is the source's cumulative token demand.  A document's place in its
source's stream is a demand, and inverting the integral gives the time at
which the document is due; sorting by that time gives the training order.

Running totals within a source are taken in two steps (inside hash buckets,
then over buckets), so a source that holds a third of all rows is spread over
many tasks.  Only one row per source reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.tables import read, word_count

BUCKETS = 64
ROWS_PER_BUCKET = 50_000


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, no share above ``most`` times its size; the excess is shared again by weight."""
    found = [0.0] * len(sizes)
    free = {i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0}
    while free:
        unit = (total - sum(found[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            found[i] = most * sizes[i] if full else weights[i] * unit
        free = free - full if full else set()
    return found


def schedule_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0,
                 ramps: Sequence[tuple[float, float]] = ((2, 1), (1, 1), (1, 2)), id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_times``.

    Sources in code-point order, null last, take ``weights`` and ``ramps`` in
    turn.  ``volume`` is the size of the mix relative to the words given.
    ``mix_times`` holds the training time of each copy taken, empty where the
    mix leaves the row out; ``most`` bounds the copies.  Rows without words
    are never taken.  The order within a source is a hash of id and text, so
    reruns agree.  Columns of ``docs`` whose names start with ``mix_`` are dropped.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    rows = docs.withColumn("mix_size", word_count(text_col))
    totals = rows.groupBy(F.col(source_col).alias("s")).agg(F.sum("mix_size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.s is None, r.s or ""))
    turn = lambda values, i: values[i % len(values)]
    want = targets([r["size"] for r in totals], [turn(weights, i) for i in range(len(totals))],
                   volume * sum(r["size"] for r in totals), most)
    plan = docs.sparkSession.createDataFrame(
        [(r.s, r["size"], float(t), *map(float, turn(ramps, i))) for i, (r, t) in enumerate(zip(totals, want))],
        "mix_s string, mix_source_size long, mix_target double, mix_a double, mix_b double")
    buckets = max(BUCKETS, max((r.n for r in totals), default=0) // ROWS_PER_BUCKET)
    narrow = (rows.select(F.col(source_col).alias("s"), F.xxhash64(id_col, text_col).alias("h"), "mix_size")
              .withColumn("b", F.pmod("h", F.lit(buckets))))
    before = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    base = (narrow.groupBy("s", "b").agg(F.sum("mix_size").alias("n"))
            .select(F.col("s").alias("mix_of"), F.col("b").alias("mix_in"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_base")))
    inside = Window.partitionBy(source_col, "mix_b_no").orderBy("mix_h", F.col(id_col)).rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("mix_h", F.xxhash64(id_col, text_col)).withColumn("mix_b_no", F.pmod("mix_h", F.lit(buckets)))
              .withColumn("mix_inside", F.coalesce(F.sum("mix_size").over(inside), F.lit(0)))
              .join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("mix_s")))
              .join(base, F.col(source_col).eqNullSafe(F.col("mix_of")) & (F.col("mix_b_no") == F.col("mix_in"))))
    demand = lambda copy: (F.col("mix_base") + F.col("mix_inside") + copy * F.col("mix_source_size") + F.col("mix_size") / 2)
    a, b = F.col("mix_a"), F.col("mix_b")
    due = lambda d: F.when(a == b, d).otherwise((F.sqrt(a * a + (b - a) * (a + b) * d) - a) / (b - a))
    copies = F.sequence(F.lit(0), F.lit(max(0, -int(-most // 1) - 1)))
    times = F.transform(F.filter(copies, lambda c: (F.col("mix_size") > 0) & (demand(c) <= F.col("mix_target"))),
                        lambda c: due(demand(c) / F.col("mix_target")))
    return placed.select(*docs.columns, "mix_size", "mix_source_size", "mix_target", times.alias("mix_times"))


def training_order(scheduled: DataFrame) -> DataFrame:
    """One row per copy taken, range-sorted by the training time at which it is due."""
    columns = [c for c in scheduled.columns if not c.startswith("mix_")]
    return (scheduled.select(*columns, F.explode("mix_times").alias("mix_time"))
            .repartitionByRange("mix_time").sortWithinPartitions("mix_time").select(*columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, in the order in which documents are first due."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = schedule_mix(docs).withColumn("first", F.element_at(F.concat("mix_times", F.array(F.lit(2.0))), 1))
    return (mixed.repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id")
            .select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                    F.col("mix_target").alias("target"), (F.col("mix_size") * F.size("mix_times")).alias("taken"),
                    F.col("mix_times").alias("training_times")))
