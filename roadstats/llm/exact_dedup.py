"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after every run of white space is
replaced by one space.  Most texts are alone with their length and first
characters, so only those that are not have their whole content hashed.
Everything is DataFrame functions.  The groups are counted with map-side
aggregates, never gathered, so one text may repeat any number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import WHITE_SPACE, read, text_or_empty, written

PREFIX_CHARS = 64
#: Bits that mark shared lengths and prefixes, 64 in a row of the table that is broadcast (at most 524,288 rows).
MARKS = 1 << 25


def normalised(text: str | Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, " ")


def with_shared_marks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``shared``: true where another row has the same ``size`` and ``prefix``.

    Keys are marked by one bit each.  Where two keys fall on one bit, a row can
    be marked though it is alone; no shared one is ever missed.
    """
    bit = F.pmod(F.xxhash64("size", "prefix"), F.lit(MARKS))
    marks = (rows.groupBy("size", "prefix").agg(F.count("*").alias("n")).where("n > 1").select(bit.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("mark")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")))
    return (rows.withColumn("bit", bit).join(F.broadcast(marks), F.shiftright("bit", 6) == F.col("mark"), "left")
            .withColumn("shared", F.coalesce(F.getbit("bits", (F.col("bit") % 64).cast("int")) == 1, F.lit(False))))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id stays.  Rows that repeat an id
    with the same text are copies of one another: one of them stays.  A null
    id sorts last.  Empty and null texts are equal.  Other columns pass
    through; those named like a result column are replaced.
    """
    carried = [c for c in docs.columns if c not in (text_col, "keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*carried).alias("row"), normalised(text_col).alias("content"))
    rows = rows.select("row", "content", F.length("content").alias("size"),
                       F.xxhash64(F.substring("content", 1, PREFIX_CHARS)).alias("prefix"))
    hashed = written(with_shared_marks(rows).select("row", F.when(F.col("shared"), F.sha2("content", 256)).alias("full"),
                                                    F.monotonically_increasing_id().alias("nth")), "exact-dedup")
    order = F.struct(F.col(f"row.{id_col}").isNull().alias("last"), F.col(f"row.{id_col}").alias("id"), "nth")
    groups = (hashed.where("full is not null").groupBy("full")
              .agg(F.min(order).alias("first"), F.count("*").alias("n")))
    single = hashed.where("full is null").select(
        "row.*", F.col(f"row.{id_col}").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return single.unionByName(hashed.join(groups, "full").select(
        "row.*", F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("nth") == F.col("first.nth")).alias("kept")))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text, and the digest of that text."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(normalised("text"), 256).alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
