"""Join operators that keep fan-out and theta joins from growing with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_per_key(df: DataFrame, key: tuple[str, ...] | list[str], name: str) -> DataFrame:
    """One row per key with the number of rows of ``df`` holding it.

    Grouping on exactly the join key leaves the result hash-partitioned on it,
    so the join that follows does not shuffle this side again.
    """
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def count_pairs(labelled: DataFrame, others: list[DataFrame], key: tuple[str, ...] | list[str],
                by: list[str], out: str, nonnull: str | None = None) -> DataFrame:
    """Rows an inner join of ``labelled`` with every frame of ``others`` on ``key`` would give, per ``by``.

    Equivalent to ``labelled.join(o1, key).join(o2, key)...groupBy(by).count()``
    but each frame in ``others`` is first collapsed to one row per key with
    its row count, and the pair count is the product of the counts.  A key
    repeated m times on one side and n times on another costs m + 1 rows, not
    m * n, so one hot key cannot blow up the join.  With ``nonnull`` the
    measure counts only pairs where that column is not NULL (as
    ``count(column)`` would), while the NULL group still appears with 0.
    """
    key = list(key)
    joined = labelled.select(*key, *by)
    weight: Column = F.lit(1).cast("long")
    for i, other in enumerate(others):
        name = f"_n{i}"
        joined = joined.join(rows_per_key(other.select(*key), key, name), key)
        weight = weight * F.col(name)
    if nonnull is not None:
        weight = F.when(F.col(nonnull).isNotNull(), weight).otherwise(F.lit(0).cast("long"))
    return joined.groupBy(*by).agg(F.sum(weight).alias(out))


def semi_join_all_keys_differ(left: DataFrame, right: DataFrame, first: str, second: str) -> DataFrame:
    """Rows of ``left`` for which some row of ``right`` differs in ``first`` and in ``second``.

    This is ``left SEMI JOIN right ON l.first != r.first AND l.second != r.second``
    without comparing every left row with every right row.  From the distinct
    non-NULL pairs of ``right`` at most six witnesses are chosen such that a
    matching pair exists iff a matching witness exists:

    * ``p``: the smallest pair;
    * among pairs whose ``first`` differs from ``p``: those with the smallest
      and the greatest ``second``;
    * among pairs whose ``second`` differs from ``p``: those with the smallest
      and the greatest ``first``;
    * one pair differing from ``p`` in both.

    A row equal to ``p`` in neither part matches ``p``.  A row sharing ``p``'s
    ``first`` needs a pair with another ``first`` and a ``second`` unlike its
    own; if any exists, one of the two extremes is one.  The other cases are
    symmetric.  The witnesses come from one global aggregate, so at most six
    rows are broadcast whatever the size of ``right``, and ``left`` is
    filtered where it lies, with no shuffle of its own.
    """
    pairs = (right.where(F.col(first).isNotNull() & F.col(second).isNotNull())
             .select(F.col(first).alias("_a"), F.col(second).alias("_b")))
    anchor = pairs.agg(F.min(F.struct("_a", "_b")).alias("p")).scalar()
    # The comparisons with the anchor sit in a projection, not inside the
    # aggregate functions, so inputs built from non-deterministic plans
    # (a round-robin repartition, say) are accepted too.
    flagged = pairs.select("_a", "_b", (F.col("_a") != anchor.getField("_a")).alias("_da"),
                           (F.col("_b") != anchor.getField("_b")).alias("_db"))
    diff_a, diff_b = F.col("_da"), F.col("_db")
    ab = F.struct("_a", "_b")
    ba = F.struct("_b", "_a")
    candidates = flagged.agg(
        F.min(ab).alias("w0"),
        F.min(F.when(diff_a, ba)).alias("w1"), F.max(F.when(diff_a, ba)).alias("w2"),
        F.min(F.when(diff_b, ab)).alias("w3"), F.max(F.when(diff_b, ab)).alias("w4"),
        F.min(F.when(diff_a & diff_b, ab)).alias("w5"),
    ).select(F.array(*(F.struct(F.col(f"w{i}._a").alias("_a"), F.col(f"w{i}._b").alias("_b"))
                       for i in range(6))).alias("w"))
    witnesses = (candidates.select(F.explode("w").alias("w"))
                 .select(F.col("w._a").alias("_wa"), F.col("w._b").alias("_wb"))
                 .where(F.col("_wa").isNotNull()))
    condition = (left[first] != witnesses["_wa"]) & (left[second] != witnesses["_wb"])
    return left.join(F.broadcast(witnesses), condition, "left_semi")
