"""Ranking, top-k and frequent-value operators.

All rankings here run on already-aggregated rows (one row per label), so the
global window sees one row per group, never the raw table.  Filters on
``rank`` use integer literals so Catalyst can insert a ``WindowGroupLimit``
that trims every partition before the single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, label: str | None) -> list[Column]:
    order = [F.col(measure).desc_nulls_last()]
    if label is not None:
        order.append(F.col(label).asc_nulls_last())
    return order


def top_k(df: DataFrame, measure: str, k: int, label: str, position: str | None = None) -> DataFrame:
    """At most ``k`` rows by ``measure`` descending; ties broken by ``label`` ascending, NULL last.

    Without ``position`` this plans as a distributed ``TakeOrderedAndProject``.
    With ``position`` a ``row_number`` column (1-based) is added.
    """
    k = positive_int(k, "k")
    if position is None:
        return df.orderBy(*_order(measure, label)).limit(k)
    w = Window.orderBy(*_order(measure, label))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def with_rank(df: DataFrame, measure: str, rank_col: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add a ``rank`` (ties share, gaps follow) by ``measure`` descending, NULLs last."""
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w))


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better; ties share a rank, so more than ``k`` rows may return."""
    k = positive_int(k, "k")
    return with_rank(df, measure, rank_col).where(F.col(rank_col) <= k)


def rank_band(df: DataFrame, measure: str, low: int, high: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank lies in ``[low, high]``; ties can widen or empty the band."""
    low, high = positive_int(low, "low"), positive_int(high, "high")
    return with_rank(df, measure, rank_col).where(F.col(rank_col).between(low, high))


def top_per_group(df: DataFrame, group: list[str], measure: str, rank_col: str = "rank") -> DataFrame:
    """Every row whose ``measure`` is the highest within its group, ties kept."""
    return with_rank(df, measure, rank_col, partition_by=group).where(F.col(rank_col) == 1)


def frequent_values(df: DataFrame, column: str, k: int, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-NULL values of ``column`` (minus ``exclude``) ranked ``k`` or better by row count.

    The result has one row per kept value, so it is at most the number of
    distinct values with rank <= k: ties can widen it but it never grows with
    the table's row count.
    """
    counted = (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*exclude))
               .groupBy(column).agg(F.count(column).alias("_n")))
    return top_k_with_ties(counted, "_n", k, "_rank").select(column)


def frequent_combinations(df: DataFrame, limits: dict[str, int], exclude: tuple[str, ...] = ()) -> DataFrame:
    """Combinations of values in which each column's value is among its most frequent ones, ties kept.

    ``limits`` gives the lowest rank kept per column.  NULL and ``exclude``
    are never kept or ranked.  ``df`` is scanned and counted once; the ranks
    come from windows over the distinct combinations.
    """
    columns = list(limits)
    counted = df.groupBy(*columns).agg(F.count("*").alias("_n"))
    keep = F.lit(True)
    for column in columns:
        usable = F.col(column).isNotNull() & ~F.col(column).isin(*exclude)
        own = Window.partitionBy(column)
        one_each = F.row_number().over(own.orderBy(*[c for c in columns if c != column], "_n")) == 1
        counted = (counted.withColumn(f"_total_{column}", F.sum("_n").over(own))
                   .withColumn(f"_value_{column}", (usable & one_each).cast("int")))
        ahead = Window.orderBy(F.col(f"_total_{column}").desc()).rangeBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn(f"_rank_{column}", F.coalesce(F.sum(f"_value_{column}").over(ahead), F.lit(0)) + 1)
        keep = keep & usable & (F.col(f"_rank_{column}") <= positive_int(limits[column], column))
    return counted.where(keep).select(*columns)


def keep_frequent(df: DataFrame, column: str, k: int, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``k`` most frequent values, ties included.

    A semi join, not a collected list: adaptive execution broadcasts the kept
    values once their measured size is below the broadcast threshold and falls
    back to a shuffle join beyond it.
    """
    return df.join(frequent_values(df, column, k, exclude), column, "left_semi")


def positive_int(value, name: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an integer, got {value!r}")
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value
