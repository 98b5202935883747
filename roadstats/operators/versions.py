"""Current version per key and exact-repeat handling.

Deliveries re-send a key with a newer ``LOAD_TS``; only the latest delivery is
current.  ``latest_per_key`` keeps one row per key with a ``row_number``
window filtered to 1, which Catalyst turns into a partial ``WindowGroupLimit``
before the shuffle, so every map task first drops superseded versions it
holds itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: tuple[str, ...] | list[str], order_col: str = "LOAD_TS") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are exact repeats in the crash feed,
    so which of them survives does not matter, and columns that a query does
    not use are never read.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc_nulls_last())
    return (df.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed, comparing every column with NULL equal to NULL."""
    return df.dropDuplicates()
