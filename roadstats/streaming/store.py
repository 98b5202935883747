"""Parquet tables that deliveries are added to, without touching what is stored.

Every delivery becomes new files, so a small one writes little however large
the table is, and a run that stops at any point leaves all earlier rows in
place.  Readers choose what counts, such as the latest version of a key, so a
delivery that is added twice changes no result.

Tables from which only some keys are read back are partitioned by
``key_bucket``, a hash of a key column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "key_bucket"


def bucket_of(*columns: str, buckets: int) -> Column:
    """Stable hash bucket in ``[0, buckets)`` of the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows, or none if nothing was written yet."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append(rows: DataFrame, path: str, part: str | None = None) -> None:
    """Add ``rows`` as new files, partitioned by the column ``part``.

    Rebalancing lets adaptive execution write each partition from few tasks
    (few files), while splitting one that a hot key has made large.
    """
    if part is None:
        rows.write.mode("append").parquet(path)
    else:
        rows.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(path)


def parts_of(rows: DataFrame, part: str) -> list:
    """The distinct values of a partition column; few by design, so safe to collect."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def append_new(rows: DataFrame, path: str, identity: list[str], part: str) -> list:
    """Append the rows whose ``identity`` (NULL equal to NULL) the table lacks; returns the partitions looked at.

    Equal rows share a partition, so only the partitions present in ``rows``
    are read back, and of those only the identity columns.
    """
    rows = rows.dropDuplicates(identity).persist()
    try:
        parts = parts_of(rows, part)
        if parts:
            stored = read_store(rows.sparkSession, path, rows.schema).where(F.col(part).isin(parts)).select(part, *identity)
            same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in stored.columns])
            append(rows.join(stored, same, "left_anti"), path, part)
        return parts
    finally:
        rows.unpersist()
