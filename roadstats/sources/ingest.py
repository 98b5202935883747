"""Loading delivered extracts into curated Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.sources.tables import TABLE_NAMES, conform, read_table


def ingest_extracts(spark: SparkSession, source: str, destination: str, fmt: str = "parquet",
                    tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Load each extract of ``source`` by column name with declared types into ``destination/<name>``.

    No row is dropped, cleaned or merged; a missing column raises.  Returns one row per table with
    the number of rows written, read back from the written Parquet footers.
    """
    counts = []
    for name in tables:
        out = f"{destination}/{name}"
        table = conform(spark.read.parquet(f"{source}/{name}.parquet"), name) if fmt == "parquet" else read_table(spark, source, name, fmt)
        table.write.mode("overwrite").parquet(out)
        counts.append((name, spark.read.parquet(out).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


CRASH_EXTRACT_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLE_NAMES)
