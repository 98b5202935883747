"""Writers for analysis results."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("csv", "parquet")


def write_result(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = True) -> None:
    """Write ``df`` to the folder ``path``, replacing an earlier result.

    CSV gets a header row; labels containing commas are quoted and outer
    spaces are kept.  ``single_file`` coalesces to one part file, which suits
    the small ranked and scalar results; large listings should pass False
    so every task writes its own part.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        if len(df.columns) == 1:  # a NULL alone on its line would be an empty line, which readers skip
            writer = writer.option("nullValue", '""')
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.parquet(path)


def read_result(spark, path: str, fmt: str = "csv") -> DataFrame:
    """Read back a result written by ``write_result`` (CSV values as text)."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    return spark.read.parquet(path)
