"""Results that are easy to lose: NULL labels, corrected rows, empty texts, ends of long chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstats.operators.components import connected_components
from roadstats.operators.quality import write_checked
from roadstats.sources.sinks import read_result, write_result


def test_null_alone_in_a_csv_result_is_kept(spark, scratch):
    df = spark.createDataFrame([("A",), (None,), ("B",)], "VEH_MAKE_ID string")
    write_result(df, f"{scratch}/makes")
    assert read_result(spark, f"{scratch}/makes").count() == 3


def test_checked_rows_replace_those_of_an_earlier_run(spark, scratch):
    for reason in ("bad", "none"):
        write_checked(spark.createDataFrame([(1,)], "a int"), F.lit(reason), "reason", f"{scratch}/checked")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/checked").collect()] == [(1, "none")]


def test_long_chain_is_one_component(spark):
    ids = [0, *range(2, 500), 1]
    links = [(i, n) for n in range(len(ids) - 1) for i in ids[n:n + 2]]
    labels = connected_components(spark.createDataFrame(links, "crash long, vin long"), "crash", "vin")
    assert labels.select("label").distinct().count() == 1 and labels.count() == 500
