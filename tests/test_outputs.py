"""Sinks, the batch report, extract ingest, approximations and clusters."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from roadstats.plans import domain
from roadstats.plans.report import plan_report, run_report
from roadstats.sources.ingest import ingest_extracts
from roadstats.sources.sinks import read_result, write_result
from roadstats.sources.tables import TABLE_NAMES, read_table, read_tables
from tests.conftest import data_folder


def test_csv_round_trip_keeps_commas_and_spaces(spark, scratch):
    df = spark.createDataFrame([("PASSENGER CAR, 4-DOOR", " Texas")], "a string, b string")
    for _ in range(2):
        write_result(df, f"{scratch}/out", "csv")
    back = read_result(spark, f"{scratch}/out", "csv").collect()
    assert [tuple(r) for r in back] == [("PASSENGER CAR, 4-DOOR", " Texas")]
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]) == 1
    write_result(df, f"{scratch}/pq", "parquet")
    assert [tuple(r) for r in read_result(spark, f"{scratch}/pq", "parquet").collect()] == [tuple(df.first())]


@pytest.mark.parametrize("request_, fmt", [({"no_such_analysis": {}}, "csv"),
                                           ({"get_crashes_with_high_deaths": {"n": "2"}}, "csv"),
                                           ({"get_crashes_with_high_deaths": {"k": 2}}, "csv"),
                                           (None, "json")])
def test_report_rejects_bad_requests_before_writing(spark, scratch, request_, fmt):
    tables = read_tables(spark, data_folder("sf0.001"))
    with pytest.raises(ValueError):
        run_report(spark, tables, f"{scratch}/report", fmt, request_)
    assert not os.path.exists(f"{scratch}/report")


def test_report_writes_every_analysis_in_both_formats(spark, scratch):
    tables = read_tables(spark, data_folder("sf0.001"))
    for fmt in ("csv", "parquet"):
        out = run_report(spark, tables, f"{scratch}/{fmt}", fmt).collect()
        assert {r.analysis for r in out} == set(plan_report())
        for r in out:
            assert read_result(spark, f"{scratch}/{fmt}/{r.analysis}", fmt).count() == r.rows_written
    one = run_report(spark, tables, f"{scratch}/one", "csv", {"get_top_vehicle_injuries": {"low": 1, "high": 2}})
    assert [r.analysis for r in one.collect()] == ["get_top_vehicle_injuries"]


def test_ingest_binds_csv_by_name(spark, scratch):
    src = data_folder("sf0.001")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        reordered = df.select(*reversed(df.columns)).withColumn("EXTRA_COLUMN", F.lit("x"))
        (reordered.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv/{name}.csv"))
    counts = {r.table_name: r.rows for r in ingest_extracts(spark, f"{scratch}/csv", f"{scratch}/cur", "csv").collect()}
    for name in TABLE_NAMES:
        original = read_table(spark, src, name)
        assert counts[name] == original.count()
        loaded = spark.read.parquet(f"{scratch}/cur/{name}")
        assert loaded.schema == original.schema
    zips = read_table(spark, src, "crash_persons").select("DRVR_ZIP").distinct()
    loaded_zips = spark.read.parquet(f"{scratch}/cur/crash_persons").select("DRVR_ZIP").distinct()
    assert zips.exceptAll(loaded_zips).count() == 0


def test_zip_heavy_hitters_bounds(spark):
    persons = read_table(spark, data_folder("sf0.01"), "crash_persons")
    total = persons.count()
    exact = {r[0]: r[1] for r in persons.where(F.col("DRVR_ZIP").isNotNull())
             .groupBy("DRVR_ZIP").count().collect()}
    got = {r.DRVR_ZIP: r.est_rows for r in domain.zip_heavy_hitters(persons, 0.01).collect()}
    for z, n in exact.items():
        if n >= 0.01 * total:
            assert z in got
    for z, est in got.items():
        assert exact[z] >= 0.005 * total
        assert exact[z] - 0.005 * total <= est <= exact[z]


def test_age_quantiles_rank_error(spark):
    persons = read_table(spark, data_folder("sf0.01"), "crash_persons")
    ages = {}
    for r in persons.where(F.col("PRSN_AGE").isNotNull()).select("PRSN_INJRY_SEV_ID", "PRSN_AGE").collect():
        ages.setdefault(r[0], []).append(r[1])
    for r in domain.approx_age_quantiles(persons).collect():
        values = sorted(ages[r.PRSN_INJRY_SEV_ID])
        n = len(values)
        assert r.persons == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_vin_clusters_follow_chains(spark):
    # Made-up VINs: crash 1 and 2 share V1, 2 and 3 share V2, 4 stands alone.
    v1, v2, v3 = "1HGCM82633A004352", "2HGCM82633A004353", "3HGCM82633A004354"
    rows = [(1, v1), (2, v1.lower() + " "), (2, v2), (3, v2), (4, v3), (5, "UNKNOWN"), (6, "UNKNOWN")]
    from tests.conftest import make
    units = make(spark, "crash_units", [{"CRASH_ID": c, "UNIT_NBR": 1, "VIN": v} for c, v in rows])
    got = sorted(tuple(r) for r in domain.vin_crash_clusters(units).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_command_line_parsing():
    from roadstats.__main__ import parse_analysis
    assert parse_analysis("get_top_vehicle_injuries:low=1,high=2") == (
        "get_top_vehicle_injuries", {"low": 1, "high": 2})
    assert parse_analysis("count_two_wheelers") == ("count_two_wheelers", {})
    with pytest.raises(ValueError):
        parse_analysis("get_crashes_with_high_deaths:n=two")


def test_crash_rows_of_any_extract(spark):
    from roadstats.plans.drilldown import crash_rows
    persons = read_table(spark, data_folder("sf0.001"), "crash_persons")
    first = persons.agg(F.min("CRASH_ID")).first()[0]
    assert crash_rows(persons, first).count() == persons.where(F.col("CRASH_ID") == first).count()


def test_preview_rows_come_from_the_table(spark):
    from roadstats import jobs
    units = read_table(spark, data_folder("sf0.001"), "crash_units")
    preview = jobs.unit_preview(spark, data_folder("sf0.001"))
    assert preview.columns == units.columns
    assert preview.count() == 5
    assert preview.exceptAll(units).count() == 0


@pytest.mark.parametrize("table", ["crash_persons", "crash_units"])
def test_checked_tables_hold_every_row_once(spark, scratch, table):
    from roadstats.operators import quality
    folder = data_folder("odd")
    units = read_table(spark, folder, "crash_units")
    if table == "crash_persons":
        source, reason = read_table(spark, folder, "crash_persons"), "reason"
        quality.check_person_units(source, units, f"{scratch}/checked")
    else:
        source, reason = units, "reasons"
        quality.check_unit_rules(source, f"{scratch}/checked")
    curated = quality.read_curated(spark, f"{scratch}/checked", reason, source.schema)
    quarantine = quality.read_quarantine(spark, f"{scratch}/checked", reason, source.schema)
    assert curated.columns == source.columns
    assert curated.count() + quarantine.count() == source.count()
    assert curated.unionByName(quarantine.drop(reason)).exceptAll(source).count() == 0
    assert source.exceptAll(curated.unionByName(quarantine.drop(reason))).count() == 0
    kept, _ = (quality.split_orphans(source, units) if table == "crash_persons"
               else quality.split_invalid_units(source))
    assert kept.exceptAll(curated).count() == 0 and curated.exceptAll(kept).count() == 0
