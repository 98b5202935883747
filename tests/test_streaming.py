"""Feeds resume after a stop, replays change nothing, and merges ignore batch order.

Delivery files are written by the tests from rows of the small extract.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadstats.plans.domain import crash_summary
from roadstats.sources.tables import PERSON_KEY, SCHEMAS, UNIT_KEY, read_table
from roadstats.streaming import feeds, upsert
from tests.conftest import data_folder
from tests.normalize import rows

SMALL = "sf0.001"


def _deliver(df, folder: str, parts: int):
    """Write ``df`` as ``parts`` delivery files in LOAD_TS order; return their folders."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("LOAD_TS")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, landing: str, upto: int):
    """Copy the first ``upto`` deliveries into the landing folder the stream reads."""
    for i, path in enumerate(paths[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("overwrite").parquet(f"{landing}/d{i:03d}")


def test_unit_feed_resumes_without_loss_or_doubles(spark, scratch):
    units = read_table(spark, data_folder(SMALL), "crash_units")
    doubled = units.unionByName(units.limit(50))  # late exact repeats of the first rows
    paths = _deliver(doubled, f"{scratch}/src", 4)
    landing, table, ck = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ck"
    _stage(spark, paths, landing, 2)
    feeds.stream_distinct_rows(spark, f"{landing}/*", "crash_units", table, ck,
                               identity=["CRASH_ID", "UNIT_NBR", "LOAD_TS"], max_files=1)
    _stage(spark, paths, landing, 4)
    feeds.stream_distinct_rows(spark, f"{landing}/*", "crash_units", table, ck,
                               identity=["CRASH_ID", "UNIT_NBR", "LOAD_TS"], max_files=1)
    got = feeds.read_history(spark, table, "crash_units")
    assert rows(got.toPandas()) == rows(units.distinct().toPandas())
    # A replayed batch adds nothing.
    feeds.append_new_rows(spark.read.parquet(paths[0]), table, ["CRASH_ID", "UNIT_NBR", "LOAD_TS"])
    assert feeds.read_history(spark, table, "crash_units").count() == units.distinct().count()


def test_charge_feed_keeps_rows_differing_only_in_text(spark, scratch):
    schema = SCHEMAS["crash_charges"]
    ts = datetime.datetime(2020, 1, 1)
    data = [(1, 1, 1, "SPEEDING", None, ts), (1, 1, 1, "speeding", None, ts), (1, 1, 1, "SPEEDING", None, ts),
            (1, 1, 1, None, None, ts), (1, 1, 1, None, None, ts)]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{scratch}/landing/d0")
    feeds.stream_distinct_rows(spark, f"{scratch}/landing/*", "crash_charges", f"{scratch}/t", f"{scratch}/ck")
    assert feeds.read_history(spark, f"{scratch}/t", "crash_charges").count() == 3


def test_current_upsert_ignores_batch_order_and_replays(spark, scratch):
    units = read_table(spark, data_folder(SMALL), "crash_units")
    early = units.where(F.col("LOAD_TS") < F.lit("2021-01-01").cast("timestamp"))
    late = units.where(F.col("LOAD_TS") >= F.lit("2021-01-01").cast("timestamp"))
    a, b = f"{scratch}/a", f"{scratch}/b"
    for delivery in (early, late, early):
        upsert.merge_latest(delivery, a, UNIT_KEY)
    for delivery in (late, early):
        upsert.merge_latest(delivery, b, UNIT_KEY)
    got_a = upsert.read_current(spark, a, SCHEMAS["crash_units"], UNIT_KEY)
    got_b = upsert.read_current(spark, b, SCHEMAS["crash_units"], UNIT_KEY)
    assert rows(got_a.toPandas()) == rows(got_b.toPandas())
    assert got_a.count() == units.select(*UNIT_KEY).distinct().count()
    latest = units.groupBy(*UNIT_KEY).agg(F.max("LOAD_TS").alias("LOAD_TS"))
    assert got_a.join(latest, [*UNIT_KEY, "LOAD_TS"], "left_anti").count() == 0


def test_person_upsert_keeps_persons_without_units(spark, scratch):
    persons = read_table(spark, data_folder(SMALL), "crash_persons")
    upsert.merge_latest(persons, f"{scratch}/p", PERSON_KEY)
    got = upsert.read_current(spark, f"{scratch}/p", SCHEMAS["crash_persons"], PERSON_KEY)
    assert got.count() == persons.select(*PERSON_KEY).distinct().count()


def test_summary_stream_equals_batch_summary(spark, scratch):
    folder = data_folder(SMALL)
    names = feeds.SUMMARY_TABLES
    tables = {n: read_table(spark, folder, n) for n in names}
    sources = {}
    staged = {}
    for n in names:
        staged[n] = _deliver(tables[n], f"{scratch}/src/{n}", 2)
        sources[n] = f"{scratch}/landing/{n}/*"
    for upto in (1, 2):
        for n in names:
            _stage(spark, staged[n], f"{scratch}/landing/{n}", upto)
        feeds.stream_crash_summary(spark, sources, f"{scratch}/stores", f"{scratch}/ck", buckets=4)
    got = feeds.read_summary(spark, f"{scratch}/stores")
    expected = crash_summary(*(tables[n] for n in names))
    assert rows(got.select(*expected.columns).toPandas()) == rows(expected.toPandas())


def test_daily_hit_and_run_counts_across_restarts(spark, scratch):
    units = read_table(spark, data_folder(SMALL), "crash_units")
    paths = _deliver(units, f"{scratch}/src", 3)
    for upto in (1, 3):
        _stage(spark, paths, f"{scratch}/landing", upto)
        feeds.stream_hit_and_run_daily(spark, f"{scratch}/landing/*", f"{scratch}/daily", f"{scratch}/ck")
    got = feeds.read_daily(spark, f"{scratch}/daily")
    from roadstats.functions.parsing import utc_date
    expected = (units.where(F.col("VEH_HNR_FL") == "Y").select(utc_date("CRASH_TS").alias("crash_day"), *UNIT_KEY)
                .distinct().groupBy("crash_day").agg(F.count(F.lit(1)).alias("hit_and_run_units")))
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_daily_counts_take_very_late_rows_once(spark, scratch):
    schema = SCHEMAS["crash_units"]

    def delivery(crash_id, ts, name):
        row = {"CRASH_ID": crash_id, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "CRASH_TS": ts, "LOAD_TS": ts}
        spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).write.parquet(
            f"{scratch}/landing/{name}")
        feeds.stream_hit_and_run_daily(spark, f"{scratch}/landing/*", f"{scratch}/daily", f"{scratch}/ck")

    delivery(1, datetime.datetime(2024, 12, 1), "a")
    delivery(2, datetime.datetime(2019, 1, 1), "b")  # years older than anything seen so far
    delivery(2, datetime.datetime(2019, 1, 1), "c")  # an exact repeat of it
    got = sorted(tuple(r) for r in feeds.read_daily(spark, f"{scratch}/daily").collect())
    assert got == [(datetime.date(2019, 1, 1), 1), (datetime.date(2024, 12, 1), 1)]


def test_small_deliveries_write_only_their_rows(spark, scratch):
    units = read_table(spark, data_folder(SMALL), "crash_units")
    few = units.orderBy("CRASH_ID", "UNIT_NBR").limit(10)
    upsert.merge_latest(units, f"{scratch}/u", UNIT_KEY)
    before = spark.read.parquet(f"{scratch}/u").count()
    upsert.merge_latest(few, f"{scratch}/u", UNIT_KEY)
    assert spark.read.parquet(f"{scratch}/u").count() - before <= 10
    schema = SCHEMAS["crash_units"]
    upsert.compact(spark, f"{scratch}/u", f"{scratch}/compact", schema, UNIT_KEY)
    current = upsert.read_current(spark, f"{scratch}/u", schema, UNIT_KEY)
    assert rows(spark.read.parquet(f"{scratch}/compact").toPandas()) == rows(current.toPandas())


def test_small_deliveries_add_only_their_crashes_to_the_summary(spark, scratch):
    tables = {n: read_table(spark, data_folder(SMALL), n) for n in feeds.SUMMARY_TABLES}
    for n, table in tables.items():
        table.coalesce(1).write.parquet(f"{scratch}/landing/{n}/a")
    sources = {n: f"{scratch}/landing/{n}/*" for n in tables}
    feeds.stream_crash_summary(spark, sources, f"{scratch}/stores", f"{scratch}/ck", buckets=4)
    before = spark.read.parquet(f"{scratch}/stores/summary").count()
    tables["crash_persons"].limit(3).coalesce(1).write.parquet(f"{scratch}/landing/crash_persons/b")
    feeds.stream_crash_summary(spark, sources, f"{scratch}/stores", f"{scratch}/ck", buckets=4)
    assert 1 <= spark.read.parquet(f"{scratch}/stores/summary").count() - before <= 3
    expected = crash_summary(*tables.values())
    assert rows(feeds.read_summary(spark, f"{scratch}/stores").select(*expected.columns).toPandas()) == rows(expected.toPandas())


def test_sightings_appear_once_both_units_have_arrived(spark, scratch):
    schema, vin, day = SCHEMAS["crash_units"], "1HGCM82633A004352", datetime.datetime(2020, 1, 1)

    def deliver(name, *units):
        filled = [{"CRASH_ID": c, "UNIT_NBR": u, "VIN": v, "VEH_HNR_FL": f, "CRASH_TS": day, "LOAD_TS": day} for c, u, v, f in units]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in filled], schema).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        feeds.stream_hit_and_run_sightings(spark, f"{scratch}/landing/*", f"{scratch}/t", f"{scratch}/ck", buckets=2)
        return sorted(tuple(r)[1:] for r in feeds.read_sightings(spark, f"{scratch}/t").collect())

    assert deliver("a", (1, 1, vin, "Y"), (1, 2, vin, "N"), (5, 1, "UNKNOWN", "Y"), (6, 1, "UNKNOWN", "N")) == []
    assert deliver("b", (2, 1, vin.lower(), "y"), (2, 1, vin, None)) == [(1, 1, 2, 1)]
    assert deliver("c", (1, 1, vin, "Y"), (2, 1, vin, "N"), (3, 1, vin, "Y")) == [(1, 1, 2, 1), (1, 1, 3, 1), (3, 1, 1, 1), (3, 1, 1, 2), (3, 1, 2, 1)]
