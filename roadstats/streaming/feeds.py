"""Structured Streaming jobs over delivery folders.

Each job reads an extract folder (or a glob of delivery files) as a file
stream with the declared schema, handles every micro-batch in
``foreachBatch`` and keeps its source offsets in a checkpoint folder, so a
stopped job resumes where it left off.  Batch handlers are idempotent: a
batch replayed after a failure between writing and committing its offsets
finds its rows already present and adds nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadstats.functions.parsing import normalized_vin, utc_date
from roadstats.functions.predicates import is_hit_and_run
from roadstats.operators.versions import latest_per_key
from roadstats.plans.domain import crash_summary
from roadstats.sources.tables import CHARGES, DAMAGES, PERSONS, SCHEMAS, UNIT_KEY, UNITS
from roadstats.streaming.store import BUCKET, append, append_new, bucket_of, parts_of, read_store

LOAD_WEEK = "load_week"
DEFAULT_BUCKETS = 64
# Delivery files per micro-batch, per source: bounds the work of one batch
# during a backfill of many deliveries.
MAX_FILES_PER_BATCH = 64


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, wait: bool, output_mode: str = "append",
         interval: str | None = None) -> StreamingQuery:
    """Start ``stream`` through ``handler``.

    Without ``interval`` the query processes everything delivered so far and
    stops (and ``wait`` blocks until then); with an interval such as
    ``"5 minutes"`` it keeps running and picks up new deliveries.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if wait and not interval:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# De-duplicating ingest

def append_new_rows(batch: DataFrame, table: str, identity: list[str]) -> None:
    """Append the rows of ``batch`` whose ``identity`` (NULL equal to NULL) the table lacks.

    The history table is partitioned by the UTC week (its Monday) of
    ``LOAD_TS``, which an exact repeat shares with its original.  Deliveries
    arrive roughly in load order, so a micro-batch reads back a week or two of
    history, while the table keeps few enough partitions for small feeds.
    """
    append_new(batch.withColumn(LOAD_WEEK, F.date_trunc("week", utc_date("LOAD_TS")).cast("date")), table, identity, LOAD_WEEK)


def stream_distinct_rows(spark: SparkSession, source: str, name: str, table: str, checkpoint: str,
                         identity: list[str] | None = None, max_files: int | None = MAX_FILES_PER_BATCH,
                         wait: bool = True, interval: str | None = None) -> StreamingQuery:
    """Stream extract ``name`` from ``source`` into the history ``table``, each distinct row once.

    ``identity`` is the set of columns that decides whether two rows are the
    same delivery (all columns by default).
    """
    schema = SCHEMAS[name]
    identity = identity or [f.name for f in schema.fields]
    return _run(_source(spark, source, schema, max_files),
                lambda df, _id: append_new_rows(df, table, identity), checkpoint, wait, interval=interval)


def read_history(spark: SparkSession, table: str, name: str) -> DataFrame:
    """History table rows with the extract's columns (partition column dropped)."""
    return read_store(spark, table, SCHEMAS[name])


# ---------------------------------------------------------------------------
# Running hit-and-run counts per crash day

COUNTED = StructType().add("crash_day", "date").add("hit_and_run_units", "long")
COUNTED_KEYS = StructType().add("crash_day", "date").add("CRASH_ID", "long").add("UNIT_NBR", "integer").add("crash_month", "date")


def stream_hit_and_run_daily(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files: int | None = MAX_FILES_PER_BATCH,
                             wait: bool = True, interval: str | None = None) -> StreamingQuery:
    """Distinct hit-and-run unit keys per UTC crash day, kept current in ``table`` as units stream in.

    The keys counted so far are a table by crash month.  Each micro-batch adds
    its new ones, counts the days that it touched anew and appends these
    counts; the stream itself keeps no state.  A delivery however late still
    counts, and a repeat never counts twice.
    """
    def handle(batch: DataFrame, _id: int) -> None:
        found = (batch.where(is_hit_and_run()).select(utc_date("CRASH_TS").alias("crash_day"), *UNIT_KEY)
                 .withColumn("crash_month", F.trunc("crash_day", "month")))
        months = append_new(found, f"{table}/keys", ["crash_day", *UNIT_KEY], "crash_month")
        if months:
            keys = read_store(spark, f"{table}/keys", COUNTED_KEYS).where(F.col("crash_month").isin(months))
            append(keys.join(found.select("crash_day").distinct(), "crash_day", "left_semi")
                   .groupBy("crash_day").agg(F.count("*").alias("hit_and_run_units")), f"{table}/counts")

    return _run(_source(spark, source, SCHEMAS[UNITS], max_files), handle, checkpoint, wait, interval=interval)


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """The current count of every day; counts only grow, so the greatest is the latest."""
    return read_store(spark, f"{table}/counts", COUNTED).groupBy("crash_day").agg(F.max("hit_and_run_units").alias("hit_and_run_units"))


# ---------------------------------------------------------------------------
# Other crashes of vehicles that fled

SEEN = StructType().add("VIN", "string").add("CRASH_ID", "long").add("UNIT_NBR", "integer").add("fled", "boolean").add(BUCKET, "integer")
SIGHTING = (StructType().add("VIN", "string").add("fled_crash_id", "long").add("fled_unit_nbr", "integer")
            .add("other_crash_id", "long").add("other_unit_nbr", "integer"))


def stream_hit_and_run_sightings(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS,
                                 max_files: int | None = MAX_FILES_PER_BATCH, wait: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append to ``table`` every pair of a unit that fled and a unit of another crash with the same VIN, once both have arrived.

    Units seen so far are a table by VIN, so rows that arrive years apart still
    meet and the stream keeps no state.  A batch looks up only its own VINs.
    """
    def handle(batch: DataFrame, _id: int) -> None:
        units = (batch.select(normalized_vin().alias("VIN"), *UNIT_KEY, is_hit_and_run().alias("fled")).where("VIN IS NOT NULL")
                 .withColumn(BUCKET, bucket_of("VIN", buckets=buckets)))
        touched = append_new(units, f"{table}/seen", ["VIN", *UNIT_KEY, "fled"], BUCKET)
        if touched:
            seen = read_store(spark, f"{table}/seen", SEEN).where(F.col(BUCKET).isin(touched)).join(units.select("VIN").distinct(), "VIN", "left_semi")
            fled = seen.where("fled").select("VIN", BUCKET, F.col("CRASH_ID").alias("fled_crash_id"), F.col("UNIT_NBR").alias("fled_unit_nbr"))
            others = seen.select("VIN", F.col("CRASH_ID").alias("other_crash_id"), F.col("UNIT_NBR").alias("other_unit_nbr"))
            append_new(fled.join(others, "VIN").where("fled_crash_id != other_crash_id").select(*SIGHTING.fieldNames(), BUCKET),
                       f"{table}/sightings", SIGHTING.fieldNames(), BUCKET)

    return _run(_source(spark, source, SCHEMAS[UNITS], max_files), handle, checkpoint, wait, interval=interval)


def read_sightings(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, f"{table}/sightings", SIGHTING)


HIT_AND_RUN_SIGHTINGS_SQL = """
WITH u AS (SELECT DISTINCT upper(trim(VIN)) AS VIN, CRASH_ID, UNIT_NBR, coalesce(VEH_HNR_FL = 'Y', false) AS fled FROM crash_units
           WHERE regexp_full_match(upper(trim(VIN)), '[A-HJ-NPR-Z0-9]{17}'))
SELECT DISTINCT a.VIN, a.CRASH_ID AS fled_crash_id, a.UNIT_NBR AS fled_unit_nbr, b.CRASH_ID AS other_crash_id, b.UNIT_NBR AS other_unit_nbr
FROM u a JOIN u b ON a.VIN = b.VIN AND a.CRASH_ID <> b.CRASH_ID WHERE a.fled
"""


# ---------------------------------------------------------------------------
# Incremental crash summary

SUMMARY_TABLES = (UNITS, PERSONS, CHARGES, DAMAGES)
AS_OF = "as_of"
SUMMARY = (StructType().add("CRASH_ID", "long").add("crash_ts", "timestamp").add("units", "long").add("persons", "long").add("deaths", "long")
           .add("injuries", "long").add("charges", "long").add("hit_and_run", "boolean").add("property_damaged", "boolean"))


def _wide(spark: SparkSession, sources: dict[str, str], max_files: int | None) -> DataFrame:
    """The four delivery streams as one stream, each row tagged with its table."""
    tagged = [_source(spark, sources[n], SCHEMAS[n], max_files).withColumn("_table", F.lit(n))
              for n in SUMMARY_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def stream_crash_summary(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str,
                         buckets: int = DEFAULT_BUCKETS, max_files: int | None = MAX_FILES_PER_BATCH,
                         wait: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the summary under ``root`` equal to ``crash_summary`` of everything delivered so far.

    Units, persons, charges and damage notes stream in as one unioned stream
    with one checkpoint.  Each micro-batch is appended to four stores, all
    bucketed by a hash of ``CRASH_ID``.  The crashes in it are then summarised
    anew from their buckets, and only their rows are appended to the summary.
    More ``buckets`` mean less to read back for a small delivery to a large store.
    """
    def handle(batch: DataFrame, _id: int) -> None:
        # No cache of the whole batch: the filter on the literal table tag
        # removes the other union branches, so each append scans only its
        # own delivery files.
        def store(name: str) -> None:
            rows = batch.where(F.col("_table") == name).select(*SCHEMAS[name].fieldNames())
            append(rows.withColumn(BUCKET, bucket_of("CRASH_ID", buckets=buckets)), f"{root}/{name}", BUCKET)

        # The four stores are independent, so they are written side by side.
        with ThreadPoolExecutor(max_workers=len(SUMMARY_TABLES)) as pool:
            list(pool.map(store, SUMMARY_TABLES))
        crashes = batch.select("CRASH_ID").where("CRASH_ID IS NOT NULL").distinct().withColumn(BUCKET, bucket_of("CRASH_ID", buckets=buckets)).persist()
        try:
            touched = parts_of(crashes, BUCKET)
            if touched:
                known = [read_store(spark, f"{root}/{n}", StructType(SCHEMAS[n].fields + [crashes.schema[BUCKET]])).where(F.col(BUCKET).isin(touched))
                         .join(crashes, ["CRASH_ID", BUCKET], "left_semi").drop(BUCKET) for n in SUMMARY_TABLES]
                append(crash_summary(*known).withColumn(AS_OF, F.current_timestamp()), f"{root}/summary")
        finally:
            crashes.unpersist()

    return _run(_wide(spark, sources, max_files), handle, checkpoint, wait, interval=interval)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The streamed summary: the latest row of every crash, with the columns of ``crash_summary``."""
    return latest_per_key(read_store(spark, f"{root}/summary", StructType(list(SUMMARY.fields)).add(AS_OF, "timestamp")), ("CRASH_ID",), AS_OF).drop(AS_OF)


def _distinct_sql(name: str) -> str:
    from roadstats.sources.tables import sql_select_list
    return f"SELECT DISTINCT {sql_select_list(name)} FROM {name}"


UNIT_FEED_STREAM_INGEST_SQL = _distinct_sql(UNITS)
CHARGE_FEED_STREAM_DEDUP_SQL = _distinct_sql(CHARGES)
HIT_AND_RUN_DAILY_STREAM_SQL = """
SELECT timezone('UTC', CRASH_TS)::DATE AS crash_day,
       count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS hit_and_run_units
FROM crash_units WHERE VEH_HNR_FL = 'Y' GROUP BY 1
"""


def _summary_sql() -> str:
    from roadstats.plans.domain import CRASH_SUMMARY_SQL
    return CRASH_SUMMARY_SQL


CRASH_SUMMARY_INCREMENTAL_SQL = _summary_sql()
