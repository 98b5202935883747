"""Where and under which conditions crashes pile up or turn deadly."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.parsing import label
from roadstats.functions.predicates import is_fatal
from roadstats.operators.nearby import places_within
from roadstats.plans.domain import current_units
from roadstats.plans.places import current_sites
from roadstats.session import new_run_dir

SITE_TRAITS = ("ROAD_CLS_ID", "WTHR_COND_ID", "LIGHT_COND_ID")
UNIT_TRAITS = ("CONTRIB_FACTR_1_ID", "VEH_BODY_STYL_ID")
#: Labels that say nothing about a crash.
NO_TRAIT = ("", "NA", "UNKNOWN", "OTHER", "OTHER (EXPLAIN IN NARRATIVE)", "OTHER  (EXPLAIN IN NARRATIVE)")


def crash_black_spots(sites: DataFrame, units: DataFrame, radius_m: float = 100.0, least: int = 10) -> DataFrame:
    """Crashes with at least ``least`` crashes within ``radius_m`` (themselves included) and no busier neighbour.

    Of equally busy neighbours the one with the smallest id marks the spot.
    ``deaths`` covers the marking crash and its neighbours.  Crashes without a
    usable position (missing, off the globe, or both values 0) are left out.

    Crashes at the same position become one place first, so a busy junction
    costs one row, and only places that reach ``least`` are compared again.
    Those are written first, as three steps need them.
    """
    deaths = current_units(units).groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("_deaths"))
    at = current_sites(sites).select("CRASH_ID", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    at = at.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    places = (at.join(deaths.hint("merge"), "CRASH_ID", "left").groupBy("lat", "lon")
              .agg(F.min("CRASH_ID").alias("id"), F.count("*").alias("n"), F.coalesce(F.sum("_deaths"), F.lit(0)).alias("deaths")))
    busy = (places_within(places.select("lat", "lon", "id"), places.drop("id"), radius_m)
            .groupBy("lat", "lon", "id").agg(F.sum("near_n").alias("crashes"), F.sum("near_deaths").alias("deaths"))
            .where(F.col("crashes") >= least))
    path = f"{new_run_dir(units.sparkSession, 'black_spots')}/busy"
    busy.write.parquet(path)
    busy = units.sparkSession.read.schema(busy.schema).parquet(path)
    rivals = busy.select("lat", "lon", "id", "crashes")
    beaten = (places_within(rivals, rivals, radius_m)
              .where((F.col("near_crashes") > F.col("crashes")) | ((F.col("near_crashes") == F.col("crashes")) & (F.col("near_id") < F.col("id"))))
              .select("id").distinct())
    return busy.join(beaten, "id", "left_anti").select(F.col("id").alias("CRASH_ID"), F.col("lat").alias("LATITUDE"), F.col("lon").alias("LONGITUDE"), "crashes", "deaths")


CRASH_BLACK_SPOTS_SQL = """
WITH d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM (
             SELECT * FROM crash_units QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1) GROUP BY 1),
s AS (SELECT CRASH_ID, LATITUDE, LONGITUDE, coalesce(deaths, 0) AS deaths FROM (
        SELECT * FROM crash_sites QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY LOAD_TS DESC) = 1) LEFT JOIN d USING (CRASH_ID)
      WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
pairs AS (SELECT a.CRASH_ID AS a, b.CRASH_ID AS b, b.deaths AS deaths FROM s a JOIN s b
            ON b.LATITUDE BETWEEN a.LATITUDE - 0.001 AND a.LATITUDE + 0.001
           AND 2 * 6371000 * asin(sqrt(pow(sin(radians(b.LATITUDE - a.LATITUDE) / 2), 2)
               + cos(radians(a.LATITUDE)) * cos(radians(b.LATITUDE)) * pow(sin(radians(b.LONGITUDE - a.LONGITUDE) / 2), 2))) <= 100),
busy AS (SELECT a, count(*) AS crashes, sum(deaths) AS deaths FROM pairs GROUP BY 1)
SELECT s.CRASH_ID, s.LATITUDE, s.LONGITUDE, busy.crashes::BIGINT AS crashes, busy.deaths::BIGINT AS deaths
FROM busy JOIN s ON s.CRASH_ID = busy.a WHERE crashes >= 10 AND NOT EXISTS (
  SELECT 1 FROM pairs JOIN busy o ON o.a = pairs.b
  WHERE pairs.a = busy.a AND (o.crashes > busy.crashes OR (o.crashes = busy.crashes AND o.a < busy.a)))
"""


def _traits(names: tuple[str, ...]) -> Column:
    """``column=LABEL`` for every column that says something."""
    return F.array_compact(F.array(*[F.when(~label(c).isin(*NO_TRAIT), F.concat(F.lit(f"{c}="), label(c))) for c in names]))


def crash_traits(sites: DataFrame, units: DataFrame) -> DataFrame:
    """``(CRASH_ID, fatal, traits)``: what is known about each crash with units, sorted and each trait once."""
    of_units = (current_units(units).select("CRASH_ID", is_fatal().alias("_fatal"), _traits(UNIT_TRAITS).alias("_own"))
                .groupBy("CRASH_ID").agg(F.max("_fatal").alias("fatal"), F.flatten(F.collect_set("_own")).alias("_of_units")))
    of_site = current_sites(sites).select("CRASH_ID", _traits(SITE_TRAITS).alias("_of_site"))
    nothing = F.array().cast("array<string>")
    return (of_units.join(of_site, "CRASH_ID", "left")
            .select("CRASH_ID", "fatal", F.array_sort(F.array_union("_of_units", F.coalesce("_of_site", nothing))).alias("traits")))


def fatal_condition_patterns(sites: DataFrame, units: DataFrame, least: int = 5, least_share: float = 0.02, spread: float = 3.0) -> DataFrame:
    """Combinations of two or more traits with more fatal crashes than the overall fatal share lets expect.

    A combination needs ``least`` fatal crashes, ``least_share`` of all fatal
    crashes, and more than expected plus ``spread`` times the square root of that.

    Combinations are mined among the few fatal crashes.  To count them in all
    crashes, those are first reduced to distinct sets of frequent traits with
    their numbers, which then meet combinations that start with two of theirs.
    """
    spark = units.sparkSession
    work = new_run_dir(spark, "condition_patterns")
    crash_traits(sites, units).select("fatal", "traits").write.parquet(f"{work}/crashes")
    crashes = spark.read.schema("fatal boolean, traits array<string>").parquet(f"{work}/crashes")
    total, fatal = crashes.agg(F.count("*"), F.count(F.when(F.col("fatal"), 1))).first()
    schema = "traits array<string>, crashes long, fatal_crashes long, expected double"
    if not fatal:
        return spark.createDataFrame([], schema)
    needed = max(least, math.ceil(least_share * fatal - 1e-9))
    found = FPGrowth(itemsCol="traits", minSupport=min(1.0, (needed - 0.5) / fatal)).fit(crashes.where("fatal")).freqItemsets
    frequent = found.where((F.size("items") >= 2) & (F.col("freq") >= needed)).select(F.array_sort("items").alias("pattern"), F.col("freq").alias("fatal_crashes"))
    frequent.write.parquet(f"{work}/patterns")
    patterns = (spark.read.schema("pattern array<string>, fatal_crashes long").parquet(f"{work}/patterns")
                .withColumn("a", F.col("pattern")[0]).withColumn("b", F.col("pattern")[1]))
    used = patterns.select(F.explode("pattern").alias("trait")).distinct()
    sets = crashes.groupBy("traits").agg(F.count("*").alias("n"))
    kept = (sets.select("traits", "n", F.explode("traits").alias("trait")).join(used, "trait", "left_semi")
            .groupBy("traits").agg(F.array_sort(F.collect_set("trait")).alias("own"), F.first("n").alias("n"))
            .groupBy("own").agg(F.sum("n").alias("n")).where(F.size("own") >= 2))
    pairs = kept.select("own", "n", F.posexplode("own").alias("at", "a")).select("own", "n", "a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("b"))
    counted = (pairs.join(patterns, ["a", "b"]).where(F.size(F.array_except("pattern", "own")) == 0)
               .groupBy("pattern", "fatal_crashes").agg(F.sum("n").alias("crashes")))
    expected = F.col("crashes") * F.lit(fatal / total)
    return (counted.withColumn("expected", expected).where(F.col("fatal_crashes") > F.col("expected") + F.lit(spread) * F.sqrt("expected"))
            .select(F.col("pattern").alias("traits"), "crashes", "fatal_crashes", "expected"))
