"""Vehicles followed across crashes by their VIN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.parsing import normalized_vin
from roadstats.plans.domain import current_units
from roadstats.session import new_run_dir

FULL, SHORTEST = 17, 11
#: Places of a VIN in blocks of three, by their first place.
BLOCKS = {first: range(first, min(first + 3, FULL + 1)) for first in range(1, FULL + 1, 3)}
DAY_US = 86_400_000_000


def _masked(first: int, places: int) -> Column:
    return F.overlay("VIN", F.lit("*" * places), F.lit(first))


def nearly_equal(full: DataFrame) -> DataFrame:
    """Full VINs that agree with another one in all blocks but ``block``; ``rest`` is the hash of the others.

    VINs must not repeat.  Each is sent once per block, with its other columns.
    """
    others = F.array(*[F.struct(F.lit(first).alias("block"), F.xxhash64(_masked(first, len(places))).alias("rest")) for first, places in BLOCKS.items()])
    return (full.select("*", F.inline(others)).repartition("block", "rest")
            .withColumn("n", F.count("*").over(Window.partitionBy("block", "rest"))).where("n > 1").drop("n"))


def vin_misspellings(units: DataFrame) -> DataFrame:
    """Pairs of VINs that differ in one of 17 places (``replaced``), or of which one is cut short (``cut``).

    Letters I, O and Q are let through, as they get typed for 1 and 0.  A cut
    VIN has 11 to 16 characters and counts only if a single full VIN begins
    with it.

    VINs that differ in one place agree in all ``BLOCKS`` of places but
    one, so each VIN is sent once per block, under the hash of its other blocks.
    The few that meet others there are compared place by place: equal once that
    place is masked.  At most 36 VINs share a mask, one for each character, so
    pairs are built inside small groups and nothing is compared with all.
    """
    path = f"{new_run_dir(units.sparkSession, 'vin_misspellings')}/vins"
    known = (current_units(units).select(F.upper(F.trim("VIN")).alias("VIN"), "CRASH_ID").where(F.col("VIN").rlike(rf"\A[A-Z0-9]{{{SHORTEST},{FULL}}}\z"))
             .groupBy("VIN").agg(F.count_distinct("CRASH_ID").alias("crashes")))
    known.write.parquet(path)
    known = units.sparkSession.read.schema(known.schema).parquet(path)
    full, short = known.where(F.length("VIN") == FULL), known.where(F.length("VIN") < FULL)

    near = nearly_equal(full)
    masks = F.create_map(*(x for first, places in BLOCKS.items() for x in (F.lit(first), F.array(*[_masked(i, 1) for i in places]))))
    groups = (near.select("block", "rest", F.struct("VIN", "crashes").alias("own"), F.explode(F.element_at(masks, F.col("block"))).alias("mask")).groupBy("block", "rest", "mask")
              .agg(F.array_sort(F.collect_list("own")).alias("alike")).where(F.size("alike") > 1))
    replaced = (groups.select("alike", F.posexplode("alike").alias("at", "a"))
                .select("a", F.explode(F.slice("alike", F.col("at") + 2, F.size("alike"))).alias("b"))
                .select(F.col("a.VIN").alias("VIN"), F.col("b.VIN").alias("other_vin"), F.lit("replaced").alias("kind"), "a.crashes", F.col("b.crashes").alias("other_crashes")))

    # Only full VINs that begin like a short one are cut to every length.
    begin = F.substring("VIN", 1, SHORTEST).alias("begin")
    alike = full.select("VIN", "crashes", begin).join(short.select(begin).distinct(), "begin", "left_semi")
    starts = F.array(*[F.substring("VIN", 1, n) for n in range(SHORTEST, FULL)])
    single = (alike.select(F.struct("VIN", "crashes").alias("own"), F.explode(starts).alias("start")).groupBy("start")
              .agg(F.count("*").alias("n"), F.min("own").alias("own")).where("n = 1"))
    cut = (short.join(single, F.col("VIN") == F.col("start"))
           .select("VIN", F.col("own.VIN").alias("other_vin"), F.lit("cut").alias("kind"), "crashes", F.col("own.crashes").alias("other_crashes")))
    return replaced.union(cut)


VIN_MISSPELLINGS_SQL = """
WITH v AS (SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM (
             SELECT upper(trim(VIN)) AS VIN, CRASH_ID FROM (
               SELECT * FROM crash_units QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1))
           WHERE regexp_full_match(VIN, '[A-Z0-9]{11,17}') GROUP BY 1)
SELECT a.VIN, b.VIN AS other_vin, 'replaced' AS kind, a.crashes::BIGINT AS crashes, b.crashes::BIGINT AS other_crashes
FROM v a JOIN v b ON length(a.VIN) = 17 AND length(b.VIN) = 17 AND a.VIN < b.VIN AND (left(a.VIN, 8) = left(b.VIN, 8) OR right(a.VIN, 9) = right(b.VIN, 9))
WHERE hamming(a.VIN, b.VIN) = 1
UNION ALL
SELECT s.VIN, min(f.VIN), 'cut', any_value(s.crashes)::BIGINT, min(f.crashes)::BIGINT
FROM v s JOIN v f ON length(s.VIN) < 17 AND length(f.VIN) = 17 AND left(f.VIN, 11) = left(s.VIN, 11) AND starts_with(f.VIN, s.VIN)
GROUP BY s.VIN HAVING count(*) = 1
"""


def total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def vehicle_crash_series(units: DataFrame, gap_days: int = 90) -> DataFrame:
    """Runs of two or more crashes of one vehicle, each less than ``gap_days`` after the one before."""
    crashes = (current_units(units).select(normalized_vin().alias("VIN"), "CRASH_ID", "CRASH_TS", "TOT_INJRY_CNT", "DEATH_CNT").where("VIN IS NOT NULL")
               .groupBy("VIN", "CRASH_ID").agg(F.min("CRASH_TS").alias("ts"), F.sum("TOT_INJRY_CNT").alias("injuries"), F.sum("DEATH_CNT").alias("deaths")))
    in_order = Window.partitionBy("VIN").orderBy("ts", "CRASH_ID")
    since = F.unix_micros("ts") - F.lag(F.unix_micros("ts")).over(in_order)
    return (crashes.withColumn("new", F.when(since < gap_days * DAY_US, 0).otherwise(1)).withColumn("series", F.sum("new").over(in_order))
            .groupBy("VIN", "series").agg(F.min("ts").alias("first_crash_ts"), F.max("ts").alias("last_crash_ts"), F.count("*").alias("crashes"),
                                          total("injuries").alias("injuries"), total("deaths").alias("deaths"))
            .where("crashes >= 2").drop("series"))


VEHICLE_CRASH_SERIES_SQL = """
WITH c AS (SELECT upper(trim(VIN)) AS VIN, CRASH_ID, min(CRASH_TS) AS ts, sum(TOT_INJRY_CNT) AS injuries, sum(DEATH_CNT) AS deaths FROM (
             SELECT * FROM crash_units QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)
           WHERE regexp_full_match(upper(trim(VIN)), '[A-HJ-NPR-Z0-9]{17}') GROUP BY 1, 2),
m AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY VIN ORDER BY ts, CRASH_ID) < 90 * 86400000000, false) AS goes_on FROM c),
n AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY VIN ORDER BY ts, CRASH_ID) AS series FROM m)
SELECT VIN, timezone('UTC', min(ts)) AS first_crash_ts, timezone('UTC', max(ts)) AS last_crash_ts, count(*)::BIGINT AS crashes,
       coalesce(sum(injuries), 0)::BIGINT AS injuries, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM n GROUP BY VIN, series HAVING count(*) >= 2
"""
