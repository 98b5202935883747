"""Crashes by place, conditions and local time.

The place of a crash is its latest delivered ``crash_sites`` row; its time and
deaths come from the current version of its units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.functions.parsing import label, utc_date, utc_month
from roadstats.functions.predicates import is_fatal
from roadstats.operators.versions import latest_per_key
from roadstats.plans.domain import current_units

HOUR_US = 3_600_000_000
CONDITIONS = {"county": "CNTY_ID", "road_class": "ROAD_CLS_ID", "weather": "WTHR_COND_ID", "light": "LIGHT_COND_ID"}


def current_sites(sites: DataFrame) -> DataFrame:
    """Latest delivery of each crash's place."""
    return latest_per_key(sites, ("CRASH_ID",))


def _crashes(units: DataFrame) -> DataFrame:
    """Per crash with units: its earliest time and whether anyone in a current unit died."""
    return current_units(units).groupBy("CRASH_ID").agg(
        F.min("CRASH_TS").alias("_ts"), F.coalesce(F.max(is_fatal()), F.lit(False)).alias("_fatal"))


def crash_conditions_cube(sites: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes and fatal share for every combination of county, road class, weather and light.

    ``grouped_by`` names the columns of a row's grouping; the others are NULL.
    Crashes are counted per full combination first, so only those counts are
    multiplied by the 16 groupings.
    """
    places = current_sites(sites).select("CRASH_ID", *[label(c).alias(name) for name, c in CONDITIONS.items()])
    counted = (places.join(_crashes(units).select("CRASH_ID", "_fatal"), "CRASH_ID", "left").groupBy(*CONDITIONS)
               .agg(F.count("*").alias("_crashes"), F.count(F.when(F.col("_fatal"), 1)).alias("_fatal_crashes")))
    names = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in CONDITIONS])
    return (counted.cube(*CONDITIONS)
            .agg(names.alias("grouped_by"), F.sum("_crashes").alias("crashes"), F.sum("_fatal_crashes").alias("fatal_crashes"))
            .select("grouped_by", *CONDITIONS, "crashes", "fatal_crashes",
                    (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share")))


#: Names in the time zone database that Java's copy leaves out, with the name to use instead.
OTHER_ZONES = {"GMT+0": "UTC", "GMT-0": "UTC", "EST": "-05:00", "MST": "-07:00", "HST": "-10:00", "ROC": "Asia/Taipei"}


def known_zones(spark: SparkSession) -> list[str]:
    """Names of the time zone database that Spark itself can convert to; its JVM always carries them."""
    return sorted(z for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds() if not z.startswith("SystemV/"))


def crash_local_hours(sites: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes and fatal crashes by year, weekday (1 is Monday) and hour on the clock of the place.

    Crashes without units or without a known time zone are left out.
    """
    zone = F.col("TIME_ZONE")
    for name, same in OTHER_ZONES.items():
        zone = F.when(F.col("TIME_ZONE") == name, same).otherwise(zone)
    zones = [*known_zones(sites.sparkSession), *OTHER_ZONES]
    places = current_sites(sites).where(F.col("TIME_ZONE").isin(zones)).select("CRASH_ID", zone.alias("TIME_ZONE"))
    local = (_crashes(units).where(F.col("_ts").isNotNull()).join(places, "CRASH_ID")
             .select("_fatal", F.from_utc_timestamp("_ts", F.col("TIME_ZONE")).alias("_local")))
    hour = F.pmod(F.floor(F.unix_micros("_local") / F.lit(HOUR_US)), F.lit(24)).cast("int")
    return (local.groupBy(F.year(utc_date("_local")).alias("crash_year"), (F.weekday(utc_date("_local")) + 1).alias("weekday"),
                          hour.alias("hour"))
            .agg(F.count("*").alias("crashes"), F.count(F.when(F.col("_fatal"), 1)).alias("fatal_crashes")))


def county_crash_spikes(sites: DataFrame, units: DataFrame, spread: float = 3.0) -> DataFrame:
    """Months in which a county had more crashes than its mean of the twelve months before plus ``spread`` times its root.

    Months in the first year of the data are not judged.  A month without
    crashes can't be a spike and adds nothing to a sum, so no calendar is built.
    """
    places = current_sites(sites).select("CRASH_ID", label("CNTY_ID").alias("county")).where("county != 'NA'")
    monthly = (_crashes(units).where(F.col("_ts").isNotNull()).join(places, "CRASH_ID")
               .groupBy("county", utc_month("_ts").alias("crash_month")).agg(F.count("*").alias("crashes")))
    number = F.year("crash_month") * 12 + F.month("crash_month")
    year_before = Window.partitionBy("county").orderBy("_month").rangeBetween(-12, -1)
    return (monthly.withColumn("_month", number)
            .withColumn("_first", F.min("_month").over(Window.partitionBy()))
            .withColumn("expected", F.coalesce(F.sum("crashes").over(year_before), F.lit(0)) / F.lit(12.0))
            .where((F.col("_month") - F.col("_first") >= 12)
                   & (F.col("crashes") > F.col("expected") + F.lit(spread) * F.sqrt("expected")))
            .select("county", "crash_month", "crashes", "expected"))
