"""Drill-down queries: the rows and small counts behind the analyses.

These answer follow-up questions an analyst asks after an analysis: which
crashes, which units, which VINs.  Listing queries return every matching row,
repeats included; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import (NO_LICENCE, airbag_not_deployed, is_fatal,
                                            is_hit_and_run, is_passenger_car, outside)
from roadstats.plans.analyses import threshold
from roadstats.sources.tables import PERSONS, sql_select_list


def male_fatality_rows(persons: DataFrame, n: int = 2) -> DataFrame:
    """Crashes with more than ``n`` fatal male person rows (rows counted, not deaths)."""
    n = threshold(n, "n")
    rows = (persons.where((F.trim("PRSN_GNDR_ID") == "MALE") & is_fatal())
            .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_rows")))
    return rows.where(F.col("_rows") > n).agg(F.count(F.lit(1)).alias("no_of_crashes"))


def multi_fatality_crashes(persons: DataFrame, n: int = 2) -> DataFrame:
    """Crashes with at least ``n`` person rows whose DEATH_CNT is exactly 1, any gender."""
    n = threshold(n, "n")
    return (persons.where(F.col("DEATH_CNT") == 1).groupBy("CRASH_ID")
            .agg(F.count(F.lit(1)).alias("count_of_deaths"))
            .where(F.col("count_of_deaths") >= n))


CRASH_LOOKUP_COLUMNS = ("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VIN",
                        "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT", "LOAD_TS")


def _crash(df: DataFrame, crash_id: int | None) -> Column:
    return df.agg(F.min("CRASH_ID")).scalar() if crash_id is None else F.lit(threshold(crash_id, "crash_id")).cast("long")


def crash_lookup(units: DataFrame, crash_id: int | None = None, cars_only: bool = False) -> DataFrame:
    """Every unit row of one crash (all versions and repeats), optionally passenger cars only.

    Without ``crash_id`` the smallest CRASH_ID is looked up, as a scalar
    subquery so the plan stays lazy.  The equality filter on ``CRASH_ID`` is
    pushed into the Parquet scan, where row-group statistics skip most files.
    """
    rows = crash_rows(units, crash_id)
    if cars_only:
        rows = rows.where(is_passenger_car())
    return rows.select(*CRASH_LOOKUP_COLUMNS)


def crash_rows(df: DataFrame, crash_id: int | None = None) -> DataFrame:
    """All rows of any extract that belong to one crash, by default the one with the smallest id, every column kept."""
    return df.where(F.col("CRASH_ID") == _crash(df, crash_id))


def fatal_units_per_crash(units: DataFrame) -> DataFrame:
    """Per crash, unit rows with DEATH_CNT >= 1 (rows, not deaths), largest first."""
    return (units.where(is_fatal()).groupBy("CRASH_ID")
            .agg(F.count(F.lit(1)).alias("count_of_deaths"))
            .orderBy(F.col("count_of_deaths").desc(), F.col("CRASH_ID").asc()))


def no_airbag_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows that died with an airbag that did not deploy, any person type."""
    return persons.where(is_fatal() & airbag_not_deployed()).agg(
        F.count(F.lit(1)).alias("no_airbag_fatalities"))


def no_airbag_fatality_cars(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Those persons with passenger-car details of their unit where it is one (left join)."""
    left = (persons.where(is_fatal() & airbag_not_deployed())
            .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AIRBAG_ID", "DEATH_CNT"))
    cars = units.where(is_passenger_car()).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID")
    return left.join(cars, ["CRASH_ID", "UNIT_NBR"], "left")


def hit_and_run_units(units: DataFrame) -> DataFrame:
    """Every unit row flagged exactly ``Y`` as hit and run."""
    return units.where(is_hit_and_run()).select(
        "CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "LOAD_TS")


def hit_and_run_vins(units: DataFrame) -> DataFrame:
    """Hit-and-run rows per VIN as stored, placeholder VINs left out, largest first."""
    return (units.where(is_hit_and_run() & outside("VIN", NO_LICENCE))
            .groupBy("VIN").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("VIN").asc()))


def charge_text_search(charges: DataFrame, pattern: str = "hit.*run") -> DataFrame:
    """Charge rows whose lower-cased text contains a match of the Java regex ``pattern``."""
    if not isinstance(pattern, str) or not pattern:
        raise ValueError("pattern must be a non-empty regular expression")
    return (charges.where(F.coalesce(F.lower("CHARGE").rlike(pattern), F.lit(False)))
            .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"))


MALE_FATALITY_ROWS_SQL = """
SELECT count(*)::BIGINT AS no_of_crashes FROM (
  SELECT CRASH_ID FROM crash_persons WHERE trim(PRSN_GNDR_ID) = 'MALE' AND DEATH_CNT >= 1
  GROUP BY CRASH_ID HAVING count(*) > 2)
"""
MULTI_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, count(*)::BIGINT AS count_of_deaths FROM crash_persons
WHERE DEATH_CNT = 1 GROUP BY CRASH_ID HAVING count(*) >= 2
"""
CRASH_LOOKUP_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MAKE_ID, VIN, VEH_HNR_FL, TOT_INJRY_CNT, DEATH_CNT,
       LOAD_TS::TIMESTAMP AS LOAD_TS
FROM crash_units WHERE CRASH_ID = (SELECT min(CRASH_ID) FROM crash_units)
"""
FATAL_UNITS_PER_CRASH_SQL = """
SELECT CRASH_ID, count(*)::BIGINT AS count_of_deaths FROM crash_units
WHERE DEATH_CNT >= 1 GROUP BY CRASH_ID ORDER BY count_of_deaths DESC, CRASH_ID
"""
NO_AIRBAG_FATALITIES_SQL = """
SELECT count(*)::BIGINT AS no_airbag_fatalities FROM crash_persons
WHERE DEATH_CNT >= 1 AND regexp_matches(PRSN_AIRBAG_ID, 'NOT\\s*DEPLOYED')
"""
NO_AIRBAG_FATALITY_CARS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_AIRBAG_ID, p.DEATH_CNT, u.VEH_BODY_STYL_ID, u.VEH_MAKE_ID
FROM (SELECT * FROM crash_persons
      WHERE DEATH_CNT >= 1 AND regexp_matches(PRSN_AIRBAG_ID, 'NOT\\s*DEPLOYED')) p
LEFT JOIN (SELECT * FROM crash_units WHERE regexp_matches(VEH_BODY_STYL_ID, 'PASSENGER\\s*CAR')) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""
HIT_AND_RUN_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VIN, VEH_MAKE_ID, VEH_BODY_STYL_ID, LOAD_TS::TIMESTAMP AS LOAD_TS
FROM crash_units WHERE VEH_HNR_FL = 'Y'
"""
HIT_AND_RUN_VINS_SQL = """
SELECT VIN, count(*)::BIGINT AS count FROM crash_units
WHERE VEH_HNR_FL = 'Y' AND VIN NOT IN ('UNLICENSED', 'UNKNOWN', 'OTHER', 'NA', 'NULL')
GROUP BY VIN ORDER BY count DESC, VIN
"""
CHARGE_TEXT_SEARCH_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR FROM crash_charges
WHERE regexp_matches(lower(CHARGE), 'hit.*run')
"""
CRASH_PERSON_LOOKUP_SQL = f"""
SELECT {sql_select_list(PERSONS)} FROM crash_persons WHERE CRASH_ID = (SELECT min(CRASH_ID) FROM crash_persons)
"""
