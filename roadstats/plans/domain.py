"""Crash-domain rollups over the current version of each record.

Units and persons are re-sent with a newer ``LOAD_TS`` when corrected, so
these queries first keep the latest delivery per key (``latest_per_key``)
unless the question counts deliveries.  Per-crash rollups union the
per-table contributions and aggregate once on ``CRASH_ID`` instead of
chaining full outer joins: one shuffle, with map-side partial aggregation
that collapses a crash holding many rows before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.parsing import damage_level, label, normalized_vin, utc_month, zip5
from roadstats.functions.predicates import (is_fatal, is_hit_and_run_loose, is_insurance_charge,
                                            is_property_damaged, is_speeding, is_two_wheeler)
from roadstats.operators.versions import latest_per_key
from roadstats.sources.tables import PERSON_KEY, UNIT_KEY

DAY_US = 86_400_000_000


def current_units(units: DataFrame) -> DataFrame:
    """Latest delivery of each unit key."""
    return latest_per_key(units, UNIT_KEY)


def current_persons(persons: DataFrame) -> DataFrame:
    """Latest delivery of each person key."""
    return latest_per_key(persons, PERSON_KEY)


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _share(num: str, den: str) -> Column:
    return (F.col(num) / F.col(den)).cast("double")


def _sum0(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


# ---------------------------------------------------------------------------

def zip_crash_hotspots(persons: DataFrame) -> DataFrame:
    """Per five-digit ZIP of current persons: persons, distinct crashes and persons killed."""
    rows = current_persons(persons).select(zip5().alias("zip5"), "CRASH_ID", "DEATH_CNT")
    return (rows.where(F.col("zip5").isNotNull()).groupBy("zip5").agg(
        F.count(F.lit(1)).alias("persons"), F.count_distinct("CRASH_ID").alias("crashes"),
        _count_if(is_fatal()).alias("killed")))


def contributing_factor_fatal_share(units: DataFrame) -> DataFrame:
    """Per first contributing factor: current units, fatal units and their share."""
    return (current_units(units).groupBy("CONTRIB_FACTR_1_ID")
            .agg(F.count(F.lit(1)).alias("units"), _count_if(is_fatal()).alias("fatal_units"))
            .withColumn("fatal_share", _share("fatal_units", "units")))


def licence_class_charge_counts(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence class: current persons, those charged and their distinct charge rows."""
    per_person = (charges.dropDuplicates().groupBy(*PERSON_KEY)
                  .agg(F.count(F.lit(1)).alias("_charges")))
    joined = current_persons(persons).select(*PERSON_KEY, "DRVR_LIC_CLS_ID").join(
        per_person, list(PERSON_KEY), "left")
    return joined.groupBy("DRVR_LIC_CLS_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        _count_if(F.col("_charges") > 0).alias("charged_persons"),
        _sum0("_charges").alias("charges"))


def crash_parts(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame,
                 current: bool = False) -> DataFrame:
    """Per-table contributions to the crash summary in one shape, ready to union.

    With ``current`` the units and persons are already one row per key.
    """
    zero, no = F.lit(0).cast("long"), F.lit(False)
    null_ts = F.lit(None).cast("timestamp")

    def part(df, crash_ts, units_, persons_, deaths, injuries, charges_, hnr, damaged):
        return df.select(F.col("CRASH_ID"), crash_ts.alias("crash_ts"), units_.alias("units"),
                         persons_.alias("persons"), deaths.cast("long").alias("deaths"),
                         injuries.cast("long").alias("injuries"), charges_.alias("charges"),
                         hnr.alias("hit_and_run"), damaged.alias("property_damaged"))

    one = F.lit(1).cast("long")
    cu = units if current else current_units(units)
    cp = persons if current else current_persons(persons)
    parts = [
        part(cu, F.col("CRASH_TS"), one, zero, F.col("DEATH_CNT"), F.col("TOT_INJRY_CNT"), zero,
             is_hit_and_run_loose(), no),
        part(cp, null_ts, zero, one, zero, zero, zero, no, no),
        part(charges.dropDuplicates(), null_ts, zero, zero, zero, zero, one, no, no),
        part(damages.where(F.col("CRASH_ID").isNotNull()), null_ts, zero, zero, zero, zero, zero, no,
             is_property_damaged()),
    ]
    return reduce(DataFrame.unionByName, parts)


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per non-NULL CRASH_ID in any extract, built from current units and persons."""
    return summarize_crash_parts(crash_parts(units, persons, charges, damages))


def summarize_crash_parts(parts: DataFrame) -> DataFrame:
    """One summary row per non-NULL CRASH_ID from the unioned per-table contributions."""
    return parts.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.min("crash_ts").alias("crash_ts"), _sum0("units").alias("units"),
        _sum0("persons").alias("persons"), _sum0("deaths").alias("deaths"),
        _sum0("injuries").alias("injuries"), _sum0("charges").alias("charges"),
        F.bool_or("hit_and_run").alias("hit_and_run"),
        F.bool_or("property_damaged").alias("property_damaged"))


def unit_delivery_lag_by_month(units: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC crash month: unit rows, rows delivered more than ``late_days`` late, max and mean lag."""
    lag = F.unix_micros("LOAD_TS") - F.unix_micros("CRASH_TS")
    rows = units.select(utc_month("CRASH_TS").alias("crash_month"), lag.alias("_lag"))
    return rows.groupBy("crash_month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("_lag") > F.lit(late_days * DAY_US)).alias("late_rows"),
        F.floor(F.max("_lag") / F.lit(DAY_US)).cast("int").alias("max_lag_days"),
        (F.avg("_lag") / F.lit(DAY_US)).alias("mean_lag_days"))


def make_casualty_profile(units: DataFrame) -> DataFrame:
    """Per make (trimmed, upper-cased): current units, injuries, deaths, fatal and hit-and-run units."""
    return (current_units(units).groupBy(label("VEH_MAKE_ID").alias("make")).agg(
        F.count(F.lit(1)).alias("units"), _sum0("TOT_INJRY_CNT").alias("injuries"),
        _sum0("DEATH_CNT").alias("deaths"), _count_if(is_fatal()).alias("fatal_units"),
        _count_if(is_hit_and_run_loose()).alias("hit_and_run_units")))


def _persons_with_units(units: DataFrame, persons: DataFrame, unit_columns: list[str]) -> DataFrame:
    cu = current_units(units).select(*UNIT_KEY, *unit_columns)
    return current_persons(persons).join(cu, list(UNIT_KEY))


def body_style_fatality_rate(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style (trimmed, upper-cased): current persons of current units, killed and share."""
    paired = _persons_with_units(units, persons, ["VEH_BODY_STYL_ID"])
    return (paired.groupBy(label("VEH_BODY_STYL_ID").alias("body_style"))
            .agg(F.count(F.lit(1)).alias("persons"), _count_if(is_fatal()).alias("killed"))
            .withColumn("killed_share", _share("killed", "persons")))


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Current units counted by the parsed levels of their two damage-scale readings."""
    return (current_units(units).groupBy(damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
                                         damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"))
            .agg(F.count(F.lit(1)).alias("units")))


def charge_category(charge: str = "CHARGE") -> Column:
    """missing, speeding, insurance, hit_and_run or other: the first rule that applies."""
    return (F.when(F.col(charge).isNull(), "missing")
            .when(is_speeding(charge), "speeding")
            .when(is_insurance_charge(charge), "insurance")
            .when(F.lower(charge).rlike("hit.*run"), "hit_and_run")
            .otherwise("other"))


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Distinct charge rows per category, with distinct charged units."""
    rows = charges.dropDuplicates().select(charge_category().alias("category"), *UNIT_KEY)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct(*UNIT_KEY).alias("units"))


def alcohol_positive_share_by_state(persons: DataFrame) -> DataFrame:
    """Per licence state (trimmed, upper-cased): alcohol-tested current persons and share positive."""
    result = label("PRSN_ALC_RSLT_ID")
    tested = current_persons(persons).where(result.isin("POSITIVE", "NEGATIVE"))
    return (tested.groupBy(label("DRVR_LIC_STATE_ID").alias("licence_state"))
            .agg(F.count(F.lit(1)).alias("tested"), _count_if(result == "POSITIVE").alias("positive"))
            .withColumn("positive_share", _share("positive", "tested")))


def unit_licence_conditions(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per unit key in either table: sorted distinct endorsements and restrictions.

    The lists are bounded by the vocabulary of licence conditions, not by
    the number of rows, and repeated rows are dropped map-side by the
    distinct that precedes the grouping.
    """
    rows = (endorsements.select(*UNIT_KEY, F.col("DRVR_LIC_ENDORS_ID").alias("_e"),
                                F.lit(None).cast("string").alias("_r"))
            .unionByName(restrictions.select(*UNIT_KEY, F.lit(None).cast("string").alias("_e"),
                                             F.col("DRVR_LIC_RESTRIC_ID").alias("_r")))
            .distinct())
    return rows.groupBy(*UNIT_KEY).agg(
        F.array_sort(F.collect_set("_e")).alias("endorsements"),
        F.array_sort(F.collect_set("_r")).alias("restrictions"))


def restriction_charge_rates(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Per restriction as stored: distinct units carrying it and how many were charged."""
    units = restrictions.select("DRVR_LIC_RESTRIC_ID", *UNIT_KEY).distinct()
    charged = charges.select(*UNIT_KEY).distinct().withColumn("_charged", F.lit(True))
    return (units.join(charged, list(UNIT_KEY), "left")
            .groupBy("DRVR_LIC_RESTRIC_ID")
            .agg(F.count(F.lit(1)).alias("units"), _count_if(F.col("_charged")).alias("charged_units"))
            .withColumn("charged_share", _share("charged_units", "units")))


def motorcycle_helmet_outcomes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For current persons of current two-wheeler units: deaths and serious injuries by helmet use."""
    cu = current_units(units).where(is_two_wheeler()).select(*UNIT_KEY)
    paired = current_persons(persons).join(cu, list(UNIT_KEY))
    severity = F.col("PRSN_INJRY_SEV_ID")
    return (paired.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("persons"), _count_if(severity == "KILLED").alias("killed"),
        _count_if(severity.isin("KILLED", "SUSPECTED SERIOUS INJURY")).alias("serious"))
        .withColumn("killed_share", _share("killed", "persons")))


def age_band(age: str = "PRSN_AGE") -> Column:
    """Lower bound of the ten-year band for ages 10 to 99, -1 for other ages, NULL for NULL."""
    a = F.col(age)
    return (F.when(a.isNull(), F.lit(None).cast("int"))
            .when(a.between(10, 99), (F.floor(a / 10) * 10).cast("int"))
            .otherwise(F.lit(-1)))


def age_band_injury_severity(persons: DataFrame) -> DataFrame:
    """Current persons counted by ten-year age band and injury severity."""
    return (current_persons(persons).groupBy(age_band().alias("age_band"), "PRSN_INJRY_SEV_ID")
            .agg(F.count(F.lit(1)).alias("persons")))


def monthly_crash_trend(units: DataFrame) -> DataFrame:
    """Per UTC month of each crash's earliest current unit: crashes, units, deaths, hit-and-run units."""
    per_crash = current_units(units).groupBy("CRASH_ID").agg(
        F.min("CRASH_TS").alias("_ts"), F.count(F.lit(1)).alias("_units"),
        F.sum("DEATH_CNT").alias("_deaths"), _count_if(is_hit_and_run_loose()).alias("_hnr"))
    return (per_crash.groupBy(utc_month("_ts").alias("crash_month")).agg(
        F.count(F.lit(1)).alias("crashes"), _sum0("_units").alias("units"),
        _sum0("_deaths").alias("deaths"), _sum0("_hnr").alias("hit_and_run_units")))


def approx_age_quantiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per injury severity: persons with an age, and approximate median and 90th percentile age.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most 1/``accuracy`` of the group size.
    """
    aged = persons.where(F.col("PRSN_AGE").isNotNull())
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy)
    return (aged.groupBy("PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("persons"), q.alias("_q"))
            .select("PRSN_INJRY_SEV_ID", "persons", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def zip_heavy_hitters(persons: DataFrame, share: float = 0.01) -> DataFrame:
    """Driver ZIPs (as stored, NULL ignored) holding at least ``share`` of all person rows.

    One pass with map-side partial counting: each task reduces its rows to
    one counter per ZIP it saw, so the shuffle carries at most (tasks x
    distinct ZIPs) small rows, and the hot ZIP costs one counter per task.
    The total row count is a scalar subquery answered from Parquet footers.
    Counts are exact, so every reported ``est_rows`` is the true count.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = persons.agg(F.count(F.lit(1))).scalar()
    counts = persons.where(F.col("DRVR_ZIP").isNotNull()).groupBy("DRVR_ZIP").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def vin_repeat_vehicles(units: DataFrame) -> DataFrame:
    """Valid VINs (normalised) seen in at least two distinct crashes, with first and last crash time."""
    return (units.select(normalized_vin().alias("VIN"), "CRASH_ID", "CRASH_TS").where("VIN IS NOT NULL")
            .groupBy("VIN").agg(F.count_distinct("CRASH_ID").alias("crashes"),
                                F.min("CRASH_TS").alias("first_crash_ts"),
                                F.max("CRASH_TS").alias("last_crash_ts"))
            .where(F.col("crashes") >= 2))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the extracts.

_CUR_UNITS = ("(SELECT * FROM crash_units QUALIFY row_number() OVER "
              "(PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)")
_CUR_PERSONS = ("(SELECT * FROM crash_persons QUALIFY row_number() OVER "
                "(PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC) = 1)")

ZIP_CRASH_HOTSPOTS_SQL = f"""
SELECT zip5, count(*)::BIGINT AS persons, count(DISTINCT CRASH_ID)::BIGINT AS crashes,
       count(*) FILTER (WHERE DEATH_CNT >= 1)::BIGINT AS killed
FROM (SELECT CASE WHEN regexp_matches(substr(trim(DRVR_ZIP), 1, 5), '^[0-9]{{5}}$')
                  THEN substr(trim(DRVR_ZIP), 1, 5) END AS zip5, CRASH_ID, DEATH_CNT FROM {_CUR_PERSONS})
WHERE zip5 IS NOT NULL GROUP BY zip5
"""
CONTRIBUTING_FACTOR_FATAL_SHARE_SQL = f"""
SELECT CONTRIB_FACTR_1_ID, count(*)::BIGINT AS units, count(*) FILTER (WHERE DEATH_CNT >= 1)::BIGINT AS fatal_units,
       (count(*) FILTER (WHERE DEATH_CNT >= 1))::DOUBLE / count(*) AS fatal_share
FROM {_CUR_UNITS} GROUP BY 1
"""
LICENCE_CLASS_CHARGE_COUNTS_SQL = f"""
WITH ch AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_charges)
            GROUP BY 1, 2, 3)
SELECT p.DRVR_LIC_CLS_ID, count(*)::BIGINT AS persons, count(ch.n)::BIGINT AS charged_persons,
       coalesce(sum(ch.n), 0)::BIGINT AS charges
FROM {_CUR_PERSONS} p LEFT JOIN ch USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY 1
"""
CRASH_SUMMARY_SQL = f"""
WITH u AS (SELECT CRASH_ID, min(timezone('UTC', CRASH_TS)) AS crash_ts, count(*) AS units,
                  coalesce(sum(DEATH_CNT), 0) AS deaths, coalesce(sum(TOT_INJRY_CNT), 0) AS injuries,
                  bool_or(coalesce(upper(trim(VEH_HNR_FL)) = 'Y', false)) AS hnr
           FROM {_CUR_UNITS} GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS persons FROM {_CUR_PERSONS} GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS charges FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY 1),
d AS (SELECT CRASH_ID, bool_or(coalesce(NOT contains(upper(DAMAGED_PROPERTY), 'NONE'), false)) AS dmg
      FROM crash_damages WHERE CRASH_ID IS NOT NULL GROUP BY 1),
ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM c
        UNION SELECT CRASH_ID FROM d)
SELECT ids.CRASH_ID, u.crash_ts, coalesce(u.units, 0)::BIGINT AS units, coalesce(p.persons, 0)::BIGINT AS persons,
       coalesce(u.deaths, 0)::BIGINT AS deaths, coalesce(u.injuries, 0)::BIGINT AS injuries,
       coalesce(c.charges, 0)::BIGINT AS charges, coalesce(u.hnr, false) AS hit_and_run,
       coalesce(d.dmg, false) AS property_damaged
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
LEFT JOIN d USING (CRASH_ID)
"""
UNIT_DELIVERY_LAG_BY_MONTH_SQL = """
SELECT date_trunc('month', timezone('UTC', CRASH_TS))::DATE AS crash_month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 30 * 86400000000)::BIGINT AS late_rows,
       floor(max(epoch_us(LOAD_TS) - epoch_us(CRASH_TS)) / 86400000000)::INTEGER AS max_lag_days,
       avg(epoch_us(LOAD_TS) - epoch_us(CRASH_TS)) / 86400000000 AS mean_lag_days
FROM crash_units GROUP BY 1
"""
MAKE_CASUALTY_PROFILE_SQL = f"""
SELECT upper(trim(VEH_MAKE_ID)) AS make, count(*)::BIGINT AS units,
       coalesce(sum(TOT_INJRY_CNT), 0)::BIGINT AS injuries, coalesce(sum(DEATH_CNT), 0)::BIGINT AS deaths,
       count(*) FILTER (WHERE DEATH_CNT >= 1)::BIGINT AS fatal_units,
       count(*) FILTER (WHERE upper(trim(VEH_HNR_FL)) = 'Y')::BIGINT AS hit_and_run_units
FROM {_CUR_UNITS} GROUP BY 1
"""
BODY_STYLE_FATALITY_RATE_SQL = f"""
SELECT upper(trim(u.VEH_BODY_STYL_ID)) AS body_style, count(*)::BIGINT AS persons,
       count(*) FILTER (WHERE p.DEATH_CNT >= 1)::BIGINT AS killed,
       (count(*) FILTER (WHERE p.DEATH_CNT >= 1))::DOUBLE / count(*) AS killed_share
FROM {_CUR_PERSONS} p JOIN {_CUR_UNITS} u USING (CRASH_ID, UNIT_NBR) GROUP BY 1
"""
DAMAGE_LEVEL_DISTRIBUTION_SQL = f"""
SELECT TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, 'DAMAGED (\\d)', 1), '') AS INTEGER) AS level_1,
       TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, 'DAMAGED (\\d)', 1), '') AS INTEGER) AS level_2,
       count(*)::BIGINT AS units
FROM {_CUR_UNITS} GROUP BY 1, 2
"""
CHARGE_CATEGORY_COUNTS_SQL = """
SELECT category, count(*)::BIGINT AS charges, count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS units FROM (
  SELECT CASE WHEN CHARGE IS NULL THEN 'missing'
              WHEN contains(lower(CHARGE), 'speed') THEN 'speeding'
              WHEN (upper(CHARGE) = 'INSURANCE' OR regexp_matches(upper(CHARGE), 'ON\\s*INSURANCE')
                    OR regexp_matches(upper(CHARGE), 'DRIVER''S\\s+LICENSE\\s+INSURANCE'))
                   AND NOT contains(upper(CHARGE), 'FAIL') AND NOT contains(upper(CHARGE), 'NO')
                   AND NOT contains(upper(CHARGE), 'EXCLUDED') THEN 'insurance'
              WHEN regexp_matches(lower(CHARGE), 'hit.*run') THEN 'hit_and_run'
              ELSE 'other' END AS category, CRASH_ID, UNIT_NBR
  FROM (SELECT DISTINCT * FROM crash_charges)) GROUP BY 1
"""
ALCOHOL_POSITIVE_SHARE_BY_STATE_SQL = f"""
SELECT upper(trim(DRVR_LIC_STATE_ID)) AS licence_state, count(*)::BIGINT AS tested,
       count(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID)) = 'POSITIVE')::BIGINT AS positive,
       (count(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID)) = 'POSITIVE'))::DOUBLE / count(*) AS positive_share
FROM {_CUR_PERSONS} WHERE upper(trim(PRSN_ALC_RSLT_ID)) IN ('POSITIVE', 'NEGATIVE') GROUP BY 1
"""
UNIT_LICENCE_CONDITIONS_SQL = """
WITH k AS (SELECT CRASH_ID, UNIT_NBR FROM licence_endorsements UNION SELECT CRASH_ID, UNIT_NBR FROM licence_restrictions)
SELECT k.CRASH_ID, k.UNIT_NBR,
  coalesce((SELECT list_sort(list(DISTINCT e.DRVR_LIC_ENDORS_ID) FILTER (WHERE e.DRVR_LIC_ENDORS_ID IS NOT NULL))
            FROM licence_endorsements e WHERE e.CRASH_ID = k.CRASH_ID AND e.UNIT_NBR = k.UNIT_NBR), []) AS endorsements,
  coalesce((SELECT list_sort(list(DISTINCT r.DRVR_LIC_RESTRIC_ID) FILTER (WHERE r.DRVR_LIC_RESTRIC_ID IS NOT NULL))
            FROM licence_restrictions r WHERE r.CRASH_ID = k.CRASH_ID AND r.UNIT_NBR = k.UNIT_NBR), []) AS restrictions
FROM k
"""
RESTRICTION_CHARGE_RATES_SQL = """
WITH u AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM licence_restrictions),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_charges)
SELECT DRVR_LIC_RESTRIC_ID, count(*)::BIGINT AS units, count(c.CRASH_ID)::BIGINT AS charged_units,
       count(c.CRASH_ID)::DOUBLE / count(*) AS charged_share
FROM u LEFT JOIN c USING (CRASH_ID, UNIT_NBR) GROUP BY 1
"""
MOTORCYCLE_HELMET_OUTCOMES_SQL = f"""
SELECT p.PRSN_HELMET_ID, count(*)::BIGINT AS persons,
       count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED')::BIGINT AS killed,
       count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID IN ('KILLED', 'SUSPECTED SERIOUS INJURY'))::BIGINT AS serious,
       (count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED'))::DOUBLE / count(*) AS killed_share
FROM {_CUR_PERSONS} p JOIN {_CUR_UNITS} u USING (CRASH_ID, UNIT_NBR)
WHERE contains(upper(u.VEH_BODY_STYL_ID), 'MOTORCYCLE') GROUP BY 1
"""
AGE_BAND_INJURY_SEVERITY_SQL = f"""
SELECT CASE WHEN PRSN_AGE IS NULL THEN NULL WHEN PRSN_AGE BETWEEN 10 AND 99 THEN (PRSN_AGE // 10) * 10
            ELSE -1 END::INTEGER AS age_band, PRSN_INJRY_SEV_ID, count(*)::BIGINT AS persons
FROM {_CUR_PERSONS} GROUP BY 1, 2
"""
MONTHLY_CRASH_TREND_SQL = f"""
SELECT date_trunc('month', ts)::DATE AS crash_month, count(*)::BIGINT AS crashes, sum(units)::BIGINT AS units,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, sum(hnr)::BIGINT AS hit_and_run_units
FROM (SELECT CRASH_ID, min(timezone('UTC', CRASH_TS)) AS ts, count(*) AS units, sum(DEATH_CNT) AS deaths,
             count(*) FILTER (WHERE upper(trim(VEH_HNR_FL)) = 'Y') AS hnr
      FROM {_CUR_UNITS} GROUP BY 1) GROUP BY 1
"""
VIN_REPEAT_VEHICLES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID)::BIGINT AS crashes, min(timezone('UTC', CRASH_TS)) AS first_crash_ts,
       max(timezone('UTC', CRASH_TS)) AS last_crash_ts
FROM (SELECT upper(trim(VIN)) AS VIN, CRASH_ID, CRASH_TS FROM crash_units)
WHERE regexp_matches(VIN, '^[A-HJ-NPR-Z0-9]{17}$') GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""


def vin_crash_clusters(units: DataFrame) -> DataFrame:
    """Crashes linked, directly or through a chain, by sharing a valid VIN.

    Output: each linked crash, its cluster's smallest CRASH_ID and the
    cluster's size (at least 2).
    """
    from roadstats.operators.components import connected_components
    labels = connected_components(units.select("CRASH_ID", normalized_vin().alias("_vin")), "CRASH_ID", "_vin")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    return (labels.join(sizes, "label")
            .select("CRASH_ID", F.col("label").alias("cluster_id"), "cluster_size"))


def unit_version_changes(units: DataFrame) -> DataFrame:
    """Per unit column: how many re-sent unit keys carry more than one value for it.

    A key is re-sent when it has more than one distinct delivered row.  A
    column changed for a key when its values differ across the key's rows
    (two different values, or NULL beside a value).  Values are compared
    through 64-bit hashes, so every aggregate is a fixed-width min, max or
    count: one hash aggregation per key with map-side partial combining,
    and a key delivered a huge number of times collapses before the
    shuffle.  (Two different values colliding on a 64-bit hash would hide
    a change; the chance is negligible.)
    """
    value_cols = [c for c in units.columns if c not in UNIT_KEY and c != "LOAD_TS"]

    def h(col: str) -> Column:
        return F.when(F.col(col).isNotNull(), F.xxhash64(col))

    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in units.columns])
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min(row_hash).alias("_rmin"), F.max(row_hash).alias("_rmax")]
    for col in value_cols:
        aggs += [F.min(h(col)).alias(f"_min_{col}"), F.max(h(col)).alias(f"_max_{col}"),
                 F.count(col).alias(f"_n_{col}")]
    versions = units.groupBy(*UNIT_KEY).agg(*aggs).where(F.col("_rmin") != F.col("_rmax"))
    changed = [F.struct(F.lit(col).alias("column_name"),
                        ((F.col(f"_min_{col}") != F.col(f"_max_{col}"))
                         | ((F.col(f"_n_{col}") > 0) & (F.col(f"_n_{col}") < F.col("_rows"))))
                        .alias("changed"))
               for col in value_cols]
    per_key = versions.select(F.explode(F.array(*changed)).alias("c")).select("c.column_name", "c.changed")
    return (per_key.groupBy("column_name")
            .agg(_count_if(F.col("changed")).alias("changed_keys"), F.count(F.lit(1)).alias("resent_keys"))
            .withColumn("changed_share", _share("changed_keys", "resent_keys")))


def _unit_version_changes_sql() -> str:
    from roadstats.sources.tables import SCHEMAS
    cols = [f.name for f in SCHEMAS["crash_units"].fields if f.name not in ("CRASH_ID", "UNIT_NBR", "LOAD_TS")]
    flags = ",\n  ".join(f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))) AS ch_{c}"
                         for c in cols)
    per_column = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE ch_{c})::BIGINT AS changed_keys, "
        f"count(*)::BIGINT AS resent_keys, (count(*) FILTER (WHERE ch_{c}))::DOUBLE / count(*) AS changed_share "
        f"FROM k" for c in cols)
    return (f"WITH k AS (SELECT CRASH_ID, UNIT_NBR,\n  {flags}\n"
            f"FROM (SELECT DISTINCT * FROM crash_units) GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) > 1)\n"
            f"{per_column}")


UNIT_VERSION_CHANGES_SQL = _unit_version_changes_sql()

VIN_CRASH_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CRASH_ID AS c, upper(trim(VIN)) AS v FROM crash_units
  WHERE regexp_matches(upper(trim(VIN)), '^[A-HJ-NPR-Z0-9]{17}$')),
link AS (SELECT DISTINCT a.c AS x, b.c AS y FROM e a JOIN e b ON a.v = b.v),
reach(x, y) AS (SELECT x, y FROM link UNION SELECT r.x, l.y FROM reach r JOIN link l ON r.y = l.x)
SELECT x AS CRASH_ID, min(y) AS cluster_id, count(*)::BIGINT AS cluster_size
FROM reach GROUP BY x HAVING count(*) >= 2
"""


# Injury severity levels, least to most severe; other labels (UNKNOWN, NULL) carry no level.
SEVERITY_LEVELS = ("NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY",
                   "SUSPECTED SERIOUS INJURY", "KILLED")


def severity_level(severity: str = "PRSN_INJRY_SEV_ID") -> Column:
    """1 (not injured) to 5 (killed) for the trimmed, upper-cased label; NULL when unknown."""
    position = F.array_position(F.array(*[F.lit(v) for v in SEVERITY_LEVELS]), label(severity))
    return F.when(position > 0, position.cast("int"))


def crash_severity_index(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash with current persons or units: the worst known injury and who was hurt.

    worst_injury is the most severe known label among the crash's current
    persons (NULL when none is known); injured_persons counts levels above
    NOT INJURED and killed_persons those KILLED; units counts current unit
    keys.  The two sides are unioned and aggregated once on CRASH_ID.
    """
    zero = F.lit(0).cast("long")
    per_person = current_persons(persons).select(
        "CRASH_ID", severity_level().alias("_level"), F.lit(1).cast("long").alias("_persons"),
        zero.alias("_units"))
    per_unit = current_units(units).select(
        "CRASH_ID", F.lit(None).cast("int").alias("_level"), zero.alias("_persons"),
        F.lit(1).cast("long").alias("_units"))
    per_crash = per_person.unionByName(per_unit).where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.max("_level").alias("_worst"), _sum0("_persons").alias("persons"),
        _count_if(F.col("_level") >= 2).alias("injured_persons"),
        _count_if(F.col("_level") == 5).alias("killed_persons"), _sum0("_units").alias("units"))
    levels = F.array(*[F.lit(v) for v in SEVERITY_LEVELS])
    worst = F.when(F.col("_worst").isNotNull(), F.element_at(levels, F.col("_worst")))
    return per_crash.select("CRASH_ID", worst.alias("worst_injury"),
                            "persons", "injured_persons", "killed_persons", "units")


CRASH_SEVERITY_INDEX_SQL = f"""
WITH p AS (SELECT CRASH_ID, list_position(['NOT INJURED', 'POSSIBLE INJURY', 'NON-INCAPACITATING INJURY',
                                           'SUSPECTED SERIOUS INJURY', 'KILLED'],
                                          upper(trim(PRSN_INJRY_SEV_ID))) AS lvl
           FROM {_CUR_PERSONS}),
pc AS (SELECT CRASH_ID, max(lvl) AS worst, count(*) AS persons, count(*) FILTER (WHERE lvl >= 2) AS injured,
              count(*) FILTER (WHERE lvl = 5) AS killed FROM p GROUP BY 1),
uc AS (SELECT CRASH_ID, count(*) AS units FROM {_CUR_UNITS} GROUP BY 1),
ids AS (SELECT CRASH_ID FROM pc UNION SELECT CRASH_ID FROM uc)
SELECT ids.CRASH_ID,
       ['NOT INJURED', 'POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'SUSPECTED SERIOUS INJURY', 'KILLED'][pc.worst]
         AS worst_injury,
       coalesce(pc.persons, 0)::BIGINT AS persons, coalesce(pc.injured, 0)::BIGINT AS injured_persons,
       coalesce(pc.killed, 0)::BIGINT AS killed_persons, coalesce(uc.units, 0)::BIGINT AS units
FROM ids LEFT JOIN pc USING (CRASH_ID) LEFT JOIN uc USING (CRASH_ID)
WHERE ids.CRASH_ID IS NOT NULL
"""
