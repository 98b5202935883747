"""The ten crash analyses, their as-asked readings and ranked variants.

Every function takes the extracts as DataFrames and returns a lazy DataFrame;
no action runs until the caller writes or collects.  Joins on the unit key
count pairs via ``count_pairs``: the side that does not carry the output
label is collapsed to one row per key first, so repeated keys never multiply
rows inside the join.  Scalar answers come from a global aggregate, which
yields one row (0 on empty input).

Each analysis has a DuckDB statement beside it (``*_SQL``) that states the
same result over views named like the extracts; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.parsing import damage_level
from roadstats.functions.predicates import (INSURANCE_INCLUDE, INSURANCE_INCLUDE_TOUCHING, NO_CATEGORY, NO_LICENCE, NO_LICENCE_STATE,
                                            airbag_not_deployed, is_fatal, is_hit_and_run,
                                            is_insurance_charge, is_passenger_car,
                                            is_property_damaged, is_speeding, is_two_wheeler,
                                            outside)
from roadstats.operators.joins import count_pairs, semi_join_all_keys_differ
from roadstats.operators.ranking import (frequent_values, frequent_combinations, rank_band, top_k,
                                         top_k_with_ties, top_per_group, with_rank, positive_int)
from roadstats.sources.tables import UNIT_KEY

KEY = list(UNIT_KEY)


def _global_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------
# Crashes where male deaths add up to more than N

def male_deaths_per_crash(persons: DataFrame) -> DataFrame:
    """Summed DEATH_CNT of fatal male primary persons per crash (gender trimmed, exact MALE)."""
    male_fatal = persons.where((F.trim("PRSN_GNDR_ID") == "MALE") & is_fatal())
    return male_fatal.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("male_deaths"))


def male_fatality_crash_list(persons: DataFrame, n: int = 2) -> DataFrame:
    """The crashes counted by ``male_fatality_crashes``, with their summed male deaths."""
    n = threshold(n, "n")
    return male_deaths_per_crash(persons).where(F.col("male_deaths") > n)


def male_fatality_crashes(persons: DataFrame, n: int = 2) -> DataFrame:
    """Number of crashes in which male primary persons' deaths sum to more than ``n``."""
    return _global_count(male_fatality_crash_list(persons, n), "no_of_crashes")


MALE_FATALITY_CRASHES_SQL = """
SELECT count(*)::BIGINT AS no_of_crashes FROM (
  SELECT CRASH_ID FROM crash_persons
  WHERE trim(PRSN_GNDR_ID) = 'MALE' AND DEATH_CNT >= 1
  GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2)
"""

MALE_FATALITY_CRASH_LIST_SQL = """
SELECT CRASH_ID, sum(DEATH_CNT)::BIGINT AS male_deaths FROM crash_persons
WHERE trim(PRSN_GNDR_ID) = 'MALE' AND DEATH_CNT >= 1
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


# ---------------------------------------------------------------------------
# Two-wheelers

def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose upper-cased body style contains MOTORCYCLE, every row counted."""
    return _global_count(units.where(is_two_wheeler()), "two_wheelers_count")


TWO_WHEELER_COUNT_SQL = """
SELECT count(*)::BIGINT AS two_wheelers_count FROM crash_units
WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
"""


# ---------------------------------------------------------------------------
# Top makes of passenger cars whose driver died without airbag deployment

def fatal_no_airbag_make_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make, pairs of (fatal driver without airbag, passenger-car unit row) on the unit key."""
    drivers = persons.where((F.trim("PRSN_TYPE_ID") == "DRIVER") & is_fatal() & airbag_not_deployed())
    cars = units.where(is_passenger_car())
    return count_pairs(cars, [drivers], KEY, ["VEH_MAKE_ID"], "occurence_of_the_make")


def fatal_no_airbag_make_counts(persons: DataFrame, units: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` makes with their pair counts and 1-based position."""
    ranked = top_k(fatal_no_airbag_make_pairs(persons, units), "occurence_of_the_make",
                   _int(n, "n"), "VEH_MAKE_ID", position="make_rank")
    return ranked.select("VEH_MAKE_ID", "occurence_of_the_make", "make_rank")


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` makes by count descending, then make ascending with NULL last."""
    return top_k(fatal_no_airbag_make_pairs(persons, units), "occurence_of_the_make",
                 _int(n, "n"), "VEH_MAKE_ID").select("VEH_MAKE_ID")


_FATAL_NO_AIRBAG_PAIRS_SQL = """
  SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS occurence_of_the_make
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  WHERE trim(p.PRSN_TYPE_ID) = 'DRIVER' AND p.DEATH_CNT >= 1
    AND regexp_matches(p.PRSN_AIRBAG_ID, 'NOT\\s*DEPLOYED')
    AND regexp_matches(u.VEH_BODY_STYL_ID, 'PASSENGER\\s*CAR')
  GROUP BY u.VEH_MAKE_ID
"""

FATAL_NO_AIRBAG_MAKES_SQL = f"""
SELECT VEH_MAKE_ID FROM ({_FATAL_NO_AIRBAG_PAIRS_SQL})
ORDER BY occurence_of_the_make DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

FATAL_NO_AIRBAG_MAKE_COUNTS_SQL = f"""
SELECT VEH_MAKE_ID, occurence_of_the_make,
       row_number() OVER (ORDER BY occurence_of_the_make DESC, VEH_MAKE_ID ASC NULLS LAST)::INTEGER AS make_rank
FROM ({_FATAL_NO_AIRBAG_PAIRS_SQL})
QUALIFY make_rank <= 5
"""


# ---------------------------------------------------------------------------
# Hit-and-run vehicles with a licensed driver

def _licensed_drivers(persons: DataFrame) -> DataFrame:
    # Upper-cased but untrimmed type: 'driver' counts, ' DRIVER ' does not.
    return persons.where((F.upper("PRSN_TYPE_ID") == "DRIVER") & outside("DRVR_LIC_TYPE_ID", NO_LICENCE))


def licensed_hit_and_run(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of (licensed driver row, hit-and-run unit row) on the unit key, one row always."""
    pairs = count_pairs(units.where(is_hit_and_run()), [_licensed_drivers(persons)], KEY, [], "n")
    return pairs.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count_hit_and_run_vehicles"))


def licensed_hit_and_run_vins(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct VINs over the same pairs; NULL counts as one value, placeholders as values."""
    hnr = units.where(is_hit_and_run()).join(_licensed_drivers(persons).select(*KEY), KEY, "left_semi")
    vins = hnr.select("VIN").distinct()
    return vins.agg(F.count(F.lit(1)).alias("distinct_vins"))


_LICENSED_HNR_PAIRS_SQL = """
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  WHERE upper(p.PRSN_TYPE_ID) = 'DRIVER'
    AND p.DRVR_LIC_TYPE_ID NOT IN ('UNLICENSED', 'UNKNOWN', 'OTHER', 'NA', 'NULL')
    AND u.VEH_HNR_FL = 'Y'
"""

LICENSED_HIT_AND_RUN_SQL = f"SELECT count(*)::BIGINT AS count_hit_and_run_vehicles {_LICENSED_HNR_PAIRS_SQL}"
LICENSED_HIT_AND_RUN_VINS_SQL = (
    f"SELECT (count(DISTINCT u.VIN) + max(CASE WHEN u.VIN IS NULL THEN 1 ELSE 0 END))::BIGINT"
    f" AS distinct_vins {_LICENSED_HNR_PAIRS_SQL}")


# ---------------------------------------------------------------------------
# Licence states, as coded and as asked

def licence_state_counts(persons: DataFrame, n: int = 1) -> DataFrame:
    """Rows per licence state as stored, ranked; the gender test keeps every non-NULL gender."""
    kept = persons.where(outside(F.upper("DRVR_LIC_STATE_ID"), NO_LICENCE) & F.col("PRSN_GNDR_ID").isNotNull())
    counted = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count_state_wise"))
    return top_k_with_ties(counted, "count_state_wise", _int(n, "n"), "state_rank")


def top_licence_states(persons: DataFrame, n: int = 1, as_asked: bool = False) -> DataFrame:
    """States ranked ``n`` or better by person rows, labels trimmed after ranking.

    With ``as_asked`` the states are ranked by crashes with no female
    primary person instead (``female_free_crash_states``), same column.
    """
    if as_asked:
        return female_free_crash_states(persons, n).select("top_state_in_acc_otherthanfemale")
    return licence_state_counts(persons, n).select(
        F.trim("DRVR_LIC_STATE_ID").alias("top_state_in_acc_otherthanfemale"))


def female_free_crash_states(persons: DataFrame, n: int = 1) -> DataFrame:
    """States with the most crashes that involve no female primary person (distinct crashes)."""
    female_crashes = persons.where(F.upper(F.trim("PRSN_GNDR_ID")) == "FEMALE").select("CRASH_ID")
    kept = (persons.join(female_crashes, "CRASH_ID", "left_anti")
            .where(outside(F.upper("DRVR_LIC_STATE_ID"), NO_LICENCE))
            .select(F.trim("DRVR_LIC_STATE_ID").alias("top_state_in_acc_otherthanfemale"), "CRASH_ID"))
    counted = (kept.groupBy("top_state_in_acc_otherthanfemale")
               .agg(F.count_distinct("CRASH_ID").alias("crashes")))
    return top_k_with_ties(counted, "crashes", _int(n, "n"), "_rank").drop("_rank")


_LICENCE_STATE_COUNTS_BODY = """
  SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS count_state_wise,
         rank() OVER (ORDER BY count(*) DESC)::INTEGER AS state_rank
  FROM crash_persons
  WHERE upper(DRVR_LIC_STATE_ID) NOT IN ('UNLICENSED', 'UNKNOWN', 'OTHER', 'NA', 'NULL')
    AND PRSN_GNDR_ID IS NOT NULL
  GROUP BY DRVR_LIC_STATE_ID
"""
LICENCE_STATE_COUNTS_SQL = f"SELECT * FROM ({_LICENCE_STATE_COUNTS_BODY}) WHERE state_rank <= 1"
TOP_LICENCE_STATES_SQL = (f"SELECT trim(DRVR_LIC_STATE_ID) AS top_state_in_acc_otherthanfemale"
                          f" FROM ({_LICENCE_STATE_COUNTS_BODY}) WHERE state_rank <= 1")
FEMALE_FREE_CRASH_STATES_SQL = """
SELECT top_state_in_acc_otherthanfemale, crashes FROM (
  SELECT trim(DRVR_LIC_STATE_ID) AS top_state_in_acc_otherthanfemale,
         count(DISTINCT CRASH_ID)::BIGINT AS crashes,
         rank() OVER (ORDER BY count(DISTINCT CRASH_ID) DESC) AS r
  FROM crash_persons
  WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons
                         WHERE upper(trim(PRSN_GNDR_ID)) = 'FEMALE')
    AND upper(DRVR_LIC_STATE_ID) NOT IN ('UNLICENSED', 'UNKNOWN', 'OTHER', 'NA', 'NULL')
  GROUP BY 1) WHERE r <= 1
"""


# ---------------------------------------------------------------------------
# Makes ranked by injuries plus deaths

def make_casualty_ranks(units: DataFrame) -> DataFrame:
    """Every make (NULL included) with its total injuries plus deaths and its rank."""
    totals = units.groupBy("VEH_MAKE_ID").agg(
        F.sum((F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("long"))
        .alias("vech_wise_total_injury_death_count"))
    return with_rank(totals, "vech_wise_total_injury_death_count", "ordinality_injury_death_count")


def casualty_rank_makes(units: DataFrame, low: int = 3, high: int = 5) -> DataFrame:
    """Makes whose casualty rank lies from ``low`` to ``high`` inclusive."""
    totals = make_casualty_ranks(units).drop("ordinality_injury_death_count")
    band = rank_band(totals, "vech_wise_total_injury_death_count", _int(low, "low"), _int(high, "high"))
    return band.select(F.col("VEH_MAKE_ID").alias("VEH_MAKE_ID_largest_injuries"))


_MAKE_TOTALS_SQL = """
  SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS vech_wise_total_injury_death_count,
         rank() OVER (ORDER BY sum(TOT_INJRY_CNT + DEATH_CNT) DESC NULLS LAST)::INTEGER
           AS ordinality_injury_death_count
  FROM crash_units GROUP BY VEH_MAKE_ID
"""
MAKE_CASUALTY_RANKS_SQL = _MAKE_TOTALS_SQL
CASUALTY_RANK_MAKES_SQL = (f"SELECT VEH_MAKE_ID AS VEH_MAKE_ID_largest_injuries FROM ({_MAKE_TOTALS_SQL})"
                           f" WHERE ordinality_injury_death_count BETWEEN 3 AND 5")


# ---------------------------------------------------------------------------
# Most frequent ethnicity per body style

def _style_ethnicity_pairs(units: DataFrame, persons: DataFrame, ignore_case: bool) -> DataFrame:
    def keep(column: str):
        value = F.upper(column) if ignore_case else F.col(column)
        return outside(value, NO_CATEGORY)

    # Persons collapse to one row per (unit key, ethnicity) with a count, so a
    # unit key repeated on both sides joins at most (distinct ethnicities)
    # rows per unit row instead of multiplying the two repeat counts.
    styles = units.where(keep("VEH_BODY_STYL_ID")).select(*KEY, "VEH_BODY_STYL_ID")
    ethnicities = persons.where(keep("PRSN_ETHNICITY_ID")).groupBy(*KEY, "PRSN_ETHNICITY_ID").agg(
        F.count(F.lit(1)).alias("_np"))
    return (styles.join(ethnicities, KEY)
            .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .agg(F.sum("_np").alias("count_of_ethnicity")))


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style, every ethnicity with the style's highest pair count (exact placeholder test)."""
    pairs = _style_ethnicity_pairs(units, persons, ignore_case=False)
    return top_per_group(pairs, ["VEH_BODY_STYL_ID"], "count_of_ethnicity").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


def ethnicity_by_body_style_ignore_case(units: DataFrame, persons: DataFrame) -> DataFrame:
    """As ``top_ethnicity_by_body_style`` with placeholders matched in any case, counts shown."""
    pairs = _style_ethnicity_pairs(units, persons, ignore_case=True)
    return top_per_group(pairs, ["VEH_BODY_STYL_ID"], "count_of_ethnicity", "ethnicity_rank")


_STYLE_ETHNICITY_SQL = """
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS count_of_ethnicity,
         rank() OVER (PARTITION BY u.VEH_BODY_STYL_ID ORDER BY count(*) DESC)::INTEGER AS ethnicity_rank
  FROM crash_units u JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
  WHERE {f}(u.VEH_BODY_STYL_ID) NOT IN ('NA', 'OTHER', 'UNKNOWN', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND {f}(p.PRSN_ETHNICITY_ID) NOT IN ('NA', 'OTHER', 'UNKNOWN', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY 1, 2
"""
TOP_ETHNICITY_BY_BODY_STYLE_SQL = (
    "SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ("
    + _STYLE_ETHNICITY_SQL.format(f="") + ") WHERE ethnicity_rank = 1")
ETHNICITY_BY_BODY_STYLE_IGNORE_CASE_SQL = (
    "SELECT * FROM (" + _STYLE_ETHNICITY_SQL.format(f="upper") + ") WHERE ethnicity_rank = 1")


# ---------------------------------------------------------------------------
# ZIP codes of alcohol-positive drivers in passenger cars

def alcohol_crash_zips(persons: DataFrame, units: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` driver ZIPs (as stored) by pairs of positive-alcohol persons and passenger cars."""
    positive = persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & outside("DRVR_ZIP", ("NULL",)))
    pairs = count_pairs(positive, [units.where(is_passenger_car())], KEY, ["DRVR_ZIP"], "_pairs")
    return top_k(pairs, "_pairs", _int(n, "n"), "DRVR_ZIP").select("DRVR_ZIP")


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT DRVR_ZIP FROM (
  SELECT p.DRVR_ZIP, count(*) AS n
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID, UNIT_NBR)
  WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP <> 'NULL'
    AND regexp_matches(u.VEH_BODY_STYL_ID, 'PASSENGER\\s*CAR')
  GROUP BY 1)
ORDER BY n DESC, DRVR_ZIP ASC LIMIT 5
"""


# ---------------------------------------------------------------------------
# Severe damage, no property damage, insurance charge

def damaged_crashes(damages: DataFrame) -> DataFrame:
    """Distinct non-NULL CRASH_IDs with a damage note that means property was damaged."""
    return (damages.where(F.col("CRASH_ID").isNotNull() & is_property_damaged())
            .select("CRASH_ID").distinct())


def severe_units_without_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Unit keys with both damage levels above 4, in crashes without damaged property.

    An anti join (NOT EXISTS), so a NULL CRASH_ID among the damage notes drops
    nothing; adaptive execution broadcasts the damaged-crash side only once
    its measured size is small enough.
    """
    severe = units.where((damage_level("VEH_DMAG_SCL_1_ID") > 4) & (damage_level("VEH_DMAG_SCL_2_ID") > 4))
    return severe.select(*KEY).join(damaged_crashes(damages), "CRASH_ID", "left_anti")


def insurance_charges(charges: DataFrame, wordings: tuple[str, ...] = INSURANCE_INCLUDE) -> DataFrame:
    return charges.where(is_insurance_charge(wordings=wordings)).select(*KEY)


def severe_damage_crashes(damages: DataFrame, units: DataFrame, charges: DataFrame,
                          as_asked: bool = False) -> DataFrame:
    """As coded: keep a severe unit when some insurance charge differs in CRASH_ID and in UNIT_NBR.

    With ``as_asked`` the charge must be on the unit itself
    (``insured_severe_damage_crashes``).
    """
    if as_asked:
        return insured_severe_damage_crashes(damages, units, charges)
    severe = severe_units_without_property_damage(units, damages)
    kept = semi_join_all_keys_differ(severe, insurance_charges(charges, INSURANCE_INCLUDE_TOUCHING), "CRASH_ID", "UNIT_NBR")
    return kept.agg(F.count_distinct("CRASH_ID").alias("count_analyze_crash_data"))


def insured_severe_damage_crashes(damages: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """As asked: the insurance charge must be on the severe unit itself (same CRASH_ID and UNIT_NBR)."""
    severe = severe_units_without_property_damage(units, damages)
    kept = severe.join(insurance_charges(charges), KEY, "left_semi")
    return kept.agg(F.count_distinct("CRASH_ID").alias("count_analyze_crash_data"))


_SEVERE_SQL = """
WITH damaged AS (
  SELECT DISTINCT CRASH_ID FROM crash_damages
  WHERE CRASH_ID IS NOT NULL AND DAMAGED_PROPERTY IS NOT NULL
    AND NOT contains(upper(DAMAGED_PROPERTY), 'NONE')),
severe AS (
  SELECT CRASH_ID, UNIT_NBR FROM crash_units
  WHERE TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, 'DAMAGED (\\d)', 1), '') AS INTEGER) > 4
    AND TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, 'DAMAGED (\\d)', 1), '') AS INTEGER) > 4
    AND CRASH_ID NOT IN (SELECT CRASH_ID FROM damaged)),
insured AS (
  SELECT CRASH_ID, UNIT_NBR FROM crash_charges
  WHERE (upper(CHARGE) = 'INSURANCE' OR regexp_matches(upper(CHARGE), 'ON\\s*INSURANCE')
         OR regexp_matches(upper(CHARGE), 'DRIVER''S\\s+LICENSE\\s+INSURANCE'))
    AND NOT contains(upper(CHARGE), 'FAIL') AND NOT contains(upper(CHARGE), 'NO')
    AND NOT contains(upper(CHARGE), 'EXCLUDED'))
"""
SEVERE_DAMAGE_CRASHES_SQL = _SEVERE_SQL.replace("DRIVER''S\\s+LICENSE\\s+", "DRIVER''S\\s*LICENSE\\s*") + """
SELECT count(DISTINCT s.CRASH_ID)::BIGINT AS count_analyze_crash_data
FROM severe s JOIN insured i ON s.CRASH_ID <> i.CRASH_ID AND s.UNIT_NBR <> i.UNIT_NBR
"""
INSURED_SEVERE_DAMAGE_CRASHES_SQL = _SEVERE_SQL.replace("DRIVER''S\\s+LICENSE\\s+", "DRIVER''S\\s*LICENSE\\s*") + """
SELECT count(DISTINCT s.CRASH_ID)::BIGINT AS count_analyze_crash_data
FROM severe s WHERE EXISTS (SELECT 1 FROM insured i
                            WHERE i.CRASH_ID = s.CRASH_ID AND i.UNIT_NBR = s.UNIT_NBR)
"""


# ---------------------------------------------------------------------------
# Makes among speeding units in common colours and states

def frequent_colour_state_units(units: DataFrame, k: int = 10, m: int = 25) -> DataFrame:
    """Unit rows whose colour ranks ``k`` or better and plate state ``m`` or better, ties kept."""
    kept = frequent_combinations(units, {"VEH_COLOR_ID": _int(k, "k"), "VEH_LIC_STATE_ID": _int(m, "m")},
                                 exclude=("NA",))
    return (units.join(kept, ["VEH_COLOR_ID", "VEH_LIC_STATE_ID"], "left_semi")
            .select(*KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"))


def _top_makes(pairs: DataFrame, n: int) -> DataFrame:
    return top_k_with_ties(pairs, "_pairs", _int(n, "n"), "_rank").select("VEH_MAKE_ID")


def speeding_makes(units: DataFrame, charges: DataFrame, persons: DataFrame, n: int = 5,
                   as_asked: bool = False) -> DataFrame:
    """As coded: makes ranked ``n`` or better among speeding units with common colours and states.

    Licensed means a licence *state* other than NA and UNLICENSED, and the
    frequent plate states are counted over unit rows.  With ``as_asked``
    licence *types* decide and offence states are ranked by charges
    (``licensed_speeding_makes``).
    """
    if as_asked:
        return licensed_speeding_makes(units, charges, persons, n)
    kept = frequent_colour_state_units(units)
    speeding = charges.where(is_speeding())
    licensed = persons.where(outside("DRVR_LIC_STATE_ID", NO_LICENCE_STATE))
    pairs = count_pairs(kept, [speeding, licensed], KEY, ["VEH_MAKE_ID"], "_pairs", nonnull="VEH_MAKE_ID")
    return _top_makes(pairs, n)


def licensed_speeding_makes(units: DataFrame, charges: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """As asked: licensed by licence *type*, and offence states ranked by charges on their units."""
    colours = frequent_values(units, "VEH_COLOR_ID", 10, exclude=("NA",))
    charged_states = count_pairs(
        units.where(outside("VEH_LIC_STATE_ID", ("NA",))), [charges], KEY, ["VEH_LIC_STATE_ID"], "_n")
    states = top_k_with_ties(charged_states, "_n", 25, "_rank").select("VEH_LIC_STATE_ID")
    kept = (units.join(colours, "VEH_COLOR_ID", "left_semi")
            .join(states, "VEH_LIC_STATE_ID", "left_semi"))
    speeding = charges.where(is_speeding())
    licensed = persons.where(outside("DRVR_LIC_TYPE_ID", NO_LICENCE))
    pairs = count_pairs(kept, [speeding, licensed], KEY, ["VEH_MAKE_ID"], "_pairs", nonnull="VEH_MAKE_ID")
    return _top_makes(pairs, n)


_TOP_COLOURS_SQL = """
top_colours AS (SELECT VEH_COLOR_ID FROM (
  SELECT VEH_COLOR_ID, rank() OVER (ORDER BY count(VEH_COLOR_ID) DESC) AS r
  FROM crash_units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1) WHERE r <= 10)"""
FREQUENT_COLOUR_STATE_UNITS_SQL = f"""
WITH {_TOP_COLOURS_SQL},
top_states AS (SELECT VEH_LIC_STATE_ID FROM (
  SELECT VEH_LIC_STATE_ID, rank() OVER (ORDER BY count(VEH_LIC_STATE_ID) DESC) AS r
  FROM crash_units WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY 1) WHERE r <= 25)
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID, VEH_LIC_STATE_ID FROM crash_units
WHERE VEH_COLOR_ID IN (SELECT * FROM top_colours) AND VEH_LIC_STATE_ID IN (SELECT * FROM top_states)
"""
SPEEDING_MAKES_SQL = f"""
WITH kept AS ({FREQUENT_COLOUR_STATE_UNITS_SQL})
SELECT VEH_MAKE_ID FROM (
  SELECT k.VEH_MAKE_ID, rank() OVER (ORDER BY count(k.VEH_MAKE_ID) DESC) AS r
  FROM kept k
  JOIN crash_charges c USING (CRASH_ID, UNIT_NBR)
  JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
  WHERE contains(lower(c.CHARGE), 'speed') AND p.DRVR_LIC_STATE_ID NOT IN ('NA', 'UNLICENSED')
  GROUP BY 1) WHERE r <= 5
"""
LICENSED_SPEEDING_MAKES_SQL = f"""
WITH {_TOP_COLOURS_SQL},
top_states AS (SELECT VEH_LIC_STATE_ID FROM (
  SELECT u.VEH_LIC_STATE_ID, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM crash_units u JOIN crash_charges c USING (CRASH_ID, UNIT_NBR)
  WHERE u.VEH_LIC_STATE_ID <> 'NA' GROUP BY 1) WHERE r <= 25),
kept AS (SELECT * FROM crash_units
  WHERE VEH_COLOR_ID IN (SELECT * FROM top_colours) AND VEH_LIC_STATE_ID IN (SELECT * FROM top_states))
SELECT VEH_MAKE_ID FROM (
  SELECT k.VEH_MAKE_ID, rank() OVER (ORDER BY count(k.VEH_MAKE_ID) DESC) AS r
  FROM kept k
  JOIN crash_charges c USING (CRASH_ID, UNIT_NBR)
  JOIN crash_persons p USING (CRASH_ID, UNIT_NBR)
  WHERE contains(lower(c.CHARGE), 'speed')
    AND p.DRVR_LIC_TYPE_ID NOT IN ('UNLICENSED', 'UNKNOWN', 'OTHER', 'NA', 'NULL')
  GROUP BY 1) WHERE r <= 5
"""


def _int(value, name: str) -> int:
    return positive_int(value, name)


def threshold(value, name: str) -> int:
    """A count threshold: any integer, booleans and other types rejected."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an integer, got {value!r}")
    return value
