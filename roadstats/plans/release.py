"""Tables for others: the wide unit table that analyses start from, and person records fit for publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.parsing import label, utc_date, zip5
from roadstats.plans.domain import current_persons, current_units
from roadstats.plans.places import current_sites
from roadstats.sources.tables import CHARGES, ENDORSEMENTS, PERSONS, RESTRICTIONS, SCHEMAS, SITES, UNIT_KEY, UNITS

#: The columns of the wide table, by the extract that they come from.
FACTS = {
    UNITS: ("CRASH_TS", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT"),
    PERSONS: ("PRSN_TYPE_ID", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_AIRBAG_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
              "DRVR_LIC_STATE_ID", "DRVR_ZIP"),
    SITES: ("CNTY_ID", "ROAD_CLS_ID"),
}
LISTS = {CHARGES: ("charges", "CHARGE"), ENDORSEMENTS: ("endorsements", "DRVR_LIC_ENDORS_ID"), RESTRICTIONS: ("restrictions", "DRVR_LIC_RESTRIC_ID")}


def unit_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per current unit with its first person, place, charges and licence conditions.

    Persons, charges and conditions are first brought to one row per unit, so
    no join adds rows, and all but the place share one partitioning by unit.
    """
    first = F.min(F.struct("PRSN_NBR", *FACTS[PERSONS]))
    persons = current_persons(tables[PERSONS]).groupBy(*UNIT_KEY).agg(first.alias("_first"), F.count("*").alias("persons"))
    facts = current_units(tables[UNITS]).select(*UNIT_KEY, *FACTS[UNITS]).join(persons, list(UNIT_KEY), "left")
    for table, (name, column) in LISTS.items():
        found = tables[table].where(F.col(column).isNotNull()).groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_set(column)).alias(name))
        facts = facts.join(found, list(UNIT_KEY), "left")
    facts = facts.join(current_sites(tables[SITES]).select("CRASH_ID", *FACTS[SITES]), "CRASH_ID", "left")
    none = F.array().cast("array<string>")
    return facts.select(*UNIT_KEY, F.year(utc_date("CRASH_TS")).alias("crash_year"), *FACTS[UNITS], *[F.col(f"_first.{c}") for c in FACTS[PERSONS]],
                        *FACTS[SITES], F.coalesce("persons", F.lit(0)).cast("long").alias("persons"), *[F.coalesce(name, none).alias(name) for name, _ in LISTS.values()])


def write_unit_facts(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write ``unit_facts`` to ``path``, divided by crash year, in place of an earlier copy, and read it back."""
    facts = unit_facts(tables)
    (facts.hint("rebalance", "crash_year").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("crash_year").parquet(path))
    return facts.sparkSession.read.schema(facts.schema).parquet(path).select(*facts.columns)


def _facts_sql() -> str:
    latest = lambda table, key: f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY LOAD_TS DESC) = 1)"
    listed = "".join(f""",
{name} AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list(DISTINCT {column})) AS {name} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1, 2)"""
                     for table, (name, column) in LISTS.items())
    columns = [f"timezone('UTC', u.{c}) AS {c}" if c == "CRASH_TS" else f"u.{c}" for c in FACTS[UNITS]]
    return f"""
WITH u AS {latest('crash_units', 'CRASH_ID, UNIT_NBR')},
p AS (SELECT *, count(*) OVER (PARTITION BY CRASH_ID, UNIT_NBR) AS persons FROM {latest('crash_persons', 'CRASH_ID, UNIT_NBR, PRSN_NBR')}
      QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY PRSN_NBR) = 1),
s AS {latest('crash_sites', 'CRASH_ID')}{listed}
SELECT u.CRASH_ID, u.UNIT_NBR, year(timezone('UTC', u.CRASH_TS))::INTEGER AS crash_year, {", ".join(columns)}, {", ".join(f"p.{c}" for c in FACTS[PERSONS])},
       s.CNTY_ID, s.ROAD_CLS_ID, coalesce(p.persons, 0)::BIGINT AS persons, {", ".join(f"coalesce({name}, []) AS {name}" for name, _ in LISTS.values())}
FROM u LEFT JOIN p USING (CRASH_ID, UNIT_NBR) LEFT JOIN s USING (CRASH_ID) {" ".join(f"LEFT JOIN {name} USING (CRASH_ID, UNIT_NBR)" for name, _ in LISTS.values())}
"""


UNIT_FACT_TABLE_SQL = _facts_sql()

IDENTIFYING = ("zip3", "age_band", "gender", "ethnicity")
COPIES_AT_ONCE = 10_000


def public_persons(persons: DataFrame, k: int = 10) -> DataFrame:
    """Current persons without keys, in which every combination of ZIP, age, gender and ethnicity has ``k`` rows or more.

    Rarer combinations first lose their ZIP area; those still too rare lose all
    four values, and if fewer than ``k`` rows are then without any, these are
    dropped.

    Equal rows can't be told apart once published, so they are counted first
    and all rules work on the counts, however common a ZIP is.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    age = F.col("PRSN_AGE")
    rows = current_persons(persons).select(F.substring(zip5(), 1, 3).alias("zip3"), F.when(age.between(10, 99), age - age % 10).alias("age_band"),
                                           label("PRSN_GNDR_ID").alias("gender"), label("PRSN_ETHNICITY_ID").alias("ethnicity"), "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID")
    enough: Column = F.sum("_n").over(Window.partitionBy(*IDENTIFYING)) >= k
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n")).withColumn("_enough", enough)
    counts = counts.withColumn("zip3", F.when(F.col("_enough"), F.col("zip3"))).withColumn("_enough", enough)
    counts = counts.select(*[F.when(F.col("_enough"), F.col(c)).alias(c) for c in IDENTIFYING], "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "_n").withColumn("_enough", enough)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    parts = counts.where("_enough").select("*", blocks.alias("_from")).hint("rebalance")
    copies = F.array_repeat(F.lit(0), F.least(F.col("_n") - F.col("_from"), F.lit(COPIES_AT_ONCE)).cast("int"))
    return parts.select(*rows.columns, F.explode(copies).alias("_copy")).drop("_copy")


PUBLIC_RELEASE_PERSONS_SQL = """
WITH a AS (SELECT CASE WHEN regexp_matches(substr(trim(DRVR_ZIP), 1, 5), '^[0-9]{5}$') THEN substr(trim(DRVR_ZIP), 1, 3) END AS zip3,
                  CASE WHEN PRSN_AGE BETWEEN 10 AND 99 THEN PRSN_AGE // 10 * 10 END AS age_band,
                  upper(trim(PRSN_GNDR_ID)) AS gender, upper(trim(PRSN_ETHNICITY_ID)) AS ethnicity, PRSN_INJRY_SEV_ID, PRSN_AIRBAG_ID
           FROM (SELECT * FROM crash_persons QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC) = 1)),
b AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY zip3, age_band, gender, ethnicity) >= 10 THEN zip3 END AS zip3) FROM a),
c AS (SELECT *, count(*) OVER (PARTITION BY zip3, age_band, gender, ethnicity) >= 10 AS enough FROM b),
d AS (SELECT CASE WHEN enough THEN zip3 END AS zip3, CASE WHEN enough THEN age_band END AS age_band, CASE WHEN enough THEN gender END AS gender,
             CASE WHEN enough THEN ethnicity END AS ethnicity, PRSN_INJRY_SEV_ID, PRSN_AIRBAG_ID FROM c)
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY zip3, age_band, gender, ethnicity) >= 10
"""
