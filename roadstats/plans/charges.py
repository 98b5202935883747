"""Free text of charges made comparable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import c, is_fatal
from roadstats.operators.versions import distinct_rows
from roadstats.plans.domain import current_units
from roadstats.sources.tables import UNIT_KEY

#: A speed, IN or a slash, and a limit, each number of one to three digits.
EXCESS = r"(?i)SPEED(?:ING)?[\s-]*([0-9]{1,3})[\s-]*(?:IN|/)[\s-]*([0-9]{1,3})(?![0-9])"


def wording(charge: str | Column = "CHARGE") -> Column:
    """Charge text without regard to case, white space and numbers, which all read ``#``."""
    text = F.regexp_replace(F.upper(c(charge)), "[0-9]+", "#")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def charge_wording_catalogue(charges: DataFrame) -> DataFrame:
    """Every wording with its charges, the units charged and the spellings it comes in; repeated rows count once."""
    rows = distinct_rows(charges.where("CHARGE IS NOT NULL")).select(wording().alias("wording"), "CHARGE", *UNIT_KEY)
    return rows.groupBy("wording").agg(F.count("*").alias("charges"), F.count_distinct(*UNIT_KEY).alias("units"), F.count_distinct("CHARGE").alias("spellings"))


CHARGE_WORDING_CATALOGUE_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(upper(CHARGE), '[0-9]+', '#', 'g'), '\s+', ' ', 'g')) AS wording, count(*)::BIGINT AS charges,
       count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS units, count(DISTINCT CHARGE)::BIGINT AS spellings
FROM (SELECT DISTINCT * FROM crash_charges) WHERE CHARGE IS NOT NULL GROUP BY 1
"""


def speeding_excess_outcomes(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Units charged with a stated excess over the limit, by bands of ten, and how many of them record a death.

    A unit counts once, with its greatest excess; one without a delivered unit row is left out.
    """
    speed, limit = (F.regexp_extract("CHARGE", EXCESS, i).try_cast("int") for i in (1, 2))
    excess = (charges.select(*UNIT_KEY, (speed - limit).alias("_excess")).where("_excess > 0")
              .groupBy(*UNIT_KEY).agg(F.max("_excess").alias("_excess")))
    return (excess.join(current_units(units).select(*UNIT_KEY, is_fatal().alias("_fatal")), list(UNIT_KEY))
            .groupBy((F.floor(F.col("_excess") / 10) * 10).cast("int").alias("excess_band"))
            .agg(F.count("*").alias("units"), F.count(F.when(F.col("_fatal"), 1)).alias("fatal_units"))
            .withColumn("fatal_share", F.col("fatal_units") / F.col("units")))


SPEEDING_EXCESS_OUTCOMES_SQL = r"""
WITH x AS (SELECT CRASH_ID, UNIT_NBR, regexp_extract(upper(CHARGE), 'SPEED(ING)?[\s-]*([0-9]{1,3})[\s-]*(IN|/)[\s-]*([0-9]{1,3})([^0-9]|$)', ['e', 'speed', 'i', 'cap', 'rest']) AS m
           FROM crash_charges WHERE CHARGE IS NOT NULL),
e AS (SELECT CRASH_ID, UNIT_NBR, max(TRY_CAST(m.speed AS INTEGER) - TRY_CAST(m.cap AS INTEGER)) AS excess FROM x GROUP BY 1, 2),
u AS (SELECT * FROM crash_units QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)
SELECT (excess // 10 * 10)::INTEGER AS excess_band, count(*)::BIGINT AS units, count(*) FILTER (WHERE DEATH_CNT >= 1)::BIGINT AS fatal_units,
       count(*) FILTER (WHERE DEATH_CNT >= 1) / count(*) AS fatal_share
FROM e JOIN u USING (CRASH_ID, UNIT_NBR) WHERE excess > 0 GROUP BY 1
"""
