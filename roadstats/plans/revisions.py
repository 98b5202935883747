"""What was known when: figures and charges as of a time, against what later deliveries say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.parsing import utc_month
from roadstats.operators.versions import distinct_rows
from roadstats.sources.tables import CHARGES, SCHEMAS, UNIT_KEY

DAY_US = 86_400_000_000


def monthly_figure_revisions(units: DataFrame, days: int = 90) -> DataFrame:
    """Crashes, injuries and deaths of each month as known ``days`` after it ended, and as known now.

    A delivered version of a unit holds from its delivery until the next one,
    so one look at the version after it tells for each row whether it counts
    towards the first figures, the final ones, both or neither.
    """
    month = utc_month("CRASH_TS")
    published = F.unix_date(F.add_months(month, 1)).cast("long") * DAY_US + days * DAY_US
    loaded, replaced = F.unix_micros("LOAD_TS"), F.lead(F.unix_micros("LOAD_TS")).over(Window.partitionBy(*UNIT_KEY).orderBy("LOAD_TS"))
    rows = units.select(month.alias("crash_month"), "CRASH_ID", "TOT_INJRY_CNT", "DEATH_CNT", (loaded < published).alias("_early"),
                        (replaced >= published).alias("_stood"), replaced.isNull().alias("_final"))
    first = F.col("_early") & (F.col("_final") | F.col("_stood"))

    def figures(prefix: str, counts: Column) -> list[Column]:
        return [F.max(counts).alias(f"{prefix}_crashes"), F.sum(F.when(counts, F.col("TOT_INJRY_CNT"))).alias(f"{prefix}_injuries"),
                F.sum(F.when(counts, F.col("DEATH_CNT"))).alias(f"{prefix}_deaths")]

    per_crash = rows.groupBy("crash_month", "CRASH_ID").agg(*figures("first", first), *figures("final", F.col("_final")))
    return per_crash.groupBy("crash_month").agg(*[
        (F.count(F.when(F.col(c), 1)) if c.endswith("crashes") else F.coalesce(F.sum(c), F.lit(0)).cast("long")).alias(c)
        for kind in ("crashes", "injuries", "deaths") for c in (f"first_{kind}", f"final_{kind}")])


MONTHLY_FIGURE_REVISIONS_SQL = """
WITH u AS (SELECT *, date_trunc('month', timezone('UTC', CRASH_TS))::DATE AS m, timezone('UTC', LOAD_TS) AS loaded FROM crash_units),
months AS (SELECT DISTINCT m, m + INTERVAL 1 MONTH + INTERVAL 90 DAY AS published FROM u),
first AS (SELECT months.m AS own, u.* FROM months JOIN u ON u.loaded < published
          QUALIFY row_number() OVER (PARTITION BY months.m, CRASH_ID, UNIT_NBR ORDER BY loaded DESC) = 1),
final AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY loaded DESC) = 1),
a AS (SELECT m, count(DISTINCT CRASH_ID) AS c, sum(TOT_INJRY_CNT) AS i, sum(DEATH_CNT) AS d FROM first WHERE own = m GROUP BY 1),
b AS (SELECT m, count(DISTINCT CRASH_ID) AS c, sum(TOT_INJRY_CNT) AS i, sum(DEATH_CNT) AS d FROM final GROUP BY 1)
SELECT m AS crash_month, coalesce(a.c, 0)::BIGINT AS first_crashes, coalesce(b.c, 0)::BIGINT AS final_crashes,
       coalesce(a.i, 0)::BIGINT AS first_injuries, coalesce(b.i, 0)::BIGINT AS final_injuries,
       coalesce(a.d, 0)::BIGINT AS first_deaths, coalesce(b.d, 0)::BIGINT AS final_deaths
FROM months LEFT JOIN a USING (m) LEFT JOIN b USING (m)
"""

KNOWN = ("VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID", "TOT_INJRY_CNT")


def charge_unit_as_known(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Each distinct charge with its unit as last delivered before it, and whether that was corrected since.

    Charges and unit versions are lined up by time within their unit, and each
    charge takes the last version before it, so no two rows are ever joined by
    a range of times.
    """
    charge = [f.name for f in SCHEMAS[CHARGES].fields]
    version = F.struct(F.col("LOAD_TS").alias("unit_load_ts"), *KNOWN)
    filed = distinct_rows(charges).select(*UNIT_KEY, F.col("LOAD_TS").alias("_at"), F.lit(1).alias("_kind"), F.struct(*charge).alias("_charge"))
    both = filed.unionByName(units.select(*UNIT_KEY, F.col("LOAD_TS").alias("_at"), F.lit(0).alias("_kind"), version.alias("_version")), allowMissingColumns=True)
    so_far = Window.partitionBy(*UNIT_KEY).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined_up = (both.withColumn("_known", F.last("_version", ignorenulls=True).over(so_far))
                .withColumn("_latest", F.max("_version").over(Window.partitionBy(*UNIT_KEY))).where("_kind = 1"))
    same = F.lit(True)
    for c in KNOWN:
        same = same & F.col(f"_known.{c}").eqNullSafe(F.col(f"_latest.{c}"))
    return lined_up.select("_charge.*", "_known.*", F.when(F.col("_known").isNotNull(), ~same).alias("corrected"))


CHARGE_UNIT_AS_KNOWN_SQL = """
WITH c AS (SELECT DISTINCT * FROM crash_charges),
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, LOAD_TS, VEH_MAKE_ID, VEH_DMAG_SCL_1_ID, TOT_INJRY_CNT FROM crash_units),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, c.CITATION_NBR, timezone('UTC', c.LOAD_TS) AS LOAD_TS,
       timezone('UTC', u.LOAD_TS) AS unit_load_ts, u.VEH_MAKE_ID, u.VEH_DMAG_SCL_1_ID, u.TOT_INJRY_CNT,
       CASE WHEN u.LOAD_TS IS NOT NULL THEN u.VEH_MAKE_ID IS DISTINCT FROM l.VEH_MAKE_ID OR u.VEH_DMAG_SCL_1_ID IS DISTINCT FROM l.VEH_DMAG_SCL_1_ID
                                            OR u.TOT_INJRY_CNT IS DISTINCT FROM l.TOT_INJRY_CNT END AS corrected
FROM c ASOF LEFT JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND c.LOAD_TS >= u.LOAD_TS
LEFT JOIN latest l ON l.CRASH_ID = c.CRASH_ID AND l.UNIT_NBR = c.UNIT_NBR
"""
