"""Crashes to expect, and categories in the feed that shift."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadstats.functions.parsing import label, utc_date
from roadstats.operators.versions import distinct_rows
from roadstats.plans.domain import current_units
from roadstats.plans.places import current_sites

#: Months of history that a forecast rests on, and crashes a calendar month needs to count as much as the average month.
HISTORY, AVERAGE_WEIGHT = 36, 30


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"), F.lit(1))


def county_crash_forecast(sites: DataFrame, units: DataFrame, start: date = date(2024, 1, 1)) -> DataFrame:
    """Crashes to expect and crashes that happened, per county with earlier crashes and month, for a year from ``start``.

    A county's forecast is its mean month of the last three years times the
    season, which all counties share because most are too small to show one.
    Only months before ``start`` are used.
    """
    if start.day != 1:
        raise ValueError(f"start must be the first day of a month, got {start}")
    first = start.year * 12 + start.month - 1
    places = current_sites(sites).select("CRASH_ID", label("CNTY_ID").alias("county")).where("county != 'NA'")
    crashes = current_units(units).groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("_ts")).join(places, "CRASH_ID")
    monthly = (crashes.groupBy("county", (month_number(utc_date("_ts")) - first).alias("ahead")).agg(F.count("*").alias("crashes"))
               .where("ahead < 12"))
    recent = monthly.where(F.col("ahead").between(-HISTORY, -1))
    by_month = {r.m: r.n for r in recent.groupBy(F.pmod("ahead", F.lit(12)).alias("m")).agg(F.sum("crashes").alias("n")).collect()}
    months = min(HISTORY, -(monthly.agg(F.min("ahead")).first()[0] or 0))
    mean = sum(by_month.values()) / 12
    season = [(by_month.get(m, 0) + AVERAGE_WEIGHT) / (mean + AVERAGE_WEIGHT) if months >= 12 else 1.0 for m in range(12)]
    known = monthly.where("ahead < 0").groupBy("county").agg((F.coalesce(F.sum(F.when(F.col("ahead") >= -HISTORY, F.col("crashes"))), F.lit(0)) / max(1, months)).alias("level"))
    return (known.select("county", "level", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
            .join(monthly.where("ahead >= 0"), ["county", "ahead"], "left")
            .select("county", month_start(F.col("ahead") + first).alias("crash_month"),
                    (F.col("level") * F.get(F.array(*map(F.lit, season)), F.col("ahead"))).alias("forecast"),
                    F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes")))


def delivery_label_drift(tables: dict[str, DataFrame], months: int = 12) -> DataFrame:
    """Per category column and month of delivery: new labels, and how far shares moved from the ``months`` before.

    ``drift`` is half the sum of the differences between the labels' shares.
    Rows are counted by label and month first; only these counts are compared.
    """
    def counted(name: str, df: DataFrame) -> DataFrame:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name.endswith(("_ID", "_FL"))]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return (distinct_rows(df).select(month_number(utc_date("LOAD_TS")).alias("month"), F.explode(cells).alias("cell"))
                .groupBy(F.lit(name).alias("table_name"), "cell.column_name", "month", "cell.value").agg(F.count("*").alias("n")))

    labels = reduce(DataFrame.unionByName, [counted(name, df) for name, df in tables.items()])
    place = ["table_name", "column_name", "month"]
    later = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("later")
    seen = (labels.select("*", later).withColumn("month", F.col("month") + F.col("later")).groupBy(*place, "value")
            .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("before")))
    own = Window.partitionBy(*place)
    moved = F.abs(F.col("now") / F.col("rows") - F.col("before") / F.col("earlier"))
    return (seen.withColumn("rows", F.sum("now").over(own)).withColumn("earlier", F.sum("before").over(own)).where("rows > 0 AND earlier > 0")
            .groupBy(*place, "rows").agg(F.count(F.when((F.col("now") > 0) & (F.col("before") == 0), 1)).alias("new_labels"), (F.sum(moved) / 2).alias("drift"))
            .select("table_name", "column_name", month_start(F.col("month")).alias("load_month"), "rows", "new_labels", "drift"))


def _drift_sql() -> str:
    from roadstats.sources.tables import PERSONS, SCHEMAS, SITES, UNITS
    cells = "\n  UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, date_trunc('month', timezone('UTC', LOAD_TS))::DATE AS m, {f.name} AS v FROM (SELECT DISTINCT * FROM {t})"
        for t in (UNITS, PERSONS, SITES) for f in SCHEMAS[t].fields if isinstance(f.dataType, StringType) and f.name.endswith(("_ID", "_FL")))
    return f"""
WITH c AS ({cells}),
k AS (SELECT table_name, column_name, m, v, count(*) AS n FROM c GROUP BY ALL),
months AS (SELECT table_name, column_name, m, sum(n) AS n FROM k GROUP BY ALL),
b AS (SELECT a.table_name, a.column_name, a.m, k.v, sum(k.n) AS n FROM months a JOIN k ON k.table_name = a.table_name AND k.column_name = a.column_name
        AND k.m < a.m AND k.m >= a.m - INTERVAL 12 MONTH GROUP BY ALL),
t AS (SELECT table_name, column_name, m, sum(n) AS n FROM b GROUP BY ALL),
j AS (SELECT coalesce(k.table_name, b.table_name) AS table_name, coalesce(k.column_name, b.column_name) AS column_name, coalesce(k.m, b.m) AS m, k.n AS now, b.n AS before
      FROM k FULL JOIN b ON k.table_name = b.table_name AND k.column_name = b.column_name AND k.m = b.m AND k.v IS NOT DISTINCT FROM b.v)
SELECT j.table_name, j.column_name, j.m AS load_month, any_value(months.n)::BIGINT AS rows, count(*) FILTER (WHERE before IS NULL)::BIGINT AS new_labels,
       sum(abs(coalesce(now, 0) / months.n - coalesce(before, 0) / t.n)) / 2 AS drift
FROM j JOIN months USING (table_name, column_name, m) JOIN t USING (table_name, column_name, m) GROUP BY 1, 2, 3
"""


DELIVERY_LABEL_DRIFT_SQL = _drift_sql()
