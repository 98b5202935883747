"""Data-quality checks: referential integrity, orphan quarantine and row rules.

Checks mark rows with joins and column expressions; nothing is collected.
Splitting writes the curated and the quarantined rows as two tables, so
every input row lands in exactly one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadstats.functions.parsing import utc_date
from roadstats.sources.tables import UNIT_KEY


def integrity_counts(tables: dict[str, DataFrame], units: DataFrame, key: list[str]) -> DataFrame:
    """Per table: rows, rows with a NULL key part and rows whose non-NULL key no unit row has.

    All tables meet the units in one aggregation by key, which counts a
    repeated key once per task before anything is shuffled.
    """
    every = reduce(DataFrame.unionByName, [df.select(*key, F.lit(name).alias("_table")) for name, df in {"": units, **tables}.items()])
    by_key = every.groupBy(*key).agg(*[F.count(F.when(F.col("_table") == name, 1)).alias(f"_in_{name}") for name in ("", *tables)])
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    orphan = ~null_key & (F.col("_in_") == 0)

    def total(name: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(f"_in_{name}"))), F.lit(0)).cast("long")

    counts = [F.struct(F.lit(name).alias("table_name"), total(name, F.lit(True)).alias("rows"), total(name, null_key).alias("null_key_rows"),
                       total(name, orphan).alias("orphan_rows")) for name in tables]
    return by_key.agg(F.array(*counts).alias("_counts")).select(F.explode("_counts").alias("_row")).select("_row.*")


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dependent extract: rows, NULL-key rows and rows whose unit (or crash) is unknown."""
    units = tables["crash_units"]
    of_units = {name: tables[name] for name in ("crash_persons", "crash_charges", "licence_endorsements", "licence_restrictions")}
    return (integrity_counts(of_units, units, list(UNIT_KEY))
            .unionByName(integrity_counts({"crash_damages": tables["crash_damages"]}, units, ["CRASH_ID"])))


def split_orphans(persons: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(person rows whose unit exists, orphan person rows with ``reason`` = ``no_unit``)."""
    keys = units.select(*UNIT_KEY).distinct()
    kept = persons.join(keys, list(UNIT_KEY), "left_semi")
    orphans = persons.join(keys, list(UNIT_KEY), "left_anti").withColumn("reason", F.lit("no_unit"))
    return kept, orphans


# Names of the unit row rules, in ascending order as reported.
UNIT_RULES = ("load_before_crash", "model_year", "negative_count")


def unit_rule_failures(units: DataFrame) -> Column:
    """Sorted names of the rules a unit row fails; NULL values fail no rule."""
    year = F.col("VEH_MOD_YEAR")
    checks = {
        "load_before_crash": F.col("LOAD_TS") < F.col("CRASH_TS"),
        "model_year": year.isNotNull() & ((year < 1900) | (year > F.year(utc_date("CRASH_TS")) + 1)),
        "negative_count": (F.col("TOT_INJRY_CNT") < 0) | (F.col("DEATH_CNT") < 0),
    }
    flags = [F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in UNIT_RULES]
    return F.array_compact(F.array(*flags))


def split_invalid_units(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing unit rows unchanged, failing rows with their ``reasons``)."""
    checked = units.withColumn("reasons", unit_rule_failures(units))
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    return passing, failing


# Partition value of rows that pass every check.
PASSED = "none"


def write_checked(df: DataFrame, reason: Column, reason_col: str, path: str) -> None:
    """Write ``df`` once, partitioned by ``reason`` (``none`` for rows that pass).

    One scan and one write produce both tables: the files of the
    ``<reason_col>=none`` partition hold the passing rows with exactly their
    own columns (the curated table), and the other partitions hold the
    failing rows, whose reason is read back from the partition path (the
    quarantine).  Reason values come from a fixed set of rule names, so the
    partitions are few whatever the data size.
    """
    (df.withColumn(reason_col, reason).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(reason_col).parquet(path))


def _read_checked(spark: SparkSession, path: str, reason_col: str, schema: StructType) -> DataFrame:
    # The declared schema lets a table be read that no row was written to.
    return spark.read.schema(StructType(list(schema.fields)).add(reason_col, "string")).parquet(path)


def read_curated(spark: SparkSession, path: str, reason_col: str, schema: StructType) -> DataFrame:
    """The passing rows written by ``write_checked``, with their own columns only."""
    return _read_checked(spark, path, reason_col, schema).where(F.col(reason_col) == PASSED).drop(reason_col)


def read_quarantine(spark: SparkSession, path: str, reason_col: str, schema: StructType) -> DataFrame:
    """The failing rows written by ``write_checked``, with the reason column."""
    return _read_checked(spark, path, reason_col, schema).where(F.col(reason_col) != PASSED)


def check_person_units(persons: DataFrame, units: DataFrame, path: str) -> None:
    """Write persons checked for a unit row: curated rows and ``no_unit`` orphans, in one pass."""
    keys = units.select(*UNIT_KEY).distinct().withColumn("_has_unit", F.lit(True))
    marked = persons.join(keys, list(UNIT_KEY), "left")
    reason = F.when(F.col("_has_unit"), F.lit(PASSED)).otherwise(F.lit("no_unit"))
    write_checked(marked.withColumn("reason", reason).drop("_has_unit"), F.col("reason"), "reason", path)


def check_unit_rules(units: DataFrame, path: str) -> None:
    """Write units checked against the row rules, in one pass; failing rows keep their rule names."""
    failures = unit_rule_failures(units)
    reasons = F.when(F.size(failures) == 0, F.lit(PASSED)).otherwise(F.array_join(failures, ","))
    write_checked(units, reasons, "reasons", path)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE t.CRASH_ID IS NULL OR t.UNIT_NBR IS NULL)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE t.CRASH_ID IS NOT NULL AND t.UNIT_NBR IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR))::BIGINT
         AS orphan_rows
FROM {t} t""" for t in ("crash_persons", "crash_charges", "licence_endorsements", "licence_restrictions")]
    + ["""SELECT 'crash_damages' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE t.CRASH_ID IS NULL)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE t.CRASH_ID IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID))::BIGINT AS orphan_rows
FROM crash_damages t"""])

PERSON_ORPHAN_QUARANTINE_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, timezone('UTC', LOAD_TS) AS LOAD_TS, 'no_unit' AS reason
FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""

UNIT_ROW_VALIDATION_SQL = """
SELECT CRASH_ID, UNIT_NBR, timezone('UTC', LOAD_TS) AS LOAD_TS, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN LOAD_TS < CRASH_TS THEN 'load_before_crash' END,
      CASE WHEN VEH_MOD_YEAR IS NOT NULL
                AND (VEH_MOD_YEAR < 1900 OR VEH_MOD_YEAR > year(timezone('UTC', CRASH_TS)) + 1)
           THEN 'model_year' END,
      CASE WHEN TOT_INJRY_CNT < 0 OR DEATH_CNT < 0 THEN 'negative_count' END], lambda x: x IS NOT NULL) AS reasons
  FROM crash_units) WHERE len(reasons) > 0
"""
