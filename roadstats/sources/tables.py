"""Declared schemas of the six crash extracts and readers that bind by name.

A crash has no table of its own: ``CRASH_ID`` ties the extracts together and
the unit key ``(CRASH_ID, UNIT_NBR)`` links a vehicle to its people, charges
and licence conditions.  Types are declared, never inferred: ids and counts are
integers (``CRASH_ID`` 64-bit), times are UTC timestamps and everything else is
text, so ZIP codes keep leading zeros and the text ``NULL`` survives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES = {"double": DoubleType(), "long": LongType(), "int": IntegerType(), "string": StringType(),
          "timestamp": TimestampType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "licence_endorsements"
RESTRICTIONS = "licence_restrictions"
SITES = "crash_sites"

SCHEMAS: dict[str, StructType] = {
    UNITS: _schema(
        "CRASH_ID long, UNIT_NBR int, UNIT_DESC_ID string, VEH_PARKED_FL string,"
        "VEH_HNR_FL string, VEH_LIC_STATE_ID string, VIN string, VEH_MOD_YEAR int,"
        "VEH_COLOR_ID string, VEH_MAKE_ID string, VEH_BODY_STYL_ID string,"
        "CONTRIB_FACTR_1_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string,"
        "FIN_RESP_TYPE_ID string, TOT_INJRY_CNT int, DEATH_CNT int,"
        "CRASH_TS timestamp, LOAD_TS timestamp"),
    PERSONS: _schema(
        "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string,"
        "PRSN_INJRY_SEV_ID string, PRSN_AGE int, PRSN_ETHNICITY_ID string,"
        "PRSN_GNDR_ID string, PRSN_AIRBAG_ID string, PRSN_HELMET_ID string,"
        "PRSN_ALC_RSLT_ID string, DRVR_LIC_TYPE_ID string, DRVR_LIC_STATE_ID string,"
        "DRVR_LIC_CLS_ID string, DRVR_ZIP string, TOT_INJRY_CNT int, DEATH_CNT int,"
        "LOAD_TS timestamp"),
    CHARGES: _schema(
        "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string,"
        "CITATION_NBR string, LOAD_TS timestamp"),
    DAMAGES: _schema("CRASH_ID long, DAMAGED_PROPERTY string, LOAD_TS timestamp"),
    ENDORSEMENTS: _schema("CRASH_ID long, UNIT_NBR int, DRVR_LIC_ENDORS_ID string"),
    RESTRICTIONS: _schema("CRASH_ID long, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string"),
    SITES: _schema(
        "CRASH_ID long, CNTY_ID string, ROAD_CLS_ID string, CRASH_SPEED_LIMIT int,"
        "WTHR_COND_ID string, LIGHT_COND_ID string, LATITUDE double, LONGITUDE double,"
        "TIME_ZONE string, LOAD_TS timestamp"),
}

# The extracts of people, vehicles and charges, which most queries share; places come apart from them.
TABLE_NAMES = tuple(name for name in SCHEMAS if name != SITES)

# Key columns of each extract: the unit key for unit-level tables, the person
# key for persons, CRASH_ID alone for damaged property.
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind ``df`` to the declared schema of extract ``name`` by column name.

    Column names match ignoring case; extra columns are dropped and order does
    not matter.  A declared column that is missing raises.  Values are cast to
    the declared types; text that does not parse becomes NULL.
    """
    schema = SCHEMAS[name]
    by_upper = {c.upper(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.upper() not in by_upper]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        source = df[by_upper[field.name.upper()]]
        src_type = df.schema[by_upper[field.name.upper()]].dataType
        if src_type != field.dataType:
            source = source.try_cast(field.dataType)
        cols.append(source.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read extract ``name`` from ``folder``.

    Parquet is read as ``<folder>/<name>.parquet`` and CSV as
    ``<folder>/<name>.csv`` (a file or a folder of part files with a header).
    Parquet is read with the declared schema, which the reader binds to the
    file's columns by name (ignoring case), so no job runs to infer a schema
    and only the columns a query uses are decoded.  CSV is read as text and
    cast by name, never by position and never with schema inference, so
    leading zeros and placeholder strings survive.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False)
               .csv(f"{folder}/{name}.csv"))
        raw = _parse_csv_timestamps(raw, name)
        return conform(raw, name)
    raise ValueError(f"unknown input format {fmt!r}")


def _parse_csv_timestamps(df: DataFrame, name: str) -> DataFrame:
    by_upper = {c.upper(): c for c in df.columns}
    for field in SCHEMAS[name].fields:
        col_name = by_upper.get(field.name.upper())
        if col_name is not None and isinstance(field.dataType, TimestampType):
            df = df.withColumn(col_name, F.try_to_timestamp(F.col(col_name)))
    return df


@dataclass(frozen=True)
class CrashTables:
    """The six extracts as DataFrames, created once and shared by analyses."""

    units: DataFrame
    persons: DataFrame
    charges: DataFrame
    damages: DataFrame
    endorsements: DataFrame
    restrictions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {UNITS: self.units, PERSONS: self.persons, CHARGES: self.charges,
                DAMAGES: self.damages, ENDORSEMENTS: self.endorsements,
                RESTRICTIONS: self.restrictions}


def read_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> CrashTables:
    """All six extracts of ``folder``; each file is opened lazily, once."""
    return CrashTables(*(read_table(spark, folder, n, fmt) for n in TABLE_NAMES))


def sql_select_list(name: str, alias: str = "") -> str:
    """Columns of extract ``name`` for a DuckDB statement, UTC instants as plain timestamps."""
    prefix = f"{alias}." if alias else ""
    cols = []
    for field in SCHEMAS[name].fields:
        if isinstance(field.dataType, TimestampType):
            cols.append(f"timezone('UTC', {prefix}{field.name}) AS {field.name}")
        else:
            cols.append(f"{prefix}{field.name}")
    return ", ".join(cols)
