"""Batch report: run chosen analyses and write each result to its own folder.

Each extract is read once per run: the columns that the chosen analyses may
need are written to the shared checkpoint folder, and all analyses read those.
Everything is validated before the first write, so a bad request writes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadstats.plans import analyses as q
from roadstats.session import new_run_dir
from roadstats.sources.sinks import FORMATS, read_result, write_result
from roadstats.sources.tables import CrashTables

# Result folder name -> (analysis over the tables, its parameters with defaults).
ANALYSES: dict[str, tuple[Callable[..., DataFrame], dict[str, int]]] = {
    "get_crashes_with_high_deaths": (lambda t, n: q.male_fatality_crashes(t.persons, n), {"n": 2}),
    "count_two_wheelers": (lambda t: q.two_wheeler_count(t.units), {}),
    "get_top_vehicle_makes": (lambda t, n: q.fatal_no_airbag_makes(t.persons, t.units, n), {"n": 5}),
    "count_hit_and_run_vehicles": (lambda t: q.licensed_hit_and_run(t.persons, t.units), {}),
    "get_top_states_with_highest_accidents": (lambda t, n: q.top_licence_states(t.persons, n), {"n": 1}),
    "get_top_vehicle_injuries": (lambda t, low, high: q.casualty_rank_makes(t.units, low, high),
                                 {"low": 3, "high": 5}),
    "get_top_ethnic_groups_per_body_style": (lambda t: q.top_ethnicity_by_body_style(t.units, t.persons), {}),
    "get_top_zipcodes_with_alcohol_crashes": (lambda t, n: q.alcohol_crash_zips(t.persons, t.units, n),
                                              {"n": 5}),
    "analyze_crash_data": (lambda t: q.severe_damage_crashes(t.damages, t.units, t.charges), {}),
    "get_top_5_vehicle_makes": (lambda t, n: q.speeding_makes(t.units, t.charges, t.persons, n), {"n": 5}),
}


def plan_report(analyses: Mapping[str, Mapping[str, int]] | None = None, fmt: str = "csv") -> dict[str, dict]:
    """Validate a request and return the parameters each analysis will run with.

    ``analyses`` maps result folder names to parameter overrides; None runs
    all ten with their defaults.  Unknown names, unknown parameters,
    non-integer values and unknown formats raise ``ValueError``.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    request = {name: {} for name in ANALYSES} if analyses is None else dict(analyses)
    if not request:
        raise ValueError("no analyses requested")
    planned = {}
    for name, overrides in request.items():
        if name not in ANALYSES:
            raise ValueError(f"unknown analysis {name!r}")
        params = dict(ANALYSES[name][1])
        for key, value in (overrides or {}).items():
            if key not in params:
                raise ValueError(f"{name}: unknown parameter {key!r}")
            if isinstance(value, bool) or not isinstance(value, int):
                raise ValueError(f"{name}: parameter {key} must be an integer, got {value!r}")
            if value < 1 and name != "get_crashes_with_high_deaths":
                raise ValueError(f"{name}: parameter {key} must be at least 1, got {value!r}")
            params[key] = value
        planned[name] = params
    return planned


# Columns of each extract that the ten analyses read.
REPORT_COLUMNS = {
    "units": ("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
              "VEH_HNR_FL", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "TOT_INJRY_CNT", "DEATH_CNT"),
    "persons": ("CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_AIRBAG_ID",
                "PRSN_ALC_RSLT_ID", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"),
    "charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
}


def _pruned_inputs(spark: SparkSession, tables: CrashTables) -> CrashTables:
    """Each extract pruned to the report's columns, written once to the shared folder and read back."""
    folder = new_run_dir(spark, "report-inputs")

    def prune(name: str) -> DataFrame:
        pruned = getattr(tables, name).select(*REPORT_COLUMNS[name])
        pruned.write.parquet(f"{folder}/{name}")
        return spark.read.schema(pruned.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(REPORT_COLUMNS)) as pool:
        return replace(tables, **dict(zip(REPORT_COLUMNS, pool.map(prune, REPORT_COLUMNS))))


def run_report(spark: SparkSession, tables: CrashTables, destination: str, fmt: str = "csv",
               analyses: Mapping[str, Mapping[str, int]] | None = None, parallel: int = 4) -> DataFrame:
    """Write each chosen analysis to ``destination/<name>``; one row per analysis with rows written.

    The analyses are independent, so up to ``parallel`` of them are submitted
    at once from driver threads and Spark schedules their jobs side by side.
    """
    planned = plan_report(analyses, fmt)
    tables = _pruned_inputs(spark, tables)

    def run(name: str) -> tuple[str, int]:
        path = f"{destination.rstrip('/')}/{name}"
        write_result(ANALYSES[name][0](tables, **planned[name]), path, fmt)
        return name, read_result(spark, path, fmt).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(run, planned))
    return spark.createDataFrame(written, "analysis string, rows_written bigint")


def _report_sql() -> str:
    statements = {
        "get_crashes_with_high_deaths": q.MALE_FATALITY_CRASHES_SQL,
        "count_two_wheelers": q.TWO_WHEELER_COUNT_SQL,
        "get_top_vehicle_makes": q.FATAL_NO_AIRBAG_MAKES_SQL,
        "count_hit_and_run_vehicles": q.LICENSED_HIT_AND_RUN_SQL,
        "get_top_states_with_highest_accidents": q.TOP_LICENCE_STATES_SQL,
        "get_top_vehicle_injuries": q.CASUALTY_RANK_MAKES_SQL,
        "get_top_ethnic_groups_per_body_style": q.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
        "get_top_zipcodes_with_alcohol_crashes": q.ALCOHOL_CRASH_ZIPS_SQL,
        "analyze_crash_data": q.SEVERE_DAMAGE_CRASHES_SQL,
        "get_top_5_vehicle_makes": q.SPEEDING_MAKES_SQL,
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS analysis, (SELECT count(*) FROM ({sql}))::BIGINT AS rows_written"
        for name, sql in statements.items())


# Rows each analysis of the default report writes.
CRASH_REPORT_BATCH_SQL = _report_sql()
