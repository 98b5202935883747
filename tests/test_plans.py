"""Plan shape: lazy construction, no Cartesian products, no Python, pushed-down filters."""

from __future__ import annotations

import pytest

from roadstats import jobs
from tests.conftest import data_folder

LAZY = ["male_fatality_crashes", "two_wheeler_count", "fatal_no_airbag_makes", "licensed_hit_and_run",
        "top_licence_states", "casualty_rank_makes", "top_ethnicity_by_body_style", "alcohol_crash_zips",
        "severe_damage_crashes", "speeding_makes", "female_free_crash_states", "insured_severe_damage_crashes",
        "licensed_speeding_makes", "crash_summary", "missing_value_profile", "approx_distinct_profile",
        "zip_crash_hotspots", "monthly_crash_trend", "licence_class_charge_counts", "crash_lookup",
        "approx_zip_heavy_hitters", "unit_licence_conditions", "referential_integrity_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_building_runs_nothing_and_plan_is_jvm_only(spark, name):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(f"build-{name}", "build only")
    df = getattr(jobs, name)(spark, data_folder("sf0.001"))
    assert tracker.getJobIdsForGroup(f"build-{name}") == []
    spark.sparkContext.setJobGroup("other", "other")
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.two_wheeler_count(spark, data_folder("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan
    lookup = _plan(jobs.crash_lookup(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(CRASH_ID)" in lookup


def test_unequal_key_join_broadcasts_a_bounded_side(spark):
    plan = _plan(jobs.severe_damage_crashes(spark, data_folder("sf0.001")))
    assert "BroadcastNestedLoopJoin" in plan
    assert "Generate explode" in plan  # at most six witness rows are broadcast


def test_colours_and_states_are_counted_in_one_scan(spark):
    df = jobs.frequent_colour_state_units(spark, data_folder("sf0.001"))
    assert _plan(df).count("FileScan parquet") == 2  # one to count, one to filter
