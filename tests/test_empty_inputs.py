"""Every job runs on extracts without rows."""

from __future__ import annotations

import inspect

import pytest

from roadstats import jobs
from roadstats.sources.tables import SCHEMAS

JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__ and not name.startswith("_")]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_jobs_run_without_rows(spark, empty, name):
    found = getattr(jobs, name)(spark, empty).collect()
    if name == "missing_value_profile":
        assert len(found) == sum(len(s.fields) for n, s in SCHEMAS.items() if n != "crash_sites") and all(r.rows == r.distinct_count == 0 for r in found)
