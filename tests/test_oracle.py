"""Every job with a DuckDB statement of its result must agree with it, on two data sets.

``sf0.01`` is the regular extract; ``odd`` is a small copy with extra NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from roadstats import jobs
from tests.conftest import data_folder, duck_for
from tests.normalize import rows

MODULES = ["roadstats.plans.analyses", "roadstats.plans.drilldown", "roadstats.plans.domain", "roadstats.plans.charges",
           "roadstats.plans.hazards", "roadstats.plans.outlook", "roadstats.plans.release", "roadstats.plans.revisions", "roadstats.plans.vehicles",
           "roadstats.plans.report", "roadstats.operators.profiling", "roadstats.operators.quality",
           "roadstats.streaming.feeds", "roadstats.streaming.upsert", "roadstats.sources.ingest"]


def _cases():
    loaded = [importlib.import_module(m) for m in MODULES]
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        for module in loaded:
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql is not None:
                out.append((name, sql))
                break
    return out


CASES = _cases()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_folder(f))]


def test_most_jobs_have_a_statement():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, folder, name, sql):
    path = data_folder(folder)
    got = getattr(jobs, name)(spark, path).toPandas()
    expected = duck_for(path).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert rows(got) == rows(expected)
