"""Answers must not depend on how the input is split into partitions or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadstats.plans.report import ANALYSES, plan_report
from roadstats.sources.tables import CrashTables, read_tables
from tests.conftest import data_folder


def _scrambled(tables: CrashTables) -> CrashTables:
    def mix(df, parts, seed):
        return df.orderBy(F.rand(seed)).repartition(parts)
    return CrashTables(mix(tables.units, 7, 1), mix(tables.persons, 3, 2), mix(tables.charges, 5, 3),
                       mix(tables.damages, 2, 4), tables.endorsements, tables.restrictions)


@pytest.mark.parametrize("name", list(ANALYSES))
def test_analysis_ignores_partitioning(spark, name):
    tables = read_tables(spark, data_folder("sf0.001"))
    params = plan_report({name: {}})[name]
    fn = ANALYSES[name][0]
    base = sorted(map(tuple, fn(tables, **params).collect()), key=repr)
    mixed = sorted(map(tuple, fn(_scrambled(tables), **params).collect()), key=repr)
    assert base == mixed
