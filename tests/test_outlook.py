"""Forecasts, shifting labels, schemas and key checks, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date

import pytest

from roadstats.operators import quality
from roadstats.plans import outlook
from tests.conftest import make
from tests.test_places import C, P, S, U, at, rows, unit


def test_forecasts_beat_last_year_and_use_only_the_past(spark):
    draw = random.Random(1)
    crashes, n = [], 0
    for county, level in (("TRAVIS", 40), (" hays ", 8), ("EL PASO", 3)):
        for year in range(2019, 2025):
            for month in range(1, 13):
                for _ in range(round(draw.gauss(level * (1.4 if month in (10, 11) else 0.9), level ** 0.5))):
                    crashes.append((n := n + 1, county, at(year, month, draw.randrange(1, 28))))
    crashes += [(n + 1, "OLD", at(2018, 5, 1)), (n + 2, "NEW", at(2024, 5, 1)), (n + 3, "NA", at(2022, 1, 1)), (n + 4, None, at(2022, 1, 1))]

    def forecast(known):
        sites = make(spark, S, [{"CRASH_ID": i, "CNTY_ID": c, "LOAD_TS": at(2025, 1, 1)} for i, c, _ in known])
        return {(r.county, r.crash_month): (r.forecast, r.crashes) for r in outlook.county_crash_forecast(sites, make(spark, U, [unit(i, t) for i, _, t in known])).collect()}

    got = forecast(crashes)
    assert set(got) == {(c, date(2024, m, 1)) for c in ("TRAVIS", "HAYS", "EL PASO", "OLD") for m in range(1, 13)}
    assert all(f >= 0 for f, _ in got.values()) and got["OLD", date(2024, 5, 1)] == (0, 0)
    count = lambda c, y, m: sum(county.strip().upper() == c and (t.year, t.month) == (y, m) for _, county, t in crashes if county)
    assert all(n == count(c, 2024, m.month) for (c, m), (_, n) in got.items())
    assert sum(abs(f - n) for f, n in got.values()) < sum(abs(count(c, 2023, m.month) - n) for (c, m), (_, n) in got.items())
    without = forecast([r for r in crashes if r[2].year < 2024])
    assert {k: f for k, (f, _) in without.items()} == pytest.approx({k: f for k, (f, _) in got.items()})
    with pytest.raises(ValueError):
        outlook.county_crash_forecast(make(spark, S, []), make(spark, U, []), date(2024, 1, 2))


def test_label_drift(spark):
    sites = [{"CRASH_ID": i, "WTHR_COND_ID": w, "LOAD_TS": t} for i, (w, t) in enumerate([
        ("RAIN", at(2020, 1, 31, 23)), ("CLEAR", at(2020, 1, 1)), ("rain", at(2021, 1, 1)), ("RAIN", at(2021, 1, 1)), (None, at(2021, 1, 1)), ("CLEAR", at(2021, 1, 9)), ("FOG", at(2022, 2, 1))])]
    got = rows(outlook.delivery_label_drift({S: make(spark, S, sites + sites[:2])}).where("column_name = 'WTHR_COND_ID'"))
    assert got == [(S, "WTHR_COND_ID", date(2021, 1, 1), 4, 2, 0.5)]


def test_orphans_and_null_keys(spark):
    tables = {name: make(spark, name, []) for name in ("licence_endorsements", "licence_restrictions")}
    tables[U] = make(spark, U, [unit(1, at(2020, 1, 1)), unit(1, at(2020, 1, 1)), unit(2, at(2020, 1, 1), 0, 2), {"CRASH_ID": None, "UNIT_NBR": 1}])
    tables[P] = make(spark, P, [{"CRASH_ID": c, "UNIT_NBR": u} for c, u in ((1, 1), (1, 1), (2, 1), (2, 1), (None, 1), (1, None), (None, None))])
    tables[C] = make(spark, C, [{"CRASH_ID": 2, "UNIT_NBR": 2}])
    tables["crash_damages"] = make(spark, "crash_damages", [{"CRASH_ID": c} for c in (1, 2, 3, None)])
    assert rows(quality.referential_integrity_report(tables)) == [
        (C, 1, 0, 0), ("crash_damages", 4, 1, 1), (P, 7, 3, 2), ("licence_endorsements", 0, 0, 0), ("licence_restrictions", 0, 0, 0)]
