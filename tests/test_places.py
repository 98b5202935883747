"""Queries on places, previews and deliveries, on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from zoneinfo import available_timezones

import pytest
from roadstats.plans import domain, places
from tests.conftest import make

S, U, P, C = "crash_sites", "crash_units", "crash_persons", "crash_charges"


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def unit(crash, ts, deaths=0, nbr=1, load=at(2024, 12, 1)):
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, "CRASH_TS": ts, "DEATH_CNT": deaths, "LOAD_TS": load}


def test_conditions_cube_counts_each_crash_once_per_grouping(spark):
    sites = make(spark, S, [
        {"CRASH_ID": 1, "CNTY_ID": " Travis ", "WTHR_COND_ID": "RAIN", "LOAD_TS": at(2020, 1, 1)},
        {"CRASH_ID": 1, "CNTY_ID": "TRAVIS", "WTHR_COND_ID": "fog", "LOAD_TS": at(2020, 2, 1)},
        {"CRASH_ID": 2, "CNTY_ID": "travis", "WTHR_COND_ID": "FOG", "LOAD_TS": at(2020, 1, 1)},
        {"CRASH_ID": 3, "CNTY_ID": None, "WTHR_COND_ID": "NA", "LOAD_TS": at(2020, 1, 1)}])
    units = make(spark, U, [unit(1, at(2020, 1, 1), 1), unit(1, at(2020, 1, 1), 0, 2), unit(2, at(2020, 1, 1), None)])
    got = places.crash_conditions_cube(sites, units).collect()
    assert len({r.grouped_by for r in got}) == 16
    for name in {r.grouped_by for r in got}:
        assert sum(r.crashes for r in got if r.grouped_by == name) == 3
    assert [(r.crashes, r.fatal_crashes, r.fatal_share) for r in got if r.grouped_by == ""] == [(3, 1, 1 / 3)]
    assert rows(spark.createDataFrame([(r.county, r.weather, r.crashes, r.fatal_crashes) for r in got if r.grouped_by == "county,weather"],
                                      "a string, b string, c int, d int")) == [("TRAVIS", "FOG", 2, 1), (None, "NA", 1, 0)]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_local_hours_follow_daylight_saving(spark, session_zone):
    zones = {1: "America/Chicago", 2: "America/Chicago", 3: "America/Denver", 4: "Nowhere/Else", 5: None, 6: "America/Chicago", 7: "America/Chicago"}
    sites = make(spark, S, [{"CRASH_ID": i, "TIME_ZONE": z, "LOAD_TS": at(2024, 1, 1)} for i, z in zones.items()])
    summer, autumn = at(2023, 7, 3, 4, 30), at(2023, 11, 5, 6, 30)
    units = make(spark, U, [unit(1, summer), unit(2, autumn, 1), unit(3, at(2024, 1, 1, 3)), unit(4, summer), unit(5, summer),
                            unit(6, at(2023, 11, 5, 7, 30))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = rows(places.crash_local_hours(sites, units))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(2023, 7, 1, 2, 1), (2023, 7, 20, 1, 0), (2023, 7, 23, 1, 0)]


def test_every_zone_of_the_database_is_known(spark):
    zones = sorted(available_timezones() - {"Factory", "localtime"})
    sites = make(spark, S, [{"CRASH_ID": i, "TIME_ZONE": z, "LOAD_TS": at(2024, 1, 1)} for i, z in enumerate(zones)])
    got = places.crash_local_hours(sites, make(spark, U, [unit(i, at(2023, 7, 3, 4, 30)) for i in range(len(zones))])).collect()
    assert sum(r.crashes for r in got) == len(zones)


def test_county_spikes_need_a_year_before(spark):
    crashes = [(1, at(2020, 1, 5), "A")] + [(10 + i, at(2021, 1, 5), "a ") for i in range(2)] + [(20 + i, at(2020, 6, 5), "B") for i in range(9)]
    crashes += [(40, at(2021, 6, 30), "B"), (41, at(2021, 7, 1), "NA"), (42, at(2021, 7, 1), None)]
    sites = make(spark, S, [{"CRASH_ID": i, "CNTY_ID": c, "LOAD_TS": at(2022, 1, 1)} for i, _, c in crashes])
    units = make(spark, U, [unit(i, ts) for i, ts, _ in crashes])
    assert rows(places.county_crash_spikes(sites, units)) == [("A", date(2021, 1, 1), 2, 1 / 12)]


def test_charge_categories_take_the_first_rule(spark):
    texts = [None, "Speeding - no insurance", "INSURANCE", "NO INSURANCE", "hit and run", "DWI", "DWI"]
    charges = make(spark, C, [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": t} for t in texts] + [{"CRASH_ID": 1, "UNIT_NBR": 2, "CHARGE": "DWI"}])
    assert rows(domain.charge_category_counts(charges)) == [
        ("hit_and_run", 1, 1), ("insurance", 1, 1), ("missing", 1, 1), ("other", 3, 2), ("speeding", 1, 1)]


def test_licence_classes_count_current_persons_and_distinct_charges(spark):
    person = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1}
    persons = make(spark, P, [person | {"DRVR_LIC_CLS_ID": "A", "LOAD_TS": at(2020, 1, 1)}, person | {"DRVR_LIC_CLS_ID": "B", "LOAD_TS": at(2020, 1, 2)},
                              person | {"PRSN_NBR": 2, "LOAD_TS": at(2020, 1, 1)}])
    charges = make(spark, C, [person | {"CHARGE": "x"}, person | {"CHARGE": "x"}, person | {"CHARGE": "y"}, {"CRASH_ID": 9, "CHARGE": "z"}])
    assert rows(domain.licence_class_charge_counts(persons, charges)) == [("B", 1, 1, 2), (None, 1, 0, 0)]


def test_delivery_lag_counts_every_row(spark):
    units = make(spark, U, [unit(1, at(2020, 1, 1), load=at(2020, 1, 31)), unit(1, at(2020, 1, 1), load=at(2020, 1, 31)),
                            unit(2, at(2020, 1, 31, 23), load=at(2020, 3, 1, 23, 1))])
    assert [tuple(r)[:4] for r in domain.unit_delivery_lag_by_month(units).collect()] == [(date(2020, 1, 1), 3, 1, 30)]


def test_repeat_vehicles_ignore_case_and_placeholders(spark):
    vin = "1HGCM82633A004352"
    units = make(spark, U, [unit(1, at(2020, 1, 1)) | {"VIN": vin}, unit(2, at(2021, 1, 1)) | {"VIN": f" {vin.lower()} "}]
                 + [unit(i, at(2020, 1, 1)) | {"VIN": v} for i in (3, 4) for v in ("UNKNOWN", None, vin[:-1] + "O")])
    assert [tuple(r)[:2] for r in domain.vin_repeat_vehicles(units).collect()] == [(vin, 2)]
