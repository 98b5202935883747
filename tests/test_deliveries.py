"""Figures as known at a time, vehicles across crashes, charge texts and released tables, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, timedelta

import pytest

from roadstats.plans import analyses, charges, domain, drilldown, release, revisions, vehicles
from roadstats.sources.tables import SCHEMAS
from tests.conftest import make
from tests.test_places import C, P, U, at, rows, unit

VIN = "1HGCM82633A004352"


def test_first_figures_are_those_known_after_the_delay(spark):
    close = at(2020, 2, 1) + timedelta(days=90)
    second = timedelta(seconds=1)
    units = [unit(1, at(2020, 1, 5), 0, load=close - second), unit(1, at(2020, 1, 5), 2, load=close),  # corrected too late
             unit(2, at(2020, 1, 31, 23, 59), 1, load=close),                                            # delivered too late
             unit(3, at(2020, 1, 1), 1, load=at(2020, 1, 2)), unit(3, at(2020, 2, 1), 1, load=at(2020, 1, 3)),  # moved to another month in time
             unit(4, at(2020, 1, 1), None, load=at(2020, 1, 2)), unit(4, at(2020, 1, 1), None, 2, load=at(2020, 1, 2))]
    got = rows(revisions.monthly_figure_revisions(make(spark, U, units + units)))
    assert got == [(date(2020, 1, 1), 2, 3, 0, 0, 0, 3), (date(2020, 2, 1), 1, 1, 0, 0, 1, 1)]


def test_charges_meet_the_version_known_then(spark):
    units = [unit(1, at(2020, 1, 1), load=at(2020, 1, 10)) | {"VEH_MAKE_ID": "FORD"}, unit(1, at(2020, 1, 1), load=at(2020, 2, 10)) | {"VEH_MAKE_ID": "Ford"},
             unit(2, at(2020, 1, 1), load=at(2020, 1, 10))]
    filed = [(1, at(2020, 1, 9)), (1, at(2020, 1, 10)), (1, at(2020, 3, 1)), (2, at(2020, 3, 1)), (9, at(2020, 3, 1)), (9, at(2020, 3, 1))]
    found = revisions.charge_unit_as_known(make(spark, C, [{"CRASH_ID": c, "UNIT_NBR": 1, "LOAD_TS": t} for c, t in filed]), make(spark, U, units + units))
    assert found.columns == ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR", "LOAD_TS", "unit_load_ts", "VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID", "TOT_INJRY_CNT", "corrected"]
    got = rows(found.selectExpr("CRASH_ID", "day(LOAD_TS)", "month(unit_load_ts)", "VEH_MAKE_ID", "corrected"))
    assert got == [(1, 1, 2, "Ford", False), (1, 10, 1, "FORD", True), (1, 9, None, None, None), (2, 1, 1, None, False), (9, 1, None, None, None)]


def test_misspelt_vins(spark):
    one, two, cut = VIN[:5] + "O" + VIN[6:], VIN[:-1] + "3", VIN[:12]
    lone = "9" * 17
    vins = {1: VIN, 2: f" {VIN.lower()} ", 3: one, 4: two, 5: cut, 6: lone, 7: lone[:11], 8: VIN[:10], 9: VIN[:-2] + "99", 10: VIN + "\n", 11: None}
    got = rows(vehicles.vin_misspellings(make(spark, U, [unit(i, at(2020, 1, 1)) | {"VIN": v} for i, v in vins.items()] * 2)))
    assert got == sorted([(VIN, one, "replaced", 2, 1), (VIN, two, "replaced", 2, 1), (lone[:11], lone, "cut", 1, 1)], key=str)
    one_full = rows(vehicles.vin_misspellings(make(spark, U, [unit(i, at(2020, 1, 1)) | {"VIN": v} for i, v in ((1, VIN), (5, cut))])))
    assert one_full == [(cut, VIN, "cut", 1, 1)]


def test_only_nearly_equal_vins_are_compared_by_place(spark):
    lone = [hashlib.sha256(str(i).encode()).hexdigest()[:17].upper() for i in range(500)]
    vins = spark.createDataFrame([(v,) for v in [*lone, VIN, VIN[:-1] + "3"]], "VIN string")
    got = [(r.block, r.VIN) for r in vehicles.nearly_equal(vins).collect()]
    assert sorted(got) == sorted([(16, VIN), (16, VIN[:-1] + "3")])


def test_crash_series(spark):
    times = {1: at(2020, 1, 1), 2: at(2020, 3, 30), 3: at(2020, 6, 27, 23, 59), 4: at(2021, 1, 1), 5: at(2021, 4, 1), 6: at(2021, 4, 1)}
    units = [unit(i, t, 1) | {"VIN": VIN} for i, t in times.items()] + [unit(1, times[1], None, 2) | {"VIN": VIN.lower(), "TOT_INJRY_CNT": 3}]
    got = rows(vehicles.vehicle_crash_series(make(spark, U, units)).selectExpr("date(first_crash_ts)", "date(last_crash_ts)", "crashes", "injuries", "deaths"))
    assert got == [(date(2020, 1, 1), date(2020, 6, 27), 3, 3, 3), (date(2021, 4, 1), date(2021, 4, 1), 2, 0, 2)]


def test_a_line_feed_is_no_part_of_a_vin(spark):
    units = make(spark, U, [unit(i, at(2020, 1, 1)) | {"VIN": VIN + "\n"} for i in (1, 2)])
    assert domain.vin_repeat_vehicles(units).count() == 0 and domain.vin_crash_clusters(units).count() == 0


def test_charge_wordings(spark):
    texts = ["Speeding  - 85 in\t60", "SPEEDING - 70 IN 55 ", "speeding – 70 in 55", None, "SPEEDING - 70 IN 55 "]
    filed = [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": t} for t in texts] + [{"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": texts[0]}]
    assert rows(charges.charge_wording_catalogue(make(spark, C, filed))) == [("SPEEDING - # IN #", 3, 2, 2), ("SPEEDING – # IN #", 1, 1, 1)]


def test_speeding_excess(spark):
    texts = {1: "SPEEDING - 85 IN 60", 2: "speeding 85/60", 3: "Speed85in84", 4: "SPEEDING 1850 IN 60", 5: "SPEEDING 60 IN 85", 6: "SPEEDING 70 IN 60, THEN SPEEDING 99 IN 60", 7: "UNSAFE SPEED", 8: "SPEEDING 99 IN 60"}
    filed = [{"CRASH_ID": i, "UNIT_NBR": 1, "CHARGE": t} for i, t in texts.items()] + [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "SPEEDING 61 IN 60"}]
    got = charges.speeding_excess_outcomes(make(spark, C, filed), make(spark, U, [unit(i, at(2020, 1, 1), int(i == 1)) for i in range(1, 8)]))
    assert rows(got) == [(0, 1, 0, 0.0), (10, 1, 0, 0.0), (20, 2, 1, 0.5)]


def test_unit_facts_keep_one_row_per_unit(spark, scratch):
    tables = {name: make(spark, name, []) for name in SCHEMAS}
    person = {"CRASH_ID": 1, "UNIT_NBR": 1, "LOAD_TS": at(2020, 1, 1)}
    tables[U] = make(spark, U, [unit(1, at(2019, 12, 31, 23, 59)), unit(1, at(2020, 1, 1), 1, 2), unit(1, at(2020, 1, 1), 0, 2, at(2020, 1, 1))])
    tables[P] = make(spark, P, [person | {"PRSN_NBR": 2, "PRSN_AGE": 20}, person | {"PRSN_NBR": 1, "PRSN_AGE": None}, person | {"PRSN_NBR": 1, "PRSN_AGE": 9, "LOAD_TS": at(2019, 1, 1)}])
    tables[C] = make(spark, C, [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": t} for t in ("b", "B", "b", None)])
    for _ in range(2):
        found = release.write_unit_facts(tables, f"{scratch}/facts")
    got = rows(found.selectExpr("UNIT_NBR", "crash_year", "DEATH_CNT", "PRSN_AGE", "persons", "concat_ws(',', charges)", "size(endorsements)"))
    assert got == [(1, 2019, 0, None, 2, "B,b", 0), (2, 2020, 1, None, 0, "", 0)]


def test_released_persons_hide_rare_combinations(spark, monkeypatch):
    monkeypatch.setattr(release, "COPIES_AT_ONCE", 2)
    persons = [("78701", 30, "MALE", 3), ("78702-1", 39, " male", 2), ("79901", 31, "MALE", 2), ("77001", 31, "MALE", 3), ("77001", 45, "FEMALE", 4), ("junk", 45, "FEMALE", 1), (None, 100, "X", 4), (None, 9, "Y", 2)]
    people = [{"CRASH_ID": 100 * i + j, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": z, "PRSN_AGE": a, "PRSN_GNDR_ID": g, "LOAD_TS": at(2020, 1, 1)}
              for i, (z, a, g, n) in enumerate(persons) for j in range(n)]
    found = release.public_persons(make(spark, P, people + people[:3]), k=5)
    assert found.columns == ["zip3", "age_band", "gender", "ethnicity", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"]
    assert Counter(tuple(r)[:4] for r in found.collect()) == {("787", 30, "MALE", None): 5, (None, 30, "MALE", None): 5, (None, 40, "FEMALE", None): 5, (None, None, None, None): 6}
    assert release.public_persons(make(spark, P, people[-6:]), k=7).count() == 0


def test_persons_of_one_crash(spark):
    people = make(spark, P, [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_AGE": a} for c, a in ((7, 1), (3, 2), (3, 2), (3, 5))])
    assert [r.PRSN_AGE for r in drilldown.crash_rows(people).orderBy("PRSN_AGE").collect()] == [2, 2, 5]
    assert drilldown.crash_rows(people).columns == people.columns and drilldown.crash_rows(people, 8).count() == 0


@pytest.mark.parametrize("charge,coded,asked", [("DRIVER'SLICENSEINSURANCE", 1, 0), ("DRIVER'S LICENSE  INSURANCE", 1, 1), ("ONINSURANCE", 1, 1)])
def test_insurance_wordings_may_touch_as_coded(spark, charge, coded, asked):
    severe = {"VEH_DMAG_SCL_1_ID": "DAMAGED 5", "VEH_DMAG_SCL_2_ID": "DAMAGED 7 HIGHEST"}
    units = make(spark, U, [unit(1, at(2020, 1, 1)) | severe, unit(2, at(2020, 1, 1), 0, 2) | severe])
    filed, damages = make(spark, C, [{"CRASH_ID": 2, "UNIT_NBR": 2, "CHARGE": charge}]), make(spark, "crash_damages", [])
    assert analyses.severe_damage_crashes(damages, units, filed).first()[0] == coded
    assert analyses.insured_severe_damage_crashes(damages, units, filed).first()[0] == asked
