"""Rollups and profiles with results worked out by hand, on rows made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from roadstats.operators import quality
from roadstats.plans import domain
from tests.conftest import make
from tests.test_places import C, P, U, at, rows, unit

E, R = "licence_endorsements", "licence_restrictions"
OLD, NEW = at(2024, 1, 1), at(2024, 2, 1)


def person(crash, nbr=1, load=NEW, **more):
    return {"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": nbr, "LOAD_TS": load} | more


@pytest.fixture(scope="module")
def units(spark):
    """Three crashes; unit 1 of crash 1 was corrected, and a row of crash 2 was sent twice."""
    day = at(2024, 1, 31, 23, 30)
    sent = [unit(1, day, 0, load=OLD) | {"VEH_BODY_STYL_ID": "VAN", "CONTRIB_FACTR_1_ID": "a"},
            unit(1, day, 2, load=NEW) | {"VEH_BODY_STYL_ID": " Police Motorcycle", "CONTRIB_FACTR_1_ID": "b", "VEH_DMAG_SCL_1_ID": "DAMAGED 7 HIGHEST", "VEH_DMAG_SCL_2_ID": "DAMAGED  5"},
            unit(1, at(2024, 2, 1), None, 2) | {"VEH_HNR_FL": " y", "VEH_DMAG_SCL_1_ID": "damaged 6"},
            unit(2, at(2024, 2, 1), None) | {"VEH_BODY_STYL_ID": "MOTORCYCLE ", "CONTRIB_FACTR_1_ID": "b", "VEH_HNR_FL": "Y"},
            unit(2, at(2024, 2, 1), None) | {"VEH_BODY_STYL_ID": "MOTORCYCLE ", "CONTRIB_FACTR_1_ID": "b", "VEH_HNR_FL": "Y"},
            unit(3, at(2024, 2, 29), 0) | {"VEH_BODY_STYL_ID": "motorcycle"}]
    return make(spark, U, sent)


def test_units_by_factor_damage_and_month(units):
    assert rows(domain.contributing_factor_fatal_share(units)) == [("b", 2, 1, 0.5), (None, 2, 0, 0.0)]
    assert rows(domain.damage_level_distribution(units)) == [(7, None, 1), (None, None, 3)]
    assert rows(domain.monthly_crash_trend(units)) == [(date(2024, 1, 1), 1, 2, 2, 1), (date(2024, 2, 1), 2, 2, 0, 1)]


def test_persons_by_vehicle(spark, units):
    persons = make(spark, P, [person(1, load=OLD, DEATH_CNT=0), person(1, DEATH_CNT=1, PRSN_INJRY_SEV_ID="KILLED", PRSN_HELMET_ID="WORN"),
                              person(2, DEATH_CNT=None, PRSN_INJRY_SEV_ID="SUSPECTED SERIOUS INJURY", PRSN_HELMET_ID="WORN"), person(2, 2, DEATH_CNT=2, PRSN_INJRY_SEV_ID="killed"),
                              person(9, DEATH_CNT=1)])
    assert rows(domain.body_style_fatality_rate(units, persons)) == [("MOTORCYCLE", 2, 1, 0.5), ("POLICE MOTORCYCLE", 1, 1, 1.0)]
    assert rows(domain.motorcycle_helmet_outcomes(units, persons)) == [("WORN", 2, 1, 2, 0.5), (None, 1, 0, 0, 0.0)]


def test_persons_by_state_age_and_zip(spark):
    persons = make(spark, P, [
        person(1, load=OLD, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="11111", PRSN_AGE=50),
        person(1, PRSN_ALC_RSLT_ID=" negative", DRVR_LIC_STATE_ID=" Texas", DRVR_ZIP=" 02134-5 ", PRSN_AGE=9, DEATH_CNT=1),
        person(1, 2, PRSN_ALC_RSLT_ID="POSITIVE", DRVR_LIC_STATE_ID="TEXAS", DRVR_ZIP="02134", PRSN_AGE=10),
        person(2, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="0213", PRSN_AGE=19), person(3, PRSN_ALC_RSLT_ID="NA", DRVR_ZIP="NULL", PRSN_AGE=None), person(4, PRSN_AGE=100)])
    assert rows(domain.alcohol_positive_share_by_state(persons)) == [("TEXAS", 2, 1, 0.5), (None, 1, 1, 1.0)]
    assert rows(domain.age_band_injury_severity(persons)) == [(-1, None, 2), (10, None, 2), (None, None, 1)]
    assert rows(domain.zip_crash_hotspots(persons)) == [("02134", 2, 1, 1)]


def test_licence_conditions(spark):
    one, two, three = ({"CRASH_ID": i, "UNIT_NBR": 1} for i in (1, 2, 3))
    endorsed = make(spark, E, [one | {"DRVR_LIC_ENDORS_ID": x} for x in ("b", "B", "b", None)] + [two])
    restricted = make(spark, R, [one | {"DRVR_LIC_RESTRIC_ID": "x"}, one | {"DRVR_LIC_RESTRIC_ID": "x"}, three | {"DRVR_LIC_RESTRIC_ID": "x"}, three])
    assert rows(domain.unit_licence_conditions(endorsed, restricted)) == [(1, 1, ["B", "b"], ["x"]), (2, 1, [], []), (3, 1, [], ["x"])]
    charges = make(spark, C, [one | {"PRSN_NBR": 5}, one, two])
    assert rows(domain.restriction_charge_rates(restricted, charges)) == [("x", 2, 1, 0.5), (None, 1, 0, 0.0)]


def test_reasons_of_invalid_units(spark):
    day = at(2020, 12, 31, 23, 59)
    sent = [unit(1, day) | {"VEH_MOD_YEAR": 2021}, unit(2, day) | {"VEH_MOD_YEAR": 2022}, unit(3, day) | {"VEH_MOD_YEAR": 1899, "TOT_INJRY_CNT": -1}, unit(4, day, None, load=day),
            unit(5, day, -1, load=at(2020, 12, 31)) | {"VEH_MOD_YEAR": 9999}]
    got = make(spark, U, sent).select("CRASH_ID", quality.unit_rule_failures(make(spark, U, sent)))
    assert rows(got) == [(1, []), (2, ["model_year"]), (3, ["model_year", "negative_count"]), (4, []), (5, ["load_before_crash", "model_year", "negative_count"])]
