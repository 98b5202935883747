"""One key holding about a third of all rows must not change any answer.

The extracts here are made up for the test: a regular spread of unit keys
plus one hot unit key repeated many times on both the unit and the person
side, the shape that would multiply rows in a naive join.
"""

from __future__ import annotations

import datetime
import random

import duckdb

from roadstats.plans import analyses as q
from roadstats.plans import domain
from tests.conftest import make
from tests.normalize import rows

MAKES = ["FORD", "TOYOTA", "HONDA", None]


def _hot_tables(spark):
    rng = random.Random(11)
    base = datetime.datetime(2020, 1, 1)
    units, persons = [], []
    for crash in range(1, 301):
        for unit in (1, 2):
            units.append({"CRASH_ID": crash, "UNIT_NBR": unit, "VEH_MAKE_ID": rng.choice(MAKES),
                          "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR", "VEH_HNR_FL": rng.choice(["Y", "N"]),
                          "DEATH_CNT": rng.choice([0, 1]), "TOT_INJRY_CNT": 1,
                          "CRASH_TS": base, "LOAD_TS": base + datetime.timedelta(days=rng.randint(0, 9))})
            persons.append({"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                            "DEATH_CNT": rng.choice([0, 1]), "PRSN_AIRBAG_ID": "NOT DEPLOYED",
                            "DRVR_LIC_TYPE_ID": "DRIVER LICENSE", "PRSN_ALC_RSLT_ID": "Positive",
                            "DRVR_ZIP": rng.choice(["78001", "78002"]),
                            "LOAD_TS": base + datetime.timedelta(days=rng.randint(0, 9))})
    for i in range(300):  # the hot key: 300 unit rows and 300 person rows on (7, 1)
        units.append({"CRASH_ID": 7, "UNIT_NBR": 1, "VEH_MAKE_ID": "HOT", "VEH_HNR_FL": "Y",
                      "VEH_BODY_STYL_ID": "PASSENGER CAR, 2-DOOR", "DEATH_CNT": 1, "TOT_INJRY_CNT": 2,
                      "CRASH_TS": base, "LOAD_TS": base + datetime.timedelta(days=30, minutes=i)})
        persons.append({"CRASH_ID": 7, "UNIT_NBR": 1, "PRSN_NBR": 1 + i % 3, "PRSN_TYPE_ID": "DRIVER",
                        "DEATH_CNT": 1, "PRSN_AIRBAG_ID": "NOT  DEPLOYED", "DRVR_LIC_TYPE_ID": "COMMERCIAL",
                        "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "78003",
                        "LOAD_TS": base + datetime.timedelta(days=30, minutes=i)})
    return make(spark, "crash_units", units), make(spark, "crash_persons", persons)


def test_pair_counts_with_a_hot_key(spark):
    units, persons = _hot_tables(spark)
    con = duckdb.connect()
    con.register("u", units.toPandas())
    con.register("p", persons.toPandas())
    expected = con.execute("""
        SELECT u.VEH_MAKE_ID, count(*) AS n FROM p JOIN u USING (CRASH_ID, UNIT_NBR)
        WHERE trim(p.PRSN_TYPE_ID) = 'DRIVER' AND p.DEATH_CNT >= 1
          AND regexp_matches(p.PRSN_AIRBAG_ID, 'NOT\\s*DEPLOYED')
          AND regexp_matches(u.VEH_BODY_STYL_ID, 'PASSENGER\\s*CAR')
        GROUP BY 1 ORDER BY n DESC, 1 NULLS LAST""").fetchall()
    got = [(r.VEH_MAKE_ID, r.occurence_of_the_make)
           for r in q.fatal_no_airbag_make_counts(persons, units, n=10).orderBy("make_rank").collect()]
    assert got == [tuple(r) for r in expected]
    assert got[0] == ("HOT", 90000)
    hnr = con.execute("""SELECT count(*) FROM p JOIN u USING (CRASH_ID, UNIT_NBR)
                         WHERE upper(p.PRSN_TYPE_ID) = 'DRIVER' AND u.VEH_HNR_FL = 'Y'""").fetchone()[0]
    assert q.licensed_hit_and_run(persons, units).first()[0] == hnr


def test_current_versions_and_summary_with_a_hot_key(spark):
    units, persons = _hot_tables(spark)
    con = duckdb.connect()
    con.register("u", units.toPandas())
    current = con.execute("""SELECT count(*) FROM (SELECT * FROM u QUALIFY row_number() OVER
                             (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)""").fetchone()[0]
    assert domain.current_units(units).count() == current
    summary = {r.CRASH_ID: r for r in domain.crash_summary(units, persons, make(spark, "crash_charges", []),
                                                          make(spark, "crash_damages", [])).collect()}
    assert summary[7].units == 2 and summary[7].persons == 4
    assert rows(domain.make_casualty_profile(units).where("make = 'HOT'").toPandas()) == [("HOT", 1, 2, 1, 1, 1)]
