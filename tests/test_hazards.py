"""Black spots, deadly conditions and crash risk, on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadstats.operators.nearby import places_within
from roadstats.plans import hazards, risk
from tests.conftest import make
from tests.test_places import S, U, at, rows, unit

P = "crash_persons"


def metres(a, b):
    (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
    chord = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(chord)))


@pytest.mark.parametrize("radius", [100.0, 5000.0, 3_000_000.0])
def test_places_within_a_radius_match_all_distances(spark, radius):
    draw = random.Random(1)
    step = math.degrees(radius / 6_371_000)
    middles = [(0, 0), (30.25, -97.75), (30, 180), (-45, -180), (89.9999, 10), (90, 0), (-90, 50), (-89.999, -170), (60, 179.9999)]
    places = {(max(-90.0, min(90.0, a + draw.uniform(-2, 2) * step)), (b + draw.uniform(-2, 2) * step / max(0.01, math.cos(math.radians(a))) + 180) % 360 - 180)
              for a, b in middles for _ in range(12)}
    places |= {(float(a), float(b)) for a, b in middles}
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(sorted(places))], "id int, lat double, lon double")
    got = Counter((r.id, r.near_id) for r in places_within(df, df, radius).collect())
    assert got == Counter((i, j) for (i, a), (j, b) in itertools.product(enumerate(sorted(places)), repeat=2) if metres(a, b) <= radius)


def site(crash, lat, lon, **more):
    return {"CRASH_ID": crash, "LATITUDE": lat, "LONGITUDE": lon, "LOAD_TS": at(2024, 1, 1)} | more


def test_black_spots(spark):
    step = 50 / 111_195  # fifty metres in degrees of latitude
    crashes = [site(i, 30.0, -97.0) for i in range(10, 16)] + [site(i, 30.0 + step, -97.0) for i in range(5, 8)] + [site(20, 30.0 + 2.9 * step, -97.0)]
    crashes += [site(i, 40.0, 180.0) for i in (31, 33)] + [site(i, 40.0, -180.0) for i in (32, 30)]
    crashes += [site(i, 0.0, 0.0) for i in range(40, 50)] + [site(i, None, 5.0) for i in range(50, 60)] + [site(i, 91.0, 5.0) for i in range(60, 70)]
    crashes += [site(10, 1.0, 1.0, LOAD_TS=at(2023, 1, 1)), crashes[0]]
    units = [unit(10, at(2020, 1, 1), 2), unit(10, at(2020, 1, 1), 1, 2), unit(5, at(2020, 1, 1), None), unit(20, at(2020, 1, 1), 9), unit(30, at(2020, 1, 1), 1)]
    got = rows(hazards.crash_black_spots(make(spark, S, crashes), make(spark, U, units), least=4))
    # The three crashes fifty metres north see the same nine and one more, so they are busier than the six.
    assert got == [(30, 40.0, -180.0, 4, 1), (5, 30.0 + step, -97.0, 10, 12)]


def test_places_are_not_broadcast(spark):
    places = spark.range(10).selectExpr("id", "30 + id / 10 AS lat", "-97D AS lon")
    assert "Broadcast" not in places_within(places, places, 100.0)._jdf.queryExecution().executedPlan().toString()


def test_no_black_spots_without_crashes(spark):
    assert hazards.crash_black_spots(make(spark, S, []), make(spark, U, [])).count() == 0


def test_condition_patterns_match_all_subsets(spark):
    draw = random.Random(5)
    sites, units, crashes = [], [], []
    for i in range(700):
        wet, dark, road = draw.random() < 0.3, draw.random() < 0.3, draw.choice(("CITY STREET", "INTERSTATE", "NA", None))
        fatal = draw.random() < (0.5 if wet and dark else 0.03)
        styles = draw.sample(("PICKUP", " pickup ", "VAN", "OTHER  (EXPLAIN IN NARRATIVE)", "BUS"), draw.randrange(1, 4))
        sites.append({"CRASH_ID": i, "WTHR_COND_ID": "Rain" if wet else "CLEAR", "LIGHT_COND_ID": "DARK" if dark else "DAYLIGHT", "ROAD_CLS_ID": road, "LOAD_TS": at(2024, 1, 1)})
        units += [unit(i, at(2020, 1, 1), int(fatal), n) | {"VEH_BODY_STYL_ID": s} for n, s in enumerate(styles)]
        traits = {f"WTHR_COND_ID={'RAIN' if wet else 'CLEAR'}", f"LIGHT_COND_ID={'DARK' if dark else 'DAYLIGHT'}"} | {f"ROAD_CLS_ID={road}"} - {"ROAD_CLS_ID=NA", "ROAD_CLS_ID=None"}
        crashes.append((fatal, traits | {f"VEH_BODY_STYL_ID={s.strip().upper()}" for s in styles if "OTHER" not in s}))
    seen, deadly = Counter(), Counter()
    for fatal, traits in crashes:
        for n in range(2, len(traits) + 1):
            for found in itertools.combinations(sorted(traits), n):
                seen[found] += 1
                deadly[found] += fatal
    share = sum(f for f, _ in crashes) / len(crashes)
    want = {k: (n, deadly[k]) for k, n in seen.items() if deadly[k] >= max(5, 0.02 * share * len(crashes)) and deadly[k] > n * share + 3 * math.sqrt(n * share)}
    got = hazards.fatal_condition_patterns(make(spark, S, sites + sites[:5]), make(spark, U, units)).collect()
    assert want and {tuple(r.traits): (r.crashes, r.fatal_crashes) for r in got} == want and len(got) == len(want)
    assert all(r.expected == pytest.approx(r.crashes * share) for r in got)
    assert hazards.fatal_condition_patterns(make(spark, S, sites), make(spark, U, [])).count() == 0


def test_risk_is_learnt_from_earlier_crashes_only(spark):
    draw = random.Random(6)
    sites, units, persons = [], [], []
    for i in range(3000):
        fast, later = draw.random() < 0.3, i % 3 == 0
        sites += [{"CRASH_ID": i, "CRASH_SPEED_LIMIT": 75 if fast else 30, "LOAD_TS": at(2024, 1, 1)}] if i % 50 else []
        units.append(unit(i, at(2024 if later else 2022, 3, 1), int(draw.random() < (0.2 if fast else 0.02))))
        persons += [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER", "LOAD_TS": at(2024, 1, 1)}] if i % 7 else []
    place, people = make(spark, S, sites), make(spark, P, persons)
    got = {r.CRASH_ID: r for r in risk.fatal_crash_risk(place, make(spark, U, units), people).collect()}
    assert set(got) == set(range(0, 3000, 3)) and all(0 <= r.risk <= 1 for r in got.values())
    fatal, other = ([r.risk for r in got.values() if r.fatal == f] for f in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in fatal for b in other) / len(fatal) / len(other)
    assert better > 0.65 and 0.5 < sum(r.risk for r in got.values()) / len(fatal) < 2
    changed = [u | ({"DEATH_CNT": 1, "TOT_INJRY_CNT": 5} if u["CRASH_TS"].year == 2024 else {}) for u in units]
    again = {r.CRASH_ID: r.risk for r in risk.fatal_crash_risk(place, make(spark, U, changed), people.withColumn("PRSN_INJRY_SEV_ID", F.lit("KILLED"))).collect()}
    assert again == pytest.approx({i: r.risk for i, r in got.items()})


def test_risk_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    units = make(spark, U, [unit(i, at(2024 if i % 2 else 2022, 3, 1), int(i % 8 < 2)) for i in range(400)])
    got = risk.fatal_crash_risk(make(spark, S, []), units, make(spark, P, [])).collect()
    assert {r.CRASH_ID for r in got} == set(range(1, 400, 2)) and all(0 < r.risk < 1 for r in got)


def test_risk_without_a_lesson(spark):
    none = make(spark, S, []), make(spark, P, [])
    got = risk.fatal_crash_risk(none[0], make(spark, U, [unit(1, at(2024, 1, 1), 1), unit(2, at(2023, 12, 31, 23, 59))]), none[1])
    assert rows(got) == [(1, True, 0.25)]
    assert risk.fatal_crash_risk(none[0], make(spark, U, []), none[1]).count() == 0
