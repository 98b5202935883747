"""Small hand-built cases for ties, NULLs, case, fan-out and the coded quirks.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstats.functions.parsing import damage_level
from roadstats.functions.predicates import is_insurance_charge
from roadstats.operators.ranking import rank_band, top_k, top_k_with_ties
from roadstats.plans import analyses as q
from roadstats.plans import drilldown as d
from tests.conftest import make

P, U, C, D = "crash_persons", "crash_units", "crash_charges", "crash_damages"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_male_fatality_threshold_and_trim(spark):
    persons = make(spark, P, [
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 2},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": " MALE ", "DEATH_CNT": 1},
        {"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 2},
        {"CRASH_ID": 3, "PRSN_GNDR_ID": "male", "DEATH_CNT": 3},
    ])
    assert one(q.male_fatality_crashes(persons)) == 1


def test_male_fatality_rows_counts_rows_not_deaths(spark):
    persons = make(spark, P, [{"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 3}])
    assert one(q.male_fatality_crashes(persons)) == 1
    assert one(d.male_fatality_rows(persons)) == 0


def test_two_wheelers_any_case(spark):
    units = make(spark, U, [{"VEH_BODY_STYL_ID": v} for v in ["MOTORCYCLE", "police motorcycle", "PICKUP", None]])
    assert one(q.two_wheeler_count(units)) == 2


def test_driver_type_trim_differs_between_questions(spark):
    units = make(spark, U, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR", "VEH_MAKE_ID": "A",
         "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR", "VEH_MAKE_ID": "B",
         "VEH_HNR_FL": "Y"},
    ])
    persons = make(spark, P, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_TYPE_ID": " DRIVER ", "DEATH_CNT": 1,
         "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_TYPE_ID": "driver", "DEATH_CNT": 1,
         "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
    ])
    assert [r[0] for r in q.fatal_no_airbag_makes(persons, units).collect()] == ["A"]
    assert one(q.licensed_hit_and_run(persons, units)) == 1


def test_hit_and_run_counts_joined_rows(spark):
    units = make(spark, U, [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "A"},
                            {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "A"},
                            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": None}])
    persons = make(spark, P, [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                               "DRVR_LIC_TYPE_ID": "COMMERCIAL"} for c in (1, 1, 2)])
    assert one(q.licensed_hit_and_run(persons, units)) == 5
    assert one(q.licensed_hit_and_run_vins(persons, units)) == 2


def test_top_licence_states_keeps_every_non_null_gender(spark):
    rows = ([{"CRASH_ID": i, "DRVR_LIC_STATE_ID": "A", "PRSN_GNDR_ID": "FEMALE"} for i in (1, 2)]
            + [{"CRASH_ID": 3, "DRVR_LIC_STATE_ID": "B", "PRSN_GNDR_ID": "MALE"}]
            + [{"CRASH_ID": i, "DRVR_LIC_STATE_ID": "C", "PRSN_GNDR_ID": None} for i in (4, 5, 6)])
    persons = make(spark, P, rows)
    assert [r[0] for r in q.top_licence_states(persons).collect()] == ["A"]
    assert [tuple(r) for r in q.female_free_crash_states(persons).collect()] == [("C", 3)]


def test_casualty_total_skips_incomplete_rows(spark):
    units = make(spark, U, [{"VEH_MAKE_ID": "X", "TOT_INJRY_CNT": 5, "DEATH_CNT": None},
                            {"VEH_MAKE_ID": "X", "TOT_INJRY_CNT": 1, "DEATH_CNT": 1},
                            {"VEH_MAKE_ID": "Y", "TOT_INJRY_CNT": None, "DEATH_CNT": 1}])
    got = {r[0]: (r[1], r[2]) for r in q.make_casualty_ranks(units).collect()}
    assert got == {"X": (2, 1), "Y": (None, 2)}


def test_top_ethnicity_keeps_ties(spark):
    units = make(spark, U, [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "NOT REPORTED"},
                            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "NOT REPORTED"}])
    persons = make(spark, P, [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
                              {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_ETHNICITY_ID": "BLACK"}])
    got = sorted(tuple(r) for r in q.top_ethnicity_by_body_style(units, persons).collect())
    assert got == [("NOT REPORTED", "BLACK"), ("NOT REPORTED", "WHITE")]


def test_alcohol_zips_exact_positive_and_text_zip(spark):
    units = make(spark, U, [{"CRASH_ID": i, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PASSENGER CAR, 2-DOOR"}
                            for i in range(1, 5)])
    persons = make(spark, P, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "07001"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "NULL"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": None},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_ALC_RSLT_ID": "POSITIVE", "DRVR_ZIP": "78000"},
    ])
    assert [r[0] for r in q.alcohol_crash_zips(persons, units).collect()] == ["07001"]


def test_ranking_operators_with_ties(spark):
    counts = spark.createDataFrame([("A", 3), ("B", 2), ("C", 2)], "label string, n long")
    assert [r.label for r in top_k(counts, "n", 2, "label").collect()] == ["A", "B"]
    assert sorted(r.label for r in top_k_with_ties(counts, "n", 2).collect()) == ["A", "B", "C"]
    totals = spark.createDataFrame([(str(i), v) for i, v in enumerate([9, 8, 8, 7, 6, 5])], "label string, n long")
    assert sorted(r.n for r in rank_band(totals, "n", 3, 5).collect()) == [6, 7]


def test_insurance_test(spark):
    texts = ["FAIL TO MAINTAIN FINANCIAL RESPONSIBILITY ON INSURANCE", "NO INSURANCE",
             "FMFR-EXCLUDED DRIVER ON INSURANCE", "UNKNOWN NAME ON INSURANCE",
             "insurance", "NAME ON INSURANCE", "DRIVER'S LICENSE INSURANCE", None]
    df = spark.createDataFrame([(t,) for t in texts], "CHARGE string")
    got = [r[0] for r in df.where(is_insurance_charge()).collect()]
    assert got == ["insurance", "NAME ON INSURANCE", "DRIVER'S LICENSE INSURANCE"]


def test_damage_level_never_raises(spark):
    df = spark.createDataFrame([("DAMAGED 5", "DAMAGED 5"), ("DAMAGED 5", "DAMAGED 4"), ("DAMAGED 7", "NA"),
                                (None, "DAMAGED 7"), ("DAMAGED  5", "damaged 6")], "a string, b string")
    got = [(r[0], r[1]) for r in df.select(damage_level("a"), damage_level("b")).collect()]
    assert got == [(5, 5), (5, 4), (7, None), (None, 7), (None, None)]


def _severe(spark, crash_units, charges, notes=()):
    units = make(spark, U, [{"CRASH_ID": c, "UNIT_NBR": n, "VEH_DMAG_SCL_1_ID": "DAMAGED 5",
                             "VEH_DMAG_SCL_2_ID": "DAMAGED 6"} for c, n in crash_units])
    ch = make(spark, C, [{"CRASH_ID": c, "UNIT_NBR": n, "CHARGE": "INSURANCE"} for c, n in charges])
    dm = make(spark, D, [{"CRASH_ID": c, "DAMAGED_PROPERTY": t} for c, t in notes])
    return one(q.severe_damage_crashes(dm, units, ch)), one(q.insured_severe_damage_crashes(dm, units, ch))


def test_unequal_key_test_as_coded_and_as_asked(spark):
    assert _severe(spark, [(1, 1)], [(1, 1)]) == (0, 1)
    assert _severe(spark, [(1, 1)], [(1, 2)]) == (0, 0)
    assert _severe(spark, [(1, 1)], [(2, 1)]) == (0, 0)
    assert _severe(spark, [(1, 1)], [(2, 2)]) == (1, 0)
    assert _severe(spark, [(1, 1)], []) == (0, 0)


def test_property_damage_notes(spark):
    crashes = [(1, 1), (2, 1), (3, 1), (4, 1)]
    notes = [(2, "none"), (3, None), (4, "NONE"), (4, "FENCE"), (None, "FENCE")]
    assert _severe(spark, crashes, [(9, 9)], notes) == (3, 0)


def test_speeding_makes_counts_fan_out(spark):
    units = make(spark, U, [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "A", "VEH_COLOR_ID": "BLK",
                             "VEH_LIC_STATE_ID": "TX"},
                            {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_MAKE_ID": "B", "VEH_COLOR_ID": "BLK",
                             "VEH_LIC_STATE_ID": "TX"}])
    charges = make(spark, C, [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "SPEEDING"}] * 2
                   + [{"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "Unsafe Speed"}])
    persons = make(spark, P, [{"CRASH_ID": 1, "UNIT_NBR": 1, "DRVR_LIC_STATE_ID": "Texas"}] * 2
                   + [{"CRASH_ID": 2, "UNIT_NBR": 1, "DRVR_LIC_STATE_ID": "Texas"}] * 3)
    assert [r[0] for r in q.speeding_makes(units, charges, persons, n=1).collect()] == ["A"]


def test_empty_inputs(spark):
    units, persons = make(spark, U, []), make(spark, P, [])
    charges, damages = make(spark, C, []), make(spark, D, [])
    assert one(q.male_fatality_crashes(persons)) == 0
    assert one(q.two_wheeler_count(units)) == 0
    assert one(q.licensed_hit_and_run(persons, units)) == 0
    assert one(q.severe_damage_crashes(damages, units, charges)) == 0
    assert q.fatal_no_airbag_makes(persons, units).count() == 0
    assert q.speeding_makes(units, charges, persons).count() == 0
    assert q.top_ethnicity_by_body_style(units, persons).count() == 0


def test_parameters_are_validated(spark):
    persons = make(spark, P, [])
    for bad in ("2", 2.5, True):
        try:
            q.male_fatality_crashes(persons, bad)
        except TypeError:
            continue
        raise AssertionError(f"accepted {bad!r}")


def test_answers_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_folder
    from roadstats.sources.tables import read_table
    folder = data_folder("sf0.001")
    units, persons = read_table(spark, folder, U), read_table(spark, folder, P)
    base = sorted(tuple(r) for r in q.top_ethnicity_by_body_style(units, persons).collect())
    shuffled = sorted(tuple(r) for r in q.top_ethnicity_by_body_style(
        units.repartition(7), persons.orderBy(F.rand(3)).repartition(3)).collect())
    assert base == shuffled


def test_as_asked_switches_match_the_dedicated_functions(spark):
    from tests.conftest import data_folder
    from roadstats.sources.tables import read_tables
    t = read_tables(spark, data_folder("sf0.001"))
    assert (sorted(q.top_licence_states(t.persons, as_asked=True).collect())
            == sorted(r[:1] for r in q.female_free_crash_states(t.persons).collect()))
    assert (q.severe_damage_crashes(t.damages, t.units, t.charges, as_asked=True).collect()
            == q.insured_severe_damage_crashes(t.damages, t.units, t.charges).collect())
    assert (sorted(q.speeding_makes(t.units, t.charges, t.persons, as_asked=True).collect())
            == sorted(q.licensed_speeding_makes(t.units, t.charges, t.persons).collect()))


def test_frequent_combinations_match_separate_scans(spark):
    from roadstats.operators.ranking import frequent_combinations, frequent_values
    rows = ([("BLK", "TX")] * 5 + [("WHI", "TX")] * 3 + [("RED", "OK")] * 3 + [("NA", "NA")] * 9
            + [(None, "LA")] * 4 + [("BLU", None)] * 2 + [("BLK", "OK")])
    df = spark.createDataFrame(rows, "c string, s string")
    for c, s in ((2, 1), (1, 2), (2, 2), (9, 9)):
        kept = [{r[0] for r in frequent_values(df, column, k, exclude=("NA",)).collect()} for column, k in (("c", c), ("s", s))]
        expected = {row for row in rows if row[0] in kept[0] and row[1] in kept[1]}
        assert sorted(map(tuple, frequent_combinations(df, {"c": c, "s": s}, exclude=("NA",)).collect())) == sorted(expected)


def test_crash_severity_index_levels(spark):
    from roadstats.plans.domain import crash_severity_index
    import datetime
    t0, t1 = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 2, 1)
    persons = make(spark, P, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "UNKNOWN", "LOAD_TS": t0},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": None, "LOAD_TS": t0},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": " possible injury ", "LOAD_TS": t0},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "KILLED", "LOAD_TS": t0},
        # a later delivery corrects person (2, 1, 2): only the latest version counts
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "NOT INJURED", "LOAD_TS": t1},
    ])
    units = make(spark, U, [{"CRASH_ID": 2, "UNIT_NBR": 1, "LOAD_TS": t0},
                            {"CRASH_ID": 3, "UNIT_NBR": 1, "LOAD_TS": t0}])
    got = sorted(tuple(r) for r in crash_severity_index(units, persons).collect())
    assert got == [(1, None, 2, 0, 0, 0), (2, "POSSIBLE INJURY", 2, 1, 0, 1), (3, None, 0, 0, 0, 1)]
