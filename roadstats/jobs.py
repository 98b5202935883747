"""One function per query: read the extracts of ``folder`` and run one analysis.

Each job takes ``(spark, folder)``, where ``folder`` holds the six extracts as
``<name>.parquet``, and returns a lazy DataFrame with the analysis's default
parameters.  Jobs that keep state (ingest, upserts, streams) write under the
session's shared checkpoint folder, a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions.predicates import is_fatal
from roadstats.operators import profiling as p
from roadstats.operators import quality
from roadstats.plans import analyses as q
from roadstats.plans import charges as charge_texts
from roadstats.plans import domain as m
from roadstats.plans import drilldown as d
from roadstats.plans import hazards, outlook, places, release, report, revisions, risk, vehicles
from roadstats.session import new_run_dir
from roadstats.sources import ingest
from roadstats.sources.tables import (CHARGES, DAMAGES, ENDORSEMENTS, PERSON_KEY, PERSONS, RESTRICTIONS,
                                      SCHEMAS, SITES, UNIT_KEY, UNITS, read_table, read_tables)
from roadstats.streaming import feeds, upsert


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# The ten analyses --------------------------------------------------------------

def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return q.male_fatality_crashes(_t(spark, folder, PERSONS))


def two_wheeler_count(spark: SparkSession, folder: str) -> DataFrame:
    return q.two_wheeler_count(_t(spark, folder, UNITS))


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    return q.fatal_no_airbag_makes(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


def licensed_hit_and_run(spark: SparkSession, folder: str) -> DataFrame:
    return q.licensed_hit_and_run(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


def top_licence_states(spark: SparkSession, folder: str) -> DataFrame:
    return q.top_licence_states(_t(spark, folder, PERSONS))


def casualty_rank_makes(spark: SparkSession, folder: str) -> DataFrame:
    return q.casualty_rank_makes(_t(spark, folder, UNITS))


def top_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return q.top_ethnicity_by_body_style(_t(spark, folder, UNITS), _t(spark, folder, PERSONS))


def alcohol_crash_zips(spark: SparkSession, folder: str) -> DataFrame:
    return q.alcohol_crash_zips(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


def severe_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return q.severe_damage_crashes(_t(spark, folder, DAMAGES), _t(spark, folder, UNITS),
                                   _t(spark, folder, CHARGES))


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    return q.speeding_makes(_t(spark, folder, UNITS), _t(spark, folder, CHARGES), _t(spark, folder, PERSONS))


# As-asked readings and ranked variants ---------------------------------------------

def female_free_crash_states(spark: SparkSession, folder: str) -> DataFrame:
    return q.female_free_crash_states(_t(spark, folder, PERSONS))


def insured_severe_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return q.insured_severe_damage_crashes(_t(spark, folder, DAMAGES), _t(spark, folder, UNITS),
                                           _t(spark, folder, CHARGES))


def licensed_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    return q.licensed_speeding_makes(_t(spark, folder, UNITS), _t(spark, folder, CHARGES),
                                     _t(spark, folder, PERSONS))


def fatal_no_airbag_make_counts(spark: SparkSession, folder: str) -> DataFrame:
    return q.fatal_no_airbag_make_counts(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


def licence_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return q.licence_state_counts(_t(spark, folder, PERSONS))


def make_casualty_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return q.make_casualty_ranks(_t(spark, folder, UNITS))


def ethnicity_by_body_style_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    return q.ethnicity_by_body_style_ignore_case(_t(spark, folder, UNITS), _t(spark, folder, PERSONS))


def frequent_colour_state_units(spark: SparkSession, folder: str) -> DataFrame:
    return q.frequent_colour_state_units(_t(spark, folder, UNITS))


def male_fatality_crash_list(spark: SparkSession, folder: str) -> DataFrame:
    return q.male_fatality_crash_list(_t(spark, folder, PERSONS))


def licensed_hit_and_run_vins(spark: SparkSession, folder: str) -> DataFrame:
    return q.licensed_hit_and_run_vins(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


# Drill-downs -------------------------------------------------------------------------

def male_fatality_rows(spark: SparkSession, folder: str) -> DataFrame:
    return d.male_fatality_rows(_t(spark, folder, PERSONS))


def multi_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return d.multi_fatality_crashes(_t(spark, folder, PERSONS))


def crash_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return d.crash_lookup(_t(spark, folder, UNITS))


def crash_person_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return d.crash_rows(_t(spark, folder, PERSONS))


def fatal_units_per_crash(spark: SparkSession, folder: str) -> DataFrame:
    return d.fatal_units_per_crash(_t(spark, folder, UNITS))


def no_airbag_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return d.no_airbag_fatalities(_t(spark, folder, PERSONS))


def no_airbag_fatality_cars(spark: SparkSession, folder: str) -> DataFrame:
    return d.no_airbag_fatality_cars(_t(spark, folder, PERSONS), _t(spark, folder, UNITS))


def hit_and_run_units(spark: SparkSession, folder: str) -> DataFrame:
    return d.hit_and_run_units(_t(spark, folder, UNITS))


def hit_and_run_vins(spark: SparkSession, folder: str) -> DataFrame:
    return d.hit_and_run_vins(_t(spark, folder, UNITS))


def charge_text_search(spark: SparkSession, folder: str) -> DataFrame:
    return d.charge_text_search(_t(spark, folder, CHARGES))


# Profiling ---------------------------------------------------------------------------

def _all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder).by_name()


def crash_id_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return p.crash_id_cardinality(_all(spark, folder))


def crash_row_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return p.key_frequency(_t(spark, folder, PERSONS), "CRASH_ID")


def hit_and_run_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return p.value_counts(_t(spark, folder, UNITS), "VEH_HNR_FL")


def body_style_values(spark: SparkSession, folder: str) -> DataFrame:
    return p.distinct_values(_t(spark, folder, UNITS), "VEH_BODY_STYL_ID")


def restriction_values(spark: SparkSession, folder: str) -> DataFrame:
    return p.distinct_values(_t(spark, folder, RESTRICTIONS), "DRVR_LIC_RESTRIC_ID")


def endorsement_values(spark: SparkSession, folder: str) -> DataFrame:
    return p.distinct_values(_t(spark, folder, ENDORSEMENTS), "DRVR_LIC_ENDORS_ID")


def fatal_airbag_states(spark: SparkSession, folder: str) -> DataFrame:
    return p.distinct_values(_t(spark, folder, PERSONS), "PRSN_AIRBAG_ID", where=is_fatal())


def no_damage_notes(spark: SparkSession, folder: str) -> DataFrame:
    return p.distinct_values(_t(spark, folder, DAMAGES), "DAMAGED_PROPERTY",
                             where=F.upper("DAMAGED_PROPERTY").contains("NONE"))


def unit_preview(spark: SparkSession, folder: str) -> DataFrame:
    return p.preview(_t(spark, folder, UNITS), 5)


def extract_preview(spark: SparkSession, folder: str) -> DataFrame:
    return p.preview_cells({name: _t(spark, folder, name) for name in SCHEMAS})


def crash_conditions_cube(spark: SparkSession, folder: str) -> DataFrame:
    return places.crash_conditions_cube(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def crash_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    return places.crash_local_hours(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def county_crash_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return places.county_crash_spikes(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.missing_value_profile(_all(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.approx_distinct_profile(_all(spark, folder))


def repeated_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return p.repeated_row_report(_all(spark, folder))


def unit_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    return p.key_versions(_t(spark, folder, UNITS), UNIT_KEY)


# Domain rollups ------------------------------------------------------------------------

def zip_crash_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return m.zip_crash_hotspots(_t(spark, folder, PERSONS))


def contributing_factor_fatal_share(spark: SparkSession, folder: str) -> DataFrame:
    return m.contributing_factor_fatal_share(_t(spark, folder, UNITS))


def licence_class_charge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return m.licence_class_charge_counts(_t(spark, folder, PERSONS), _t(spark, folder, CHARGES))


def crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    return m.crash_summary(_t(spark, folder, UNITS), _t(spark, folder, PERSONS),
                           _t(spark, folder, CHARGES), _t(spark, folder, DAMAGES))


def unit_delivery_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return m.unit_delivery_lag_by_month(_t(spark, folder, UNITS))


def make_casualty_profile(spark: SparkSession, folder: str) -> DataFrame:
    return m.make_casualty_profile(_t(spark, folder, UNITS))


def body_style_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    return m.body_style_fatality_rate(_t(spark, folder, UNITS), _t(spark, folder, PERSONS))


def damage_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return m.damage_level_distribution(_t(spark, folder, UNITS))


def charge_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return m.charge_category_counts(_t(spark, folder, CHARGES))


def alcohol_positive_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return m.alcohol_positive_share_by_state(_t(spark, folder, PERSONS))


def unit_licence_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return m.unit_licence_conditions(_t(spark, folder, ENDORSEMENTS), _t(spark, folder, RESTRICTIONS))


def restriction_charge_rates(spark: SparkSession, folder: str) -> DataFrame:
    return m.restriction_charge_rates(_t(spark, folder, RESTRICTIONS), _t(spark, folder, CHARGES))


def motorcycle_helmet_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return m.motorcycle_helmet_outcomes(_t(spark, folder, UNITS), _t(spark, folder, PERSONS))


def age_band_injury_severity(spark: SparkSession, folder: str) -> DataFrame:
    return m.age_band_injury_severity(_t(spark, folder, PERSONS))


def monthly_crash_trend(spark: SparkSession, folder: str) -> DataFrame:
    return m.monthly_crash_trend(_t(spark, folder, UNITS))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return m.approx_age_quantiles(_t(spark, folder, PERSONS))


def approx_zip_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return m.zip_heavy_hitters(_t(spark, folder, PERSONS))


def vin_repeat_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return m.vin_repeat_vehicles(_t(spark, folder, UNITS))


def vin_crash_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return m.vin_crash_clusters(_t(spark, folder, UNITS))


# Hazards, vehicles and what was known when ---------------------------------------------------

def crash_black_spots(spark: SparkSession, folder: str) -> DataFrame:
    return hazards.crash_black_spots(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def fatal_condition_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return hazards.fatal_condition_patterns(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def fatal_crash_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.fatal_crash_risk(_t(spark, folder, SITES), _t(spark, folder, UNITS), _t(spark, folder, PERSONS))


def vin_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.vin_misspellings(_t(spark, folder, UNITS))


def vehicle_crash_series(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.vehicle_crash_series(_t(spark, folder, UNITS))


def monthly_figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.monthly_figure_revisions(_t(spark, folder, UNITS))


def charge_unit_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.charge_unit_as_known(_t(spark, folder, CHARGES), _t(spark, folder, UNITS))


def charge_wording_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return charge_texts.charge_wording_catalogue(_t(spark, folder, CHARGES))


def speeding_excess_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return charge_texts.speeding_excess_outcomes(_t(spark, folder, CHARGES), _t(spark, folder, UNITS))


def county_crash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.county_crash_forecast(_t(spark, folder, SITES), _t(spark, folder, UNITS))


def delivery_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.delivery_label_drift({name: _t(spark, folder, name) for name in (UNITS, PERSONS, SITES)})


def extract_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of every extract as delivered, read from the files and not from the declared schemas."""
    return p.schema_rows({name: spark.read.parquet(f"{folder}/{name}.parquet") for name in SCHEMAS})


# Tables for others ---------------------------------------------------------------------------

def unit_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide unit table under a fresh run folder, divided by crash year, and read it back."""
    tables = {name: _t(spark, folder, name) for name in SCHEMAS}
    return release.write_unit_facts(tables, f"{new_run_dir(spark, 'unit_facts')}/unit_facts")


def public_release_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Write the released person records to a table of their own under a fresh run folder and read it back."""
    released = release.public_persons(_t(spark, folder, PERSONS))
    path = f"{new_run_dir(spark, 'public_release')}/persons"
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)


# Data quality ----------------------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_report(_all(spark, folder))


def person_orphan_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated and quarantined person rows in one pass under a fresh run folder; return the quarantine."""
    path = f"{new_run_dir(spark, 'person_orphan_quarantine')}/crash_persons_checked"
    quality.check_person_units(_t(spark, folder, PERSONS), _t(spark, folder, UNITS), path)
    return (quality.read_quarantine(spark, path, "reason", SCHEMAS[PERSONS])
            .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "LOAD_TS", "reason"))


def unit_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write passing and failing unit rows in one pass under a fresh run folder; return the failures."""
    path = f"{new_run_dir(spark, 'unit_row_validation')}/crash_units_checked"
    quality.check_unit_rules(_t(spark, folder, UNITS), path)
    return (quality.read_quarantine(spark, path, "reasons", SCHEMAS[UNITS])
            .select("CRASH_ID", "UNIT_NBR", "LOAD_TS", F.split("reasons", ",").alias("reasons")))


# Loads, reports and incremental tables ---------------------------------------------------

def crash_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All ten analyses with shipped parameters, written as CSV under a fresh run folder."""
    return report.run_report(spark, read_tables(spark, folder), new_run_dir(spark, "crash_report"), "csv")


def crash_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_extracts(spark, folder, new_run_dir(spark, "crash_extract_ingest"))


def unit_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the unit extract, as one delivery, into a fresh current-unit table."""
    path = f"{new_run_dir(spark, 'unit_current')}/crash_units"
    upsert.merge_latest(_t(spark, folder, UNITS), path, UNIT_KEY)
    return upsert.read_current(spark, path, SCHEMAS[UNITS], UNIT_KEY)


def person_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the person extract, as one delivery, into a fresh current-person table."""
    path = f"{new_run_dir(spark, 'person_current')}/crash_persons"
    upsert.merge_latest(_t(spark, folder, PERSONS), path, PERSON_KEY)
    return upsert.read_current(spark, path, SCHEMAS[PERSONS], PERSON_KEY)


def _delivery_files(folder: str, name: str) -> str:
    # Matches a single extract file as well as a folder of delivered part files.
    return f"{folder}/{name}.parquet*"


def unit_feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "unit_feed")
    feeds.stream_distinct_rows(spark, _delivery_files(folder, UNITS), UNITS, f"{run}/history",
                               f"{run}/checkpoint", identity=["CRASH_ID", "UNIT_NBR", "LOAD_TS"])
    return feeds.read_history(spark, f"{run}/history", UNITS)


def charge_feed_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "charge_feed")
    feeds.stream_distinct_rows(spark, _delivery_files(folder, CHARGES), CHARGES, f"{run}/history",
                               f"{run}/checkpoint")
    return feeds.read_history(spark, f"{run}/history", CHARGES)


def hit_and_run_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "hit_and_run_daily")
    feeds.stream_hit_and_run_daily(spark, _delivery_files(folder, UNITS), f"{run}/daily", f"{run}/checkpoint")
    return feeds.read_daily(spark, f"{run}/daily")


def hit_and_run_sightings(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "hit_and_run_sightings")
    feeds.stream_hit_and_run_sightings(spark, _delivery_files(folder, UNITS), f"{run}/table", f"{run}/checkpoint")
    return feeds.read_sightings(spark, f"{run}/table")


def crash_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "crash_summary_stream")
    sources = {n: _delivery_files(folder, n) for n in feeds.SUMMARY_TABLES}
    feeds.stream_crash_summary(spark, sources, f"{run}/stores", f"{run}/checkpoint")
    return feeds.read_summary(spark, f"{run}/stores")


def unit_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return m.unit_version_changes(_t(spark, folder, UNITS))


def crash_severity_index(spark: SparkSession, folder: str) -> DataFrame:
    return m.crash_severity_index(_t(spark, folder, UNITS), _t(spark, folder, PERSONS))
