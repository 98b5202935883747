"""The risk that a crash is fatal, learnt from earlier crashes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.parsing import label
from roadstats.functions.predicates import is_fatal
from roadstats.plans.domain import current_persons, current_units
from roadstats.plans.places import current_sites
from roadstats.session import new_run_dir

#: What the model may look at; nothing here tells how a crash ended.
SITE_FEATURES = ("ROAD_CLS_ID", "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID")
UNIT_FEATURES = ("UNIT_DESC_ID", "CONTRIB_FACTR_1_ID", "VEH_BODY_STYL_ID")
PERSON_FEATURES = ("PRSN_TYPE_ID", "PRSN_ALC_RSLT_ID", "PRSN_HELMET_ID")
MOST_FEATURES = 1 << 12
LEAST_CRASHES = 30
SMOOTHING = 0.003
MOST_UNITS = 8


def _labels(names: tuple[str, ...]) -> Column:
    """``column=LABEL`` of every column that is filled."""
    return F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), label(F.col(c).cast("string"))) for c in names]))


def crash_features(sites: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """``(CRASH_ID, crash_ts, fatal, features)`` for every crash with units."""
    of_units = (current_units(units).select("CRASH_ID", "CRASH_TS", is_fatal().alias("_fatal"), _labels(UNIT_FEATURES).alias("_labels"))
                .groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crash_ts"), F.max("_fatal").alias("fatal"),
                                         F.flatten(F.collect_set("_labels")).alias("_of_units"), F.count("*").alias("_units")))
    of_persons = (current_persons(persons).select("CRASH_ID", _labels(PERSON_FEATURES).alias("_labels"))
                  .groupBy("CRASH_ID").agg(F.flatten(F.collect_set("_labels")).alias("_of_persons")))
    of_site = current_sites(sites).select("CRASH_ID", _labels(SITE_FEATURES).alias("_of_site"))
    size = F.array(F.lit("any"), F.concat(F.lit("units="), F.least("_units", F.lit(MOST_UNITS)).cast("string")))
    known = [F.coalesce(c, F.array().cast("array<string>")) for c in ("_of_units", "_of_persons", "_of_site")]
    return (of_units.join(of_persons, "CRASH_ID", "left").join(of_site, "CRASH_ID", "left")
            .select("CRASH_ID", "crash_ts", "fatal", F.array_distinct(F.concat(size, *known)).alias("features")))


def fatal_crash_risk(sites: DataFrame, units: DataFrame, persons: DataFrame, split: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Score every crash from ``split`` on by a logistic regression fitted on all crashes before it.

    Features that fewer than ``LEAST_CRASHES`` earlier crashes share are left
    out.  If the earlier crashes are all fatal, all not or none at all, every
    crash gets their smoothed fatal share.
    """
    spark = units.sparkSession
    work = new_run_dir(spark, "fatal_crash_risk")
    path = f"{work}/crashes"
    features = crash_features(sites, units, persons).withColumn("earlier", F.col("crash_ts") < F.lit(split))
    features.write.parquet(path)
    crashes = spark.read.schema(features.schema).parquet(path)
    earlier, later = crashes.where("earlier"), crashes.where("NOT earlier")
    seen, fatal = earlier.agg(F.count("*"), F.count(F.when(F.col("fatal"), 1))).first()
    if seen < LEAST_CRASHES or fatal in (0, seen):
        return later.select("CRASH_ID", "fatal", F.lit((fatal + 0.5) / (seen + 1)).alias("risk"))
    model = Pipeline(stages=[
        CountVectorizer(inputCol="features", outputCol="vector", binary=True, minDF=LEAST_CRASHES, vocabSize=MOST_FEATURES),
        LogisticRegression(featuresCol="vector", labelCol="label", regParam=SMOOTHING, standardization=False, maxIter=50),
    ]).fit(earlier.withColumn("label", F.col("fatal").cast("double")))
    # A fitted model holds on to its session, which can't be sent to tasks once it has observed a query; a stored one doesn't.
    model.save(f"{work}/model")
    return PipelineModel.load(f"{work}/model").transform(later).select("CRASH_ID", "fatal", vector_to_array("probability")[1].alias("risk"))
