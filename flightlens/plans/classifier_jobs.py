"""Jobs of the delay models: fit, score, evaluate and persist.

Each job runs the same lineage (collapse, weather join, features, split, fit);
the feature rows are checkpointed to the shared checkpoint folder so that the
several passes of fitting read them once computed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.model import classifier as clf
from flightlens.model import features as feat
from flightlens.model import regressor as reg
from flightlens.operators import codeshares as cs
from flightlens.session import checkpoint_dir, ensure_utc, scratch_path
from flightlens.sources.tables import PREDICTIONS_SCHEMA, load_table, path_exists
from flightlens.sources.upkeep import next_id

MODEL_VERSION = "delay-logreg-v1"
# Scores are stamped with a fixed instant unless the caller passes one.
DEFAULT_PREDICTED_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labelled feature rows with each physical flight's primary id, checkpointed."""
    ensure_utc(spark)
    checkpoint_dir(spark)
    physical = cs.physical_flights_coalesced(load_table(spark, data_dir, "flights"), with_flight_id=True)
    rows = feat.modelling_rows(physical, load_table(spark, data_dir, "weather_snapshots"))
    return rows.checkpoint(eager=True)


def _fitted(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION):
    rows = model_rows(spark, data_dir)
    model, split_rows = clf.fit_delay_model(rows, version=version)
    return rows, model, split_rows


def fit_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted model, one row per feature plus the intercept."""
    _, model, _ = _fitted(spark, data_dir)
    return model.coefficients(spark)


def score_flights(spark: SparkSession, data_dir: str, predicted_at: datetime = DEFAULT_PREDICTED_AT,
                  model_version: str = MODEL_VERSION, predictions: str | None = None) -> DataFrame:
    """Score all flights with a known delay and append the scores to the ``predictions`` table."""
    rows, model, _ = _fitted(spark, data_dir, model_version)
    scores = clf.score_flights(model, rows, predicted_at, model_version).checkpoint()
    append_predictions(scores, predictions or scratch_path(spark, "predictions"))
    return scores


def append_predictions(scores: DataFrame, path: str) -> None:
    """Append scores to a predictions table; a new id is the flight's, moved past all stored ones."""
    spark, first = scores.sparkSession, 1
    if path_exists(spark, path):
        first = next_id(spark.read.schema(PREDICTIONS_SCHEMA).parquet(path))
    lowest = F.lit(scores.agg(F.min("flight_id")).first()[0]).cast("long")
    rows = scores.withColumn("id", F.col("flight_id") - lowest + first)
    rows.select(*PREDICTIONS_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def _scored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, split_rows = _fitted(spark, data_dir)
    return model.transform(split_rows)


def accuracy_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.accuracy_vs_baseline(_scored_split(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.classification_report(_scored_split(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion_matrix(_scored_split(spark, data_dir))


def model_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     predicted_at: datetime = DEFAULT_PREDICTED_AT) -> DataFrame:
    """Save the fitted pipeline as a versioned artifact, load it back and score with the loaded copy."""
    rows, model, _ = _fitted(spark, data_dir)
    location = model.save(model_path or scratch_path(spark, "models"))
    loaded = clf.DelayModel.load(location)
    return clf.score_flights(loaded, rows, predicted_at, loaded.version)


def train_delay_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           version: str = MODEL_VERSION) -> DataFrame:
    """Train, evaluate against the majority baseline and save; one summary row.

    Refuses to fit below the minimum labelled volume and says so in the row.
    """
    rows = model_rows(spark, data_dir)
    readiness = feat.training_readiness(rows).first()
    if readiness["verdict"] == "refuse":
        return spark.createDataFrame(
            [(version, None, readiness["labeled"], readiness["delayed"], readiness["on_time"], "refuse",
              None, None, None, None, None)],
            "model_version string, artifact string, labeled long, delayed long, on_time long, verdict string, "
            "test_size long, majority_class int, accuracy double, baseline_accuracy double, model_worse boolean")
    model, split_rows = clf.fit_delay_model(rows, version=version)
    location = model.save(model_path or scratch_path(spark, "models"))
    evaluation = clf.accuracy_vs_baseline(model.transform(split_rows))
    return evaluation.select(
        F.lit(version).alias("model_version"), F.lit(location).alias("artifact"),
        F.lit(readiness["labeled"]).cast("long").alias("labeled"),
        F.lit(readiness["delayed"]).cast("long").alias("delayed"),
        F.lit(readiness["on_time"]).cast("long").alias("on_time"),
        F.lit(readiness["verdict"]).alias("verdict"),
        "test_size", "majority_class", "accuracy", "baseline_accuracy", "model_worse")


def train_delay_regressor(spark: SparkSession, data_dir: str, output_root: str | None = None,
                          predicted_at: datetime = DEFAULT_PREDICTED_AT, version: str = "delay-ridge-v1") -> DataFrame:
    """Train on plausible delays and predict every physical flight's delay in minutes.

    Writes the model, its test error and the predictions. With too few delays to
    learn from nothing is trained, and there are no rows.
    """
    ensure_utc(spark)
    checkpoint_dir(spark)
    physical = cs.physical_flights_coalesced(load_table(spark, data_dir, "flights"), with_flight_id=True)
    rows = feat.feature_rows(physical, load_table(spark, data_dir, "weather_snapshots")).checkpoint()
    fitted = reg.fit_delay_regressor(rows)
    if fitted is None:
        return spark.createDataFrame(
            [], "flight_id long, split string, delay_minutes int, predicted_delay_minutes double")
    model, split_rows = fitted
    root = output_root or scratch_path(spark, "regressor")
    model.write().overwrite().save(f"{root}/{version}")
    predicted = model.transform(split_rows).select(
        "flight_id", "split", "delay_minutes", "predicted_delay_minutes").checkpoint()
    reg.test_error(predicted).write.mode("overwrite").parquet(f"{root}/test_error")
    append_predictions(
        predicted.withColumns({
            "predicted_delay_probability": F.lit(None).cast("double"), "model_version": F.lit(version),
            "predicted_at": F.lit(predicted_at).cast("timestamp")}),
        f"{root}/predictions")
    return predicted
