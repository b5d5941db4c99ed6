"""Queries for input data quality audits and feature monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import audits, monitoring, sketches
from cartcast.operators.events import log_to_activity, normalize_events
from cartcast.queries import PREDICTION_DAY, prediction_day
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_manifest


def log_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Count the usable, invalid, post-cutoff and duplicate log rows per shard."""
    return audits.log_quality_report(Inputs(spark, data_dir).log, as_of)


def catalog_scope_report(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Report the catalog's coverage of each day's log and the join fan-out caused by duplicate listings."""
    day = prediction_day(spark, data_dir, as_of)
    return audits.catalog_scope_report(log_to_activity(day.log), day.scope)


def catalog_conflict_audit(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Report duplicate listings, conflicting categories and affected events per catalog item."""
    day = prediction_day(spark, data_dir, as_of)
    return audits.catalog_conflict_audit(day.activity, day.scope)


def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model's predictions for missing rows, duplicates and invalid scores."""
    return audits.prediction_file_audit(Inputs(spark, data_dir).predictions)


def crawler_accounts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Detect view-only accounts and count the candidates they add to a run."""
    day = prediction_day(spark, data_dir, as_of)
    return audits.detect_crawler_accounts(day.events, day.scope, as_of)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, items and categories that account for at least 0.5% of the log."""
    return sketches.find_heavy_hitters(normalize_events(Inputs(spark, data_dir).log))


def feature_column_stats(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Profile each of the 502 features over all candidates: nulls, zeros, range and mean."""
    day = prediction_day(spark, data_dir, as_of)
    return monitoring.feature_column_stats(day.tables(), day.candidates())


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Measure each model feature's distribution drift since the previous day."""
    day = prediction_day(spark, data_dir, as_of)
    manifest = load_manifest(day.inputs)
    return monitoring.feature_drift(
        day.vectors(manifest, days=2), manifest, day.previous().as_of, as_of
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute approximate deciles of each model feature over all candidates."""
    day = prediction_day(spark, data_dir, as_of)
    manifest = load_manifest(day.inputs)
    return monitoring.feature_quantiles(day.vectors(manifest), manifest)
