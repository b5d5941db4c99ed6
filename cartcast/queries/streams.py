"""Streaming queries. Each runs until it has processed all available input files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.scope import CatalogScope
from cartcast.plans.nightly import SingleModel
from cartcast.queries import PREDICTION_DAY
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble
from cartcast.sources.store import create_scratch_folder
from cartcast.streaming import blending, conversions, counts, deliveries, sessions

# Deliveries cover the two days after the prediction day, so this is the next day to be predicted.
DAY_AFTER_DELIVERIES = PREDICTION_DAY + timedelta(days=3)


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered log lines into the event and quarantine tables, and return the ledger of ingested files."""
    return deliveries.ingest_deliveries(
        Inputs(spark, data_dir).stream("log_lines"), create_scratch_folder(spark)
    ).catch_up()


def stream_item_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily event counts per catalog item from the log stream."""
    inputs = Inputs(spark, data_dir)
    scope = CatalogScope(inputs.catalog)
    return counts.item_daily_counts(
        inputs.stream("behavior_log"), scope, create_scratch_folder(spark)
    ).catch_up()


def stream_candidate_state(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Incrementally update the candidates, with their event counts and recency, from the log stream."""
    inputs = Inputs(spark, data_dir)
    scope = CatalogScope(inputs.catalog)
    return counts.candidate_state(
        inputs.stream("behavior_log"), scope, as_of, create_scratch_folder(spark)
    ).catch_up()


def stream_category_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each catalog category's activity over five-day sliding windows with a one-day slide."""
    inputs = Inputs(spark, data_dir)
    scope = CatalogScope(inputs.catalog)
    return counts.category_sliding_counts(
        inputs.stream("behavior_log"), scope, create_scratch_folder(spark)
    ).catch_up()


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to the purchase that followed within 24 hours, if any."""
    return conversions.cart_conversions(
        Inputs(spark, data_dir).stream("behavior_log"), create_scratch_folder(spark)
    ).catch_up()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after a gap of more than one hour."""
    return sessions.user_sessions(
        Inputs(spark, data_dir).stream("behavior_log"), create_scratch_folder(spark)
    ).catch_up()


def stream_blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each pair's blended score once predictions from all 50 models have arrived."""
    return blending.blend_predictions(
        Inputs(spark, data_dir).stream("model_predictions"),
        create_scratch_folder(spark),
    ).catch_up()


def stream_rescore_candidates(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_DELIVERIES
) -> DataFrame:
    """Refresh the next day's candidates and single-model scores as log files are delivered."""
    inputs = Inputs(spark, data_dir)
    model = load_ensemble(inputs, [SingleModel.model])
    return deliveries.rescore_candidates(
        inputs, inputs.stream("log_lines"), model, as_of, create_scratch_folder(spark)
    ).catch_up()
