"""Queries for events, candidates, daily rollups and first/last event times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import candidates, events, rollups
from cartcast.operators.matrix import feature_vectors
from cartcast.plans.shards import ShardRollups, ShardSource
from cartcast.queries import PREDICTION_DAY, prediction_day, saved
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_manifest
from cartcast.sources.store import create_scratch_folder


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid log rows as typed events, without filtering by date."""
    return events.normalize_events(Inputs(spark, data_dir).log).select(
        *events.EVENT_COLUMNS
    )


def invalid_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid log rows that all jobs skip, each with its rejection reason."""
    return events.invalid_rows(Inputs(spark, data_dir).log)


def category_scope(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the events in catalog categories, used for category and user-category features."""
    day = prediction_day(spark, data_dir, as_of)
    return day.scope.in_categories(day.events).select(*events.EVENT_COLUMNS)


def item_scope(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the events on catalog items with their listing counts, used for item and user-item features."""
    day = prediction_day(spark, data_dir, as_of)
    return day.scope.on_items(day.events).select(*events.EVENT_COLUMNS, "listings")


def candidate_pairs(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the catalog items each user interacted with in the last five days."""
    return saved("candidate_pairs", prediction_day(spark, data_dir, as_of).candidates())


def candidate_user_categories(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the catalog categories each user interacted with in the last five days."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "candidate_user_categories",
        candidates.candidate_user_categories(day.recent(), day.scope, as_of),
    )


def user_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Count events per user, day and behavior over the whole log."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "user_daily_counts",
        rollups.user_daily_counts(day.activity, as_of),
        "event_date",
    )


def category_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Count events per catalog category, day and behavior."""
    day = prediction_day(spark, data_dir, as_of)
    counts = rollups.category_daily_counts(day.activity, day.scope, as_of)
    return saved("category_daily_counts", counts, "event_date")


def item_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Count events per catalog item, day and behavior. Each event counts once per listing."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "item_daily_counts",
        rollups.item_daily_counts(day.activity, day.scope, as_of),
        "event_date",
    )


def user_item_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return daily event counts for candidate user-item pairs since the start of the log."""
    day = prediction_day(spark, data_dir, as_of)
    counts = rollups.user_item_daily_counts(day.activity, day.scope, as_of)
    return saved("user_item_daily_counts", counts, "event_date")


def user_category_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return daily event counts for candidate user-category pairs since the start of the log."""
    day = prediction_day(spark, data_dir, as_of)
    counts = rollups.user_category_daily_counts(day.activity, day.scope, as_of)
    return saved("user_category_daily_counts", counts, "event_date")


def recent_pair_counts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return event counts for the last five days for all user-item pairs, including non-catalog items."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "recent_pair_counts",
        rollups.recent_pair_counts(day.recent(), as_of),
        "event_date",
    )


def user_item_first_last_times(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the first and last event time per candidate user-item pair and behavior."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "user_item_times",
        rollups.user_item_first_last_times(day.activity, day.scope, as_of),
    )


def user_category_first_last_times(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the first and last event time per candidate user-category pair and behavior."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "user_category_times",
        rollups.user_category_first_last_times(day.activity, day.scope, as_of),
    )


def user_last_time(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the last event time per user and behavior."""
    day = prediction_day(spark, data_dir, as_of)
    return rollups.user_last_time(day.activity, as_of)


def _load_shards(inputs: Inputs, as_of: date) -> ShardRollups:
    shards = ShardRollups(create_scratch_folder(inputs.spark))
    shards.load(inputs, as_of)
    return shards


def shard_partial_rollups(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return each shard's partial daily rollups at five grains, as saved for a later merge."""
    return _load_shards(Inputs(spark, data_dir), as_of).partials()


def merge_rollups(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Merge the saved per-shard rollups into one rollup per grain."""
    return _load_shards(Inputs(spark, data_dir), as_of).all_merged()


def feature_vectors_from_shards(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Build feature vectors from the saved per-shard rollups without rescanning the log."""
    inputs = Inputs(spark, data_dir)
    manifest = load_manifest(inputs)
    source = ShardSource(_load_shards(inputs, as_of), inputs)
    return feature_vectors(source.feature_tables(as_of, manifest), manifest)
