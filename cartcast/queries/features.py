"""Queries for the individual feature tables, the joined feature matrix and views derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.decay import TEN_DAYS
from cartcast.functions.time import days_before
from cartcast.operators import families, features, matrix, ranks
from cartcast.operators.scope import CatalogScope
from cartcast.plans import backfill
from cartcast.plans.day import PredictionDay
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.queries import PREDICTION_DAY, prediction_day, saved
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_manifest
from cartcast.sources.store import create_scratch_folder

# Unlike pair recency, user recency is measured from the start of the last logged day.
USER_RECENCY_LAG_DAYS = 1

# A seven-day candidate window with shorter, steeper decays.
WEEKLY_FAST_DECAY_SETTINGS = features.FeatureSettings(
    candidate_days=7, decay_days=5, decay_coefficient=2, rank_coefficient=1
)


def user_profile(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each user's counts, conversion rates and shares, excluding the last day."""
    day = prediction_day(spark, data_dir, as_of)
    cutoff_date = days_before(as_of, features.USER_PROFILE_LAG_DAYS)
    return saved(
        "user_profile",
        features.aggregate_by_user(
            day.activity, cutoff_date, features.user_profile(as_of)
        ),
    )


def _horizon_feature_names(grain: features.Grain) -> list[str]:
    return [name for name in grain.features if name.startswith(f"{grain.prefix}d")]


def user_decay_ladder(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each user's decayed profile for horizons of one to ten days; saved wide, returned unpivoted by horizon."""
    day = prediction_day(spark, data_dir, as_of)
    horizon_features = features.user_features(
        day.recent(TEN_DAYS.days), as_of, _horizon_feature_names(features.USER)
    )
    return features.unpivot_horizons(
        saved("user_decay_ladder", horizon_features), "user_id", "u_"
    )


def category_profile(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each catalogue category's counts, conversion rates and shares."""
    day = prediction_day(spark, data_dir, as_of)
    profile = features.aggregate_by_category(
        day.activity, day.scope, as_of, families.profile_family("c_", as_of)
    )
    return saved("category_profile", profile)


def category_decay_ladder(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each catalogue category's decayed profile for horizons of one to ten days, one row per horizon."""
    day = prediction_day(spark, data_dir, as_of)
    horizon_features = features.category_features(
        day.recent(TEN_DAYS.days),
        day.scope,
        as_of,
        _horizon_feature_names(features.CATEGORY),
    )
    return features.unpivot_horizons(
        saved("category_decay_ladder", horizon_features), "category_id", "c_"
    )


def item_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each catalogue item's profile and ten-day decayed counts, counting events once per listing."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "item_features", features.item_features(day.activity, day.scope, as_of)
    )


def item_features_single_listing(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute item features counting each event once, so that a chain's multiple listings do not inflate the counts."""
    day = prediction_day(spark, data_dir, as_of)
    return features.item_features(
        day.activity, CatalogScope(day.inputs.catalog, single_listing=True), as_of
    )


def _build_candidate_features(
    day: PredictionDay, family: families.FeatureFamily, days: int | None = None
) -> DataFrame:
    activity = day.recent(days) if days else day.activity
    return features.aggregate_by_candidate(activity, day.scope, day.as_of, family).drop(
        "category_id"
    )


def user_item_count_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate pair's profile and ten-day decayed counts."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "user_item_counts", _build_candidate_features(day, features.pair_counts(as_of))
    )


def user_item_recency(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute the hours since each candidate pair's last event, per behaviour."""
    day = prediction_day(spark, data_dir, as_of)
    return saved(
        "user_item_recency",
        _build_candidate_features(day, families.recency_family("ui_", as_of)),
    )


def user_item_decayed_steep(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate pair's five-day counts with the steeper decay."""
    day = prediction_day(spark, data_dir, as_of)
    return _build_candidate_features(
        day, features.fast_decay_pair_counts(as_of), days=5
    )


def user_item_view_to_buy(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute view-to-purchase hours and total views for candidate pairs that converted."""
    day = prediction_day(spark, data_dir, as_of)
    conversion_features = _build_candidate_features(
        day, families.conversion_family("ui_", "listings")
    )
    return conversion_features.filter("ui_view_to_buy_hours IS NOT NULL")


def user_category_count_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate user-category's profile and ten-day decayed counts."""
    day = prediction_day(spark, data_dir, as_of)
    counts = features.aggregate_by_user_category(
        day.activity, day.scope, as_of, features.user_category_counts(as_of)
    )
    return saved("user_category_counts", counts)


def user_category_time_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate user-category's recency features, plus view-to-purchase hours and views if it converted."""
    day = prediction_day(spark, data_dir, as_of)
    time_features = features.aggregate_by_user_category(
        day.activity, day.scope, as_of, features.user_category_times(as_of)
    )
    return saved("user_category_times", time_features)


def user_item_ranks(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Rank the items each user recently interacted with, by decayed activity and by decayed cart adds."""
    day = prediction_day(spark, data_dir, as_of)
    return saved("user_item_ranks", ranks.user_item_ranks(day.recent(), as_of))


def _user_recency(day: PredictionDay) -> DataFrame:
    return features.user_recency(
        day.activity, day.as_of, days_before(day.as_of, USER_RECENCY_LAG_DAYS)
    )


def user_recency(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute the hours since each user's last event, per behaviour and overall."""
    day = prediction_day(spark, data_dir, as_of)
    return saved("user_recency", _user_recency(day))


def feature_matrix(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Assemble all 502 features for each candidate from saved tables, as one array per grain."""
    return rebuild_features_with_settings(
        spark, data_dir, as_of, features.FeatureSettings()
    )


def rebuild_features_with_settings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PREDICTION_DAY,
    settings: features.FeatureSettings = WEEKLY_FAST_DECAY_SETTINGS,
) -> DataFrame:
    """Build the feature matrix with custom windows and decay coefficients."""
    store = FeatureStore(
        create_scratch_folder(spark),
        as_of,
        LogSource(Inputs(spark, data_dir)),
        settings,
    )
    return matrix.build_packed_matrix(store.tables())


def feature_vectors(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return each candidate's manifest features in model order, preserving missing values."""
    day = prediction_day(spark, data_dir, as_of)
    vectors = day.vectors(load_manifest(day.inputs)).drop("category_id")
    return vectors.selectExpr(
        "*", "size(features) - size(array_compact(features)) AS missing"
    )


def pair_activity_shares(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate pair's share of recent activity at the user and user-category grains."""
    return matrix.pair_activity_shares(
        prediction_day(spark, data_dir, as_of).matrix(matrix.SHARE_INPUTS)
    )


def relative_recency(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each candidate's item and category recency relative to the user's latest events."""
    day = prediction_day(spark, data_dir, as_of)
    return matrix.relative_recency(
        day.matrix(matrix.RECENCY_INPUTS), _user_recency(day)
    )


def backfill_pair_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Backfill point-in-time candidates and pair features for each of the last seven prediction days."""
    start_date = days_before(as_of, 6)
    return backfill.backfill_pair_features(
        Inputs(spark, data_dir), create_scratch_folder(spark), start_date, as_of
    )


def export_training_matrix(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Export the previous day's labelled matrix without user and item IDs, in a reproducible random order."""
    day = prediction_day(spark, data_dir, as_of).previous()
    return backfill.export_training_matrix(
        day, load_manifest(day.inputs), create_scratch_folder(spark)
    )
