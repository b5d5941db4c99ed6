"""Data quality reports on the event log, catalogue and prediction files, used to validate a run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, make_dt_interval

from cartcast.functions.behavior import VIEW
from cartcast.operators.blending import (
    ENSEMBLE_MODELS,
    VALID_PREDICTION_FILTER,
    blend,
    filter_by_models,
)
from cartcast.operators.candidates import candidate_pairs
from cartcast.operators.events import DAILY_KEY, REJECT_REASON_SQL, ID_COLUMNS, PAIR_KEY
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.scope import CatalogScope
from cartcast.sources.parameters import create_local_df
from cartcast.sources.store import materialize


def log_quality_report(log: DataFrame, as_of: date) -> DataFrame:
    """Count rows, exact duplicates, users and geohashed rows by shard and status (reject reason, after_cutoff, ok)."""
    row_counts = log.groupBy(*log.columns).agg(count("*").alias("copies"))
    status = f"coalesce({REJECT_REASON_SQL}, if(event_time >= '{as_of}', 'after_cutoff', 'ok'))"
    return row_counts.groupBy("shard", expr(status).alias("status")).agg(
        expr("sum(copies) AS row_count"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("count(DISTINCT user_id) AS user_count"),
        expr("sum(if(user_geohash <> '', copies, 0)) AS with_geohash"),
    )


def catalog_scope_report(activity: DataFrame, scope: CatalogScope) -> DataFrame:
    """Count events by day and behaviour: total, in catalogue categories, on catalogue items, and listing-weighted."""
    daily_counts = activity.groupBy("item_id", "category_id", *DAILY_KEY).agg(
        F.sum("cnt").alias("cnt")
    )
    return (
        scope.with_listings(scope.flag_categories(daily_counts), "left")
        .groupBy(*DAILY_KEY)
        .agg(
            expr("sum(cnt) AS all_events"),
            expr("sum(if(in_category, cnt, 0)) AS category_events"),
            expr("sum(if(in_category AND listings > 0, cnt, 0)) AS item_events"),
            expr(
                "sum(if(in_category AND listings > 0, cnt * listings, 0)) AS weighted_item_events"
            ),
        )
    )


def catalog_conflict_audit(activity: DataFrame, scope: CatalogScope) -> DataFrame:
    """Count each catalogue item's listings, categories, and overcounted, dropped or category-mismatched events."""
    keys = ["item_id", "category_id"]
    catalog_rows = scope.catalog.filter("item_id IS NOT NULL").selectExpr(
        *keys, "1L AS listings", "0L AS events"
    )
    log_rows = activity.selectExpr(*keys, "0L AS listings", "cnt AS events")
    counts = (
        catalog_rows.union(log_rows)
        .groupBy(*keys)
        .agg(F.sum("listings").alias("listings"), F.sum("events").alias("events"))
    )
    return (
        scope.flag_categories(counts)
        .groupBy("item_id")
        .agg(
            expr("sum(listings) AS listings"),
            expr(
                "count_if(listings > 0 AND category_id IS NOT NULL) AS catalog_categories"
            ),
            expr("count_if(events > 0) AS log_categories"),
            expr("sum(if(in_category, events, 0)) AS kept_events"),
            expr("sum(if(in_category, 0, events)) AS lost_events"),
            expr("sum(if(listings = 0, events, 0)) AS mismatched_events"),
        )
        .filter("listings > 0")
        .selectExpr("*", "kept_events * (listings - 1) AS extra_count")
    )


def prediction_file_audit(
    predictions: DataFrame, models: Sequence[int] = ENSEMBLE_MODELS
) -> DataFrame:
    """Report each model's invalid and duplicate rows, pairs scored only by others, and deviation from the blend."""
    blended = materialize(
        blend(predictions, models).withColumnRenamed("score", "blended")
    )
    model_rows = filter_by_models(predictions, models)
    valid_stats = (
        lookup_join(model_rows.filter(VALID_PREDICTION_FILTER), blended, PAIR_KEY)
        .groupBy("model_no")
        .agg(
            expr("count(*) AS usable_rows"),
            expr("count(DISTINCT user_id, item_id) AS pairs"),
            expr("avg(score) AS mean_score"),
            expr("avg(abs(score - blended)) AS mean_abs_diff"),
        )
    )
    expected_models = create_local_df(
        predictions.sparkSession,
        [(model_no,) for model_no in models],
        "model_no BIGINT",
    )
    return (
        expected_models.join(
            model_rows.groupBy("model_no").agg(count("*").alias("row_count")),
            "model_no",
            "left",
        )
        .join(valid_stats, "model_no", "left")
        .fillna(0, ["row_count", "usable_rows", "pairs"])
        .selectExpr(
            "model_no",
            "row_count",
            "row_count - usable_rows AS unusable_rows",
            "usable_rows - pairs AS repeated_rows",
            f"{blended.count()}L - pairs AS missing_pairs",
            "mean_score",
            "mean_abs_diff",
        )
    )


def detect_crawler_accounts(
    events: DataFrame, scope: CatalogScope, as_of: date, min_views: int = 50
) -> DataFrame:
    """Find high-volume, view-only accounts and report their activity, longest hourly streak and candidate count."""
    suspected_crawlers = materialize(
        events.groupBy("user_id")
        .agg(count("*").alias("view_count"), F.max("behavior").alias("furthest"))
        .filter(f"furthest = {VIEW} AND view_count >= {min_views}")
        .drop("furthest")
    )
    crawler_events = lookup_join(
        events,
        suspected_crawlers,
        ["user_id"],
        "left_semi",
        fits_broadcast(suspected_crawlers),
    )
    views = materialize(
        crawler_events.select(*ID_COLUMNS, "ts", "event_date").distinct()
    )
    # Gaps and islands: the hour minus its per-user row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("ts"))
    hour_stats = (
        views.select("user_id", "ts")
        .distinct()
        .withColumn("run", col("ts") - make_dt_interval(hours=row_number))
        .groupBy("user_id", "run")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("active_hours"), F.max("count").alias("longest_run"))
    )
    item_counts = views.groupBy("user_id").agg(
        count_distinct("item_id").alias("item_count")
    )
    candidate_counts = (
        candidate_pairs(views, scope, as_of)
        .groupBy("user_id")
        .agg(count("*").alias("candidates"))
    )
    return (
        suspected_crawlers.join(item_counts, "user_id")
        .join(hour_stats, "user_id")
        .join(candidate_counts, "user_id", "left")
        .fillna(0)
    )
