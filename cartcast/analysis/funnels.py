"""Conversion funnel analysis that accounts for event order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from cartcast.functions.behavior import BUY, CART, FAV, VIEW
from cartcast.functions.time import hours_between
from cartcast.operators.events import (
    ID_COLUMNS,
    USER_CATEGORY_KEY,
    events_to_activity,
    filter_behavior,
)
from cartcast.operators.families import FeatureFamily, conversion_family
from cartcast.operators.features import aggregate_by_user_category
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.scope import CatalogScope
from cartcast.sources.store import materialize


def views_before_first_buy(
    events: DataFrame, scope: CatalogScope, as_of: date
) -> DataFrame:
    """Count views and distinct items viewed before the first purchase hour, per converted candidate user-category."""
    first_buy_family = FeatureFamily(
        conversion_family("").aggregates,
        {"first_buy_ts": "if(first_buy >= first_view, first_buy, NULL)"},
    )
    first_buys = aggregate_by_user_category(
        events_to_activity(events), scope, as_of, first_buy_family
    )
    converted = materialize(first_buys.filter("first_buy_ts IS NOT NULL"))
    prior_view_counts = (
        lookup_join(
            filter_behavior(events, VIEW),
            converted,
            USER_CATEGORY_KEY,
            small=fits_broadcast(converted),
        )
        .filter("ts < first_buy_ts")
        .groupBy(*USER_CATEGORY_KEY)
        .agg(
            count("*").alias("views_before"),
            count_distinct("item_id").alias("items_before"),
        )
    )
    return converted.join(prior_view_counts, USER_CATEGORY_KEY, "left").fillna(
        0, ["views_before", "items_before"]
    )


def category_ordered_funnel(events: DataFrame, scope: CatalogScope) -> DataFrame:
    """Compute the view -> save (favourite or cart) -> buy funnel and median hours to convert per catalogue category.

    Events are first reduced to each pair's first view and the distinct hours of its other behaviours. The exact median
    comes from a histogram of hours to convert. Both windows' partitions are thus bounded by the log's length in hours.
    """
    funnel_events = scope.aggregate_categories(
        events.withColumn("hour", expr(f"if(behavior = {VIEW}, NULL, ts)")),
        [*ID_COLUMNS, "behavior", "hour"],
        F.min("ts").alias("ts"),
    )
    pair_window = Window.partitionBy(*ID_COLUMNS)
    stage_times = (
        funnel_events.withColumn(
            "viewed_at", expr(f"min(if(behavior = {VIEW}, ts, NULL))").over(pair_window)
        )
        .filter("ts >= viewed_at")
        .withColumn(
            "saved_at",
            expr(f"min(if(behavior IN ({FAV}, {CART}), ts, NULL))").over(pair_window),
        )
        .groupBy(*ID_COLUMNS, "viewed_at", "saved_at")
        .agg(
            expr(f"min(if(behavior = {BUY} AND ts >= saved_at, ts, NULL)) AS bought_at")
        )
    )
    histogram = stage_times.groupBy(
        "category_id", expr(hours_between("viewed_at", "bought_at")).alias("hours")
    ).agg(
        *(count(f"{stage}_at").alias(stage) for stage in ("viewed", "saved", "bought"))
    )
    category_window = Window.partitionBy("category_id")
    lower_median = "min(if(2 * up_to >= total, hours, NULL))"
    upper_median = "min(if(2 * up_to > total, hours, NULL))"
    return (
        histogram.withColumn(
            "up_to", F.sum("bought").over(category_window.orderBy("hours"))
        )
        .withColumn("total", F.sum("bought").over(category_window))
        .groupBy("category_id")
        .agg(
            *(F.sum(stage).alias(stage) for stage in ("viewed", "saved", "bought")),
            expr(f"({lower_median} + {upper_median}) / 2 AS median_hours"),
        )
    )
