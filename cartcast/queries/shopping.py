"""Shopping analytics that need no scoring model: shortlists, funnels, co-purchases, popularity and reach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import baskets, funnels, graphs, places, shortlists, sketches
from cartcast.functions.decay import TEN_DAYS
from cartcast.queries import PREDICTION_DAY, prediction_day, saved


def most_engaged_items(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Rank each user's candidate items by recent engagement."""
    day = prediction_day(spark, data_dir, as_of)
    return shortlists.most_engaged_items(day.recent(), day.scope, as_of)


def open_carts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the catalog items added to a cart in the last five days and not purchased since."""
    day = prediction_day(spark, data_dir, as_of)
    return shortlists.open_carts(day.recent(), day.scope, as_of)


def candidate_geo_proximity(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Measure the proximity of each candidate item's listings to the user's last known location."""
    day = prediction_day(spark, data_dir, as_of)
    return places.candidate_geo_proximity(
        day.candidates(), day.events, day.scope.catalog
    )


def views_before_first_buy(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Measure how much users browsed a category before their first purchase in it."""
    day = prediction_day(spark, data_dir, as_of)
    return funnels.views_before_first_buy(day.events, day.scope, as_of)


def category_ordered_funnel(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each category's funnel (view, favorite or cart, purchase) with pair counts and conversion times."""
    day = prediction_day(spark, data_dir, as_of)
    return funnels.category_ordered_funnel(day.events, day.scope)


def bought_together_items(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the pairs of catalog items that were bought together at least twice."""
    day = prediction_day(spark, data_dir, as_of)
    return baskets.bought_together_items(day.activity, day.scope)


def co_purchase_groups(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Find the connected components of the graph of items repeatedly bought together."""
    return graphs.connected_groups(
        bought_together_items(spark, data_dir, as_of).select("item_a", "item_b")
    )


def item_walk_popularity(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Rank catalog items by a random walk over the last ten days of activity."""
    day = prediction_day(spark, data_dir, as_of)
    return graphs.item_walk_popularity(day.recent(TEN_DAYS.days), day.scope, as_of)


def approx_item_reach(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Estimate the number of distinct users and buyers per catalog item."""
    day = prediction_day(spark, data_dir, as_of)
    return sketches.item_reach(day.activity, day.scope)


def approx_category_reach_ladder(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Estimate distinct users per category over lookback windows of one to ten days, using saved daily sketches."""
    day = prediction_day(spark, data_dir, as_of)
    daily_sketches = saved(
        "category_user_sketches",
        sketches.daily_category_sketches(day.recent(10), day.scope),
    )
    return sketches.category_reach_by_horizon(daily_sketches, as_of, horizons=10)
