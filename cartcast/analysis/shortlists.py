"""User recommendations, item audiences and abandoned-cart lists, built from scores or directly from the event log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr

from cartcast.functions.behavior import BUY, CART, VIEW
from cartcast.functions.time import hours_between, midnight
from cartcast.operators.candidates import CANDIDATE_DAYS, candidate_pairs
from cartcast.operators.events import (
    ID_COLUMNS,
    PAIR_KEY,
    filter_behavior,
    filter_trailing_window,
)
from cartcast.operators.ordered import number_rows, top_n_per_group
from cartcast.operators.ranks import user_item_ranks
from cartcast.operators.scope import CatalogScope
from cartcast.operators.scoring import filter_by_score


def top_items_per_user(scores: DataFrame, limit: int = 3) -> DataFrame:
    """Return each user's highest-scoring items, breaking ties by the smallest item ID."""
    top_items = top_n_per_group(scores, ["user_id"], [desc("score"), "item_id"], limit)
    return top_items.select("user_id", "place", "item_id", "score")


def item_audiences(
    scores: DataFrame, scope: CatalogScope, limit: int = 100, threshold: float = 2.0
) -> DataFrame:
    """Return each catalogue item's top users scoring above ``threshold``, and its audience size before ``limit``."""
    eligible = scope.with_listings(filter_by_score(scores, threshold), "left_semi")
    audience_sizes = eligible.groupBy("item_id").agg(count("*").alias("audience_size"))
    top_users = top_n_per_group(
        eligible, ["item_id"], [desc("score"), "user_id"], limit
    )
    return top_users.join(audience_sizes, "item_id").select(
        "item_id", "place", "user_id", "score", "audience_size"
    )


def most_engaged_items(
    activity: DataFrame, scope: CatalogScope, as_of: date
) -> DataFrame:
    """Rank each candidate by engagement, among all the user's items and among the user's candidates (``place``)."""
    ranked = candidate_pairs(activity, scope, as_of).join(
        user_item_ranks(activity, as_of), PAIR_KEY
    )
    ranked = ranked.select(*ID_COLUMNS, "total_score", "ui_d5_total_rank")
    numbered = number_rows(
        ranked, ["user_id"], ["ui_d5_total_rank", "item_id"], "place"
    )
    return numbered.withColumn("place", col("place").cast("int"))


def open_carts(
    events: DataFrame, scope: CatalogScope, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Find catalogue items last carted within ``days`` and not bought in or after that hour, and count later views."""
    recent_events = filter_behavior(
        filter_trailing_window(events, as_of, days), VIEW, CART, BUY
    )
    hourly_counts = scope.aggregate_items(
        recent_events, [*PAIR_KEY, "behavior", "ts"], count("*").alias("events")
    )
    last_cart_ts = expr(f"max(if(behavior = {CART}, ts, NULL))").over(
        Window.partitionBy(*PAIR_KEY)
    )
    open_hours = hours_between("cart_ts", midnight(as_of))
    return (
        hourly_counts.withColumn("cart_ts", last_cart_ts)
        .filter("ts >= cart_ts")
        .groupBy(*PAIR_KEY, "cart_ts")
        .agg(
            expr(f"bool_or(behavior = {BUY}) AS bought"),
            expr(
                f"sum(if(behavior = {VIEW} AND ts > cart_ts, events, 0)) AS views_since"
            ),
        )
        .filter("NOT bought")
        .selectExpr(
            *PAIR_KEY, "cart_ts", f"bigint({open_hours}) AS open_hours", "views_since"
        )
    )
