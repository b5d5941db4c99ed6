"""Rank features: each item's rank among all the items a user recently interacted with."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from cartcast.functions.behavior import CART
from cartcast.functions.decay import STEEP_FIVE_DAYS, Decay
from cartcast.functions.time import age_days
from cartcast.operators.events import PAIR_KEY, filter_trailing_window
from cartcast.operators.joins import lookup_join
from cartcast.operators.replay import day_keys


def rank_feature_names(days: int = STEEP_FIVE_DAYS.days) -> tuple[str, str]:
    return f"ui_d{days}_total_rank", f"ui_d{days}_cart_rank"


def decayed_pair_scores(
    activity: DataFrame, as_of: date, decay: Decay = STEEP_FIVE_DAYS
) -> DataFrame:
    """Sum decay ticks for all events and for cart adds, per pair active in the window, including unlisted items."""
    return (
        filter_trailing_window(activity, as_of, decay.days)
        .withColumn("ticks", expr(f"cnt * {decay.ticks(age_days(as_of))}"))
        .groupBy(*day_keys(activity, PAIR_KEY))
        .agg(
            expr("coalesce(sum(ticks), 0) AS total_ticks"),
            expr(f"coalesce(sum(if(behavior = {CART}, ticks, NULL)), 0) AS cart_ticks"),
        )
    )


def _average_rank(user_keys: Sequence[str], score_col: str) -> Column:
    """Rank each user's pairs by descending ``score_col``, assigning tied pairs their average rank."""
    score_window = Window.partitionBy(*user_keys).orderBy(desc(score_col))
    cumulative_count = F.sum("pairs").over(score_window)
    tie_count = F.sum("pairs").over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return cumulative_count - (tie_count - 1) / 2


def user_item_ranks(
    activity: DataFrame,
    as_of: date,
    decay: Decay = STEEP_FIVE_DAYS,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Rank each user's items by decayed activity, and carted items by decayed cart adds. Ties get the average rank.

    Ranks are computed on each user's distinct scores and joined back. A crawler with millions of items has few
    distinct scores, so its items are never sorted in a single task. If ``pairs`` is given, only those rows are
    returned, with their existing columns preserved.

    Neither scores nor ranks are broadcast: both grow with the log, and Spark estimates size from compressed files.
    """
    # Filter null keys up front. A join would add this filter to only one use of the scores, preventing shuffle reuse.
    scores = decayed_pair_scores(
        activity.filter("user_id IS NOT NULL AND item_id IS NOT NULL"), as_of, decay
    )
    pair_keys = day_keys(activity, PAIR_KEY)
    user_keys = day_keys(activity, ["user_id"])
    score_keys = [*user_keys, "total_ticks", "cart_ticks"]
    score_counts = scores.groupBy(*score_keys).agg(count("*").alias("pairs"))
    total_rank_col, cart_rank_col = rank_feature_names(decay.days)
    ranked = score_counts.select(
        *score_keys,
        _average_rank(user_keys, "total_ticks").alias(total_rank_col),
        when(col("cart_ticks") > 0, _average_rank(user_keys, "cart_ticks")).alias(
            cart_rank_col
        ),
    )
    scored_pairs = (
        scores if pairs is None else pairs.join(scores.hint("merge"), pair_keys, "left")
    )
    return lookup_join(
        scored_pairs, ranked.hint("merge"), score_keys, "left"
    ).selectExpr(
        *(pair_keys if pairs is None else pairs.columns),
        f"{decay.weight('total_ticks')} AS total_score",
        f"{decay.weight('nullif(cart_ticks, 0)')} AS cart_score",
        total_rank_col,
        cart_rank_col,
    )
