"""Market basket analysis of catalogue items. A basket is one user's purchases on one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, struct

from cartcast.functions.behavior import BUY
from cartcast.operators.events import filter_behavior
from cartcast.operators.joins import lookup_join
from cartcast.operators.scope import CatalogScope
from cartcast.sources.store import materialize

_BASKET_KEYS = ["user_id", "event_date"]

# Larger baskets are salted into slices of about this many items to spread the self-join across tasks.
ITEMS_PER_SLICE = 256


def basket_items(activity: DataFrame, scope: CatalogScope) -> DataFrame:
    """Return ``basket, item_id`` for each basket's distinct catalogue items. Baskets sort by ``size`` first."""
    line_items = scope.aggregate_items(
        filter_behavior(activity, BUY), [*_BASKET_KEYS, "item_id"], count("*")
    )
    sizes = line_items.groupBy(*_BASKET_KEYS).agg(count("*").alias("size"))
    return lookup_join(line_items, sizes, _BASKET_KEYS).select(
        struct("size", *_BASKET_KEYS).alias("basket"), "item_id"
    )


def bought_together_items(
    activity: DataFrame, scope: CatalogScope, slice_items: int = ITEMS_PER_SLICE
) -> DataFrame:
    """Return item pairs that co-occur in at least two baskets, with their basket counts and lift.

    Any such pair co-occurs in a basket that is neither item's largest. The self-join can therefore exclude each item
    from its largest basket, so a single bulk order cannot cause a pair explosion. This omits at most one basket per
    pair, which is looked up afterwards to keep the counts exact.
    """
    line_items = materialize(basket_items(activity, scope))
    item_stats = line_items.groupBy("item_id").agg(
        count("*").alias("baskets"), F.max("basket").alias("largest")
    )
    pruned_items = (
        lookup_join(line_items, item_stats, ["item_id"])
        .filter("basket < largest")
        .withColumn("slices", expr(f"ceil(basket.size / {slice_items})"))
    )

    def build_join_side(suffix: str, salt_expr: str) -> DataFrame:
        columns = (
            f"item_id AS item_{suffix}",
            f"baskets AS baskets_{suffix}",
            f"largest AS largest_{suffix}",
        )
        return pruned_items.selectExpr("basket", f"{salt_expr} AS slice", *columns)

    left = build_join_side("a", "explode(sequence(0, slices - 1))")
    right = build_join_side("b", "pmod(xxhash64(item_id), slices)")
    cooccurrences = (
        left.join(right.hint("merge"), ["basket", "slice"])
        .filter("item_a < item_b")
        .groupBy(
            "item_a",
            "item_b",
            "baskets_a",
            "baskets_b",
            expr("least(largest_a, largest_b) AS basket"),
            expr("if(largest_a < largest_b, item_b, item_a) AS item_id"),
        )
        .agg(count("*").alias("meetings"))
    )
    total_baskets = line_items.select(count_distinct("basket")).scalar()
    return (
        lookup_join(
            cooccurrences,
            line_items.withColumn("also", lit(1)),
            ["basket", "item_id"],
            "left",
        )
        .selectExpr(
            "item_a",
            "item_b",
            "meetings + coalesce(also, 0) AS baskets",
            "baskets_a",
            "baskets_b",
        )
        .filter("baskets >= 2")
        .withColumn(
            "lift",
            expr("double(baskets)")
            * total_baskets
            / expr("double(baskets_a) * baskets_b"),
        )
    )
