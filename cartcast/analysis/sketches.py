"""Approximate aggregations with bounded error, for cases where an exact result would shuffle every user or key."""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, percentile_approx

from cartcast.functions.behavior import BUY
from cartcast.functions.time import age_days
from cartcast.operators.events import ID_COLUMNS, filter_trailing_window
from cartcast.operators.ordered import top_n_per_group
from cartcast.operators.scope import CatalogScope

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets take only a few bytes per member.
_HLL_PRECISION = 14


def _user_sketch_expr(condition: str = "true") -> str:
    return f"hll_sketch_agg(if({condition}, user_id, NULL), {_HLL_PRECISION})"


def item_reach(activity: DataFrame, scope: CatalogScope) -> DataFrame:
    """Compute each catalogue item's exact event count and approximate distinct user and buyer counts."""
    return scope.aggregate_items(
        activity,
        ["item_id"],
        expr("sum(cnt) AS event_count"),
        expr(f"hll_sketch_estimate({_user_sketch_expr()}) AS user_estimate"),
        expr(
            f"hll_sketch_estimate({_user_sketch_expr(f'behavior = {BUY}')}) AS buyer_estimate"
        ),
    ).drop("listings")


def daily_category_sketches(activity: DataFrame, scope: CatalogScope) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of ``users`` per catalogue category and day."""
    return scope.aggregate_categories(
        activity,
        ["category_id", "event_date"],
        expr("sum(cnt) AS event_count"),
        expr(f"{_user_sketch_expr()} AS users"),
    )


def category_reach_by_horizon(
    sketches: DataFrame, as_of: date, horizons: int = 10
) -> DataFrame:
    """Merge daily sketches into event counts and approximate distinct users over the last 1 to ``horizons`` days."""
    return (
        filter_trailing_window(sketches, as_of, horizons)
        .withColumn(
            "horizon_days", expr(f"explode(sequence({age_days(as_of)}, {horizons}))")
        )
        .groupBy("category_id", "horizon_days")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS user_estimate"),
        )
    )


def budget_cutoffs(
    scores: DataFrame,
    percents: Sequence[int] = (1, 2, 5, 10, 20, 50),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score cutoffs for the top ``percents`` of pairs, with relative rank error at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "score", [1 - percent / 100 for percent in percents], accuracy
    )
    return (
        scores.agg(count("*").alias("pair_count"), quantiles.alias("cutoffs"))
        .selectExpr("pair_count", "posexplode(cutoffs) AS (place, cutoff)")
        .selectExpr(
            f"array({', '.join(map(str, percents))})[place] AS budget_percent",
            "pair_count",
            "cutoff",
        )
    )


def find_heavy_hitters(
    events: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all users, items and categories with an event share of at least ``support``, none below ``support - error``.

    Each batch emits only keys whose share of that batch exceeds ``error``. Any key is therefore undercounted by at most
    that fraction of the log, and only a few keys per task are shuffled instead of all IDs.
    """
    key_kinds = {column: column.removesuffix("_id") for column in ID_COLUMNS}

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column, kind in key_kinds.items():
                ids, counts = np.unique(batch[column].to_numpy(), return_counts=True)
                is_frequent = counts > error * len(batch)
                # A sentinel row with a null ID holds the batch size.
                key_ids = pa.array([None, *ids[is_frequent]], pa.int64())
                event_counts = [len(batch), *counts[is_frequent]]
                yield pa.record_batch(
                    {
                        "key_kind": [kind] * len(event_counts),
                        "key_id": key_ids,
                        "events": event_counts,
                    }
                )

    partial_counts = events.select(*ID_COLUMNS).mapInArrow(
        count_frequent_keys, "key_kind STRING, key_id BIGINT, events BIGINT"
    )
    estimates = partial_counts.groupBy("key_kind", "key_id").agg(
        F.sum("events").alias("event_estimate")
    )
    # At most this many keys of each kind can reach the threshold, excluding the sentinel row with the total.
    max_keys = int(1 / (support - error)) + 1
    return (
        top_n_per_group(
            estimates, ["key_kind"], [desc("event_estimate"), "key_id"], max_keys + 1
        )
        .withColumn(
            "total_events", F.max("event_estimate").over(Window.partitionBy("key_kind"))
        )
        .filter(
            f"key_id IS NOT NULL AND event_estimate >= ({support} - {error}) * total_events"
        )
        .drop("place")
    )
