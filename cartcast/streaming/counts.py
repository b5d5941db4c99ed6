"""Streaming rollups and pair features computed from log rows and a static catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartcast.functions.behavior import BEHAVIORS
from cartcast.functions.decay import Decay
from cartcast.operators.events import (
    DAILY_KEY,
    PAIR_KEY,
    log_to_activity,
    normalize_events,
)
from cartcast.operators.families import recency_family
from cartcast.operators.features import pair_counts, aggregate_by_candidate
from cartcast.operators.rollups import TIMESTAMP_COLUMNS, item_rollup
from cartcast.operators.scope import CatalogScope
from cartcast.sources.store import TableFolder
from cartcast.streaming.job import StreamJob, create_upsert_job


def item_daily_counts(
    log: DataFrame, scope: CatalogScope, folder: TableFolder
) -> StreamJob:
    """Create a job that maintains daily counts per catalog item. Late rows update the counts for their event date."""
    keys = ["item_id", *DAILY_KEY]
    return create_upsert_job(
        item_rollup(log_to_activity(log), scope, keys).drop(*TIMESTAMP_COLUMNS),
        folder,
        keys,
    )


def candidate_state(
    log: DataFrame, scope: CatalogScope, as_of: date, folder: TableFolder
) -> StreamJob:
    """Create a job that maintains count, decayed activity and recency features of the candidates for ``as_of``.

    State is kept for every pair, so events received before a pair becomes a candidate are still included.
    """
    counts = pair_counts(as_of).only(
        [*(f"ui_{name}" for name in BEHAVIORS), "ui_d10_total"]
    )
    candidates = aggregate_by_candidate(
        log_to_activity(log, as_of), scope, as_of, counts + recency_family("ui_", as_of)
    )
    return create_upsert_job(candidates, folder, PAIR_KEY)


def category_sliding_counts(
    log: DataFrame,
    scope: CatalogScope,
    folder: TableFolder,
    decay: Decay = Decay(days=5, coefficient=1),
) -> StreamJob:
    """Create a job that maintains raw and decayed counts per catalog category over the window before each ``as_of``."""
    keys = ["category_id", "as_of"]
    windowed_events = (
        normalize_events(log)
        .selectExpr(
            "category_id",
            "event_date",
            "behavior",
            f"explode(sequence(1, {decay.days})) AS age",
        )
        .withColumn("as_of", expr("date_add(event_date, age)"))
    )
    counts = (
        expr(f"count_if(behavior = {code}) AS {name}_count")
        for name, code in BEHAVIORS.items()
    )
    decayed_total = expr(decay.weight(f"sum({decay.ticks('age')})")).alias(
        "decayed_total"
    )
    return create_upsert_job(
        scope.aggregate_categories(windowed_events, keys, *counts, decayed_total),
        folder,
        keys,
    )
