"""Event counts and first/last timestamps per day and behaviour, at each grain."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, xxhash64

from cartcast.functions.parsing import event_day, event_timestamp
from cartcast.functions.time import days_before, midnight
from cartcast.operators.candidates import CANDIDATE_DAYS
from cartcast.operators.events import (
    DAILY_KEY,
    ID_COLUMNS,
    PAIR_KEY,
    ROLLUP_KEY,
    USER_CATEGORY_KEY,
    events_to_activity,
    filter_before,
    filter_trailing_window,
    with_reject_reason,
)
from cartcast.operators.scope import CatalogScope
from cartcast.sources.layout import repartition_by_range
from cartcast.sources.store import HIGH_COMPRESSION_CODEC, create_scratch_folder

TIMESTAMP_COLUMNS = ["first_ts", "last_ts"]
MEASURE_COLUMNS = ["cnt", *TIMESTAMP_COLUMNS]

# Adjacent rows in this sort order share most of their ids, so they compress well in files and downstream shuffles.
_STORAGE_SORT_ORDER = ["event_date", "user_id", "category_id", "item_id", "behavior"]


def measures() -> list[Column]:
    """Return the aggregate expressions that roll activity up to a coarser grain."""
    return [
        F.sum("cnt").alias("cnt"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]


def rollup(activity: DataFrame, keys: Sequence[str] = tuple(ROLLUP_KEY)) -> DataFrame:
    """Aggregate activity by ``keys``. The default keys give the base rollup for all other rollups and features."""
    return activity.groupBy(*keys).agg(*measures())


def storage_sort_order(columns: Collection[str]) -> list[str]:
    """Return the storage sort keys present in ``columns``, in sort order."""
    return [name for name in _STORAGE_SORT_ORDER if name in columns]


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by nearly unique ``keys`` into sorted range partitions that each span few dates.

    The keys rarely repeat, so map-side aggregation would only buffer a task's entire input in memory. The rows are
    repartitioned before aggregating instead.
    """
    sort_columns = storage_sort_order(keys)
    return (
        repartition_by_range(df, *sort_columns)
        .groupBy(*keys)
        .agg(*aggregates)
        .sortWithinPartitions(*sort_columns)
    )


def rollup_with_rejects(
    log: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the base rollup and the rejected rows with their ``reason`` and number of ``copies``.

    A single aggregation produces both, with invalid rows grouped by all of their columns. The rollup has the same
    layout as the output of ``aggregate_sorted``. Rows are validated first, so only the ids and timestamp of a valid
    event are shuffled.
    """
    # Salt rows with null ids, such as every line of a corrupt file, so they do not skew a single range partition.
    salt = when(expr("user_id IS NULL OR item_id IS NULL"), xxhash64(*log.columns))
    partition_columns = {"event_date": expr(event_day("event_time")), "spread": salt}
    validated = with_reject_reason(log.withColumns(partition_columns))
    keys = [*extra_keys, *ROLLUP_KEY, "spread"]
    reject_columns = [name for name in validated.columns if name not in keys]
    keyed = validated.selectExpr(
        *keys,
        *(f"if(reason IS NULL, NULL, {name}) AS {name}" for name in reject_columns),
        f"if(reason IS NULL, {event_timestamp('event_time')}, NULL) AS ts",
    )
    partitioned = repartition_by_range(keyed, *_STORAGE_SORT_ORDER, "spread")
    rollup_df = rollup(events_to_activity(partitioned), keys + reject_columns)
    folder = create_scratch_folder(log.sparkSession)
    folder.write(
        "rows",
        rollup_df.sortWithinPartitions(*_STORAGE_SORT_ORDER),
        compression=HIGH_COMPRESSION_CODEC,
    )
    materialized = folder.load("rows")
    rejected = (
        materialized.filter("reason IS NOT NULL")
        .selectExpr(*validated.columns, "cnt AS copies")
        .drop(*partition_columns)
    )
    return (
        materialized.filter("reason IS NULL").select(
            *extra_keys, *ROLLUP_KEY, *MEASURE_COLUMNS
        ),
        rejected,
    )


def category_rollup(
    activity: DataFrame, scope: CatalogScope, keys: Sequence[str]
) -> DataFrame:
    """Aggregate activity in catalogue categories by ``keys``, including activity on unlisted items."""
    return scope.aggregate_categories(activity, keys, *measures()).select(
        *keys, *MEASURE_COLUMNS
    )


def item_rollup(
    activity: DataFrame, scope: CatalogScope, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Aggregate activity on catalogue items by ``keys``, counting each event once per listing of its item.

    Set ``unique`` to skip the aggregation when the activity already has one row per key.
    """
    rollup_df = (
        scope.on_items(activity)
        if unique
        else scope.aggregate_items(activity, keys, *measures())
    )
    return rollup_df.selectExpr(*keys, "cnt * listings AS cnt", *TIMESTAMP_COLUMNS)


def merge_rollups(
    rollups: Iterable[DataFrame],
    keys: Sequence[str] = tuple(ROLLUP_KEY),
    in_order: bool = False,
) -> DataFrame:
    """Merge separately built rollups. A key may occur in any number of them.

    Prefer ``in_order`` for stored rollups whose keys rarely repeat; see ``aggregate_sorted``.
    """
    combined = reduce(
        DataFrame.unionByName, (df.select(*keys, *MEASURE_COLUMNS) for df in rollups)
    )
    return (
        aggregate_sorted(combined, keys, *measures())
        if in_order
        else rollup(combined, keys)
    )


def _filter_candidate_history(
    rollup_df: DataFrame, keys: Sequence[str], time_column: str, start_expr: str
) -> DataFrame:
    """Keep the full history of keys that were active at or after ``start_expr``.

    Active keys are derived from the rollup itself to avoid a second scan of the log. It has at most one row per day
    and behaviour for each set of ids, so window partitions stay small even for hot keys.
    """
    is_recent = F.max(time_column).over(Window.partitionBy(*keys)) >= expr(start_expr)
    return rollup_df.withColumn("recent", is_recent).filter("recent").drop("recent")


def _candidate_daily_counts(
    rollup_df: DataFrame, keys: Sequence[str], as_of: date, days: int
) -> DataFrame:
    return _filter_candidate_history(
        rollup_df.drop(*TIMESTAMP_COLUMNS),
        keys,
        "event_date",
        f"DATE '{days_before(as_of, days)}'",
    )


def _candidate_timestamps(
    rollup_df: DataFrame, keys: Sequence[str], as_of: date, days: int
) -> DataFrame:
    return _filter_candidate_history(
        rollup_df.drop("cnt"), keys, "last_ts", midnight(days_before(as_of, days))
    )


def user_daily_counts(activity: DataFrame, as_of: date) -> DataFrame:
    return rollup(filter_before(activity, as_of), ["user_id", *DAILY_KEY]).drop(
        *TIMESTAMP_COLUMNS
    )


def user_last_time(activity: DataFrame, as_of: date) -> DataFrame:
    return rollup(filter_before(activity, as_of), ["user_id", "behavior"]).drop(
        "cnt", "first_ts"
    )


def recent_pair_counts(
    activity: DataFrame, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return daily counts for every pair active in the window, whether or not its item is in the catalogue."""
    return rollup(
        filter_trailing_window(activity, as_of, days), PAIR_KEY + DAILY_KEY
    ).drop(*TIMESTAMP_COLUMNS)


def category_daily_counts(
    activity: DataFrame, scope: CatalogScope, as_of: date
) -> DataFrame:
    return category_rollup(
        filter_before(activity, as_of), scope, ["category_id", *DAILY_KEY]
    ).drop(*TIMESTAMP_COLUMNS)


def item_daily_counts(
    activity: DataFrame, scope: CatalogScope, as_of: date
) -> DataFrame:
    """Return daily counts for catalogue items across all users, including non-candidates."""
    return item_rollup(
        filter_before(activity, as_of), scope, ["item_id", *DAILY_KEY]
    ).drop(*TIMESTAMP_COLUMNS)


def user_item_daily_counts(
    activity: DataFrame, scope: CatalogScope, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return daily counts over the full history of each candidate user-item pair."""
    return _candidate_daily_counts(
        item_rollup(filter_before(activity, as_of), scope, ID_COLUMNS + DAILY_KEY),
        PAIR_KEY,
        as_of,
        days,
    )


def user_category_daily_counts(
    activity: DataFrame, scope: CatalogScope, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return daily counts over the full history of each candidate user-category pair."""
    rollup_df = category_rollup(
        filter_before(activity, as_of), scope, USER_CATEGORY_KEY + DAILY_KEY
    )
    return _candidate_daily_counts(rollup_df, USER_CATEGORY_KEY, as_of, days)


def user_item_first_last_times(
    activity: DataFrame, scope: CatalogScope, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return the first and last timestamp of each behaviour for candidate user-item pairs."""
    rollup_df = item_rollup(
        filter_before(activity, as_of), scope, [*ID_COLUMNS, "behavior"]
    )
    return _candidate_timestamps(rollup_df, PAIR_KEY, as_of, days)


def user_category_first_last_times(
    activity: DataFrame, scope: CatalogScope, as_of: date, days: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return the first and last timestamp of each behaviour for candidate user-category pairs."""
    rollup_df = category_rollup(
        filter_before(activity, as_of), scope, [*USER_CATEGORY_KEY, "behavior"]
    )
    return _candidate_timestamps(rollup_df, USER_CATEGORY_KEY, as_of, days)
