"""Incremental sessionization: shopping sessions are extended and merged as events arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartcast.functions.behavior import BEHAVIORS
from cartcast.operators.events import normalize_events
from cartcast.sources.store import TableFolder
from cartcast.sources.versioned import KeyedTable
from cartcast.streaming.job import StreamJob

_BEHAVIOR_COUNT_COLUMNS = {f"{name}_count": code for name, code in BEHAVIORS.items()}


def active_hours(events: DataFrame) -> DataFrame:
    """Aggregate events into one session per user and active hour."""
    counts = (
        expr(f"count_if(behavior = {code}) AS {name}")
        for name, code in _BEHAVIOR_COUNT_COLUMNS.items()
    )
    hourly_df = events.groupBy("user_id", "ts").agg(*counts)
    return hourly_df.selectExpr(
        "user_id",
        "date(ts) AS day",
        "ts AS start_ts",
        "ts AS end_ts",
        *_BEHAVIOR_COUNT_COLUMNS,
    )


def merge_sessions(
    intervals: DataFrame, gap_hours: int = 1, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``gap_hours`` apart.

    Intervals have hourly granularity, which limits skew: even a crawler's window partition has no more rows than
    there are hours in the log.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = f"if(start_ts <= reach + INTERVAL {gap_hours} HOURS, 0, 1)"
    return (
        intervals.withColumn("reach", prev_max_end)
        .withColumn("session", F.sum(expr(is_new_session)).over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in _BEHAVIOR_COUNT_COLUMNS),
        )
        .drop("session")
    )


def user_sessions(
    event_log: DataFrame, folder: TableFolder, gap_hours: int = 1
) -> StreamJob:
    """Build the streaming job that maintains user sessions.

    Sessions are split at midnight, stored partitioned by day, and merged across midnight on read. A micro-batch
    therefore reads only the affected partitions and rewrites only its users' sessions in them. Spark's built-in
    session windows either require a watermark or rewrite all sessions after every batch.
    """
    table = KeyedTable(folder.child("table"), ["user_id", "day"], partition_by="day")

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        intervals = active_hours(events)
        if table.versions(before=batch_id):
            days = [day for (day,) in intervals.select("day").distinct().collect()]
            existing_df = table.read(
                before=batch_id, only=intervals.select(*table.keys).distinct()
            )
            intervals = existing_df.filter(col("day").isin(days)).unionByName(intervals)
        table.upsert(merge_sessions(intervals, gap_hours, table.keys), batch_id)

    def read_sessions() -> DataFrame:
        return merge_sessions(table.read(), gap_hours)

    return StreamJob(
        normalize_events(event_log).select("user_id", "ts", "behavior"),
        folder,
        upsert_batch,
        read_sessions,
        [table],
    )
