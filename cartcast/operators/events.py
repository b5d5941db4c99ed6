"""Convert raw log rows to *activity*, the common input schema for all rollups and features.

Activity has the ``ROLLUP_KEY`` columns plus ``cnt, first_ts, last_ts``. Single events (with a count of 1), stored
rollups and unions of the two all conform to this schema.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartcast.functions.behavior import BUY, VIEW
from cartcast.functions.parsing import event_day, event_timestamp, is_event_time
from cartcast.functions.time import dated_before, days_before, in_window

PAIR_KEY = ["user_id", "item_id"]
USER_CATEGORY_KEY = ["user_id", "category_id"]
ID_COLUMNS = ["user_id", "item_id", "category_id"]
DAILY_KEY = ["event_date", "behavior"]
ROLLUP_KEY = ID_COLUMNS + DAILY_KEY
EVENT_COLUMNS = ["user_id", "item_id", "behavior", "category_id", "ts", "event_date"]

# Conditions that a valid log row must meet, keyed by the reject reason reported on failure.
_VALIDATION_RULES = {
    "missing_id": "(user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL)",
    "bad_behavior": f"(behavior >= {VIEW} AND behavior <= {BUY})",
    "bad_time": is_event_time("event_time"),
}
REJECT_REASON_SQL = (
    "CASE "
    + " ".join(
        f"WHEN {condition} IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    + " END"
)


def normalize_events(
    log: DataFrame, before: date | None = None, days: int | None = None
) -> DataFrame:
    """Parse valid log rows into typed events, optionally limited to all or the last ``days`` days ``before`` a date.

    The bounds are compared with the raw time string, which sorts chronologically, so they are pushed down to the scan.
    """
    conditions = list(_VALIDATION_RULES.values())
    if before:
        conditions.insert(0, f"event_time < '{before}'")
        if days:
            conditions.insert(0, f"event_time >= '{days_before(before, days)}'")
    time_columns = {
        "ts": expr(event_timestamp("event_time")),
        "event_date": expr(event_day("event_time")),
    }
    return (
        log.filter(" AND ".join(conditions))
        .withColumns(time_columns)
        .drop("event_time")
    )


def with_reject_reason(log: DataFrame) -> DataFrame:
    """Add each row's first failed rule as ``reason``, or null if valid. Text input may also report ``bad_fields``."""
    reason_sql = (
        f"if(status = 'bad_fields', status, {REJECT_REASON_SQL})"
        if "status" in log.columns
        else REJECT_REASON_SQL
    )
    return log.withColumn("reason", expr(reason_sql)).drop("status")


def invalid_rows(log: DataFrame) -> DataFrame:
    """Return the log rows that fail validation, each with its reject ``reason``."""
    return with_reject_reason(log).filter("reason IS NOT NULL")


def events_to_activity(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", "1L AS cnt", "ts AS first_ts", "ts AS last_ts")


def log_to_activity(
    log: DataFrame, before: date | None = None, days: int | None = None
) -> DataFrame:
    """Convert valid log rows to activity; see ``normalize_events`` for the date bounds."""
    return events_to_activity(normalize_events(log, before, days))


def filter_before(activity: DataFrame, before: date) -> DataFrame:
    return activity.filter(dated_before(before))


def filter_trailing_window(activity: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter activity to the ``days`` days before ``as_of``, excluding ``as_of`` itself."""
    return activity.filter(in_window(as_of, days))


def filter_behavior(activity: DataFrame, *codes: int) -> DataFrame:
    return activity.filter(col("behavior").isin(*codes))
