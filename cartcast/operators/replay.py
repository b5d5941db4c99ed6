"""Compute features for multiple prediction days in a single query plan.

``replay`` replicates the activity for each day, shifting each copy forward so that its day aligns with the latest one.
Feature tables and the matrix then use ``as_of`` as an additional key column, and all days share every scan and shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

AS_OF_COLUMN = "as_of"


def replay(activity: DataFrame, prediction_days: Sequence[date]) -> DataFrame:
    """Return a time-shifted copy of ``activity`` for each prediction day, keyed by ``as_of``.

    Computing features for the latest day on the result yields each ``as_of`` day's own features.
    """
    latest_day = max(prediction_days)
    day_offsets = ", ".join(str((latest_day - day).days) for day in prediction_days)
    shift_exprs = {
        AS_OF_COLUMN: f"date_sub(DATE '{latest_day}', lead)",
        "event_date": "date_add(event_date, lead)",
        "first_ts": "first_ts + make_dt_interval(0, 24 * lead)",
        "last_ts": "last_ts + make_dt_interval(0, 24 * lead)",
    }
    replicated = activity.selectExpr("*", f"explode(array({day_offsets})) AS lead")
    return replicated.withColumns(
        {name: expr(sql) for name, sql in shift_exprs.items()}
    ).drop("lead", "ts")


def day_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys``, prepending ``as_of`` if ``df`` has that column from a replay."""
    return [AS_OF_COLUMN, *keys] if AS_OF_COLUMN in df.columns else list(keys)
