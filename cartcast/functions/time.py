"""Timezone-naive date and time arithmetic. Results are independent of the session time zone."""

from datetime import date, timedelta


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def midnight(day: date) -> str:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{day} 00:00:00'"


def age_days(as_of: date, column: str = "event_date") -> str:
    """Return an expression for the number of days from ``column`` to ``as_of``. The previous day has age 1."""
    return f"datediff(DATE '{as_of}', {column})"


def dated_before(day: date, column: str = "event_date") -> str:
    return f"{column} < DATE '{day}'"


def in_window(as_of: date, days: int, column: str = "event_date") -> str:
    """Return a predicate for ages 1 to ``days``. It compares the column directly to allow partition pruning."""
    return f"({column} >= DATE '{days_before(as_of, days)}' AND {dated_before(as_of, column)})"


def hours_between(start: str, end: str) -> str:
    """Compute the hours between two ``TIMESTAMP_NTZ`` values as a double, negative if ``end`` precedes ``start``."""
    return f"(CAST({end} - {start} AS BIGINT) / 3600)"
