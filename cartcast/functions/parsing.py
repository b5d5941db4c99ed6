"""Strict parsing of the ids and timestamps in the shop's text files."""

# Full match of yyyy-MM-dd HH in ASCII digits, excluding year 0000.
_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d (?:[01]\d|2[0-3])\z"


def is_event_time(text: str) -> str:
    """Return a predicate that is true if ``text`` is exactly a valid ``yyyy-MM-dd HH``, and false or null otherwise."""
    return f"({text} RLIKE r'{_TIME_PATTERN}' AND {event_day(text)} IS NOT NULL)"


def event_timestamp(text: str) -> str:
    """Cast a string validated by ``is_event_time`` to ``TIMESTAMP_NTZ``."""
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def event_day(text: str) -> str:
    """Cast a string validated by ``is_event_time`` to ``DATE``."""
    return f"try_cast({text} AS DATE)"


def parse_strict_id(text: str) -> str:
    """Parse ASCII digits as an id below 2^63. Any other input, including whitespace or signs, yields null."""
    return f"if(btrim({text}, '0123456789') = '', try_cast({text} AS BIGINT), NULL)"


def split_tab_fields(line: str) -> str:
    """Split a line on tabs after stripping one trailing carriage return. Quotes are treated as literal characters."""
    return rf"split(if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line}), '\t', -1)"
