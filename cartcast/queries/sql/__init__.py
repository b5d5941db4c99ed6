"""The queries' results stated a second time, in plain SQL for DuckDB, to test them against.

The statements are written for clarity rather than speed: they join, pair and sort freely. Each expects the input tables
as views and may name other statements, and those in ``shared/``, as tables. A statement covers the prediction day
unless a line ``-- days: ...`` lists others; ``-- with deliveries`` adds the delivered lines to the log, and
``-- without: ...`` takes the users of another statement out of the history.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from cartcast.queries import PREDICTION_DAY

_SQL_DIR = files(__name__)


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def _source(name: str) -> Traversable:
    return (
        _SQL_DIR / f"{name}.sql"
        if has_statement(name)
        else _SQL_DIR / "shared" / f"{name}.sql"
    )


def _collect_dependencies(text: str, tables: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        if name not in tables and _source(name).is_file():
            definition = _source(name).read_text()
            _collect_dependencies(definition, tables)
            tables[name] = definition


def build_statement(name: str) -> str:
    """One self-contained statement: the named one, preceded by all that it builds on."""
    text = _source(name).read_text()
    listed = re.search(r"^-- days: (.+)$", text, re.MULTILINE)
    days = listed.group(1).split() if listed else [PREDICTION_DAY]
    rows = ", ".join(f"(DATE '{day}', {'-- with deliveries' in text})" for day in days)
    tables = {
        "prediction_days": f"SELECT * FROM (VALUES {rows}) AS days(as_of, with_deliveries)\n"
    }
    erased = re.search(r"^-- without: (\w+)$", text, re.MULTILINE)
    tables["erased_users"] = (
        build_statement(erased.group(1))
        if erased
        else "SELECT NULL::BIGINT AS user_id WHERE false\n"
    )
    _collect_dependencies(text, tables)
    definitions = ",\n".join(
        f"{table} AS (\n{definition})" for table, definition in tables.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{text})"
