"""Synthetic shop data, small enough to verify by hand, and helpers for writing rows as input files."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.files import get_shared_folder
from cartcast.sources.inputs import SCHEMAS

AS_OF = date(2014, 12, 19)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def make_event(user, item, behavior, category, time, shard=0, geohash=None) -> tuple:
    return user, item, behavior, geohash, category, time, shard


VALID_LOG = [
    make_event(1, 101, 1, 10, "2014-12-08 09", 0),
    make_event(1, 101, 1, 10, "2014-12-09 10", 1),
    make_event(1, 101, 4, 10, "2014-12-13 12", 2),
    make_event(1, 101, 1, 10, "2014-12-18 20", 3),
    make_event(1, 102, 1, 10, "2014-12-15 08", 0),
    make_event(1, 102, 1, 10, "2014-12-15 08", 4),
    make_event(1, 102, 3, 10, "2014-12-15 09", 4),
    make_event(1, 301, 1, 30, "2014-12-18 23", 1),
    make_event(1, 301, 1, 30, "2014-12-18 23", 1),
    make_event(2, 103, 2, 10, "2014-12-14 00", 2),
    make_event(2, 201, 4, 20, "2014-12-17 05", 2),
    make_event(3, 201, 4, 20, "2014-12-16 07", 3),
    make_event(3, 201, 1, 20, "2014-12-16 09", 0),
    make_event(4, 101, 1, 10, "2014-12-13 23", 3),
    make_event(5, 102, 1, 10, "2014-12-18 01", 4),
    make_event(5, 102, 4, 10, "2014-12-18 01", 4),
]

# Synthetic rows that are deliberately invalid.
INVALID_LOG = [
    make_event(None, 101, 1, 10, "2014-12-18 10"),
    make_event(1, None, 1, 10, "2014-12-18 10"),
    make_event(1, 101, 1, None, "2014-12-18 10"),
    make_event(1, 101, 5, 10, "2014-12-18 10"),
    make_event(1, 101, None, 10, "2014-12-18 10"),
    make_event(1, 101, 1, 10, "2014-11-31 10"),
    make_event(1, 101, 1, 10, "2014-12-18 24"),
    make_event(1, 101, 1, 10, "2014-12-18 10\n"),
    make_event(1, 101, 1, 10, None),
]

FUTURE_LOG = [
    make_event(1, 102, 4, 10, "2014-12-19 00"),
    make_event(6, 101, 3, 10, "2014-12-19 12"),
]

LOG = VALID_LOG + INVALID_LOG + FUTURE_LOG

CATALOG = [
    (101, "a", 10),
    (102, "a", 10),
    (102, "b", 10),
    (201, None, 20),
    (401, None, 40),
    (None, None, None),
]

MANIFEST = [(0, "ui_view_hours"), (1, "u_total")]


def _make_stump(
    model: int,
    tree: int,
    feature_index: int,
    threshold: float,
    left_value: float,
    right_value: float,
) -> list[tuple]:
    leaves = [
        (model, tree, node, -1, 0.0, -1, -1, -1, value)
        for node, value in ((1, left_value), (2, right_value))
    ]
    return [(model, tree, 0, feature_index, threshold, 1, 2, 2, 0.0), *leaves]


# Model m scores 1 + m/4, plus 1 if the pair was viewed within a day, plus 0.5 if the user has under 5 earlier events.
MODELS = [(model, 1 + model / 4) for model in range(3)]
NODES = [
    node
    for model in range(3)
    for node in _make_stump(model, 0, 0, 24, 1, 0) + _make_stump(model, 1, 1, 5, 0.5, 0)
]


def arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow(rows, SCHEMAS.get(schema, schema)))


def append_parquet_file(
    folder: str | Path, table_name: str, rows: Sequence[tuple] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else arrow(rows, SCHEMAS[table_name])
    )
    pq.write_table(
        arrow_table, table_path / f"part-{len(list(table_path.iterdir())):04}.parquet"
    )


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the sample input tables to `folder` and return its path. `tables` overrides or extends the defaults."""
    default_tables = {
        "behavior_log": LOG,
        "item_catalog": CATALOG,
        "log_lines": [],
        "feature_manifest": MANIFEST,
        "score_models": MODELS,
        "model_nodes": NODES,
    }
    for name, rows in (default_tables | tables).items():
        append_parquet_file(folder, name, rows)
    return str(folder)


def line(*fields: object) -> str:
    return "\t".join("" if field is None else str(field) for field in fields)


def delivered(
    spark: SparkSession, events: Sequence[tuple], file_name: str = "late"
) -> DataFrame:
    """Build a `log_lines` DataFrame that represents the events as the raw lines of one delivered file."""
    lines = [
        (file_name, line_number, datetime(2014, 12, 20), line(*row[:-1]))
        for line_number, row in enumerate(events)
    ]
    return create_df(spark, lines, "log_lines")


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (table.select(*columns) if columns else table).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def index_rows_by_key(table: DataFrame, *keys: str) -> dict:
    """Collect rows as dictionaries indexed by the key columns, asserting that the key is unique."""
    rows = table.toArrow().to_pylist()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def list_data_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet part files under a folder. File names are unique to each write."""
    return {path for path in Path(folder).rglob("part-*.parquet")}


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("cartcast-*"))


def read_result_pairs(output_dir: str | Path) -> list[str]:
    return sorted(
        text
        for part in Path(output_dir).glob("pairs.tsv/part-*")
        for text in part.read_text().splitlines()
    )
