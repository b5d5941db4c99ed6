"""Line numbering, parsing and result output for headerless TSV files."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from cartcast.functions.behavior import BEHAVIORS
from cartcast.functions.parsing import (
    event_day,
    event_timestamp,
    is_event_time,
    parse_strict_id,
    split_tab_fields,
)
from cartcast.sources.files import Files
from cartcast.sources.store import materialize

STATUS_OK = "ok"
LINE_KEY = ["file_name", "line_no"]
RESULT_FILE = "pairs.tsv"
REPLACED_RESULTS_DIR = "_replaced"
_STAMP_FILE = "_stamp.json"

_BEHAVIOR_CODES = ", ".join(f"'{code}'" for code in BEHAVIORS.values())

# Log and catalog file schemas: each column, in file order, mapped to the SQL expression that parses it.
_LOG_FIELDS = {
    "user_id": parse_strict_id("fields[0]"),
    "item_id": parse_strict_id("fields[1]"),
    "behavior": f"if(fields[2] IN ({_BEHAVIOR_CODES}), try_cast(fields[2] AS INT), NULL)",
    "user_geohash": "nullif(fields[3], '')",
    "category_id": parse_strict_id("fields[4]"),
    "event_time": "fields[5]",
}
_CATALOG_FIELDS = {
    "item_id": parse_strict_id("fields[0]"),
    "item_geohash": "nullif(fields[1], '')",
    "category_id": parse_strict_id("fields[2]"),
}

# Rejection rules for lines with the expected field count, in evaluation order.
_LOG_REJECT_RULES = {
    "bad_id": "user_id IS NULL OR item_id IS NULL OR category_id IS NULL",
    "bad_behavior": "behavior IS NULL",
    "bad_time": f"{is_event_time('event_time')} IS NOT TRUE",
}
_CATALOG_REJECT_RULES = {"bad_id": "item_id IS NULL OR category_id IS NULL"}


def read_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the files under ``path`` as lines, each with its file name and block start offset.

    ``closed_at`` is the file's modification time in the session time zone.
    """
    return reader.text(path, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block_start",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS closed_at",
        "value AS line_text",
    )


def _parse_fields(lines: DataFrame, field_exprs: dict[str, str]) -> DataFrame:
    """Add ``fields`` and the typed columns in ``field_exprs``. All are null if the field count is wrong.

    The typed columns come from a single-row generator, which blocks predicate pushdown. A pushed-down filter would
    split and parse the line again for each of its conditions.
    """
    columns_sql = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return (
        lines.withColumn("fields", F.expr(split_tab_fields("line_text")))
        .withColumn(
            "fields", F.expr(f"if(size(fields) = {len(field_exprs)}, fields, NULL)")
        )
        .selectExpr("*", f"inline_outer(array(struct({columns_sql})))")
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the output of ``read_text``, unless the column already exists.

    A large file is split across tasks. Each task numbers its own block, and cumulative line counts give the offsets.
    """
    if "line_no" in text.columns:
        return text
    lines = text.withColumn("position", monotonically_increasing_id())
    if text.inputFiles():
        # File splits depend on cluster size, so two scans of the same files may produce different blocks.
        lines = materialize(lines)
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    block_offsets = (
        lines.groupBy("file_name", "block_start")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block_start",
            (F.sum("lines").over(cumulative_window) - col("last_position")).alias(
                "shift"
            ),
        )
    )
    return lines.join(block_offsets, ["file_name", "block_start"]).selectExpr(
        "file_name", "position + shift AS line_no", "closed_at", "line_text"
    )


def _validate_lines(
    lines: DataFrame, field_exprs: dict[str, str], reject_rules: dict[str, str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in reject_rules.items()
    )
    status = F.expr(
        f"CASE WHEN fields IS NULL THEN 'bad_fields' {when_clauses} ELSE '{STATUS_OK}' END"
    )
    return _parse_fields(lines, field_exprs).withColumn("status", status)


_DIAGNOSTIC_COLUMNS = [
    "status",
    *(
        f"if(status = '{STATUS_OK}', NULL, {name}) AS {name}"
        for name in ("file_name", "line_text")
    ),
]


def scan_behavior_log(text: DataFrame) -> DataFrame:
    """Parse log shards into the ``behavior_log`` table. The shard ID is the last number in the file name.

    Unparseable fields are null. Every row has a ``status``; invalid rows also keep ``file_name`` and ``line_text``.
    """
    shard_expr = r"coalesce(try_cast(regexp_extract(file_name, '(\\d+)\\D*$') AS INT), 0) AS shard"
    return _validate_lines(text, _LOG_FIELDS, _LOG_REJECT_RULES).selectExpr(
        *_LOG_FIELDS, shard_expr, *_DIAGNOSTIC_COLUMNS
    )


def scan_item_catalog(text: DataFrame) -> DataFrame:
    """Parse catalog files into the ``item_catalog`` table, with diagnostics for invalid rows. Duplicates are kept."""
    return _validate_lines(text, _CATALOG_FIELDS, _CATALOG_REJECT_RULES).selectExpr(
        *_CATALOG_FIELDS, *_DIAGNOSTIC_COLUMNS
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines from redelivered files, keeping the earliest ``closed_at``."""
    closed_at = (
        F.min("closed_at")
        if "closed_at" in lines.columns
        else lit(None).cast("timestamp_ntz")
    )
    return lines.groupBy(*LINE_KEY, "line_text").agg(closed_at.alias("closed_at"))


def _with_status(
    lines: DataFrame,
    field_exprs: dict[str, str],
    reject_rules: dict[str, str],
    output_exprs: dict[str, str],
) -> DataFrame:
    masked_exprs = (
        f"if(status = '{STATUS_OK}', {expr}, NULL) AS {name}"
        for name, expr in output_exprs.items()
    )
    return _validate_lines(lines, field_exprs, reject_rules).selectExpr(
        *lines.columns, "status", *masked_exprs
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` (bad_fields, bad_id, bad_behavior, bad_time or ok) and typed event columns for valid lines."""
    output_exprs = {
        name: name for name in ("user_id", "item_id", "behavior", "category_id")
    }
    output_exprs |= {
        "ts": event_timestamp("event_time"),
        "event_date": event_day("event_time"),
    }
    return _with_status(lines, _LOG_FIELDS, _LOG_REJECT_RULES, output_exprs)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` (bad_fields, bad_id or ok) and typed catalog columns for valid lines."""
    return _with_status(
        lines,
        _CATALOG_FIELDS,
        _CATALOG_REJECT_RULES,
        {name: name for name in _CATALOG_FIELDS},
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == STATUS_OK)


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their source location, raw text and rejection reason."""
    return parsed_df.filter(col("status") != STATUS_OK).select(
        *LINE_KEY, "line_text", "status"
    )


def _join_path(destination: str, name: str) -> str:
    return f"{str(destination).rstrip('/')}/{name}"


def read_result_stamp(spark: SparkSession, destination: str) -> str | None:
    """Return the stamp of the result in ``destination``, or None if the result is missing or unstamped."""
    metadata = Files(spark, str(destination)).read_note(
        _join_path(destination, f"{RESULT_FILE}/{_STAMP_FILE}")
    )
    return metadata and metadata["stamp"]


def list_replaced_results(spark: SparkSession, destination: str) -> list[str]:
    """List the folders of previous results archived in ``destination``."""
    archive_path = _join_path(destination, REPLACED_RESULTS_DIR)
    return [
        f"{archive_path}/{name}"
        for name in Files(spark, archive_path).names(archive_path)
    ]


def write_pairs(
    pairs: DataFrame, destinations: Iterable[str], stamp: str | None = None
) -> None:
    """Write ``user_id, item_id`` as headerless TSV to ``pairs.tsv`` in each destination folder.

    All copies are staged before any is published, so a failed write leaves existing results intact. Previous results
    are archived under ``_replaced``, and other folder contents are untouched. A destination is skipped if its result
    already has this ``stamp``, a fingerprint of the inputs that produced the pairs.
    """
    spark = pairs.sparkSession
    run_id = uuid.uuid4().hex
    pending = (
        str(folder)
        for folder in destinations
        if not stamp or read_result_stamp(spark, folder) != stamp
    )
    files_by_folder = {folder: Files(spark, folder) for folder in pending}
    try:
        for folder, files in files_by_folder.items():
            files.make_folder(_join_path(folder, f"_{run_id}"))
            pairs.select("user_id", "item_id").write.csv(
                _join_path(folder, f"_{run_id}/new"), sep="\t", header=False
            )
            if stamp:
                files.write_note(
                    _join_path(folder, f"_{run_id}/new/{_STAMP_FILE}"), {"stamp": stamp}
                )
        for folder, files in files_by_folder.items():
            if files.exists(_join_path(folder, RESULT_FILE)):
                files.move(
                    _join_path(folder, RESULT_FILE),
                    _join_path(folder, f"{REPLACED_RESULTS_DIR}/{run_id}"),
                )
            files.move(
                _join_path(folder, f"_{run_id}/new"), _join_path(folder, RESULT_FILE)
            )
    finally:
        for folder, files in files_by_folder.items():
            files.remove_own(_join_path(folder, f"_{run_id}"))


def read_pairs(spark: SparkSession, destination: str) -> DataFrame:
    path = _join_path(destination, RESULT_FILE)
    return spark.read.csv(
        path, "user_id BIGINT, item_id BIGINT", sep="\t", mode="FAILFAST"
    )
