"""Schemas and readers for the input tables: the behavior log, catalog, deliveries and models."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.files import Files
from cartcast.sources.text import (
    number_lines,
    read_text,
    scan_behavior_log,
    scan_item_catalog,
)

SCHEMAS = {
    "behavior_log": (
        "user_id BIGINT, item_id BIGINT, behavior INT, user_geohash STRING, category_id BIGINT,"
        " event_time STRING, shard INT"
    ),
    "item_catalog": "item_id BIGINT, item_geohash STRING, category_id BIGINT",
    "log_lines": "file_name STRING, line_no BIGINT, closed_at TIMESTAMP_NTZ, line_text STRING",
    "catalog_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "model_predictions": "model_no BIGINT, user_id BIGINT, item_id BIGINT, score DOUBLE",
    "feature_manifest": "slot BIGINT, feature STRING",
    "score_models": "model_no BIGINT, base_score FLOAT",
    "model_nodes": (
        "model_no BIGINT, tree_no BIGINT, node_no BIGINT, slot BIGINT, split_value FLOAT,"
        " yes_node BIGINT, no_node BIGINT, missing_node BIGINT, leaf_value FLOAT"
    ),
}

_TEXT_READERS = {
    "behavior_log": scan_behavior_log,
    "item_catalog": scan_item_catalog,
    "log_lines": number_lines,
    "catalog_lines": number_lines,
}


def _column_names(name: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[name].split(",")]


class Inputs:
    """Reader for a folder that stores each input table as ``<name>.parquet``.

    The log, the catalog and their deliveries may instead be stored as tab-separated files under ``<name>/``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Files(spark, self.folder)

    def is_text(self, name: str) -> bool:
        return name in _TEXT_READERS and not self._files.exists(
            f"{self.folder}/{name}.parquet"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}" + ("" if self.is_text(name) else ".parquet")

    def has(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def files(self, name: str) -> DataFrame:
        """List the table's data files; see ``Files.listing``."""
        return self._files.listing(self.path(name))

    def with_evidence(self, name: str, files: Sequence[str] = ()) -> DataFrame:
        """Read the table, or only the given ``files``. Malformed text lines retain their file name and raw text."""
        reader, root = self.spark.read, self.path(name)
        paths = [re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", file) for file in files] or [root]
        if files and self._files.is_folder(root):
            reader = reader.option("basePath", root)
        if self.is_text(name):
            return _TEXT_READERS[name](read_text(reader, paths))
        return reader.schema(SCHEMAS[name]).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        return self.with_evidence(name).selectExpr(*_column_names(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. Text deliveries are returned without line numbers; see ``number_lines``."""
        # By default Spark skips a file that arrives with a modification time over a week old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        path = self.path(name)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.is_text(name):
            text_df = read_text(reader, path)
            parse = _TEXT_READERS[name]
            return (
                text_df
                if parse is number_lines
                else parse(text_df).select(*_column_names(name))
            )
        reader = reader.schema(SCHEMAS[name])
        # A streaming file source requires a directory or glob, so use an exact-match glob for a single-file table.
        return reader.parquet(
            path if self._files.is_folder(path) else f"{self.folder}/{{{name}.parquet}}"
        )

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint of these inputs' current files, used to tag the tables derived from them."""
        return ";".join(self._files.fingerprint(self.path(name)) for name in names)

    @property
    def log(self) -> DataFrame:
        return self.table("behavior_log")

    @property
    def catalog(self) -> DataFrame:
        return self.table("item_catalog")

    @property
    def predictions(self) -> DataFrame:
        return self.table("model_predictions")
