"""Named Parquet tables in a folder, with commit markers that let interrupted jobs resume."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.sources.files import Files, get_shared_folder
from cartcast.sources.layout import rebalance_by

COMMIT_MARKER = "_finished.json"
REWRITE_PREFIX = "_rewrite_"
# Codec for tables that grow with the log and are rewritten frequently.
HIGH_COMPRESSION_CODEC = "zstd"

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class TableFolder:
    """Stores one job's tables. Writes overwrite only ``root/<table name>``, never ``root`` or its other contents.

    A table is committed by writing its marker last. The marker stores the schema, so loading triggers no Spark job,
    and a *stamp* (a fingerprint of the table's inputs), so a restarted job never reuses a stale table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = Files(spark, self.root)

    def path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} is not a name inside {self.root}")
        return f"{self.root}/{name}"

    def child(self, name: str) -> TableFolder:
        return TableFolder(self.spark, self.path(name))

    def stamp(self, name: str) -> str | None:
        """Return the table's stamp, or None if it is missing, uncommitted or has inconsistent partition stamps."""
        marker = self._marker(name)
        if marker is None or not self.files.names(
            self.path(name), f"{REWRITE_PREFIX}*"
        ):
            return marker and marker["stamp"]
        stamps = set(self.partition_stamps(name).values())
        return stamps.pop() if len(stamps) == 1 else None

    def partition_stamps(self, name: str) -> dict[str, str | None]:
        """Map each ``column=value`` partition to the stamp of its last write, or None if that write is uncommitted."""
        path, marker = self.path(name), self._marker(name)
        stamps = dict.fromkeys(
            self.files.names(path, "*=*"), marker and marker["stamp"]
        )
        for marker_file in self.files.names(path, f"{REWRITE_PREFIX}*"):
            partition = (
                marker_file.removeprefix(REWRITE_PREFIX)
                .removesuffix(".json")
                .replace(".", "=", 1)
            )
            stamps[partition] = (
                self.files.read_note(f"{path}/{marker_file}") or {}
            ).get("stamp")
        return stamps

    def has(self, name: str) -> bool:
        return self.stamp(name) is not None

    def schema(self, name: str) -> StructType:
        marker = self._marker(name)
        if marker is None:
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return StructType.fromJson(marker["schema"])

    def load(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        stamp: str = "",
        gather: bool = True,
        compression: str | None = None,
    ) -> None:
        """Overwrite the table. The partition column, if any, comes last when the table is loaded.

        Pass ``gather=False`` to skip the rebalance shuffle if each task already has rows for only a few partitions.
        """
        output_df = (
            rebalance_by(rows, partition_by) if partition_by and gather else rows
        )
        writer = output_df.write.options(**_WRITE_OPTIONS)
        writer.parquet(
            self.path(name),
            mode="overwrite",
            partitionBy=partition_by,
            compression=compression,
        )
        self._mark(name, rows.schema, stamp)

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        stamp: str = "",
    ) -> DataFrame:
        """Overwrite the table and read it back, preserving the input column order."""
        self.write(name, rows, partition_by, stamp, compression=HIGH_COMPRESSION_CODEC)
        stored_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def ensure(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
        stamp: str = "",
    ) -> DataFrame:
        """Load the table if it is committed with a matching stamp; otherwise build and save it."""
        if self.stamp(name) == stamp:
            return self.load(name)
        return self.save(name, build(), partition_by, stamp)

    def write_partition(
        self, name: str, rows: DataFrame, column: str, value: object, stamp: str = ""
    ) -> None:
        """Overwrite and stamp only the ``column=value`` partition, even if ``rows`` is empty.

        Other jobs may safely overwrite other partitions.
        """
        marker_path = f"{self.path(name)}/{REWRITE_PREFIX}{column}.{value}.json"
        self.files.write_note(marker_path, {"stamp": None})
        rows.drop(column).write.options(**_WRITE_OPTIONS).parquet(
            self.path(f"{name}/{column}={value}"), mode="overwrite"
        )
        if self._marker(name) is None:
            self._mark(name, rows.schema, None)
        self.files.write_note(marker_path, {"stamp": stamp})

    def load_partitions(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Load ``column=value`` partitions from a possibly incomplete table. The caller must check their stamps."""
        reader = self.spark.read.schema(self.schema(name)).option(
            "basePath", self.path(name)
        )
        return reader.parquet(
            *(self.path(f"{name}/{partition}") for partition in partitions)
        )

    def write_each(
        self, rows: DataFrame, column: str, values: Iterable[object], stamp: str = ""
    ) -> None:
        """Overwrite one ``column=value`` table per value in a single pass. Values with no rows get an empty table.

        Intended for low-cardinality columns: there is no shuffle, so each task writes one file per value it contains.
        """
        names = [f"{column}={value}" for value in values]
        data_df = rows.drop(column)
        for name in names:
            self._mark(name, data_df.schema, None)
        writer = rows.write.options(
            **_WRITE_OPTIONS | {"partitionOverwriteMode": "dynamic"}
        )
        writer.parquet(self.root, mode="overwrite", partitionBy=column)
        for name in names:
            was_overwritten = self._marker(name) is None
            if was_overwritten:
                self._mark(name, data_df.schema, stamp)
            else:
                self.write(name, data_df.limit(0), stamp=stamp)

    def _marker(self, name: str) -> dict | None:
        return self.files.read_note(f"{self.path(name)}/{COMMIT_MARKER}")

    def _mark(self, name: str, schema: StructType, stamp: str | None) -> None:
        self.files.write_note(
            f"{self.path(name)}/{COMMIT_MARKER}",
            {"stamp": stamp, "schema": schema.jsonValue()},
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit. Usable as a context manager or decorator.

    Results that must outlive the scope must be saved to a folder created outside it. Scopes can be nested and
    propagate to steps run by ``run_concurrently``; other threads have their own.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(callback)


def create_scratch_folder(spark: SparkSession) -> TableFolder:
    """Create a temporary folder on shared storage that lasts for the current scope, or the application if unscoped."""
    shared_root = get_shared_folder(spark)
    files = Files(spark, shared_root)
    scratch_path = files.new_temporary_folder(shared_root, "cartcast")
    register_cleanup(lambda: files.remove_own(scratch_path))
    return TableFolder(spark, scratch_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Writes to shared storage to survive executor loss."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark).path("rows")
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
