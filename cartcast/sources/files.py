"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Files:
    """Helper for small metadata files and directory listings on the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
        matches = self._fs.globStatus(self._path(folder, pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a data file at or under ``path`` is added, removed or rewritten."""
        status = self._fs.getFileStatus(self._path(path))
        if status.isFile():
            return f"{path}:{status.getLen()}:{status.getModificationTime()}"
        return f"{path}:{self.listing(path).selectExpr('bit_xor(xxhash64(name, content))').first()[0]}"

    def listing(self, path: str) -> DataFrame:
        """Recursively list the files at or under ``path``.

        The columns are ``path``, ``uri``, ``name`` (the relative path) and ``content`` (size and modification time).
        """
        root = self._fs.makeQualified(self._path(path)).toString()
        files_df = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        content_expr = (
            "concat_ws(':', length, unix_millis(modificationTime)) AS content"
        )
        name_expr = f"substring(path, {len(root) + 2}) AS name"
        return files_df.selectExpr(
            "path", "_metadata.file_path AS uri", name_expr, content_expr
        )

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def make_folder(self, folder: str) -> None:
        """Create the folder if it does not exist. ``remove_own`` can only delete folders created this way."""
        if not self.exists(folder) and self._fs.mkdirs(self._path(folder)):
            self._made.add(folder)

    def remove_own(self, folder: str) -> None:
        """Delete the folder if this instance created it; otherwise do nothing."""
        if folder in self._made:
            self._fs.delete(self._path(folder), True)
            self._fs.cancelDeleteOnExit(self._path(folder))
            self._made.remove(folder)

    def write_note(self, path: str, metadata: dict[str, Any]) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> dict[str, Any] | None:
        """Read the JSON metadata file at ``path``. Return None if it is missing or was only partially written."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return None
            raise
        finally:
            stream.close()

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` and register it for deletion on application exit."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartcast-"))
    return sc.getCheckpointDir()
