"""Single-writer versioned tables stored as numbered Parquet folders.

Each change is written to a new ``version=<n>`` folder and becomes visible on commit. Earlier versions are immutable,
so an interrupted write leaves either the old or the new state, and rewriting a version is idempotent.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartcast.sources.store import HIGH_COMPRESSION_CODEC, TableFolder

VERSION = "version"


class VersionedTable:
    """A table of numbered version folders, read as either the latest version or a union of versions."""

    def __init__(self, folder: TableFolder):
        self.folder = folder

    @staticmethod
    def _name(version: int) -> str:
        return f"{VERSION}={version}"

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those ``before`` a version.

        Only the last version folder can be uncommitted.
        """
        names = self.folder.files.names(self.folder.root, f"{VERSION}=*")
        existing = sorted(int(name.removeprefix(f"{VERSION}=")) for name in names)
        committed = (
            existing
            if not existing or self.folder.has(self._name(existing[-1]))
            else existing[:-1]
        )
        return [version for version in committed if before is None or version < before]

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def stamp(self, version: int | None = None) -> str | None:
        """Return the stamp (input fingerprint) of a version, the latest by default, or None if there is none."""
        requested = self.versions()[-1:] if version is None else [version]
        return next(
            (self.folder.stamp(self._name(version_no)) for version_no in requested),
            None,
        )

    def columns(self) -> list[str]:
        return self.folder.schema(self._name(self.versions()[-1])).names

    def write(
        self,
        version: int,
        rows: DataFrame,
        partition_by: str | None = None,
        stamp: str = "",
        gather: bool = True,
    ) -> None:
        self.folder.files.make_folder(self.folder.path(self._name(version)))
        self.folder.write(
            self._name(version),
            rows,
            partition_by,
            stamp,
            gather,
            HIGH_COMPRESSION_CODEC,
        )

    def partitions(self, version: int) -> list[str]:
        """List a version's partition folders as ``column=value`` names."""
        return self.folder.files.names(self.folder.path(self._name(version)), "*=*")

    def _scan(self, schema_version: int, names: Sequence[str]) -> DataFrame:
        """Read the given folders, including the ``version`` column."""
        schema = self.folder.schema(self._name(schema_version)).add(VERSION, "long")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.root
        )
        return reader.parquet(*map(self.folder.path, names)).selectExpr(*schema.names)

    def union(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.root}")
        return self._scan(
            versions[-1], [self._name(version) for version in versions]
        ).drop(VERSION)

    def newest(self) -> DataFrame:
        return self.union(self.versions()[-1:])

    def replace(self, rows: DataFrame, stamp: str = "") -> None:
        """Write ``rows`` as the next version. They may be derived from the current version."""
        self.write(self.next_version(), rows, stamp=stamp)

    def _needed(self, before: int | None = None) -> Collection[int]:
        return self.versions(before)[-1:]

    def superseded(self, before: int | None = None) -> list[str]:
        """List version folders not referenced by the current snapshot, or by the snapshot ``before`` a version."""
        referenced = self._needed(before)
        return [
            self.folder.path(self._name(version))
            for version in self.versions(before)
            if version not in referenced
        ]

    def retire(self) -> None:
        """Delete superseded versions written by this instance. Versions from earlier runs are untouched.

        The previous snapshot is retained for in-flight readers and batch replays.
        """
        for path in self.superseded(before=self.next_version() - 1):
            self.folder.files.remove_own(path)


class _IncrementalTable(VersionedTable):
    """A table whose versions depend on earlier ones. Each version records that dependency in its stamp prefix."""

    def _role(self, version: int) -> str:
        return super().stamp(version).partition(";")[0]

    def stamp(self, version: int | None = None) -> str | None:
        raw_stamp = super().stamp(version)
        return raw_stamp and raw_stamp.partition(";")[2]


class PartitionedTable(_IncrementalTable):
    """A table where each version stores only the partitions it overwrites; the rest remain in earlier versions."""

    def _index_path(self, version: int) -> str:
        return self.folder.path(f"{self._name(version)}/_index.json")

    def _index(self, before: int | None = None) -> dict[str, int]:
        """Build the partition-to-version index, scanning back only to the last version with a saved index."""
        index: dict[str, int | None] = {}
        for version in reversed(self.versions(before)):
            saved_index = self.folder.files.read_note(self._index_path(version))
            if saved_index is not None:
                index = saved_index | index
                break
            tombstones = dict.fromkeys(self._role(version).split())
            index = (
                tombstones | dict.fromkeys(self.partitions(version), version) | index
            )
        return {
            partition: version
            for partition, version in index.items()
            if version is not None
        }

    def index(self, version: int | None = None) -> dict[str, int]:
        """Map each ``column=value`` partition to the version that stores it, optionally as of ``version``."""
        if version is not None and self.stamp(version) is None:
            raise FileNotFoundError(f"version {version} of {self.folder.root} is gone")
        return self._index(None if version is None else version + 1)

    def _needed(self, before: int | None = None) -> Collection[int]:
        return {*self._index(before).values(), *super()._needed(before)}

    def write(
        self,
        version: int,
        rows: DataFrame,
        partition_by: str | None = None,
        stamp: str = "",
        replaced: Collection[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus those in ``replaced`` even if that leaves them empty."""
        super().write(
            version, rows, partition_by, f"{' '.join(replaced)};{stamp}", gather
        )
        self.folder.files.write_note(self._index_path(version), self._index())

    def _folders(self, index: Mapping[str, int]) -> list[str]:
        return [
            f"{self._name(version)}/{partition}"
            for partition, version in sorted(index.items())
        ]

    def holds(self, index: Mapping[str, int]) -> bool:
        """Return whether every partition version in ``index`` still exists."""
        return all(
            self.folder.files.exists(self.folder.path(name))
            for name in self._folders(index)
        )

    def can_read(self, version: int) -> bool:
        return self.stamp(version) is not None and self.holds(self.index(version))

    def read_from(self, index: Mapping[str, int]) -> DataFrame:
        """Read each partition in ``index`` at its indexed version."""
        latest = self.versions()[-1:]
        return (
            self._scan(latest[0], self._folders(index)).drop(VERSION)
            if index
            else self.union(latest).limit(0)
        )

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given ``column=value`` partitions (all by default), optionally as of ``version``."""
        index = self.index(version)
        return self.read_from(
            index
            if partitions is None
            else {key: index[key] for key in partitions if key in index}
        )

    def superseded_partitions(self) -> list[str]:
        """List the partition folders, across all versions, that the current snapshot does not reference."""
        stored = (
            self._folders(dict.fromkeys(self.partitions(version), version))
            for version in self.versions()
        )
        referenced = set(self._folders(self.index()))
        return [
            self.folder.path(name)
            for names in stored
            for name in names
            if name not in referenced
        ]


class LayeredTable(_IncrementalTable):
    """A table where each version is either a full snapshot or a delta appended to the preceding *layers*."""

    def __init__(self, folder: TableFolder, partition_by: str | None = None):
        super().__init__(folder)
        self.partition_by = partition_by

    def layers(self, before: int | None = None) -> list[int]:
        """List the versions of the latest full snapshot and its subsequent deltas.

        Each version records its base snapshot, so only the latest needs to be inspected.
        """
        versions = self.versions(before)
        base_version = int(self._role(versions[-1])) if versions else 0
        return [version for version in versions if version >= base_version]

    def _needed(self, before: int | None = None) -> Collection[int]:
        return self.layers(before)

    def can_read(self, version: int) -> bool:
        """Return whether all layers up to ``version`` still exist. Assumes consecutive version numbers."""
        return self.layers(before=version + 1) == list(
            range(int(self._role(version)), version + 1)
        )

    def replace(
        self, rows: DataFrame, stamp: str = "", version: int | None = None
    ) -> None:
        version = self.next_version() if version is None else version
        self.write(version, rows, self.partition_by, f"{version};{stamp}")

    def append(
        self, rows: DataFrame, stamp: str = "", version: int | None = None
    ) -> None:
        version = self.next_version() if version is None else version
        self.write(
            version,
            rows,
            self.partition_by,
            f"{min(self.layers(version), default=version)};{stamp}",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` a version."""
        return self.union(self.layers(before))


class KeyedTable(LayeredTable):
    """A merge-on-read table. Deltas store only changed keys, so upsert cost scales with the change, not the table.

    Reads take each key's rows from its latest version. Every ``compact_every``-th version is compacted into a full
    snapshot, which bounds the number of layers to merge.
    """

    def __init__(
        self,
        folder: TableFolder,
        keys: Sequence[str],
        compact_every: int = 16,
        partition_by: str | None = None,
    ):
        super().__init__(folder, partition_by)
        self.keys = list(keys)
        self.compact_every = compact_every

    def _newest_rows(self, versioned_df: DataFrame) -> DataFrame:
        latest_version = F.max(VERSION).over(Window.partitionBy(*self.keys))
        return (
            versioned_df.withColumn("newest", latest_version)
            .filter(f"{VERSION} = newest")
            .drop(VERSION, "newest")
        )

    def _numbered(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(versions[-1], [self._name(version) for version in versions])

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot or the one ``before`` a version, optionally filtered to the keys in ``only``."""
        active_versions = self.layers(before)
        rows = (
            self._numbered(active_versions)
            if len(active_versions) > 1
            else self.union(active_versions)
        )
        if only is not None:
            rows = rows.join(only, self.keys, "left_semi")
        return self._newest_rows(rows) if len(active_versions) > 1 else rows

    def upsert(self, updates_df: DataFrame, version: int, stamp: str = "") -> None:
        """Replace all rows for the keys in ``updates_df``. Usable in ``foreachBatch``, with the batch ID as version."""
        active_versions = self.layers(before=version)
        if len(active_versions) < self.compact_every:
            self.append(updates_df, stamp, version)
        else:
            versioned_df = self._numbered(active_versions).unionByName(
                updates_df.withColumn(VERSION, lit(version))
            )
            self.replace(self._newest_rows(versioned_df), stamp, version)
