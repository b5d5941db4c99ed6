"""The persisted daily rollup that every grain is derived from, and all operations that update it."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from cartcast.concurrency import run_concurrently
from cartcast.operators.events import ROLLUP_KEY, events_to_activity
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.rollups import (
    MEASURE_COLUMNS,
    aggregate_sorted,
    measures,
    merge_rollups,
    rollup_with_rejects,
)
from cartcast.plans import ledger
from cartcast.plans.ingest import EventStore
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import TableFolder, materialize, scratch_scope
from cartcast.sources.versioned import LayeredTable, PartitionedTable, VersionedTable

# Origin ID shared by all events ingested from deliveries.
DELIVERY_ORIGIN = 0
_STORED_KEY = ["origin", *ROLLUP_KEY]
# Extracts the leading user ID from a raw line, even if the line is malformed.
_LEADING_ID_SQL = r"try_cast(regexp_extract(line_text, r'\A\W*(\d+)') AS BIGINT)"


class RollupProgress(NamedTuple):
    """Counts of each type of update applied to a rollup version. A withdrawal is a log load that replaced files."""

    log_loads: int = 0
    deliveries: int = 0
    withdrawals: int = 0
    erasures: int = 0

    @property
    def invalid_version(self) -> int:
        return self.log_loads + self.erasures


class _LogLoad(NamedTuple):
    """Ledger entries, rollup and invalid rows for newly read log files, before erased accounts are filtered out."""

    entries: DataFrame
    activity: DataFrame
    invalid: DataFrame


class StoredRollup:
    """Counts and first/last event times per user, item, category, date and behaviour, partitioned by date.

    Min/max times cannot be subtracted, so each log file's rows are stored separately under its ``origin``. This lets a
    file be retracted exactly even after it is deleted. An update reads and writes only the affected date partitions.

    Each update commits a new version stamped with its ``RollupProgress``. Auxiliary tables are written first and only
    take effect once that stamp references them, so an interrupted update is safe to retry.
    """

    def __init__(self, folder: TableFolder):
        self._spark = folder.spark
        self._log_files = VersionedTable(folder.child("log_files"))
        self._invalid_rows = LayeredTable(folder.child("invalid_rows"))
        # Daily digests of log events excluded because they belong to erased accounts.
        self._withheld = LayeredTable(folder.child("withheld"))
        self.erased = VersionedTable(folder.child("erased_accounts"))
        self.deliveries = EventStore(folder.child("deliveries"))
        self.table = PartitionedTable(folder.child("rollup"))

    def version(self) -> int:
        if not (versions := self.table.versions()):
            raise FileNotFoundError(
                f"no log has been rolled up in {self.table.folder.root}"
            )
        return versions[-1]

    def progress(self, version: int | None = None) -> RollupProgress:
        stamp = self.table.stamp(version)
        return RollupProgress() if stamp is None else RollupProgress(*json.loads(stamp))

    def _commit(
        self, df: DataFrame, progress: RollupProgress, dates: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and ``dates``. Skips the shuffle, as ``df`` is already clustered by date."""
        version = max(self.table.versions(), default=-1) + 1
        self.table.write(
            version, df, "event_date", json.dumps(progress), dates, gather=False
        )

    def _read_log(self, inputs: Inputs, files: DataFrame, load_id: int) -> _LogLoad:
        # Safe to collect: Spark's reader keeps every file path on the driver anyway.
        paths = [path for (path,) in files.select("path").collect()]
        log = inputs.with_evidence("behavior_log", paths)
        log = log.withColumn("origin", xxhash64("_metadata.file_path", lit(load_id)))
        activity, invalid = rollup_with_rejects(
            log if paths else log.limit(0), "origin"
        )
        entries = ledger.build_entries(
            files.withColumn("origin", xxhash64("uri", lit(load_id))), activity, load_id
        )
        return _LogLoad(entries, activity, invalid)

    def _merge_log(
        self,
        batch: _LogLoad,
        prior_entries: DataFrame | None,
        prior_progress: RollupProgress,
    ) -> None:
        """Merge the new files and retract those that ``prior_entries`` marks as withdrawn by this load."""
        progress, dates = (
            prior_progress._replace(log_loads=prior_progress.log_loads + 1),
            [],
        )
        entries, write_invalid = batch.entries, self._invalid_rows.append
        activity, invalid = self.without_erased(batch.activity), self.without_erased(
            batch.invalid
        )
        if self.erased.versions():
            self._withhold(batch.activity, progress)
        if prior_entries is not None:
            prior_entries = materialize(prior_entries)
            withdrawn = prior_entries.filter(col("withdrawn_by") == progress.log_loads)
            dates = ledger.get_entry_partitions(entries.unionByName(withdrawn))
            withdrawn_origins = withdrawn.select("origin")
            stored = self.table.read(dates)
            if withdrawn_count := withdrawn_origins.count():
                can_broadcast = fits_broadcast(withdrawn_origins, withdrawn_count)
                stored, remaining_invalid = (
                    lookup_join(
                        df, withdrawn_origins, ["origin"], "anti", can_broadcast
                    )
                    for df in (stored, self._invalid())
                )
                invalid, write_invalid = (
                    invalid.unionByName(remaining_invalid, allowMissingColumns=True),
                    self._invalid_rows.replace,
                )
                progress = progress._replace(withdrawals=prior_progress.withdrawals + 1)
            entries, activity = entries.unionByName(
                prior_entries
            ), activity.unionByName(stored)
        run_concurrently(
            self._spark,
            lambda: self._log_files.write(progress.log_loads, entries),
            lambda: write_invalid(invalid, version=progress.invalid_version),
        )
        self._commit(activity, progress, dates)

    @scratch_scope()
    def add_log(self, inputs: Inputs, archived_patterns: Collection[str] = ()) -> None:
        """Incrementally merge new log files. Files that are already merged are never reread.

        Missing files that match a glob in ``archived_patterns`` are marked as archived, and their events are retained.
        Counts are unchanged if the same events are redistributed across files, or if a file is touched, restored or
        renamed. Any other change to the log raises ``LedgerMismatchError``.
        """
        progress = self.settled()
        files = inputs.files("behavior_log")
        if not progress.log_loads:
            self._merge_log(self._read_log(inputs, files, 1), None, progress)
            return
        entries = self.log_files()
        load_id = progress.log_loads + 1
        new_files = files.join(entries, ledger.FILE_KEY, "left_anti")
        if not new_files.isEmpty():
            ledger.raise_on_resized_files(new_files, entries)
            batch = self._read_log(inputs, new_files, load_id)
            self._merge_log(
                batch,
                ledger.apply_file_additions(
                    entries, files, batch.entries, archived_patterns, load_id
                ),
                progress,
            )

    @scratch_scope()
    def replace_log(
        self, export: Inputs, replaced_patterns: Collection[str] = ("*",)
    ) -> None:
        """Replace the merged files whose names match a glob in ``replaced_patterns`` with the files of ``export``.

        The replaced files' events and invalid rows are retracted, whether or not the files still exist. Delivered
        events are retained. Export files that are already merged are skipped, so the operation is idempotent.
        """
        progress = self.settled()
        files = export.files("behavior_log")
        entries = self.log_files()
        if files.isEmpty():
            raise FileNotFoundError(f"{export.folder} holds no log files")
        load_id = progress.log_loads + 1
        prior_entries = ledger.apply_file_replacements(
            entries, files, replaced_patterns, load_id
        )
        new_files = files.join(
            entries.filter(ledger.ACTIVE_ENTRY_FILTER), ledger.FILE_KEY, "left_anti"
        )
        ledger.raise_on_changed_files(new_files, prior_entries)
        if not (
            new_files.isEmpty()
            and prior_entries.filter(col("withdrawn_by") == load_id).isEmpty()
        ):
            self._merge_log(
                self._read_log(export, new_files, load_id), prior_entries, progress
            )

    def _delivered(self, load_ids: Sequence[int]) -> DataFrame:
        return events_to_activity(self.deliveries.events(load_ids)).withColumn(
            "origin", lit(DELIVERY_ORIGIN).cast("long")
        )

    def _merge_deliveries(self) -> None:
        progress = self.progress(self.version())
        if pending := [
            load_id
            for load_id in self.deliveries.loads()
            if load_id > progress.deliveries
        ]:
            stored = self.table.read(self.deliveries.dates(pending))
            is_delivered = col("origin") == DELIVERY_ORIGIN
            upserted = merge_rollups(
                [stored.filter(is_delivered), self._delivered(pending)],
                _STORED_KEY,
                in_order=True,
            )
            self._commit(
                stored.filter(~is_delivered).unionByName(upserted),
                progress._replace(deliveries=pending[-1]),
            )

    def add_deliveries(self, lines: DataFrame) -> None:
        """Ingest delivered lines and upsert the new ones into the rollup."""
        self.settled()
        self.deliveries.load(lines, self.without_erased)
        self._merge_deliveries()

    def _of_erased(self, df: DataFrame, how: str) -> DataFrame:
        owner_exprs = (
            sql
            for name, sql in (("user_id", "user_id"), ("line_text", _LEADING_ID_SQL))
            if name in df.columns
        )
        with_owner = df.withColumn("owner", coalesce(*map(expr, owner_exprs)))
        erased = self.erased.newest().toDF("owner")
        return lookup_join(
            with_owner,
            erased,
            ["owner"],
            how,
            fits_broadcast(erased, int(self.erased.stamp())),
        ).drop("owner")

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out rows or raw lines that belong to erased accounts."""
        return self._of_erased(df, "left_anti") if self.erased.versions() else df

    def _withhold(self, activity: DataFrame, progress: RollupProgress) -> DataFrame:
        """Record the daily digests of erased accounts' rows in ``activity`` for this update, and return them."""
        erased_digests = ledger.daily_digests(self._of_erased(activity, "left_semi"))
        self._withheld.append(erased_digests, version=progress.invalid_version)
        return self._withheld.union([progress.invalid_version])

    @scratch_scope()
    def erase(self, accounts: DataFrame) -> None:
        """Delete each ``user_id`` from the rollup and its auxiliary tables, and exclude it from future loads."""
        self.settled()
        self._merge_deliveries()
        user_ids = accounts.selectExpr("bigint(user_id) AS user_id").dropna()
        user_ids = materialize(
            (
                user_ids.union(self.erased.newest())
                if self.erased.versions()
                else user_ids
            ).distinct()
        )
        if (count := user_ids.count()) > int(self.erased.stamp() or 0):
            self.erased.replace(user_ids, str(count))
            self.settled()

    def settled(self) -> RollupProgress:
        """Apply any pending erasure and return the resulting progress. Every update calls this first."""
        prior_progress = self.progress()
        progress = prior_progress._replace(
            erasures=max(self.erased.versions(), default=0)
        )
        if progress == prior_progress:
            return progress
        dates, *_ = run_concurrently(
            self._spark,
            lambda: ledger.get_row_partitions(
                self._withhold(self.table.read(), progress)
            ),
            lambda: self._invalid_rows.replace(
                self.without_erased(self._invalid()), version=progress.invalid_version
            ),
            lambda: self.deliveries.rewrite(self.without_erased),
        )
        progress = progress._replace(deliveries=max(self.deliveries.loads(), default=0))
        self._commit(self.without_erased(self.table.read(dates)), progress, dates)
        return progress

    def after_erasures(self, version: int) -> int:
        """Return the latest version that differs from ``version`` only by erasures."""
        retained = set(self.table.versions())
        while {version, version + 1} <= retained and self.progress(
            version + 1
        ).erasures > self.progress(version).erasures:
            version += 1
        return version

    def before_erasures(self) -> Iterator[int]:
        """Yield earlier versions that differ from the current one only by erasures, newest first."""
        retained = set(self.table.versions())
        version = self.version()
        while (
            version - 1 in retained
            and self.progress(version).erasures > self.progress(version - 1).erasures
        ):
            version -= 1
            yield version

    def activity(
        self, version: int | None = None, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or given rollup version, excluding erased accounts. Each key has one row per origin."""
        df = self.table.read(dates, version).drop("origin")
        return df if version is None else self.without_erased(df)

    def log_files(self) -> DataFrame:
        """Return the current ledger entries; see ``ledger``."""
        return self._log_files.union([self.progress(self.version()).log_loads])

    def _invalid(self) -> DataFrame:
        return self._invalid_rows.read(before=self.progress().invalid_version + 1)

    def invalid_rows(self) -> DataFrame:
        """Return the rejected log rows with their ``reason`` and number of ``copies`` per file."""
        return self._invalid().drop("origin")

    def outcomes(self) -> DataFrame:
        """Return one row per key with its delivery upsert outcome: ``kept``, ``inserted`` or ``updated``."""
        is_delivered = f"origin = {DELIVERY_ORIGIN}"
        outcome_sql = f"CASE WHEN every({is_delivered}) THEN 'inserted' WHEN some({is_delivered}) THEN 'updated' ELSE 'kept' END"
        return aggregate_sorted(
            self.table.read(),
            ROLLUP_KEY,
            *measures(),
            expr(outcome_sql).alias("outcome"),
        )

    def expected_digests(self) -> DataFrame:
        """Return rows that should sum to the rollup's ``ledger.daily_digests``, using only the auxiliary tables."""
        progress = self.progress(self.version())
        active_entries = self.log_files().filter(ledger.ACTIVE_ENTRY_FILTER)
        expected = active_entries.selectExpr("origin", "inline(days)")
        if layers := self._withheld.layers(before=progress.invalid_version + 1):
            erased_digests = self._withheld.union(layers).join(
                active_entries, "origin", "left_semi"
            )
            expected = expected.union(
                erased_digests.selectExpr("origin", "event_date", "-events", "-digest")
            )
        if merged_load_ids := [
            load_id
            for load_id in self.deliveries.loads()
            if load_id <= progress.deliveries
        ]:
            expected = expected.union(
                ledger.daily_digests(self._delivered(merged_load_ids))
            )
        return expected

    def changed_dates(self, since_version: int) -> list[str]:
        """List the ``event_date=...`` partitions written or emptied after ``since_version``."""
        return sorted(
            {
                partition
                for partition, _ in self.table.index(since_version).items()
                ^ self.table.index().items()
            }
        )

    def unshared(
        self, index: Mapping[str, int], other_index: Mapping[str, int]
    ) -> DataFrame:
        """Read the partition versions in ``index``, skipping rows guaranteed to be in ``other_index`` unless erased.

        Only a log load changes a log file's rows, so versions with no log load between them differ in delivered rows.
        """
        log_loads = {
            version: self.progress(version).log_loads
            for version in {*index.values(), *other_index.values()}
        }
        changed = {
            name: version
            for name, version in index.items()
            if other_index.get(name) != version
        }
        full_scan_index = {
            name: version
            for name, version in changed.items()
            if log_loads.get(other_index.get(name)) != log_loads[version]
        }
        same_log_df = self.table.read_from(
            {
                name: version
                for name, version in changed.items()
                if name not in full_scan_index
            }
        )
        return self.table.read_from(full_scan_index).unionByName(
            same_log_df.filter(col("origin") == DELIVERY_ORIGIN)
        )

    def changes(
        self,
        since_version: int,
        dates: Collection[str] | None = None,
        net: bool = False,
    ) -> DataFrame:
        """Return ``old_cnt`` and the current count and times for each key in ``since_version`` or the current version.

        With ``net``, only the ``unshared`` rows are aggregated, which gives the same count delta.
        """
        if net:
            old_index, new_index = (
                {
                    name: version
                    for name, version in index.items()
                    if dates is None or name in dates
                }
                for index in (self.table.index(since_version), self.table.index())
            )
            old_df = self.without_erased(self.unshared(old_index, new_index))
            new_df = self.unshared(new_index, old_index)
        else:
            old_df = self.activity(since_version, dates)
            new_df = self.activity(dates=dates)
        old_df = old_df.selectExpr(*ROLLUP_KEY, "cnt AS old_cnt", "0L AS cnt")
        new_df = new_df.selectExpr(*ROLLUP_KEY, "0L AS old_cnt", *MEASURE_COLUMNS)
        combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
        return aggregate_sorted(
            combined_df, ROLLUP_KEY, F.sum("old_cnt").alias("old_cnt"), *measures()
        )

    def superseded(self) -> list[str]:
        """List the event and invalid-row folders that the current state no longer references."""
        return [
            *self.table.superseded_partitions(),
            *self._invalid_rows.superseded(),
            *self.deliveries.superseded(),
        ]
