"""Ingest delivered text files into typed tables and quarantine invalid lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cartcast.concurrency import run_concurrently
from cartcast.operators.catalog import LISTING_COLUMNS
from cartcast.operators.events import EVENT_COLUMNS
from cartcast.operators.joins import lookup_join
from cartcast.sources.layout import rebalance_by
from cartcast.sources.store import TableFolder, materialize, scratch_scope
from cartcast.sources.text import (
    LINE_KEY,
    STATUS_OK,
    filter_accepted,
    deduplicate_lines,
    parse_catalog_lines,
    parse_log_lines,
    filter_rejected,
)
from cartcast.sources.versioned import VERSION, LayeredTable, VersionedTable

# A line is late if its file was closed more than this long after the event.
LATE_AFTER = "INTERVAL 24 HOURS"


def _line_statuses(
    accepted: DataFrame, quarantine: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    rejected = quarantine.select(*LINE_KEY, "status")
    combined = accepted.withColumn("status", lit(STATUS_OK)).unionByName(
        rejected, allowMissingColumns=True
    )
    return combined.select(*LINE_KEY, "status", *value_columns)


class EventStore:
    """Stores each delivered log line exactly once, in either the date-partitioned events table or the quarantine.

    Each call to ``load`` creates one numbered *load*. Its ledger entries, one per file, are written last and commit
    the load, so an interrupted load can simply be retried.
    """

    def __init__(self, folder: TableFolder):
        self._spark = folder.spark
        self._events = VersionedTable(folder.child("events"))
        self._quarantine = VersionedTable(folder.child("quarantine"))
        self._ledger = LayeredTable(folder.child("ledger"))

    def loads(self) -> list[int]:
        return self._ledger.layers()

    def events(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        return self._events.union(load_ids or self.loads())

    def dates(self, load_ids: Sequence[int]) -> set[str]:
        """Return the ``event_date=...`` partitions written by the given loads."""
        return {
            partition
            for load_id in load_ids
            for partition in self._events.partitions(load_id)
        }

    def quarantine(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        return self._quarantine.union(load_ids or self.loads())

    def line_statuses(self) -> DataFrame:
        """Return every loaded line with its status and, if accepted, its event columns."""
        return _line_statuses(self.events(), self.quarantine(), EVENT_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return each file's total, accepted, rejected and late line counts, and its event time range."""
        count_columns = ("line_count", "ok_lines", "rejected_lines", "late_lines")
        return (
            self._ledger.union(self.loads())
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in count_columns),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    def _unseen(self, lines: DataFrame, load_ids: Sequence[int]) -> DataFrame:
        """Drop lines that are already stored. Only loads with a matching file name are read, which is usually none."""
        if not load_ids:
            return lines
        matching_entries = self._ledger.union(load_ids).join(
            lines.select("file_name").distinct(), "file_name", "left_semi"
        )
        matching_load_ids = sorted(
            row.load for row in matching_entries.select("load").distinct().collect()
        )
        if not matching_load_ids:
            return lines
        existing_keys = (
            self.events(matching_load_ids)
            .select(*LINE_KEY)
            .union(self.quarantine(matching_load_ids).select(*LINE_KEY))
        )
        return lines.join(existing_keys, LINE_KEY, "left_anti")

    @scratch_scope()
    def load(
        self,
        lines: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append the lines (``file_name, line_no, line_text`` and optionally ``closed_at``) that are not yet stored.

        ``row_filter`` is applied after parsing. Lines it drops are not stored or counted in the ledger.
        """
        previous_load_ids = self.loads()
        load_id = max(previous_load_ids, default=0) + 1
        filtered = row_filter(
            parse_log_lines(self._unseen(deduplicate_lines(lines), previous_load_ids))
        )
        # Only quarantined lines need their raw text.
        parsed = materialize(
            filtered.withColumn(
                "line_text", when(col("status") != STATUS_OK, col("line_text"))
            )
        )
        if previous_load_ids and parsed.isEmpty():
            return
        run_concurrently(
            self._spark,
            lambda: self._events.write(
                load_id,
                filter_accepted(parsed).select(*LINE_KEY, *EVENT_COLUMNS),
                "event_date",
            ),
            lambda: self._quarantine.write(
                load_id, rebalance_by(filter_rejected(parsed), *LINE_KEY)
            ),
        )
        self._ledger.append(
            _build_ledger_entries(parsed).withColumn("load", lit(load_id)),
            version=load_id,
        )

    def rewrite(self, row_filter: Callable[[DataFrame], DataFrame]) -> None:
        """Compact all loads into one, applying ``row_filter`` to the events and quarantined lines.

        Ledger counts are unchanged.
        """
        if previous_load_ids := self.loads():
            load_id = previous_load_ids[-1] + 1
            run_concurrently(
                self._spark,
                lambda: self._events.write(
                    load_id, row_filter(self.events(previous_load_ids)), "event_date"
                ),
                lambda: self._quarantine.write(
                    load_id, row_filter(self.quarantine(previous_load_ids))
                ),
            )
            self._ledger.replace(
                self._ledger.union(previous_load_ids).withColumn("load", lit(load_id)),
                version=load_id,
            )

    def superseded(self) -> list[str]:
        """Return the folders of loads that were replaced by ``rewrite``."""
        first_load_id = min(self.loads(), default=0)
        tables = (self._events, self._quarantine)
        return [
            table.folder.path(f"{VERSION}={load_id}")
            for table in tables
            for load_id in table.versions(before=first_load_id)
        ]


def _build_ledger_entries(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        expr("count(*) AS line_count"),
        expr(f"count_if(status = '{STATUS_OK}') AS ok_lines"),
        expr(f"count_if(status <> '{STATUS_OK}') AS rejected_lines"),
        expr(f"count_if(closed_at > ts + {LATE_AFTER}) AS late_lines"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )


class CatalogDeliveries:
    """Stores delivered catalogue lines as listings or in a quarantine. Reloading a file replaces its previous rows."""

    def __init__(self, folder: TableFolder):
        self._spark = folder.spark
        self._listings = VersionedTable(folder.child("listings"))
        self._quarantine = VersionedTable(folder.child("quarantine"))

    def listings(self) -> DataFrame:
        return self._listings.newest()

    def quarantine(self) -> DataFrame:
        return self._quarantine.newest()

    def line_statuses(self) -> DataFrame:
        """Return every loaded line with its status and, if accepted, its listing columns."""
        return _line_statuses(self.listings(), self.quarantine(), LISTING_COLUMNS)

    def load(self, lines: DataFrame) -> DataFrame:
        """Store the lines (``file_name, line_no, line_text``) and return the valid listings parsed from them."""
        parsed = materialize(parse_catalog_lines(deduplicate_lines(lines)))
        files = parsed.select("file_name").distinct()
        listings = filter_accepted(parsed).select(*LINE_KEY, *LISTING_COLUMNS)

        def replace_file_rows(table: VersionedTable, df: DataFrame) -> None:
            if table.versions():
                df = df.unionByName(
                    lookup_join(table.newest(), files, ["file_name"], "left_anti")
                )
            table.replace(df)

        run_concurrently(
            self._spark,
            lambda: replace_file_rows(self._listings, listings),
            lambda: replace_file_rows(self._quarantine, filter_rejected(parsed)),
        )
        return listings
