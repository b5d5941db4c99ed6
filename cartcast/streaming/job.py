"""Checkpointing, triggers and result storage shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartcast.sources.store import TableFolder, scratch_scope
from cartcast.sources.versioned import KeyedTable, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with an idempotent sink, a result reader and the tables it writes."""

    rows: DataFrame
    folder: TableFolder
    sink: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    tables: Sequence[VersionedTable] = ()

    def start(
        self, trigger_interval: str | None = None, retire: bool = False
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Runs a micro-batch every ``trigger_interval`` (e.g. ``"1 minute"``); without one, processes all available data
        and stops. Scratch tables are deleted after each batch. With ``retire``, table versions written by this job
        are also deleted once superseded.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.sink(batch_df, batch_id)
            for table in self.tables if retire else ():
                table.retire()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", self.folder.path("progress"))
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the stored result. Raises if no file has arrived yet."""
        self.start().awaitTermination()
        return self.result()


def create_upsert_job(
    updates_df: DataFrame, folder: TableFolder, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts a streaming aggregation's updated rows into a stored table after each micro-batch."""
    table = KeyedTable(folder.child("table"), keys)
    return StreamJob(updates_df, folder, table.upsert, table.read, [table])
