"""Streaming jobs that ingest delivered log lines and rescore the next day's candidates."""

from datetime import date

from pyspark.sql import DataFrame

from cartcast.operators.scoring import ensemble_mean
from cartcast.plans.ingest import EventStore
from cartcast.plans.maintenance import StoredShop
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import Ensemble
from cartcast.sources.store import TableFolder
from cartcast.sources.text import number_lines
from cartcast.sources.versioned import VersionedTable
from cartcast.streaming.job import StreamJob


def ingest_deliveries(lines: DataFrame, folder: TableFolder) -> StreamJob:
    """Create a job that loads incoming lines into the ``EventStore`` in ``folder``. Its result is the store's ledger.

    The store tracks which lines it has ingested, so the streaming query is stateless.
    """
    store = EventStore(folder)
    return StreamJob(
        lines,
        folder,
        lambda batch_df, _: store.load(number_lines(batch_df)),
        store.ledger,
    )


def rescore_candidates(
    inputs: Inputs,
    lines: DataFrame,
    ensemble: Ensemble,
    as_of: date,
    folder: TableFolder,
) -> StreamJob:
    """Create a job that maintains the ``as_of`` candidates and their mean scores over the log and all delivered lines.

    Each micro-batch is merged into the stored rollup, and features are upserted for the affected keys. All candidates
    are then rescored, because a single event changes the features of its entire category.
    """
    shop = StoredShop(folder)
    shop.take_in(inputs)
    features = shop.features(as_of)
    digest = ensemble.digest()
    scores = VersionedTable(features.folder.child("live_scores"))

    def refresh_scores() -> DataFrame:
        stamp = f"{features.stamp()};{digest}"
        if scores.stamp() != stamp:
            scores.replace(
                ensemble_mean(features.vectors(ensemble.manifest), ensemble), stamp
            )
        return scores.newest()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        shop.rollup.add_deliveries(number_lines(batch_df))
        refresh_scores()

    totals_tables = (totals.table for totals in shop.totals.values())
    return StreamJob(
        lines,
        folder,
        process_batch,
        refresh_scores,
        [shop.rollup.table, *totals_tables, *features.stored.values(), scores],
    )
