"""Queries that ingest delivered files and incrementally update stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartcast.plans.ingest import CatalogDeliveries, EventStore
from cartcast.plans.maintenance import (
    StoredCatalog,
    StoredShop,
    restate_items,
    roll_candidates,
)
from cartcast.plans.reconciliation import reconcile
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.queries import PREDICTION_DAY
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import create_scratch_folder


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered log lines into the event and quarantine tables, and return each line with its status."""
    store = EventStore(create_scratch_folder(spark))
    store.load(Inputs(spark, data_dir).table("log_lines"))
    return store.line_statuses()


def ingest_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered catalog lines into the catalog and quarantine tables, and return each line with its status."""
    store = CatalogDeliveries(create_scratch_folder(spark))
    store.load(Inputs(spark, data_dir).table("catalog_lines"))
    return store.line_statuses()


def merge_deliveries_into_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving log files into the stored daily rollup, and return each row with its outcome."""
    inputs = Inputs(spark, data_dir)
    rollup = StoredRollup(create_scratch_folder(spark))
    rollup.add_log(inputs)
    rollup.add_deliveries(inputs.table("log_lines"))
    return rollup.outcomes()


def advance_running_totals(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY + timedelta(7)
) -> DataFrame:
    """Update the previous night's running totals with one more day and any late-arriving log lines.

    Returns the totals at every grain, covering the history before the most recent ten days.
    """
    inputs = Inputs(spark, data_dir)
    shop = StoredShop(create_scratch_folder(spark))
    shop.rollup.add_log(inputs)
    shop.advance_totals(as_of - timedelta(1))
    shop.rollup.add_deliveries(inputs.table("log_lines"))
    shop.advance_totals(as_of)
    return shop.all_totals()


def reconcile_stored_tables(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Reconcile the stored rollup (per date) and the running totals (per grain) against the ingested events."""
    inputs = Inputs(spark, data_dir)
    shop = StoredShop(create_scratch_folder(spark))
    shop.rollup.add_log(inputs)
    shop.rollup.add_deliveries(inputs.table("log_lines"))
    shop.advance_totals(as_of)
    return reconcile(shop)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a delivered update into the stored catalog, and return each listing with its source."""
    inputs = Inputs(spark, data_dir)
    catalog = StoredCatalog(create_scratch_folder(spark))
    catalog.start(inputs)
    catalog.update(inputs.table("catalog_lines"))
    return catalog.table.newest()


def roll_candidates_forward(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Advance the stored candidates by one day, and report which pairs are added, retained or expired."""
    return roll_candidates(
        Inputs(spark, data_dir), create_scratch_folder(spark), as_of + timedelta(days=1)
    )


def restate_item_features(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Upsert the item features changed by late-arriving log lines into the saved table, and return them."""
    inputs = Inputs(spark, data_dir)
    shop = StoredShop(create_scratch_folder(spark))
    shop.take_in(inputs)
    return restate_items(shop, inputs.table("log_lines"), as_of)
