"""Upsert catalogue updates and compute checksums for comparing catalogues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartcast.operators.joins import lookup_join

LISTING_COLUMNS = ["item_id", "item_geohash", "category_id"]


def rows_digest(df: DataFrame) -> str:
    """Return a checksum independent of row order and file layout. Null flags are hashed too, as xxhash64 skips nulls."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in df.columns)
    return str(
        df.selectExpr(f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(20)))").first()[0]
    )


def catalog_digest(catalog: DataFrame) -> str:
    return rows_digest(catalog.select(*LISTING_COLUMNS))


def upsert_listings(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert listings by ``item_id`` and tag each with its ``origin``: kept, replaced or added.

    All existing listings of an updated item are replaced by its rows in ``updates``, including duplicates.
    """
    unchanged = lookup_join(
        catalog, updates.select("item_id").distinct(), ["item_id"], "left_anti"
    )
    existing_items = (
        catalog.select("item_id").distinct().withColumn("origin", lit("replaced"))
    )
    upserted = lookup_join(
        updates.select(*LISTING_COLUMNS), existing_items, ["item_id"], "left"
    )
    return unchanged.selectExpr(*LISTING_COLUMNS, "'kept' AS origin").union(
        upserted.selectExpr(*LISTING_COLUMNS, "coalesce(origin, 'added') AS origin")
    )
