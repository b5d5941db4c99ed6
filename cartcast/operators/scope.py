"""Filter activity to the categories and items in the catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cartcast.operators.joins import fits_broadcast, lookup_join

# Column holding an item's listing count (null if unlisted) once this scope has already looked it up.
KNOWN_LISTINGS = "known_listings"


def _size_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, can_broadcast: bool
) -> DataFrame:
    """Use a broadcast join if ``can_broadcast``, which is based on row count, and a sort-merge join otherwise.

    The strategy must be explicit: Spark estimates size from the catalogue's compressed files, and would collect the
    lookup table for every join.
    """
    return lookup_join(
        df,
        lookup_df if can_broadcast else lookup_df.hint("merge"),
        [join_key],
        how,
        can_broadcast,
    )


class CatalogScope:
    """Category and item lookup tables for joining a catalogue to activity.

    An item offered in several locations has one row, a *listing*, per location. Item and pair counts are multiplied by
    the listing count, as the supplied models expect. With ``single_listing`` every item counts once.
    """

    def __init__(self, catalog: DataFrame, single_listing: bool = False):
        self.catalog = catalog
        self.categories = (
            catalog.select("category_id").filter("category_id IS NOT NULL").distinct()
        )
        listing_count = lit(1).cast("bigint") if single_listing else count("*")
        self.listings = (
            catalog.filter("item_id IS NOT NULL")
            .groupBy("item_id")
            .agg(listing_count.alias("listings"))
        )
        self._items_fit = fits_broadcast(catalog)
        self._categories_fit = self._items_fit or fits_broadcast(self.categories)

    def in_categories(self, df: DataFrame) -> DataFrame:
        """Keep rows whose category is in the catalogue, whether or not their item is."""
        return _size_aware_join(
            df, self.categories, "category_id", "left_semi", self._categories_fit
        )

    def flag_categories(self, df: DataFrame) -> DataFrame:
        """Add an ``in_category`` flag indicating whether each row's category is in the catalogue."""
        flags = self.categories.withColumn("in_category", lit(True))
        return _size_aware_join(
            df, flags, "category_id", "left", self._categories_fit
        ).fillna({"in_category": False})

    def with_listings(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each item's ``listings`` count. The default inner join drops items that are not in the catalogue."""
        return _size_aware_join(df, self.listings, "item_id", how, self._items_fit)

    def forget_unlisted(self, df: DataFrame, condition: str) -> DataFrame:
        """Null out unlisted item ids in rows matching ``condition``, so that they aggregate into fewer groups.

        Also adds ``KNOWN_LISTINGS`` to every row, so later ``on_items`` calls need not broadcast the items again.
        This is not worth an extra shuffle, so ``df`` is returned unchanged if the catalogue is too large to broadcast.
        """
        if not self._items_fit:
            return df
        item_id = expr(f"if(listings IS NULL AND {condition}, NULL, item_id)")
        masked = self.with_listings(df, "left").withColumn("item_id", item_id)
        return masked.selectExpr(*df.columns, f"listings AS {KNOWN_LISTINGS}")

    def on_items(self, df: DataFrame) -> DataFrame:
        """Keep rows whose category and item each appear somewhere in the catalogue, and add ``listings``."""
        if KNOWN_LISTINGS in df.columns:
            return self.in_categories(
                df.withColumnRenamed(KNOWN_LISTINGS, "listings").filter(
                    "listings IS NOT NULL"
                )
            )
        return self.with_listings(self.in_categories(df))

    def aggregate_categories(
        self, activity: DataFrame, keys: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate activity in catalogue categories by ``keys``, which must include the category.

        A small catalogue is applied as a filter before the shuffle; a large one is joined after aggregation. Streams
        are always filtered first, so their state has the same schema and only catalogue keys at any catalogue size.
        """
        if self._categories_fit or activity.isStreaming:
            return self.in_categories(activity).groupBy(*keys).agg(*measures)
        return self.in_categories(activity.groupBy(*keys).agg(*measures))

    def aggregate_items(
        self, activity: DataFrame, keys: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate activity on catalogue items by ``keys``, which must include the item, and add ``listings``.

        The join runs before or after the aggregation, as in ``aggregate_categories``.
        """
        if self._items_fit or activity.isStreaming:
            return (
                self.on_items(activity)
                .groupBy(*keys)
                .agg(*measures, F.max("listings").alias("listings"))
            )
        return self.with_listings(
            self.in_categories(activity).groupBy(*keys).agg(*measures)
        )
