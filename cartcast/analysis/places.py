"""Proximity of item locations to a user's last known location. A longer common geohash prefix means closer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cartcast.operators.events import PAIR_KEY
from cartcast.operators.joins import lookup_join

GEOHASH_LENGTH = 7

_VALID_GEOHASH_PATTERN = rf"\A[a-z0-9]{{{GEOHASH_LENGTH}}}\z"
_PREFIX_LENGTHS_EXPR = f"sequence(1, {GEOHASH_LENGTH})"


def latest_user_geohashes(events: DataFrame) -> DataFrame:
    """Return each user's latest valid geohash, breaking ties within an hour by the smallest geohash."""
    sort_key = expr("struct(TIMESTAMP_NTZ '1970-01-01' - ts AS age, user_geohash)")
    geotagged_events = events.filter(col("user_geohash").rlike(_VALID_GEOHASH_PATTERN))
    return geotagged_events.groupBy("user_id").agg(
        F.min(sort_key)["user_geohash"].alias("user_geohash")
    )


def candidate_geo_proximity(
    candidates: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each candidate's user geohash, item location count and longest common geohash prefix length.

    Joining on the user's seven geohash prefixes avoids fanning out to every location of a widely listed item.
    """
    locations = (
        catalog.filter(col("item_geohash").rlike(_VALID_GEOHASH_PATTERN))
        .select("item_id", "item_geohash")
        .distinct()
    )
    location_counts = locations.groupBy("item_id").agg(count("*").alias("place_count"))
    item_prefixes = (
        locations.selectExpr("*", f"explode({_PREFIX_LENGTHS_EXPR}) AS matched")
        .selectExpr("item_id", "left(item_geohash, matched) AS prefix", "matched")
        .distinct()
    )
    candidate_geohashes = lookup_join(
        candidates, latest_user_geohashes(events), ["user_id"], "left"
    )
    candidate_prefixes = (
        lookup_join(candidate_geohashes, location_counts, ["item_id"], "left")
        .selectExpr(
            "*",
            f"explode_outer(if(user_geohash IS NOT NULL AND place_count > 0, {_PREFIX_LENGTHS_EXPR}, NULL)) AS length",
        )
        .withColumn("prefix", expr("left(user_geohash, length)"))
    )
    return (
        lookup_join(candidate_prefixes, item_prefixes, ["item_id", "prefix"], "left")
        .groupBy(*PAIR_KEY, "user_geohash")
        .agg(
            expr("coalesce(max(place_count), 0) AS place_count"),
            expr(
                "max(if(prefix IS NULL, NULL, coalesce(matched, 0))) AS shared_length"
            ),
        )
    )
