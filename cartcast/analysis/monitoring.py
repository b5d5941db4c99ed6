"""Feature distribution and drift monitoring across all candidates."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from cartcast.operators.features import FEATURES, USER_ITEM
from cartcast.operators.matrix import FeatureTables, vector
from cartcast.operators.ordered import BLOCK_COLUMN, magnitude_block, running_sums
from cartcast.operators.replay import AS_OF_COLUMN
from cartcast.sources.parameters import create_local_df
from cartcast.sources.store import materialize

# There are 2**23 floats between consecutive powers of two, so a bucket holds at most about 200,000 distinct values.
_BUCKETS_PER_DOUBLING = 64


def _weighted_values(tables: FeatureTables, candidates: DataFrame) -> DataFrame:
    """Unpivot to ``slot, value, weight``: ``weight`` candidates have this nullable value for ``FEATURES[slot]``."""
    grain_dfs = []
    for grain, table in tables.items():
        packed = table.selectExpr(
            *grain.keys, f"{vector(grain.features, 'DOUBLE')} AS packed"
        )
        if grain is USER_ITEM:
            weighted = packed.selectExpr("packed", "1L AS weight")
        else:
            candidate_counts = candidates.groupBy(*grain.keys).agg(
                count("*").alias("weight")
            )
            weighted = candidate_counts.join(packed, list(grain.keys), "left")
        values = f"coalesce(packed, array_repeat(double(NULL), {len(grain.features)})) AS packed"
        grain_dfs.append(
            weighted.selectExpr(
                f"{FEATURES.index(grain.features[0])} AS first_slot", values, "weight"
            )
        )
    exploded = reduce(DataFrame.union, grain_dfs).selectExpr(
        "first_slot", "weight", "posexplode(packed) AS (place, value)"
    )
    return exploded.selectExpr("first_slot + place AS slot", "value", "weight")


def _join_feature_names(stats: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with the feature name, returning a row for every feature even if there are no candidates."""
    features = create_local_df(
        stats.sparkSession, list(enumerate(feature_names)), "slot INT, feature STRING"
    )
    return features.join(stats, "slot", "left").drop("slot")


def feature_column_stats(tables: FeatureTables, candidates: DataFrame) -> DataFrame:
    """Compute counts, range and mean for each of the 502 features, to detect empty, constant or out-of-range columns.

    User and item features count once per candidate. To avoid joining the full feature matrix, each feature table is
    read once and its rows are weighted by their candidate count.
    """
    stats = (
        _weighted_values(tables, candidates)
        .groupBy("slot")
        .agg(
            expr("sum(if(value IS NULL, 0, weight)) AS filled"),
            expr("sum(if(value IS NULL, weight, 0)) AS null_count"),
            expr("sum(if(value = 0, weight, 0)) AS zero_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(
                "try_divide(sum(value * weight), sum(if(value IS NULL, 0, weight))) AS mean_value"
            ),
        )
    )
    return _join_feature_names(stats, FEATURES).fillna(
        0, ["filled", "null_count", "zero_count"]
    )


def feature_drift(
    vectors: DataFrame, feature_names: Sequence[str], train_day: date, test_day: date
) -> DataFrame:
    """Compare each feature across two ``as_of`` dates by null rate, mean and exact Kolmogorov-Smirnov distance."""
    splits = {"train": train_day, "test": test_day}
    value_counts = materialize(
        vectors.selectExpr(AS_OF_COLUMN, "posexplode(features) AS (slot, value)")
        .groupBy("slot", "value")
        .agg(
            *(
                expr(f"count_if({AS_OF_COLUMN} = DATE '{as_of}') AS {split}")
                for split, as_of in splits.items()
            )
        )
    )
    summary = value_counts.groupBy("slot").agg(
        *(
            expr(
                f"try_divide(sum(if(value IS NULL, {split}, 0)), sum({split})) AS {split}_null_share"
            )
            for split in splits
        ),
        *(
            expr(
                f"try_divide(sum(double(value) * {split}), sum(if(value IS NULL, 0, {split}))) AS {split}_mean"
            )
            for split in splits
        ),
    )
    bucketed = value_counts.filter("value IS NOT NULL").withColumn(
        BLOCK_COLUMN, magnitude_block("value", _BUCKETS_PER_DOUBLING)
    )
    cumulative_counts = running_sums(
        bucketed,
        ["slot"],
        ["value"],
        {f"{split}_up_to": col(split) for split in splits},
    )
    cdf_diff = " - ".join(
        f"try_divide({split}_up_to, {split}_up_to_total)" for split in splits
    )
    distances = cumulative_counts.groupBy("slot").agg(
        expr(f"max(abs({cdf_diff})) AS ks_distance")
    )
    return _join_feature_names(summary.join(distances, "slot", "left"), feature_names)


def feature_quantiles(
    vectors: DataFrame, feature_names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate the nine deciles of each feature, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    quantiles = (
        vectors.selectExpr("posexplode(features) AS (slot, value)")
        .groupBy("slot")
        .agg(
            count("value").alias("filled"),
            percentile_approx("value", probabilities, accuracy).alias("deciles"),
        )
    )
    return (
        _join_feature_names(quantiles, feature_names)
        .withColumn("decile", expr("explode(sequence(1, 9))"))
        .selectExpr(
            "feature",
            "decile",
            "coalesce(filled, 0) AS filled",
            "get(deciles, decile - 1) AS quantile_value",
        )
    )
