"""Joins that handle data skew, where one user, item or category accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

# Maximum number of rows to broadcast, assuming a few numeric columns per row. The default corresponds to about 100 MB,
# or 5% of the driver heap if that is smaller.
BROADCAST_ROWS_SETTING = "spark.cartcast.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000
_HEAP_BYTES_PER_ROW = 1000
_BASELINE_ROW_WIDTH = 4

_NOOP_COALESCE_PARTITIONS = 1_000_000
_STREAM_SALT_BUCKETS = 16


def _broadcast_limit(spark: SparkSession) -> int:
    if (configured_limit := spark.conf.get(BROADCAST_ROWS_SETTING, None)) is not None:
        return int(configured_limit)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(_DEFAULT_BROADCAST_ROWS, heap_bytes // _HEAP_BYTES_PER_ROW)


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a numeric table is small enough to broadcast, scaling its row count by its width.

    Runs a count unless ``row_count`` provides an upper bound, because even a small file can hold many rows.
    """
    limit = _broadcast_limit(df.sparkSession)
    return (df.count() if row_count is None else row_count) * math.ceil(
        len(df.columns) / _BASELINE_ROW_WIDTH
    ) <= limit


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Prevent downstream reuse of the partitioning. No data moves, since ``coalesce`` never adds partitions."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    salted_facts = fact_df.withColumn(
        "salt", pmod(F.hash("*"), lit(_STREAM_SALT_BUCKETS))
    )
    replicated_lookup = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``lookup_df`` with one or a few rows per join key.

    ``small`` broadcasts the lookup table, so set it only after checking the table's size. Otherwise Spark picks the
    join strategy by size. In a shuffle join, adaptive query execution (AQE) splits skewed partitions, but only if both
    sides read directly from the join's own shuffles and no downstream operator reuses its partitioning. This function
    preserves that plan shape. Streaming queries do not support AQE, so their keys are salted instead.
    """
    if small:
        return fact_df.join(broadcast(lookup_df), list(on), how)
    if fact_df.isStreaming:
        return _salted_join(fact_df, lookup_df, on, how)
    return _clear_output_partitioning(
        _clear_output_partitioning(fact_df).join(
            _clear_output_partitioning(lookup_df), list(on), how
        )
    )
