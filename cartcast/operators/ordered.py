"""Ordered window operations on groups that may be too large for a single task.

A standard window sorts an entire group in one task. Here each group is split into *blocks*: contiguous ranges of its
sort order. Blocks are processed independently, and only their totals are accumulated sequentially.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from cartcast.operators.joins import lookup_join
from cartcast.sources.layout import shuffle_partitions
from cartcast.sources.store import materialize

BLOCK_COLUMN = "block"


def magnitude_block(value: str, blocks_per_doubling: int) -> Column:
    """Return a log-scale block number that is non-decreasing in ``value``, which must be finite."""
    log_bucket_sql = f"floor((log2(abs({value})) + 1100) * {blocks_per_doubling})"
    return expr(f"if({value} = 0, 0, CAST(sign({value}) AS BIGINT) * {log_bucket_sql})")


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    ``df`` must have a ``block`` column that is non-decreasing when sorted by ``order_by``. The input is read twice.
    """
    keys = [*group_by, BLOCK_COLUMN]
    block_totals = df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*group_by)
    offsets = block_totals.select(
        *keys,
        *(
            (F.sum(name).over(group_window.orderBy(BLOCK_COLUMN)) - col(name)).alias(
                f"{name}_offset"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_running_sums = df.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    return (
        block_running_sums.join(offsets, keys)
        .withColumns({name: col(name) + col(f"{name}_offset") for name in measures})
        .drop(BLOCK_COLUMN, *(f"{name}_offset" for name in measures))
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number`` within each group. ``order_by`` must define a unique ordering.

    Blocks are range partitions of roughly equal size, materialized once.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )
    return running_sums(partitioned, group_by, order_by, {output_col: lit(1)}).select(
        *df.columns, output_col
    )


def seeded_shuffle(
    df: DataFrame, keys: Sequence[str], seed: int, output_col: str
) -> DataFrame:
    """Sort rows with unique ``keys`` into a pseudo-random order and add their 0-based position as ``output_col``.

    The order depends only on the keys and the seed. ``df`` is read more than once.
    """
    block_bits = shuffle_partitions(df.sparkSession).bit_length() + 3
    hashed = df.withColumn("draw", xxhash64(lit(seed), *keys))
    hashed = hashed.withColumn(BLOCK_COLUMN, shiftright("draw", 64 - block_bits))
    block_offset = F.sum("count").over(Window.orderBy(BLOCK_COLUMN)) - col("count")
    offsets = (
        hashed.groupBy(BLOCK_COLUMN)
        .count()
        .select(BLOCK_COLUMN, block_offset.alias("start"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy("draw", *keys)
    )
    ordered = hashed.repartitionByRange(BLOCK_COLUMN).withColumn(
        output_col, block_row_number
    )
    # There are at most 16 blocks per partition, and broadcasting their offsets preserves the row order.
    joined = lookup_join(ordered, offsets, [BLOCK_COLUMN], small=True)
    return joined.selectExpr(*df.columns, f"start + {output_col} - 1 AS {output_col}")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in each task before the
    shuffle, so even skewed groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
