"""Partitioning helpers that control task parallelism and output file sizes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

_MIN_ROWS_PER_RANGE = 50_000
_MAX_ROWS_PER_RANGE = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, requested_partitions: int) -> int:
    """Return ``requested_partitions``, raised to the default parallelism and capped at the shuffle partition count."""
    return min(
        max(requested_partitions, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def repartition_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition a narrow DataFrame by ``columns``, scaling the partition count to bound the rows per task.

    The input is counted and sampled before the shuffle, so it should be cheap to read.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(row_count // _MIN_ROWS_PER_RANGE, cores),
        math.ceil(row_count / _MAX_ROWS_PER_RANGE),
    )
    return df.repartitionByRange(num_partitions, *columns)


def rebalance_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Rebalance by ``columns`` to write fewer, evenly sized files. Spark splits skewed keys across several tasks."""
    return df.hint("rebalance", *columns)
