"""Mix sources to target weights with weighted fair queueing, using only Spark built-in functions.

Each source is a queue of its documents in pseudorandom order, repeated for several epochs. A document's virtual finish
time is the source's cumulative word count through that document, divided by the source's target. Sorting by finish
time and truncating at the budget gives a mix in which every prefix, not only the whole, has the target proportions.

Planning shuffles a few numbers per document and no text. Both running sums are computed in blocks, so a source of any
size is spread across all tasks, and the sources table is never collected. Texts are then shuffled directly to their
range partition of the sorted mix, and unselected texts are not shuffled at all.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartcast.llm.columns import WORD
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.ordered import BLOCK_COLUMN, number_rows, running_sums
from cartcast.sources.layout import shuffle_partitions
from cartcast.sources.store import materialize

# Weights keyed by source (unlisted sources get 0), or assigned round-robin to sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# The queue key wraps the source in a single-element array, which makes joins on it null-safe.
_ENTRY_KEYS = ["queue", "draw"]
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``takes`` has one row per selected entry and epoch (``lap``), with its word offset in the mix."""

    rows: DataFrame
    entries: DataFrame
    sources: DataFrame
    takes: DataFrame
    id_column: str

    def report(self) -> DataFrame:
        """Return each input row's id, ``source, size, source_size, target`` and words contributed (``taken``)."""
        repeats = self.takes.groupBy(*_ENTRY_KEYS).agg(count("*").alias("repeats"))
        entry_stats = lookup_join(
            self.entries.join(repeats, _ENTRY_KEYS, "left"), self.sources, ["queue"]
        )
        return entry_stats.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        ).select(
            col("draw.id").alias(self.id_column),
            col("queue")[0].alias("source"),
            "size",
            "source_size",
            "target",
            expr("size * coalesce(repeats, 0)").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, in mix order, once for each time they are selected.

        The mix is split into blocks of similar word count. Rows get their position after being shuffled to their block.
        """
        num_words = (self.takes.agg(F.max("position")).first()[0] or 0) + 1
        num_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(self.rows.sparkSession)
        selections = self.takes.withColumn(
            BLOCK_COLUMN, expr(f"position div {num_words // num_blocks + 1}")
        )
        combined = _route_to_blocks(self.rows, selections, num_blocks).unionByName(
            selections, allowMissingColumns=True
        )
        position = F.max("position").over(
            Window.partitionBy(BLOCK_COLUMN, "draw", "queue", "lap")
        )
        positioned = combined.repartitionByRange(BLOCK_COLUMN).withColumn(
            "position", position
        )
        return (
            positioned.filter("row IS NOT NULL AND position IS NOT NULL")
            .sortWithinPartitions("position")
            .select("row.*")
        )


def _route_to_blocks(
    rows: DataFrame, selections: DataFrame, num_blocks: int
) -> DataFrame:
    """Pair each row with every candidate ``lap`` and ``block``, without joining on the document keys.

    Within an epoch, a block covers a contiguous hash range of a queue, so the number of ranges scales with sources and
    blocks rather than documents. Ranges are bucketed by hash prefix, so each row is checked against only a few. If even
    the ranges are too large to broadcast, this falls back to a shuffle join.
    """
    bucket_bits = max(1, num_blocks.bit_length() - 3)
    bucket = xxhash64("queue", shiftright("draw.hash", 64 - bucket_bits)).alias("cell")
    bounds = F.min("draw.hash").alias("low"), F.max("draw.hash").alias("high")
    hash_ranges = materialize(
        selections.groupBy(bucket, "lap", BLOCK_COLUMN).agg(*bounds)
    )
    candidates = lookup_join(
        rows.select("*", bucket),
        hash_ranges,
        ["cell"],
        small=fits_broadcast(hash_ranges),
    )
    return candidates.filter("draw.hash BETWEEN low AND high").select(
        *rows.columns, "lap", BLOCK_COLUMN
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError(
            "give at least one weight, and none that is negative or not finite"
        )
    weight_array = lit([float(weight) for weight in values])
    if isinstance(weights, Mapping):
        keys = array(*(array(lit(source).cast("string")) for source in weights))
        return sources.withColumn(
            "weight", map_from_arrays(keys, weight_array)[col("queue")]
        ).fillna(0.0, "weight")
    numbered = number_rows(sources, [], [col("queue")[0].asc_nulls_last()], "number")
    weight_index = ((col("number") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("number")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap until no source exceeds its cap."""
    cap = (col("source_size") * max_repeats).cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _fair_queue(
    entries: DataFrame, sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    block_bits = shuffle_partitions(entries.sparkSession).bit_length() + 2
    non_empty = entries.filter("size > 0").select(
        *_ENTRY_KEYS,
        expr("size * copies AS words"),
        shiftright("draw.hash", 64 - block_bits).alias(BLOCK_COLUMN),
    )
    queued = running_sums(non_empty, ["queue"], ["draw"], {"queued": col("words")})
    finish_times = (
        lookup_join(queued, sources.filter("target > 0"), ["queue"])
        .withColumn("lap", explode(sequence(lit(0), lit(max_repeats - 1))))
        .selectExpr(
            *_ENTRY_KEYS,
            "lap",
            "words",
            "(lap * source_size + queued) / target AS finish",
        )
    )
    order = ["finish", *_ENTRY_KEYS]
    partitioned = materialize(
        finish_times.repartitionByRange(*order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )
    scheduled = running_sums(partitioned, [], order, {"served": col("words")})
    return scheduled.filter(col("served") <= budget).selectExpr(
        *_ENTRY_KEYS, "lap", "served - words AS position"
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of at most ``share`` times the total word count, using each document at most ``max_repeats`` times.

    Each source undershoots its target by less than one document, and leftover budget goes to the next documents by
    finish time. Documents are never truncated. The plan depends only on the rows and the seed; ties in finish time are
    broken by source. Null or empty texts have no words and are never selected. Null sources and null ids are treated as
    ordinary values. Rows with the same id, source and text are selected or dropped together. Other columns pass through
    regardless of their names, and empty input produces an empty mix.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError("share must not be negative, and max_repeats must be positive")
    queue_key = array(col(source_column).cast("string")).alias("queue")
    row_hash = xxhash64(lit(seed), id_column, text_column).alias("hash")
    sort_key = struct(row_hash, col(id_column).alias("id")).alias("draw")
    word_count = (
        coalesce(regexp_count(text_column, lit(WORD)), lit(0))
        .cast("long")
        .alias("size")
    )
    entries = materialize(
        documents.groupBy(queue_key, sort_key, word_count).agg(
            count("*").alias("copies")
        )
    )

    source_sizes = entries.groupBy("queue").agg(
        expr("sum(size * copies) AS source_size")
    )
    sources = materialize(_with_weights(source_sizes, weights))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(sources, budget, max_repeats)
    rows = documents.select(queue_key, sort_key, struct("*").alias("row"))
    return MixPlan(
        rows,
        entries,
        sources,
        materialize(_fair_queue(entries, sources, budget, max_repeats)),
        id_column,
    )
