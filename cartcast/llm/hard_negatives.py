"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantized to integers so that scores are exact and ties are deterministic across machines. Two exact
searches then run over all rows (see ``score_windows``): one for each anchor's positives, and one for the negatives in
each positive's score window. The cost is O(anchors * rows) before pruning by angular bounds. Pruning is effective for
clustered vectors, but saves little when vectors are spread uniformly over many dimensions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from cartcast.llm.score_windows import MAX_NORM, MAX_SCORE, WindowSearch, with_angles
from cartcast.sources.layout import task_count
from cartcast.sources.store import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives and negatives to mine, and the negative score range as percentages of the positive's score.

    Rows above ``high_percent`` are likely mislabeled positives, and rows below ``low_percent`` are too easy to be
    useful for training. Each component ``x`` is quantized to ``floor(scale * x)``. A task receives about
    ``tile_numbers`` values from each side of the search (anchors and candidates).
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    references: int = 32
    tile_numbers: int = 3_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.references,
                self.tile_numbers,
            )
            < 1
        ):
            raise ValueError("all counts, and the scale, must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must be in order, from 0 to 100")


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Quantize ``vector`` to integers, add its ``norm`` and drop invalid rows."""
    in_range = forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < MAX_NORM))
    quantized = when(in_range, transform("vector", lambda x: floor(x * scale)))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return (
        df.dropna()
        .withColumn("vector", quantized)
        .withColumn("norm", norm)
        .filter(col("norm") < MAX_NORM)
    )


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's score windows as ``row, lows, highs``, in positive rank order, padded with empty windows."""

    def build_bounds(rounding_fn: str, percent: int, fill_value: int) -> Column:
        bound_sql = f"bigint({rounding_fn}(CAST(get(scores, n) AS DECIMAL(19)) * {percent} * 0.01BD))"
        return expr(
            f"transform(sequence(0, {config.positives - 1}), n -> coalesce({bound_sql}, {fill_value}))"
        )

    scores = sort_array(collect_list("score"), asc=False).alias("scores")
    lows = build_bounds("ceil", config.low_percent, 1)
    highs = build_bounds("floor", config.high_percent, 0)
    anchor_scores = positives.groupBy(col("anchor").alias("row")).agg(scores)
    return anchor_scores.select("row", lows.alias("lows"), highs.alias("highs"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchor rows.

    An anchor's positives are the top-scoring other rows with the same label. Each positive is paired with the
    top-scoring rows with a different label inside its score window (bounds inclusive), ranked from 1 by descending
    score and then ascending id. A positive with a score below zero has an empty window.

    A row is dropped if its id, label or vector is null, if a component is null or non-finite, or if the norm of its
    quantized vector reaches 2**31, where scores could overflow 64 bits. Only vectors of the same dimension are
    compared; zero and empty vectors score 0. Rows are not deduplicated, so duplicates are positives of each other.
    Other columns are ignored. The result is empty if there are no rows or no anchors.
    """
    input_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("string").alias("label"),
        col(vector_column).cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    quantized = materialize(
        _quantize_vectors(input_df, config.scale).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rows = materialize(with_angles(quantized, config.references))
    anchors = rows.filter("is_anchor")

    values_per_row = size("vector") + config.references
    totals = rows.agg(
        F.sum(when(col("is_anchor"), values_per_row)), F.sum(values_per_row)
    ).first()
    anchor_tiles, row_tiles = (
        math.ceil((total or 1) / config.tile_numbers) for total in totals
    )
    row_tiles = max(row_tiles, task_count(rows.sparkSession, row_tiles))

    unbounded = anchors.withColumns(
        {"lows": lit([-MAX_SCORE]), "highs": lit([MAX_SCORE])}
    )
    positives = materialize(
        WindowSearch(same_label=True, keep=config.positives).run(
            unbounded, rows, anchor_tiles, row_tiles
        )
    )
    windowed = anchors.join(_build_score_windows(positives, config), "row")
    negatives = WindowSearch(same_label=False, keep=config.negatives).run(
        windowed, rows, anchor_tiles, row_tiles
    )

    pairs = positives.selectExpr(
        "anchor", "place - 1 AS window", "id AS positive_id", "score AS positive_score"
    )
    pairs = pairs.join(anchors.selectExpr("row AS anchor", "id AS anchor_id"), "anchor")
    return negatives.join(pairs, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
