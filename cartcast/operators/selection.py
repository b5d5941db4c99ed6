"""Find the score threshold that best matches an output budget and select the pairs above it."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from cartcast.operators.events import PAIR_KEY
from cartcast.operators.scoring import filter_by_score

# An absolute number of pairs, or a fraction of all scored pairs.
Budget = int | Fraction


class EmptySelectionError(RuntimeError):
    """Raised when no pair scores above the threshold, so there is no result to write."""


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds ``i / denominator`` for ``i`` in ``range(first, stop)``."""

    first: int = 500
    stop: int = 2500
    denominator: int = 500

    def last_exceeded(self, score: str) -> str:
        """Return SQL for the highest grid index whose threshold is strictly below ``score``, or ``first - 1`` if none.

        Rounding ``score * denominator`` up puts scores equal to a threshold in the wrong bucket, so the nearest grid
        point is found first and then compared with the score.
        """
        nearest_index = f"floor(least(greatest({score} * {self.denominator} + 0.5D, {self.first}), {self.stop - 1}))"
        return f"int({nearest_index} - if({score} > {nearest_index} / {self.denominator}, 0, 1))"


class Cutoff(NamedTuple):
    threshold: float
    selected: int

    def apply(self, scores: DataFrame) -> DataFrame:
        """Return the pairs above the threshold. Tied scores are either all kept or all dropped."""
        return filter_by_score(scores, self.threshold).select(
            *PAIR_KEY, "score", lit(self.threshold).alias("threshold")
        )


def sum_above_thresholds(
    scores: DataFrame, grid: ThresholdGrid, measures: Mapping[str, str]
) -> DataFrame:
    """For each ``grid_no`` and ``threshold``, sum each measure over the rows that score strictly above it.

    ``<name>_total`` is the sum over all rows. A histogram is built in one pass, so the window functions run over the
    grid rather than the input rows.
    """
    bucketed = scores.filter("NOT isnan(score) AND score IS NOT NULL").selectExpr(
        f"{grid.last_exceeded('score')} AS grid_no",
        *(f"bigint({sql}) AS {name}" for name, sql in measures.items()),
    )
    empty_buckets = scores.sparkSession.range(
        grid.first, grid.stop, numPartitions=1
    ).selectExpr("int(id) AS grid_no", *(f"0L AS {name}" for name in measures))
    histogram = (
        bucketed.union(empty_buckets)
        .groupBy("grid_no")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return histogram.select(
        "grid_no",
        (col("grid_no") / grid.denominator).alias("threshold"),
        *(
            F.sum(name).over(Window.orderBy(desc("grid_no"))).alias(name)
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
            for name in measures
        ),
    ).filter(col("grid_no") >= grid.first)


def threshold_curve(
    scores: DataFrame, budget: Budget, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return the number of pairs ``selected`` at each threshold and its absolute ``gap`` to the budget.

    ``is_best`` marks the threshold with the smallest gap, breaking ties by the lowest threshold.
    """
    is_fraction = isinstance(budget, Fraction)
    target = (
        f"selected_total * {budget.numerator} DIV {budget.denominator}"
        if is_fraction
        else f"{budget}L"
    )
    return (
        sum_above_thresholds(scores, grid, {"selected": "1"})
        .selectExpr(
            "grid_no", "threshold", "selected", f"abs(selected - {target}) AS gap"
        )
        .withColumn("is_best", row_number().over(Window.orderBy("gap", "grid_no")) == 1)
    )


def find_best_threshold(
    scores: DataFrame, budget: Budget, grid: ThresholdGrid = ThresholdGrid()
) -> Cutoff:
    (best,) = (
        threshold_curve(scores, budget, grid)
        .filter("is_best")
        .select(*Cutoff._fields)
        .collect()
    )
    return Cutoff(*best)


def select_by_budget(
    scores: DataFrame, budget: Budget, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return the pairs above the best threshold, if any. ``scores`` is read twice, so pass a materialized table."""
    return find_best_threshold(scores, budget, grid).apply(scores)
