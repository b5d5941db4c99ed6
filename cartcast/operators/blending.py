"""Blend an ensemble of models by averaging their predictions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.events import PAIR_KEY

ENSEMBLE_MODELS = range(50)

VALID_PREDICTION_FILTER = "(user_id IS NOT NULL AND item_id IS NOT NULL AND score > double('-inf') AND score < double('inf'))"


def union_predictions(tables: Mapping[int, DataFrame]) -> DataFrame:
    """Union the per-model ``user_id, item_id, score`` tables, tagging each row with its ``model_no``."""
    tagged = (
        table.selectExpr(
            f"{model_no}L AS model_no", *PAIR_KEY, "double(score) AS score"
        )
        for model_no, table in tables.items()
    )
    return reduce(DataFrame.union, tagged)


def filter_by_models(predictions: DataFrame, models: Sequence[int]) -> DataFrame:
    return predictions.filter(f"model_no IN ({', '.join(map(str, models))})")


def usable_predictions(
    predictions: DataFrame, models: Sequence[int] = ENSEMBLE_MODELS
) -> DataFrame:
    """Return the predictions from ``models`` that have non-null user and item ids and a finite score."""
    return filter_by_models(predictions, models).filter(VALID_PREDICTION_FILTER)


def blend(predictions: DataFrame, models: Sequence[int] = ENSEMBLE_MODELS) -> DataFrame:
    """Compute each user-item pair's ``score`` as the sum of its valid scores divided by the number of models.

    A missing prediction therefore counts as 0, and a duplicated one counts twice.
    """
    return (
        usable_predictions(predictions, models)
        .groupBy(*PAIR_KEY)
        .agg((F.sum("score") / len(models)).alias("score"))
    )


def require_models(
    predictions: DataFrame, models: Sequence[int] = ENSEMBLE_MODELS
) -> None:
    """Raise ``ValueError`` if any model has no predictions, since every blended score would be too low."""
    present = (
        filter_by_models(predictions, models).select("model_no").distinct().collect()
    )
    missing = sorted(set(models) - {row.model_no for row in present})
    if missing:
        raise ValueError(f"no predictions from models {missing}")
