"""Score feature vectors with tree models and apply the first stage of the cascade.

Models are kept out of the query plan: thousands of splits expressed as SQL would take longer to plan and compile than
to run. Rows are scored in Arrow batches instead, with all models evaluated in one pass and without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cartcast.functions.trees import batch_columns, batch_tree
from cartcast.operators.events import ID_COLUMNS, PAIR_KEY
from cartcast.sources.models import Ensemble


def score_models(
    vectors: DataFrame,
    ensemble: Ensemble,
    keep_columns: Sequence[str] = tuple(ID_COLUMNS),
) -> DataFrame:
    """Return ``keep_columns``, the per-model ``scores`` in ensemble order, and their mean as ``score``."""
    models = [
        (model.base_score, [batch_tree(tree) for tree in model.trees])
        for model in ensemble.models.values()
    ]
    num_features = len(ensemble.manifest)
    passthrough = list(keep_columns)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch_columns(batch["features"], num_features)
            scores = [
                sum((tree(columns) for tree in trees), np.full(len(batch), base_score))
                for base_score, trees in models
            ]
            scores_by_row = pa.FixedSizeListArray.from_arrays(
                np.stack(scores, axis=1).ravel(), len(models)
            )
            score_arrays = [
                scores_by_row.cast(pa.list_(pa.float64())),
                sum(scores) / len(models),
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough), *score_arrays],
                [*passthrough, "scores", "score"],
            )

    schema = StructType([vectors.schema[name] for name in passthrough])
    schema.add("scores", ArrayType(DoubleType())).add("score", DoubleType())
    return vectors.select(*dict.fromkeys([*passthrough, "features"])).mapInArrow(
        score_batches, schema
    )


def ensemble_mean(
    vectors: DataFrame,
    ensemble: Ensemble,
    keep_columns: Sequence[str] = tuple(ID_COLUMNS),
) -> DataFrame:
    """Return ``keep_columns`` and the mean model score as ``score``."""
    return score_models(vectors, ensemble, keep_columns).drop("scores")


def filter_by_score(scored: DataFrame, threshold: float) -> DataFrame:
    """Keep rows that score strictly above ``threshold``."""
    return scored.filter(f"score > {float(threshold)!r}D AND NOT isnan(score)")


def cascade_prefilter(
    vectors: DataFrame, prefilter: Ensemble, threshold: float
) -> DataFrame:
    """Keep rows whose mean prefilter ``score`` exceeds ``threshold``, preserving all input columns."""
    return filter_by_score(
        ensemble_mean(vectors, prefilter, vectors.columns), threshold
    )


def unpivot_model_scores(
    scored: DataFrame,
    model_numbers: Iterable[int],
    keep_columns: Sequence[str] = tuple(PAIR_KEY),
) -> DataFrame:
    """Unpivot ``score_models`` output to one row per model with ``model_no``, ``keep_columns`` and ``score``."""
    model_literals = ", ".join(f"{model_no}L" for model_no in model_numbers)
    exploded = scored.selectExpr(*keep_columns, "posexplode(scores) AS (place, score)")
    return exploded.selectExpr(
        f"array({model_literals})[place] AS model_no", *keep_columns, "score"
    )


def model_predictions(
    vectors: DataFrame,
    ensemble: Ensemble,
    keep_columns: Sequence[str] = tuple(PAIR_KEY),
) -> DataFrame:
    """Return one row per vector and model with ``model_no``, ``keep_columns`` and ``score``."""
    return unpivot_model_scores(
        score_models(vectors, ensemble, keep_columns), ensemble.models, keep_columns
    )


def ensemble_spread(
    vectors: DataFrame, ensemble: Ensemble, prefilter: Sequence[int]
) -> DataFrame:
    """Return each pair's mean, min, max and stddev across all models, and its mean across the ``prefilter`` models."""
    model_numbers = list(ensemble.models)
    prefilter_sum = " + ".join(
        f"scores[{model_numbers.index(model_no)}]" for model_no in prefilter
    )
    sum_squared_deviations = (
        "aggregate(scores, 0D, (total, one) -> total + (one - score) * (one - score))"
    )
    return score_models(vectors, ensemble, PAIR_KEY).selectExpr(
        *PAIR_KEY,
        "score",
        f"({prefilter_sum}) / {len(prefilter)} AS prefilter_score",
        "array_min(scores) AS min_score",
        "array_max(scores) AS max_score",
        f"sqrt({sum_squared_deviations} / {len(model_numbers)}) AS score_stddev",
    )
