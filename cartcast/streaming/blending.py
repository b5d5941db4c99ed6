"""Blend prediction files incrementally as scoring tasks finish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartcast.operators.blending import ENSEMBLE_MODELS, usable_predictions
from cartcast.operators.events import PAIR_KEY
from cartcast.sources.store import TableFolder
from cartcast.streaming.job import StreamJob, create_upsert_job


def _count_distinct_models_sql(models: Sequence[int]) -> str:
    """Build SQL that counts distinct models with 64-bit bitmasks, as streaming does not support ``count(DISTINCT)``."""
    bit_expr = "shiftleft(1L, int(model_no & 63))"
    word_indices = sorted({model // 64 for model in models})
    return " + ".join(
        f"bit_count(bit_or(if(shiftright(model_no, 6) = {i}, {bit_expr}, 0)))"
        for i in word_indices
    )


def blend_predictions(
    predictions: DataFrame, folder: TableFolder, models: Sequence[int] = ENSEMBLE_MODELS
) -> StreamJob:
    """Create a job that tracks how many models have scored each pair and, once all have, the blended score.

    The state per pair is a score sum and one bit per model.
    """
    blended_df = (
        usable_predictions(predictions, models)
        .groupBy(*PAIR_KEY)
        .agg(
            expr(f"{_count_distinct_models_sql(models)} AS model_count"),
            F.sum("score").alias("total"),
        )
        .selectExpr(
            *PAIR_KEY,
            "model_count",
            f"if(model_count = {len(models)}, total / {len(models)}, NULL) AS score",
        )
    )
    return create_upsert_job(blended_df, folder, PAIR_KEY)
