"""Calibration of scores to purchase probabilities using isotonic regression."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from cartcast.operators.joins import lookup_join
from cartcast.sources.parameters import create_local_df, collect_parameter_rows


def fit_calibration(labelled_scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function to the labels and return one ``from_score, probability`` row per step.

    The steps are collected to the driver. Their probabilities are distinct fractions whose denominators sum to at most
    the number of pairs, so n pairs yield at most about ``n ** (2 / 3)`` steps: a million for a billion pairs.
    """
    points = labelled_scores.groupBy("score").agg(
        avg("label").alias("rate"), count("*").alias("pairs")
    )
    model = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="pairs"
    ).fit(points)
    steps: list[tuple[float, float]] = []
    for score, probability in zip(
        model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    ):
        if not steps or probability > steps[-1][1]:
            steps.append((score, min(probability, 1.0)))
    return create_local_df(
        labelled_scores.sparkSession, steps, "from_score DOUBLE, probability DOUBLE"
    )


def apply_calibration(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the ``probability`` of the last step starting at or below each score, falling back to the first step."""
    steps = sorted(collect_parameter_rows(calibration))
    if not steps:
        return scores.withColumn("probability", lit(None).cast("double"))
    bounds, probabilities = zip(*steps)
    bucketed = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="score", outputCol="step"
    ).transform(scores)
    lookup_rows = [
        (float(step), value)
        for step, value in enumerate([probabilities[0], *probabilities])
    ]
    lookup = create_local_df(
        scores.sparkSession, lookup_rows, "step DOUBLE, probability DOUBLE"
    )
    return lookup_join(bucketed, lookup, ["step"], "left", small=True).select(
        *scores.columns, "probability"
    )
