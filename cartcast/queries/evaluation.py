"""Queries that evaluate runs and their settings against actual purchases on the prediction day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import evaluation, shortlists, tuning
from cartcast.concurrency import run_concurrently
from cartcast.functions.decay import Decay
from cartcast.operators.events import PAIR_KEY
from cartcast.operators.labels import with_label
from cartcast.operators.selection import find_best_threshold, select_by_budget
from cartcast.plans.nightly import (
    Cascade,
    SingleModel,
    cascade_scores,
    single_model_scores,
)
from cartcast.queries import PREDICTION_DAY, prediction_day
from cartcast.queries.selection import ensemble_scores
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble
from cartcast.sources.store import materialize


def evaluate_selected_pairs(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute precision, recall and F1 for both runs, with open carts and all candidates as baselines."""
    day = prediction_day(spark, data_dir, as_of)
    models = load_ensemble(day.inputs, [*Cascade.models, SingleModel.model])
    vectors = materialize(day.vectors(models.manifest))

    def select_pairs(scores: DataFrame, run: Cascade | SingleModel) -> DataFrame:
        return select_by_budget(materialize(scores), run.budget, run.grid)

    cascade_pairs, single_model_pairs = run_concurrently(
        spark,
        lambda: select_pairs(cascade_scores(vectors, models), Cascade()),
        lambda: select_pairs(single_model_scores(vectors, models), SingleModel()),
    )
    selections = {
        "cascade": cascade_pairs,
        "single_model": single_model_pairs,
        "open_carts": shortlists.open_carts(day.recent(), day.scope, as_of),
        "all_candidates": vectors,
    }
    return evaluation.evaluate_selections(selections, day.purchases())


def purchase_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Report whether the cascade selected each of the day's purchases, or which stage filtered it out."""
    day = prediction_day(spark, data_dir, as_of)
    scores = materialize(
        ensemble_scores(spark, data_dir, as_of).select(
            *PAIR_KEY, "prefilter_score", "score"
        )
    )
    cutoff = find_best_threshold(
        scores.filter(scores.prefilter_score > Cascade.gate),
        Cascade.budget,
        Cascade.grid,
    )
    return evaluation.purchase_outcomes(
        day.purchases(), day.activity, scores, Cascade.gate, cutoff.threshold
    )


def candidate_recall_by_window(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute pair counts and purchase recall for candidate windows of one to ten days."""
    day = prediction_day(spark, data_dir, as_of)
    return evaluation.candidate_recall_by_window(
        day.recent(10), day.scope, as_of, day.purchases(), longest=10
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute the cascade's precision, recall and F1 at every threshold."""
    day = prediction_day(spark, data_dir, as_of)
    ensemble = load_ensemble(day.inputs, Cascade.models)
    return evaluation.precision_recall_curve(
        cascade_scores(day.vectors(ensemble.manifest), ensemble), day.purchases()
    )


def backtest_models(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compute each supplied model's ROC AUC on the prediction day and the day before."""
    day = prediction_day(spark, data_dir, as_of)
    models = load_ensemble(day.inputs)
    dates = [day.previous().as_of, as_of]
    return evaluation.backtest_models(
        day.labelled_vectors(models.manifest, len(dates)), models, dates
    )


def cascade_gate_loss(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compare the savings and losses of prefilter thresholds from 1 to 3, in steps of 0.25."""
    labelled = with_label(
        ensemble_scores(spark, data_dir, as_of),
        prediction_day(spark, data_dir, as_of).bought(),
    )
    return tuning.cascade_gate_loss(labelled, {step: step / 4 for step in range(4, 13)})


def choose_prefilter_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five models that together best approximate the full ensemble."""
    return tuning.choose_prefilter_models(Inputs(spark, data_dir).predictions)


def feature_knockout_importance(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Measure each feature's importance to the standalone model by ablation."""
    day = prediction_day(spark, data_dir, as_of)
    model = load_ensemble(day.inputs, [SingleModel.model])
    return tuning.ablation_importance(
        day.vectors(model.manifest), model, SingleModel.model, SingleModel.gate
    )


def tune_decay_coefficient(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Compare two windows and four decay coefficients by how well decayed activity alone ranks purchases."""
    day = prediction_day(spark, data_dir, as_of)
    decays = [Decay(days, coefficient) for days in (5, 10) for coefficient in range(4)]
    return tuning.compare_decays(day.recent(10), day.scope, as_of, day.bought(), decays)
