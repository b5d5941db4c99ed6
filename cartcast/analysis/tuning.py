"""Analyses for tuning the gate threshold, prefilter models, feature manifest and time decay."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from cartcast.analysis.evaluation import roc_auc
from cartcast.functions.decay import Decay
from cartcast.functions.time import age_days
from cartcast.functions.trees import batch_columns, batch_tree, iter_splits
from cartcast.operators.blending import ENSEMBLE_MODELS, usable_predictions
from cartcast.operators.candidates import CANDIDATE_DAYS
from cartcast.operators.events import PAIR_KEY, filter_trailing_window
from cartcast.operators.labels import with_label
from cartcast.operators.ordered import top_n_per_group
from cartcast.operators.scope import CatalogScope
from cartcast.sources.models import Ensemble
from cartcast.sources.parameters import create_local_df
from cartcast.sources.store import materialize


def cascade_gate_loss(
    labelled_scores: DataFrame, gates: Mapping[int, float]
) -> DataFrame:
    """Count the prefilter's survivors, false negatives (``lost``) and false positives (``sunk``) for each gate.

    The input must have a ``prefilter_score``, the full ensemble's ``score`` and a ``label``.
    """

    def build_metrics_expr(gate_no: int, gate: float) -> str:
        passes_prefilter = f"prefilter_score > {float(gate)}D"
        passes_ensemble = f"score > {float(gate)}D"
        return f"""struct({gate_no} AS gate_no, {float(gate)}D AS gate,
                          count_if({passes_prefilter}) AS survivors,
                          count_if(NOT {passes_prefilter} AND {passes_ensemble}) AS lost,
                          count_if({passes_prefilter} AND NOT {passes_ensemble}) AS sunk,
                          count_if({passes_prefilter} AND label = 1) AS bought_kept,
                          count_if(NOT {passes_prefilter} AND label = 1) AS bought_lost)"""

    metrics_sql = ", ".join(
        build_metrics_expr(gate_no, gate) for gate_no, gate in gates.items()
    )
    return labelled_scores.selectExpr(f"array({metrics_sql}) AS gates").selectExpr(
        "inline(gates)"
    )


def _compute_scatter_matrix(
    predictions: DataFrame, models: Sequence[int]
) -> tuple[int, np.ndarray]:
    """Return the pair count and the scatter matrix of the models' deviations from each pair's mean score.

    Only pairs scored exactly once by every model are included. Deviations are scaled by the number of models to avoid
    division, so equally good models tie exactly.
    """
    n_models = len(models)
    scores_sql = ", ".join(
        f"max(if(model_no = {model_no}, double(score), NULL))" for model_no in models
    )
    complete_pairs = (
        usable_predictions(predictions, models)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("reports"), expr(f"array({scores_sql}) AS scores"))
        .filter(f"reports = {n_models} AND size(array_compact(scores)) = {n_models}")
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_pairs, total = 0, np.zeros(n_models * n_models)
        for batch in batches:
            scores = batch["scores"].flatten().to_numpy().reshape(-1, n_models)
            deviations = scores * n_models - scores.sum(axis=1, keepdims=True)
            total += np.einsum("pa,pb->ab", deviations, deviations).ravel()
            n_pairs += len(scores)
        yield pa.record_batch(
            {
                "cell": np.arange(total.size),
                "total": total,
                "pairs": np.full(total.size, n_pairs),
            }
        )

    partials = complete_pairs.select("scores").mapInArrow(
        sum_outer_products, "cell BIGINT, total DOUBLE, pairs BIGINT"
    )
    scatter = np.zeros(n_models * n_models)
    pair_count = 0
    for cell, total, pair_count in (
        partials.groupBy("cell").agg(F.sum("total"), F.sum("pairs")).collect()
    ):
        scatter[cell] = total
    return pair_count, scatter.reshape(n_models, n_models)


def choose_prefilter_models(
    predictions: DataFrame, max_models: int = 5, models: Sequence[int] = ENSEMBLE_MODELS
) -> DataFrame:
    """Greedily select the models whose mean best approximates the ensemble mean, breaking ties by lowest model number.

    The MSE of any subset can be derived from the scatter matrix, so the predictions are scanned only once.
    """
    models = sorted(models)
    n_pairs, scatter = _compute_scatter_matrix(predictions, models)
    rows, chosen = [], []
    while n_pairs and len(chosen) < min(max_models, len(models)):
        subsets = [
            [*chosen, index] for index in range(len(models)) if index not in chosen
        ]
        error, chosen = min(
            (float(scatter[np.ix_(subset, subset)].sum()), subset) for subset in subsets
        )
        rows.append(
            (
                len(chosen),
                models[chosen[-1]],
                max(error, 0.0) / (n_pairs * (len(chosen) * len(models)) ** 2),
            )
        )
    return create_local_df(
        predictions.sparkSession, rows, "round_no INT, model_no BIGINT, mse DOUBLE"
    )


def ablation_importance(
    vectors: DataFrame, ensemble: Ensemble, model_no: int, gate: float
) -> DataFrame:
    """Measure how one model's scores change when each manifest feature in turn is set to missing.

    Only the trees that split on the feature are re-evaluated, and each task emits only partial aggregates.
    """
    model = ensemble.only([model_no]).models[model_no]
    manifest = ensemble.manifest
    base_score = model.base_score
    trees = [
        (batch_tree(tree), {split.slot for split in iter_splits(tree)})
        for tree in model.trees
    ]
    used_slots = set().union(*(slots for _, slots in trees))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_pairs, abs_change = 0, np.zeros(len(manifest))
        changed, flipped = np.zeros((2, len(manifest)), np.int64)
        for batch in batches:
            columns = list(batch_columns(batch["features"], len(manifest)))
            base_scores = np.full(len(batch), base_score)
            missing = np.full(len(batch), np.nan, np.float32)
            leaves = [tree(columns) for tree, _ in trees]
            original_scores = sum(leaves, base_scores)
            for slot in used_slots:
                masked = [*columns[:slot], missing, *columns[slot + 1 :]]
                ablated_leaves = (
                    tree(masked) if slot in slots else leaf
                    for (tree, slots), leaf in zip(trees, leaves)
                )
                ablated_scores = sum(ablated_leaves, base_scores)
                changed[slot] += np.count_nonzero(ablated_scores != original_scores)
                flipped[slot] += np.count_nonzero(
                    (ablated_scores > gate) != (original_scores > gate)
                )
                abs_change[slot] += np.abs(ablated_scores - original_scores).sum()
            n_pairs += len(batch)
        metrics = {
            "feature": list(manifest),
            "changed": changed,
            "flipped": flipped,
            "moved": abs_change,
        }
        yield pa.record_batch(metrics | {"pairs": [n_pairs] * len(manifest)})

    schema = (
        "feature STRING, changed BIGINT, flipped BIGINT, moved DOUBLE, pairs BIGINT"
    )
    zero_metrics = create_local_df(
        vectors.sparkSession, [(name, 0, 0, 0.0, 0) for name in manifest], schema
    )
    return (
        vectors.select("features")
        .mapInArrow(aggregate_partition, schema)
        .union(zero_metrics)
        .groupBy("feature")
        .agg(
            expr("sum(changed) AS changed_pairs"),
            expr("sum(flipped) AS gate_flips"),
            expr("try_divide(sum(moved), sum(pairs)) AS mean_abs_change"),
        )
    )


def compare_decays(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    purchases: DataFrame,
    decays: Sequence[Decay],
) -> DataFrame:
    """Evaluate how well decayed activity alone ranks the day's purchases for each decay (integer coefficients only).

    ``auc`` covers all candidates; ``top_hits`` counts the users who purchased their highest-scoring candidate.
    """
    decay_key = ["window_days", "coefficient"]
    recent = filter_trailing_window(
        activity, as_of, max(CANDIDATE_DAYS, *(decay.days for decay in decays))
    )
    ticks = (
        expr(f"coalesce(sum(cnt * {decay.ticks('age')}), 0) AS ticks_{i}")
        for i, decay in enumerate(decays)
    )
    with_age = recent.withColumn("age", expr(age_days(as_of)))
    pairs = scope.aggregate_items(with_age, PAIR_KEY, F.min("age").alias("age"), *ticks)
    score_structs = ", ".join(
        f"struct({decay.days} AS window_days, {decay.coefficient:d} AS coefficient,"
        f" CAST(ticks_{i} AS DECIMAL(25, 6)) * CAST(listings AS DECIMAL(12)) AS score)"
        for i, decay in enumerate(decays)
    )
    candidates = materialize(
        with_label(pairs.filter(f"age <= {CANDIDATE_DAYS}"), purchases)
    )
    scored = candidates.selectExpr(
        *PAIR_KEY, "label", f"inline(array({score_structs}))"
    )
    top_candidates = top_n_per_group(
        scored, [*decay_key, "user_id"], [desc("score"), "item_id"], 1
    )
    decay_rows = [(decay.days, decay.coefficient) for decay in decays]
    return (
        create_local_df(
            activity.sparkSession, decay_rows, "window_days INT, coefficient INT"
        )
        .join(roc_auc(scored, decay_key), decay_key, "left")
        .join(
            top_candidates.groupBy(*decay_key).agg(F.sum("label").alias("top_hits")),
            decay_key,
            "left",
        )
        .selectExpr(*decay_key, "auc", "coalesce(top_hits, 0) AS top_hits")
    )
