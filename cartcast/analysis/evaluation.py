"""Evaluation of selections and scores against actual purchases."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from cartcast.functions.time import age_days
from cartcast.operators.events import PAIR_KEY, filter_trailing_window
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.ordered import BLOCK_COLUMN, magnitude_block
from cartcast.operators.replay import AS_OF_COLUMN
from cartcast.operators.scope import CatalogScope
from cartcast.operators.scoring import model_predictions
from cartcast.operators.selection import ThresholdGrid, sum_above_thresholds
from cartcast.sources.models import Ensemble
from cartcast.sources.parameters import create_local_df
from cartcast.sources.store import materialize

_METRIC_EXPRS = (
    "try_divide(hits, selected) AS precision_rate",
    "try_divide(hits, purchases) AS recall_rate",
    "try_divide(2 * hits, selected + purchases) AS f1",
)

_SCORE_BUCKETS_PER_DOUBLING = 1024


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``candidates``, ``bought`` and exact ``auc`` per group, given a finite ``score`` and a 0/1 ``label``.

    Each positive outranks the lower-scoring negatives in its score bucket and all negatives in lower buckets; ties
    count half. This avoids both sorting a whole group in one task and comparing rows pairwise.
    """
    score_counts = scored.groupBy(*group_cols, "score").agg(
        expr("sum(label) AS bought"), expr("sum(1 - label) AS others")
    )
    negatives_below = (
        F.sum("others").over(
            Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy("score")
        )
        - col("others") / 2
    )
    bucket_totals = (
        score_counts.withColumn(
            BLOCK_COLUMN, magnitude_block("score", _SCORE_BUCKETS_PER_DOUBLING)
        )
        .withColumn("wins", col("bought") * negatives_below)
        .groupBy(*group_cols, BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("bought", "others", "wins")))
    )
    lower_bucket_negatives = F.sum("others").over(
        Window.partitionBy(*group_cols).orderBy(BLOCK_COLUMN)
    ) - col("others")
    return (
        bucket_totals.withColumn(
            "wins", col("wins") + col("bought") * lower_bucket_negatives.cast("double")
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(bought + others) AS candidates"),
            expr("sum(bought) AS bought"),
            expr("try_divide(sum(wins), double(sum(bought)) * sum(others)) AS auc"),
        )
    )


def _join_purchase_labels(df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Full outer join with purchases, setting ``label`` to 1 for purchased pairs and null otherwise."""
    return df.join(purchases.select(*PAIR_KEY, lit(1).alias("label")), PAIR_KEY, "full")


def evaluate_selections(
    selections: Mapping[str, DataFrame], purchases: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 for each named selection, shuffling all selections together once."""
    pair_dfs = [purchases, *selections.values()]
    tagged = reduce(
        DataFrame.union,
        (df.select(*PAIR_KEY, lit(i).alias("no")) for i, df in enumerate(pair_dfs)),
    )
    membership = tagged.groupBy(*PAIR_KEY).agg(
        *(expr(f"bool_or(no = {i}) AS in_{i}") for i in range(len(pair_dfs)))
    )
    method_stats = (
        struct(
            lit(method).alias("method"),
            expr(f"count_if(in_{i}) AS selected"),
            expr("count_if(in_0) AS purchases"),
            expr(f"count_if(in_{i} AND in_0) AS hits"),
        )
        for i, method in enumerate(selections, start=1)
    )
    return (
        membership.agg(array(*method_stats).alias("methods"))
        .selectExpr("inline(methods)")
        .selectExpr("*", *_METRIC_EXPRS)
    )


def purchase_outcomes(
    purchases: DataFrame,
    activity: DataFrame,
    scores: DataFrame,
    gate: float,
    threshold: float,
) -> DataFrame:
    """Label each purchase with the pipeline stage it reached, to show where false negatives are dropped.

    ``scores`` holds every candidate's ``prefilter_score`` and ``score``. The ``outcome`` is never_touched,
    not_a_candidate, stopped_at_gate, below_threshold or selected.
    """
    purchases = materialize(purchases.select(*PAIR_KEY))
    can_broadcast = fits_broadcast(purchases)
    activity, scores = (
        lookup_join(df, purchases, PAIR_KEY, "left_semi", can_broadcast)
        for df in (activity, scores)
    )
    last_interactions = activity.groupBy(*PAIR_KEY).agg(
        F.max("last_ts").alias("last_touch_ts")
    )
    outcome = f"""CASE WHEN last_touch_ts IS NULL THEN 'never_touched'
                       WHEN score IS NULL THEN 'not_a_candidate'
                       WHEN prefilter_score <= {float(gate)}D THEN 'stopped_at_gate'
                       WHEN score <= {float(threshold)}D THEN 'below_threshold'
                       ELSE 'selected' END AS outcome"""
    return (
        purchases.join(last_interactions, PAIR_KEY, "left")
        .join(scores, PAIR_KEY, "left")
        .selectExpr(*PAIR_KEY, "last_touch_ts", "prefilter_score", "score", outcome)
    )


def candidate_recall_by_window(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    purchases: DataFrame,
    longest: int = 10,
) -> DataFrame:
    """Compute the candidate count and purchase recall for lookback windows of 1 to ``longest`` days.

    A pair belongs to every window that covers its latest event, so one aggregation serves all windows.
    """
    recent_activity = filter_trailing_window(activity, as_of, longest)
    pair_recency = scope.aggregate_items(
        recent_activity, PAIR_KEY, expr(f"min({age_days(as_of)}) AS age")
    )
    window_structs = ", ".join(
        f"struct({days} AS window_days, count_if(age <= {days}) AS candidates, count(label) AS purchases,"
        f" count_if(age <= {days} AND label = 1) AS hits)"
        for days in range(1, longest + 1)
    )
    return (
        _join_purchase_labels(pair_recency, purchases)
        .selectExpr(f"array({window_structs}) AS windows")
        .selectExpr("inline(windows)")
        .selectExpr("*", "try_divide(hits, purchases) AS recall_rate")
    )


def precision_recall_curve(
    scores: DataFrame, purchases: DataFrame, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute precision, recall and F1 for pairs strictly above each threshold. Unscored purchases count as misses."""
    labelled = _join_purchase_labels(scores, purchases).selectExpr(
        "coalesce(score, double('-inf')) AS score", "label"
    )
    return (
        sum_above_thresholds(
            labelled, grid, {"selected": "1", "hits": "coalesce(label, 0)"}
        )
        .withColumnRenamed("hits_total", "purchases")
        .selectExpr("grid_no", "threshold", "selected", "hits", *_METRIC_EXPRS)
    )


def backtest_models(
    labelled: DataFrame, ensemble: Ensemble, days: Sequence[date]
) -> DataFrame:
    """Compute ROC AUC per model and day from labelled feature vectors with an ``as_of`` column."""
    keys = [AS_OF_COLUMN, "model_no"]
    metrics = roc_auc(
        model_predictions(labelled, ensemble, [AS_OF_COLUMN, "label"]), keys
    )
    expected_keys = [(day, model_no) for day in days for model_no in ensemble.models]
    spine = create_local_df(
        labelled.sparkSession, expected_keys, f"{AS_OF_COLUMN} DATE, model_no BIGINT"
    )
    return spine.join(metrics, keys, "left").fillna(0, ["candidates", "bought"])
