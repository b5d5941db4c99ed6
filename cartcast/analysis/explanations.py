"""Feature attribution: decompose ensemble scores into a shared baseline and per-feature contributions."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from cartcast.functions.trees import FlatTree, batch_columns
from cartcast.operators.events import PAIR_KEY
from cartcast.sources.models import Ensemble


def _node_means(
    vectors: DataFrame, trees: Sequence[FlatTree], num_features: int
) -> list[np.ndarray]:
    """Compute, for each node of each tree, the mean leaf value of the rows that pass through it."""
    tree_sizes = [len(tree.values) for tree in trees]

    def accumulate_node_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        node_stats = [np.zeros((2, size)) for size in tree_sizes]
        for batch in batches:
            columns = batch_columns(batch["features"], num_features)
            for tree, size, (counts, leaf_sums) in zip(trees, tree_sizes, node_stats):
                path = list(tree.descend(columns))
                for nodes in path:
                    counts += np.bincount(nodes, minlength=size)
                    leaf_sums += np.bincount(nodes, tree.values[path[-1]], size)
        counts, leaf_sums = np.concatenate(node_stats, axis=1)
        yield pa.record_batch(
            {"node": np.arange(len(counts)), "rows": counts, "total": leaf_sums}
        ).filter(counts > 0)

    partial_stats = vectors.select("features").mapInArrow(
        accumulate_node_stats, "node BIGINT, rows DOUBLE, total DOUBLE"
    )
    visited_nodes = (
        partial_stats.groupBy("node")
        .agg((F.sum("total") / F.sum("rows")).alias("mean"))
        .toArrow()
    )
    means = np.zeros(sum(tree_sizes))
    means[visited_nodes["node"].to_numpy()] = visited_nodes["mean"].to_numpy()
    return np.split(means, np.cumsum(tree_sizes)[:-1])


def explain_scores(
    scored: DataFrame, vectors: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Return the ``scored`` pairs with a ``baseline`` and ``contributions`` (in feature order) that sum to the score.

    At each split on a pair's decision path, the change in node mean is attributed to the split feature. A node's mean
    is the mean leaf value of all stored ``vectors`` that reach it. The baseline is the mean score of all ``vectors``.
    """
    models = list(ensemble.models.values())
    num_features = len(ensemble.manifest)
    trees = [FlatTree.of(tree) for model in models for tree in model.trees]
    means = _node_means(vectors, trees, num_features)
    model_count = len(models)
    baseline = (
        sum(model.base_score for model in models)
        + sum(float(tree_means[0]) for tree_means in means)
    ) / model_count

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        columns = batch_columns(features, num_features)
        row_indices = np.arange(len(features))
        contributions = np.zeros((len(features), num_features))
        for tree, tree_means in zip(trees, means):
            for nodes, next_nodes in pairwise(tree.descend(columns)):
                contributions[row_indices, tree.slots[nodes]] += (
                    tree_means[next_nodes] - tree_means[nodes]
                )
        return pa.FixedSizeListArray.from_arrays(
            contributions.ravel() / model_count, num_features
        ).cast(pa.list_(pa.float64()))

    explanation_cols = lit(baseline).alias("baseline"), compute_contributions(
        "features"
    ).alias("contributions")
    return scored.join(vectors, PAIR_KEY).select(*PAIR_KEY, "score", *explanation_cols)
