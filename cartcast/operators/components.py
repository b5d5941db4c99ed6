"""Compute connected components from an edge list, for graphs and components of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartcast.operators.joins import lookup_join
from cartcast.sources.store import materialize

# Approximate limit on the edges a task buffers in memory, regardless of partition size.
MAX_IN_MEMORY_EDGES = 1_000_000


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest that links each node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_leaf = nodes != nodes[parent]
    return nodes[is_leaf], nodes[parent][is_leaf]


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Replace each buffered chunk of edges within a partition with its spanning stars."""

    def build_stars(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        return pa.record_batch(list(spanning_stars(*endpoints)), names=["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= MAX_IN_MEMORY_EDGES:
                yield build_stars(buffered)
                buffered = []
        if buffered:
            yield build_stars(buffered)

    return edges.mapInArrow(contract_partition, "node BIGINT, root BIGINT")


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from a ``node`` to a smaller ``root``."""
    parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    large_star_edges = lookup_join(edges, parents, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    min_roots = large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(large_star_edges, min_roots, ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Roots have no row of their own. Alternating star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) flatten a chain of any length in a few iterations, and partition-local contraction avoids most of
    those.
    """
    src_column, dst_column = edge_list.columns
    edges = edge_list.selectExpr(
        f"bigint({src_column}) AS node", f"bigint({dst_column}) AS root"
    ).filter("node <> root")
    while True:
        edges = materialize(_contract_local_edges(edges))
        endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
        node_degrees = endpoints.groupBy("node").agg(
            F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
        )
        if not node_degrees.filter("is_leaf = 1 AND links > 1").count():
            return edges
        edges = _run_star_iteration(edges)
