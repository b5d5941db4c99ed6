"""Find near-duplicate embeddings: all pairs with the same label and cosine similarity at or above a threshold.

Identical vectors are deduplicated first. The rest are L2-normalized and quantized to int8 codes, and only the codes are
shuffled to the tile pairs. Writing a vector as its quantized form plus an error, ``a = a' + e``, Cauchy-Schwarz gives

    a.b  <=  a'.b' + |e_a| + |e_b| + |e_a| |e_b|

so any pair whose upper bound is below the threshold can be safely pruned. Full vectors are fetched only for the
remaining candidate pairs, which are then verified in double precision.

Large label groups are partitioned spatially into tiles. Each vector belongs to the *cell* of its nearest centroid. Two
linked vectors are at most ``sqrt(2 - 2 threshold)`` apart, so each is within that distance of the hyperplane between
their cells. A vector is therefore replicated only to the tiles of cells within that distance, with no false negatives.
Clustered vectors need few comparisons, while uniformly distributed high-dimensional vectors are still compared with
every vector that has the same label.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    expr,
    flatten,
    forall,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
)

from cartcast.llm.batches import lengths_to_offsets
from cartcast.llm.directions import (
    apply_by_dimension,
    fit_centroids,
    vectors_to_matrix,
    resize_centroids,
    normalize_rows,
)
from cartcast.llm.tiles import (
    TILE_PAIR_KEYS,
    deduplicate_pair_mask,
    split_tile_pair,
    select_candidate_rows,
    tile_row_indices,
    to_meetings,
)
from cartcast.operators.components import connected_components, spanning_stars
from cartcast.operators.joins import lookup_join
from cartcast.sources.layout import shuffle_partitions
from cartcast.sources.store import materialize

# Dot products of int8 codes with up to this many terms are exact in float32, which has fast BLAS routines.
_MAX_EXACT_TERMS = 2**24 // 127**2
# Well above the floating-point error in computing the upper bound.
_BOUND_TOLERANCE = 1e-9
_COMPONENTS_PER_BATCH = 2**18

_NUM_CELLS = 256
# Well above the floating-point error in a vector's distance to the hyperplane between two cells.
_PLANE_TOLERANCE = 1e-6
# Shuffle tiles are this many times larger than matrix multiplication tiles, cutting row replication by the same factor.
_SHUFFLE_GROUP_SIZE = 8
_BLOCKING_KEYS = ["label", "size"]


def _rescale(values: np.ndarray, max_abs: np.ndarray) -> np.ndarray:
    """Divide by a power of two near ``max_abs`` to avoid overflow and underflow in squares. Cosines are unchanged."""
    return np.ldexp(values, -np.frexp(max_abs)[1])


def quantise(vectors: pa.Array) -> pa.Array:
    """Quantize to int8 ``codes`` and a ``scale``; ``error`` is the distance of ``codes * scale`` to the unit vector."""
    values = vectors.flatten().to_numpy()
    dims = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(dims)

    def max_abs(components: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(np.abs(components), offsets[:-1])

    def l2_norm(components: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(components * components, offsets[:-1]))

    values = _rescale(values, max_abs(values).repeat(dims))
    normalized = values / l2_norm(values).repeat(dims)
    scale = max_abs(normalized) / 127
    codes = np.rint(normalized / scale.repeat(dims)).astype(np.int8)
    error = l2_norm(normalized - codes * scale.repeat(dims))
    fields = [pa.ListArray.from_arrays(offsets, codes), scale, error]
    return pa.StructArray.from_arrays(fields, ["codes", "scale", "error"])


def find_candidate_cells(
    vectors: pa.Array, centroids: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's assigned ``cell`` and, as ``near``, all cells that could contain a match."""
    radius = math.sqrt(2 - 2 * threshold)

    def assign_cells(matrix: np.ndarray) -> np.ndarray:
        resized = resize_centroids(centroids, matrix.shape[1])
        cosines = normalize_rows(matrix) @ resized.T
        centroid_dists = np.sqrt(np.maximum(2 - 2 * resized @ resized.T, 0))
        nearest = cosines.argmax(axis=1)
        margins = cosines.max(axis=1, keepdims=True) - cosines
        return np.column_stack(
            [nearest, margins <= radius * centroid_dists[nearest] + _PLANE_TOLERANCE]
        )

    assignments = apply_by_dimension(vectors, assign_cells, 1 + len(centroids)).astype(
        np.int16
    )
    candidates = pa.ListArray.from_arrays(
        lengths_to_offsets(assignments[:, 1:].sum(axis=1)),
        assignments[:, 1:].nonzero()[1].astype(np.int16),
    )
    return pa.StructArray.from_arrays([assignments[:, 0], candidates], ["cell", "near"])


def candidate_pair_mask(tile_pair: pa.Table, threshold: float) -> np.ndarray:
    """Return a mask of the pairs whose cosine upper bound, computed from the quantized codes, meets the threshold."""
    left, right = tile_row_indices(tile_pair)
    codes = vectors_to_matrix(tile_pair["codes"])
    scale = tile_pair["scale"].to_numpy()
    error = tile_pair["error"].to_numpy()
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _MAX_EXACT_TERMS else np.float64
    )
    upper_bound = (codes[left] @ codes[right].T) * scale[left, None]
    upper_bound *= scale[right]
    upper_bound += np.outer(1 + error[left], 1 + error[right])
    return deduplicate_pair_mask(
        tile_pair, upper_bound >= 1 + threshold - _BOUND_TOLERANCE
    )


def _verify_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates, returning each linked vector's linked row count and smallest reachable id."""
    vectors = vectors_to_matrix(tile_pair["vector"])
    vectors = _rescale(vectors, np.abs(vectors).max(axis=1, keepdims=True))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left, right = (
        side[idx]
        for side, idx in zip(
            tile_row_indices(tile_pair),
            np.nonzero(candidate_pair_mask(tile_pair, threshold)),
        )
    )
    is_match = np.zeros(len(left), bool)
    batch_size = _COMPONENTS_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        a = left[start : start + batch_size]
        b = right[start : start + batch_size]
        cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
            squared_norms[a] * squared_norms[b]
        )
        is_match[start : start + batch_size] = cosines >= threshold
    left, right = left[is_match], right[is_match]

    copies = tile_pair["copies"].to_numpy()
    ids = tile_pair["first_id"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    root_ids = ids.copy()
    leaves, roots = spanning_stars(left, right)
    root_ids[leaves] = ids[roots]
    result = pa.table(
        {
            "node": tile_pair["node"],
            "first_id": ids,
            "reached": root_ids,
            "links": link_counts.astype(np.int64),
        }
    )
    return result.filter(link_counts > 0)


def _quantize_and_assign_cells(
    deduped_df: DataFrame, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Add the ``node``, ``size``, quantization (``codes, scale, error``) and cell (``cell, near``) columns."""

    @arrow_udf("cell SMALLINT, near ARRAY<SMALLINT>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return find_candidate_cells(vectors, centroids, threshold)

    quantize_udf = arrow_udf(
        quantise, "codes ARRAY<TINYINT>, scale DOUBLE, error DOUBLE"
    )
    scalar_cols = {"node": monotonically_increasing_id(), "size": size("vector")}
    struct_cols = {"int8": quantize_udf("vector"), "place": assign_cells_udf("vector")}
    return (
        deduped_df.withColumns(scalar_cols | struct_cols)
        .select("*", "int8.*", "place.*")
        .drop(*struct_cols)
    )


def _build_tile_pairs(nodes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign quantized vectors to tiles and replicate them to the tile pairs in which they are compared.

    A label's cells are distributed round-robin over one *region* per required tile. A heavily skewed region is
    hash-partitioned into several tiles, so ``tiles`` lists the tile ids of each region.
    """
    cells_df = nodes_df.groupBy(*_BLOCKING_KEYS, "cell").agg(
        F.min("node").alias("node"), count("*").alias("members")
    )
    groups_df = cells_df.groupBy(*_BLOCKING_KEYS).agg(
        F.min("node").alias("group"),
        expr(f"int(least(ceil(sum(members) / {tile_rows}), {_NUM_CELLS})) AS regions"),
        collect_list(struct("cell", "members")).alias("cells"),
    )
    region_size_sql = "aggregate(cells, 0L, (total, own) -> total + if(own.cell % regions = region, own.members, 0))"
    tile_ids_sql = f"sequence(region, region + regions * int({region_size_sql} / {1.5 * tile_rows}), regions)"
    tiles = expr(
        f"transform(sequence(0, regions - 1), region -> {tile_ids_sql}) AS tiles"
    )
    joined_df = lookup_join(
        nodes_df.drop("vector"),
        groups_df.select(*_BLOCKING_KEYS, "group", tiles),
        _BLOCKING_KEYS,
    )
    region_tiles = expr("tiles[cell % size(tiles)]")
    tiled_df = joined_df.withColumn(
        "tile", region_tiles[pmod(F.hash("node"), size(region_tiles))]
    )
    candidate_regions = expr(
        "array_distinct(transform(near, cell -> cell % size(tiles)))"
    )
    candidate_tiles = flatten(
        transform(candidate_regions, lambda region: col("tiles")[region])
    )
    return to_meetings(tiled_df, candidate_tiles).select(
        *TILE_PAIR_KEYS, "tile", "node", "codes", "scale", "error"
    )


def _find_links(nodes_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    def group_by_tile_pair(df: DataFrame) -> GroupedData:
        # Fix the partition count: AQE coalesces by data size, which greatly underestimates the cost of a tile pair.
        return df.repartition(
            shuffle_partitions(df.sparkSession), *TILE_PAIR_KEYS
        ).groupBy(*TILE_PAIR_KEYS)

    def find_candidates(tile_pair: pa.Table) -> pa.Table:
        candidates = (
            select_candidate_rows(part, candidate_pair_mask(part, threshold))
            for part in split_tile_pair(tile_pair, tile_rows)
        )
        nodes = pa.chunked_array(
            [chunk for table in candidates for chunk in table["node"].chunks],
            pa.int64(),
        )
        return tile_pair.select([*TILE_PAIR_KEYS, "tile", "node"]).filter(
            pc.is_in(tile_pair["node"], nodes)
        )

    def verify(tile_pair: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _verify_candidates(part.sort_by("first_id"), threshold)
            for part in split_tile_pair(tile_pair, tile_rows)
        )

    codes_df = _build_tile_pairs(nodes_df, _SHUFFLE_GROUP_SIZE * tile_rows)
    candidates_df = group_by_tile_pair(codes_df).applyInArrow(
        find_candidates, codes_df.select(*TILE_PAIR_KEYS, "tile", "node").schema
    )
    vectors_df = candidates_df.join(
        nodes_df.drop(*_BLOCKING_KEYS, "cell", "near"), "node"
    )
    return group_by_tile_pair(vectors_df).applyInArrow(
        verify, "node BIGINT, first_id BIGINT, reached BIGINT, links BIGINT"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    ``threshold`` is inclusive. Vectors of different dimensions are never linked. A row is kept with no links if its id
    or label is null, or if its vector is null, empty, all zeros, or contains a null or non-finite value. Duplicate rows
    link to each other, and linked rows with the same id belong to the same component. Other columns are ignored, and
    empty input gives empty output.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError("threshold must be a cosine, and tile_rows positive")
    row_id = col(id_column).cast("long")
    label = col(label_column)
    vector = col(vector_column).cast("array<double>")
    is_valid = row_id.isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    input_df = embeddings.select(
        row_id.alias("id"), label.alias("label"), when(is_valid, vector).alias("vector")
    )

    deduped_df = (
        input_df.dropna()
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    nodes_df = materialize(
        _quantize_and_assign_cells(
            deduped_df, fit_centroids(input_df.dropna(), _NUM_CELLS), threshold
        )
    )

    links_df = materialize(_find_links(nodes_df, threshold, tile_rows))
    components_df = connected_components(
        links_df.select("first_id", "reached")
    ).withColumnRenamed("node", "first_id")
    results_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "first_id", "left")
        .selectExpr(
            "label",
            "vector",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, first_id) AS root",
        )
    )
    return lookup_join(input_df, results_df, ["label", "vector"], "left").select(
        col("id").alias(id_column),
        expr("coalesce(links, 0) AS n_links"),
        expr("coalesce(root, id) AS component_id"),
        expr("coalesce(root, id) <=> id AS kept"),
    )
