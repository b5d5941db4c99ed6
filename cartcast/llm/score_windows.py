"""Top-k integer inner product search within score windows, for many anchors against all rows.

Each row stores its norm and its angles to a few centroids. By the spherical triangle inequality, the angle between two
vectors lies between the difference and the sum of their angles to any centroid. This bounds their cosine and, given the
norms, their score; the bounds are rounded outward. An anchor is scored against a *slab* (a block of nearby rows) only
if the bounds overlap one of its windows, whose lower thresholds rise as better rows are found.

Anchors and candidate rows are hashed into buckets of bounded size (the ``crowd`` and ``shelf`` columns respectively),
so neither a frequent label nor a heavily duplicated vector causes skew. Each task searches one candidate bucket for one
anchor bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, explode, expr, lit, sequence

from cartcast.llm.directions import (
    apply_by_dimension,
    fit_centroids,
    vectors_to_matrix,
    resize_centroids,
    normalize_rows,
)
from cartcast.operators.ordered import top_n_per_group
from cartcast.sources.layout import shuffle_partitions

# For vectors with norms below this, every score and partial sum stays under 2**62 in magnitude.
MAX_NORM = 2.0**31
MAX_SCORE = 2**62

_SENTINEL_SCORE = -MAX_SCORE - 1
# In radians. Well above the rounding error of two stored angles and the arithmetic on them.
_ANGLE_TOLERANCE = 1e-4
_NORM_TOLERANCE = 1e-9
_EXACT_FLOAT_LIMIT = 2.0**52
_ANCHORS_PER_BATCH = 1024
_RESULT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("anchor", "window", "id", "score")}
)


def with_angles(rows: DataFrame, num_centroids: int) -> DataFrame:
    """Fit ``num_centroids`` centroids to the rows and add each integer ``vector``'s ``angles`` to them."""
    centroids = fit_centroids(rows, num_centroids)

    def compute_angles(vectors: np.ndarray) -> np.ndarray:
        return np.arccos(
            np.clip(
                normalize_rows(vectors)
                @ resize_centroids(centroids, vectors.shape[1]).T,
                -1,
                1,
            )
        )

    @arrow_udf("array<float>")
    def angles_udf(vectors: pa.Array) -> pa.Array:
        angles = apply_by_dimension(vectors, compute_angles, num_centroids).astype(
            np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(angles) + 1) * num_centroids, angles.ravel()
        )

    return rows.withColumn("angles", angles_udf("vector"))


class Points(NamedTuple):
    """Rows of one vector dimension as NumPy arrays. Labels are integer codes shared by both sides of a search."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, labels: pa.Array) -> "Points":
        scalar_columns = (
            table["row"],
            table["id"],
            pc.index_in(table["label"], labels).fill_null(-1),
            table["norm"],
        )
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            vectors_to_matrix(table["angles"]),
            vectors_to_matrix(table["vector"]),
        )

    def take(self, indices: np.ndarray | slice) -> "Points":
        return Points(*(field[indices] for field in self))

    def slabs(self, size: int) -> Iterator["Points"]:
        """Yield blocks of rows with the same nearest centroid and a similar angle to it, each sorted by id."""
        cluster_ids = self.angles.argmin(axis=1)
        order = np.lexsort((self.angles.min(axis=1), cluster_ids))
        for cluster_indices in np.split(
            order, np.flatnonzero(np.diff(cluster_ids[order])) + 1
        ):
            for slab_indices in np.array_split(
                cluster_indices, math.ceil(len(cluster_indices) / size)
            ):
                yield self.take(slab_indices[np.argsort(self.ids[slab_indices])])


def score_bounds(anchors: Points, slab: Points) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on each anchor's scores against all rows in the slab."""
    slab_min_angles = slab.angles.min(axis=0)
    slab_max_angles = slab.angles.max(axis=0)
    lower_angles = (
        np.maximum(anchors.angles - slab_max_angles, slab_min_angles - anchors.angles)
        .max(axis=1)
        .astype(float)
    )
    upper_angles = (anchors.angles + slab_max_angles).min(axis=1).astype(float)
    cosines = np.cos(
        np.clip(
            [upper_angles + _ANGLE_TOLERANCE, lower_angles - _ANGLE_TOLERANCE], 0, np.pi
        )
    )
    extremes = (
        np.concatenate([cosines * slab.norms.min(), cosines * slab.norms.max()])
        * anchors.norms
    )
    margin = _NORM_TOLERANCE * slab.norms.max() * anchors.norms
    return np.floor(extremes.min(axis=0) - margin).astype(np.int64), np.ceil(
        extremes.max(axis=0) + margin
    ).astype(np.int64)


def integer_scores(anchors: Points, slab: Points) -> np.ndarray:
    """Compute exact inner products, using the faster float matrix multiply when no partial sum can be rounded."""
    dtype = (
        np.float64
        if anchors.norms.max() * slab.norms.max() < _EXACT_FLOAT_LIMIT
        else np.int64
    )
    return (anchors.vectors.astype(dtype) @ slab.vectors.astype(dtype).T).astype(
        np.int64
    )


class TopKAccumulator:
    """Track the top ``keep`` rows per anchor and window, ordered by descending score and then by id."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, keep: int):
        self._floors, self._highs = lows.copy(), highs
        self.scores = np.full((*lows.shape, keep), _SENTINEL_SCORE)
        self.ids = np.zeros_like(self.scores)

    def overlap(self, min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return a mask of the anchors whose top-k could be improved by a score within the given bounds."""
        return (
            np.maximum(self._floors, min_scores[:, None])
            <= np.minimum(self._highs, max_scores[:, None])
        ).any(axis=1)

    def offer(
        self, anchor_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidate scores into the given anchors' top-k. ``ids`` must be in ascending order."""
        keep = self.scores.shape[2]
        for window in range(self.scores.shape[1]):
            window_scores = np.where(
                scores <= self._highs[anchor_indices, window, None],
                scores,
                _SENTINEL_SCORE,
            )
            can_improve = (
                window_scores.max(axis=1) >= self._floors[anchor_indices, window]
            )
            window_scores = window_scores[can_improve]
            slots = (anchor_indices[can_improve], window)
            window_scores[window_scores < self._floors[slots][:, None]] = (
                _SENTINEL_SCORE
            )
            row_indices = np.arange(len(window_scores))
            best_scores = [self.scores[slots]]
            best_ids = [self.ids[slots]]
            for _ in range(keep):
                best_indices = window_scores.argmax(axis=1)
                best_scores.append(window_scores[row_indices, best_indices])
                best_ids.append(ids[best_indices])
                window_scores[row_indices, best_indices] = _SENTINEL_SCORE
            best_scores = np.column_stack(best_scores)
            best_ids = np.column_stack(best_ids)
            top_k_indices = (
                row_indices[:, None],
                np.lexsort((best_ids, -best_scores))[:, :keep],
            )
            self.scores[slots], self.ids[slots] = (
                best_scores[top_k_indices],
                best_ids[top_k_indices],
            )
            self._floors[slots] = np.maximum(
                self._floors[slots], self.scores[slots][:, -1]
            )


@dataclass(frozen=True)
class WindowSearch:
    """Find the top ``keep`` rows in each score window, excluding the anchor itself.

    Candidates must share the anchor's label if ``same_label`` is true, and have a different label otherwise.
    """

    same_label: bool
    keep: int
    slab_rows: int = 256

    def _fill(
        self, top_k: TopKAccumulator, anchors: Points, slabs: list[Points]
    ) -> None:
        bounds = [score_bounds(anchors, slab) for slab in slabs]
        cluster_ids = anchors.angles.argmin(axis=1)
        # Search each anchor's own cluster first, since that raises its pruning thresholds the most.
        for same_cluster in (True, False):
            for slab, interval in zip(slabs, bounds):
                in_current_pass = (
                    cluster_ids == slab.angles[0].argmin()
                ) == same_cluster
                if len(
                    active_indices := np.flatnonzero(
                        in_current_pass & top_k.overlap(*interval)
                    )
                ):
                    active_anchors = anchors.take(active_indices)
                    is_eligible = (
                        active_anchors.labels[:, None] == slab.labels
                    ) == self.same_label
                    is_eligible &= active_anchors.rows[:, None] != slab.rows
                    top_k.offer(
                        active_indices,
                        np.where(
                            is_eligible,
                            integer_scores(active_anchors, slab),
                            _SENTINEL_SCORE,
                        ),
                        slab.ids,
                    )

    def in_tile(self, anchor_bucket: pa.Table, candidate_bucket: pa.Table) -> pa.Table:
        """Return ``anchor, window, id, score`` for the top rows in one candidate bucket."""
        results = [_RESULT_SCHEMA.empty_table()]
        if len(anchor_bucket) and len(candidate_bucket):
            labels = anchor_bucket["label"].unique()
            slabs = list(Points.of(candidate_bucket, labels).slabs(self.slab_rows))
            for offset in range(0, len(anchor_bucket), _ANCHORS_PER_BATCH):
                batch = anchor_bucket.slice(offset, _ANCHORS_PER_BATCH)
                anchors = Points.of(batch, labels)
                top_k = TopKAccumulator(
                    vectors_to_matrix(batch["lows"]),
                    vectors_to_matrix(batch["highs"]),
                    self.keep,
                )
                self._fill(top_k, anchors, slabs)
                hits = anchor_indices, window_indices, _ = np.nonzero(
                    top_k.scores > _SENTINEL_SCORE
                )
                columns = [
                    anchors.rows[anchor_indices],
                    window_indices,
                    top_k.ids[hits],
                    top_k.scores[hits],
                ]
                results.append(pa.table(columns, schema=_RESULT_SCHEMA))
        return pa.concat_tables(results).combine_chunks()

    def run(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        num_anchor_buckets: int,
        num_candidate_buckets: int,
    ) -> DataFrame:
        """Search all rows and return ``anchor, window, id, score, place``, with 0-based windows and 1-based ranks.

        Both inputs need a unique ``row`` and ``id, label, vector, norm, angles``. Anchors also need inclusive window
        bounds in ``lows`` and ``highs``, all of the same length. Only vectors of the same dimension are compared.
        """

        def group_by_tile(
            df: DataFrame,
            bucket_column: str,
            num_buckets: int,
            other_column: str,
            num_other_buckets: int,
        ) -> GroupedData:
            tiled = df.withColumns(
                {
                    "size": F.size("vector"),
                    bucket_column: expr(f"int(pmod(xxhash64(row), {num_buckets}))"),
                }
            )
            tiled = tiled.withColumn(
                other_column, explode(sequence(lit(0), lit(num_other_buckets - 1)))
            )
            # Tiles are cheap to shuffle but expensive to compute, so AQE must not coalesce partitions by size.
            tile_keys = ["size", "crowd", "shelf"]
            return tiled.repartition(
                shuffle_partitions(rows.sparkSession), *tile_keys
            ).groupBy(*tile_keys)

        def search_tile(
            anchor_bucket: pa.Table, candidate_bucket: pa.Table
        ) -> pa.Table:
            return self.in_tile(anchor_bucket, candidate_bucket)

        # Re-alias the anchor columns to avoid ambiguous self-join references, as the anchors derive from the rows.
        left = group_by_tile(
            anchors.toDF(*anchors.columns),
            "crowd",
            num_anchor_buckets,
            "shelf",
            num_candidate_buckets,
        )
        right = group_by_tile(
            rows, "shelf", num_candidate_buckets, "crowd", num_anchor_buckets
        )
        tile_results = left.cogroup(right).applyInArrow(
            search_tile, "anchor BIGINT, window BIGINT, id BIGINT, score BIGINT"
        )
        return top_n_per_group(
            tile_results, ["anchor", "window"], [desc("score"), "id"], self.keep
        )
