import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cartcast.llm import score_windows
from cartcast.llm.directions import normalize_rows
from cartcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from cartcast.llm.score_windows import (
    MAX_SCORE,
    Points,
    WindowSearch,
    integer_scores,
    score_bounds,
    with_angles,
)
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def reference_hard_negatives(rows, anchor_stride):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    triplets = []
    for i, (anchor_id, anchor_vector, anchor_label) in enumerate(quantised):
        candidates = [
            row
            for row in quantised[:i] + quantised[i + 1 :]
            if len(row[1]) == len(anchor_vector)
        ]
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        ]
        ranked = (
            sorted(scored, key=lambda row: (-row[0], row[1]))
            if anchor_id % anchor_stride == 0
            else []
        )
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :5
        ]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 50 * pos_score <= 100 * row[0] <= 95 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def run_hard_negative_mining(spark, rows, anchor_stride, **kwargs):
    embeddings = with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = mine_hard_negatives(
        embeddings, col("vec_id") % anchor_stride == 0, MiningConfig(**kwargs)
    )
    return sorted(map(tuple, result_df.collect()))


def make_clustered_vectors(count, seed, cluster_std=0.1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 8))
    return centroids[rng.integers(12, size=count)] + rng.normal(
        0, cluster_std, (count, 8)
    )


@pytest.mark.parametrize("tile_numbers", [1000, 3_000_000])
def test_mining_matches_brute_force(spark, tile_numbers):
    scales = np.random.default_rng(1).uniform(0.5, 2, (500, 1))
    rows = [
        (n, vector, min(n % 9, 3))
        for n, vector in enumerate((make_clustered_vectors(500, 0) * scales).tolist())
    ]
    assert (
        run_hard_negative_mining(spark, rows, 7, tile_numbers=tile_numbers)
        == reference_hard_negatives(rows, 7)
        != []
    )


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    points = np.random.default_rng(2).integers(-1, 3, (900, 2)) / 8
    rows = [(450 - n, vector, n % 4) for n, vector in enumerate(points.tolist())]
    assert (
        run_hard_negative_mining(spark, rows, 30)
        == reference_hard_negatives(rows, 30)
        != []
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], int(vec_id > 1)) for vec_id, score in scores.items()),
    ]
    assert run_hard_negative_mining(spark, rows, 50) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    rows = [(n, [1 + n / 9, -n / 7], n % 2) for n in range(12)] + [
        (0, [1.0, 0.0], 0),
        (5, [0.8, 0.1], 1),
    ]
    rows += [
        (20, None, 0),
        (22, [1.0, None], 0),
        (24, [math.nan, 1.0], 1),
        (26, [math.inf, 1.0], 1),
    ]
    rows += [
        (28, [1.0, 0.0], None),
        (None, [0.9, 0.0], 1),
        (30, [0.0, 0.0], 0),
        (-(2**63), [0.7, 0.7], 1),
    ]
    rows += [(40 + n, [], n % 2) for n in range(3)] + [
        (50 + n, [1 - n / 9] * 5000, n // 2) for n in range(4)
    ]
    rows += [
        (60 + n, [4e6 - 4e5 * n + 1 / 256, 1.0, 3e6 + 1 / 256], n // 2)
        for n in range(5)
    ]
    assert run_hard_negative_mining(
        spark, [*rows, (70, [1e300, 1.0], 0), (72, [8e6, 8e6], 1)], 2
    ) == reference_hard_negatives(rows, 2)


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        run_hard_negative_mining(spark, [], 2)
        == run_hard_negative_mining(spark, [(1, [1.0], 0), (3, [1.0], 0)], 2)
        == []
    )


def make_points(vectors, directions):
    angles = np.arccos(
        np.clip(normalize_rows(vectors) @ normalize_rows(directions).T, -1, 1)
    ).astype(np.float32)
    return Points(
        *[np.arange(len(vectors))] * 3, np.linalg.norm(vectors, axis=1), angles, vectors
    )


_COMPONENTS = st.one_of(st.integers(-3, 3), st.integers(-(10**9), 10**9))
_VECTORS = st.lists(st.tuples(*[_COMPONENTS] * 3), min_size=1, max_size=4).map(np.array)


@settings(deadline=None, database=None, max_examples=300)
@given(_VECTORS, _VECTORS, _VECTORS)
def test_scores_are_within_bounds(anchors, candidates, directions):
    directions = np.vstack([directions, anchors, candidates])
    lower, upper = score_bounds(
        make_points(anchors, directions), make_points(candidates, directions)
    )
    scores = integer_scores(
        make_points(anchors, directions), make_points(candidates, directions)
    )
    assert (
        (scores == anchors @ candidates.T).all()
        and (lower[:, None] <= scores).all()
        and (scores <= upper[:, None]).all()
    )


def test_prunes_most_pairs_of_clustered_vectors(spark, monkeypatch):
    vectors = np.floor(256 * make_clustered_vectors(3000, 3)).astype(int)
    rows = [
        (n, n, "a", vector.tolist(), float(np.linalg.norm(vector)))
        for n, vector in enumerate(vectors)
    ]
    points_df = with_angles(
        table(
            spark,
            rows,
            "row LONG, id LONG, label STRING, vector ARRAY<LONG>, norm DOUBLE",
        ),
        32,
    )
    anchors_df = points_df.filter("id < 100").withColumns(
        {"lows": lit([-MAX_SCORE]), "highs": lit([MAX_SCORE])}
    )
    pair_counts = []

    def spy_integer_scores(anchors, candidates):
        pair_counts.append(len(anchors.ids) * len(candidates.ids))
        return integer_scores(anchors, candidates)

    monkeypatch.setattr(score_windows, "integer_scores", spy_integer_scores)
    assert (
        len(
            WindowSearch(same_label=True, keep=5).in_tile(
                anchors_df.toArrow(), points_df.toArrow()
            )
        )
        == 500
    )
    assert sum(pair_counts) < 0.2 * 100 * 3000
