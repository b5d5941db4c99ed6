import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import embeddings
from cartcast.llm.embeddings import (
    find_candidate_cells,
    link_embeddings,
    candidate_pair_mask,
    quantise,
)
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_clustered_vectors(count, dim, seed):
    """Generate vectors around a few centroids, with widely varying norms and many cosine similarities near 0.98."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, dim))[rng.integers(12, size=count)] + rng.normal(
        0, 0.16, (count, dim)
    )
    return vectors * 10.0 ** rng.integers(-3, 4, (count, 1))


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def run_link_embeddings(spark, rows, **kwargs):
    return sorted(
        map(
            tuple,
            link_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), **kwargs).collect(),
        ),
        key=str,
    )


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_candidate_mask_has_no_false_negatives_and_prunes_distant_pairs(size):
    vectors = make_clustered_vectors(300, size, size)
    tile_columns = {
        name: [0] * len(vectors) for name in ("tile", "low_tile", "high_tile")
    }
    quantised = dict(
        zip(("codes", "scale", "error"), quantise(pa.array(list(vectors))).flatten())
    )
    mask = candidate_pair_mask(pa.table(tile_columns | quantised), 0.975)
    exact = np.triu(cosine_similarity_matrix(vectors), 1)
    assert (
        (exact >= 0.975).any()
        and mask[exact >= 0.975].all()
        and not mask[exact < 0.94].any()
    )


@pytest.mark.parametrize("tile_rows", [5, 40, 1024])
def test_links_and_connected_components_match_brute_force(spark, tile_rows):
    vectors = make_clustered_vectors(500, 16, 1)
    vectors[::3] = vectors[0]
    labels = np.arange(500) % 7 // 5
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    roots = np.arange(500)
    for _ in range(60):
        roots = np.where(adjacency, roots, 500).min(axis=1)
    expected = [
        (n, int(adjacency[n].sum()) - 1, int(roots[n]), bool(roots[n] == n))
        for n in range(500)
    ]
    rows = list(zip(range(500), vectors.tolist(), labels.tolist()))
    assert run_link_embeddings(spark, rows, tile_rows=tile_rows) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("size", [2, 16])
def test_candidate_cells_cover_all_similar_vectors(size):
    vectors = make_clustered_vectors(400, size, 2)
    directions = np.random.default_rng(3).normal(size=(30, 5))
    cells, candidate_cells = find_candidate_cells(
        pa.array(list(vectors)), directions, 0.98
    ).flatten()
    is_candidate = np.array(
        [np.isin(cells, candidates) for candidates in candidate_cells.to_pylist()]
    )
    assert (
        is_candidate[cosine_similarity_matrix(vectors) >= 0.98].all()
        and is_candidate.mean() < 0.7
    )


def test_clustered_vectors_have_low_replication_factor(spark, monkeypatch):
    rng = np.random.default_rng(4)
    replicated_counts = []
    original_to_meetings = embeddings.to_meetings
    vectors = rng.normal(size=(60, 32))[np.arange(3000) % 60] + rng.normal(
        0, 0.1, (3000, 32)
    )

    def spy_to_meetings(rows, partners):
        replicated_counts.append(original_to_meetings(rows, partners).count())
        return original_to_meetings(rows, partners)

    monkeypatch.setattr(embeddings, "to_meetings", spy_to_meetings)
    actual = sorted(
        run_link_embeddings(
            spark,
            [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
            tile_rows=12,
        )
    )
    assert [row[1] for row in actual] == (
        (cosine_similarity_matrix(vectors) >= 0.98).sum(axis=1) - 1
    ).tolist()
    # With random assignment to tiles of this size, each vector would be replicated to 32 comparison groups.
    assert replicated_counts[0] < 8 * 3000


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000001], 0)]
    assert run_link_embeddings(spark, rows, threshold=0.8) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    isolated = [
        (100 + n, vector, 0)
        for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    isolated += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    linked = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    actual = link_embeddings(
        with_conflicting_columns(table(spark, isolated + linked, EMBEDDINGS_SCHEMA))
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated] + [
        (n, 3, 1, n == 1) for n, *_ in linked
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert run_link_embeddings(spark, []) == []
