import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cartcast.llm.darts import hash_regions, compute_signatures
from cartcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from cartcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns, words


def shingles(text):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def weighted_jaccard_similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts, threshold=0.8):
    shingle_counts, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and weighted_jaccard_similarity(shingle_counts[a], shingle_counts[b])
            >= threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def classes(spark, texts, config=SimilarityConfig()):
    rows = sorted(
        duplicate_classes(table(spark, list(enumerate(texts))), config).collect()
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return [row.class_id for row in rows]


def apply_random_edits(original, num_edits, seed):
    tokens = list(original)
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return tokens


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (words(3000, 1), apply_random_edits(words(3000, 1), 90, 1)),
        (words(7, 2), words(7, 2)[:6]),
        (words(10, 3) * 40, words(10, 3) * 10),
        (words(50, 4), words(50, 5)),
    ],
    ids=["long", "tiny", "same-shingles-other-weights", "unrelated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    texts = [" ".join(left), " ".join(right)]
    left_sig, right_sig = compute_signatures(*hash_regions(pa.array(texts), 5), 4096)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        weighted_jaccard_similarity(*map(shingles, texts)), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one two", " ".join(words(500, 6)), "one two"]
    unbatched = [
        compute_signatures(*hash_regions(pa.array([text]), 5), 240)[0] for text in texts
    ]
    np.testing.assert_array_equal(
        compute_signatures(*hash_regions(pa.array(texts), 5), 240), unbatched
    )


def test_ignores_trailing_whitespace_despite_stale_buffer_bytes(monkeypatch):
    # Deliberately leave a stale byte after the string, and keep the buffer from being copied before it is split.
    stale_array = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, 3], np.int32)), pa.py_buffer(b"ab\n\xa9")
    )
    monkeypatch.setattr(pc, "utf8_lower", lambda texts: texts)
    assert hash_regions(stale_array, 5)[0] == hash_regions(pa.array(["ab"]), 5)[0]


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(tile_texts=16)],
    ids=["one-tile", "many-tiles"],
)
def test_clusters_match_brute_force(spark, configure, likeness):
    if likeness != SimilarityConfig():
        configure(
            {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
    near_threshold = [
        apply_random_edits(words(200, 1), 2 + seed % 3, seed) for seed in range(150)
    ]
    large_cluster = [
        apply_random_edits(words(120, 2), seed % 2, seed) for seed in range(200)
    ]
    shared_prefix = [
        words(90, 3) + words(15 + seed % 30, 100 + seed) for seed in range(80)
    ]
    chain = [words(700, 4)[start : start + 100] for start in range(0, 600, 10)]
    texts = [
        " ".join(tokens)
        for tokens in near_threshold + large_cluster + shared_prefix + chain
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    assert classes(spark, texts, likeness) == expected and 85 < len(set(expected)) < 200


@pytest.mark.parametrize("recall", [0.9, 0.99999])
@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1])
def test_uses_minimum_band_count_for_target_recall(threshold, recall):
    config = SimilarityConfig(threshold, recall=recall)
    band_miss_prob = 1 - threshold**config.band_width
    assert (
        band_miss_prob**config.bands
        <= 1 - recall
        < band_miss_prob ** (config.bands - 1)
    )


def test_lower_threshold_detects_less_similar_duplicates_without_false_positives(spark):
    originals = [words(300, seed) for seed in range(120)]
    duplicates = [
        apply_random_edits(tokens, 3 * (1 + seed % 5), seed)
        for seed, tokens in enumerate(originals[:60])
    ]
    texts = [" ".join(tokens) for tokens in originals + duplicates]
    assert (
        classes(spark, texts, SimilarityConfig(0.5))
        == brute_force_clusters(texts, 0.5)
        == [*range(120), *range(60)]
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    exact = words(104, 1)
    below = words(104, 2)
    line = words(20, 3)
    texts = [
        " ".join(tokens)
        for tokens in (
            exact,
            exact[:84],
            below,
            below[:83],
            line * 10,
            line * 5,
            line * 9,
        )
    ]
    assert classes(spark, [*texts, texts[2].upper().replace(" ", "\n ")]) == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        2,
    ]


def test_assigns_clusters_to_edge_case_rows(spark):
    actual = duplicate_classes(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    expected = [
        (n, 1, n == 1) if n in (1, 2, 3) else (n, n, True)
        for n, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_row_per_cluster(spark):
    documents_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    deduped_df = drop_near_duplicates(documents_df)
    longest_row = max(
        (row for row in EDGE_CASE_DOCUMENTS if row[0] == 6), key=lambda row: len(row[1])
    )
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3, 6)} | {
        longest_row
    }
    assert (
        Counter(row[:3] for row in deduped_df.collect()) == Counter(expected)
        and deduped_df.columns == documents_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
