from functools import partial

import pytest
from pyspark.sql.functions import array, lit

from cartcast.llm.fingerprints import (
    sketch_to_hex,
    containment,
    fingerprint_documents,
    merge,
    resemblance,
    sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def compute_sketch_metrics(spark, left, right, *metrics, **kwargs):
    texts = table(spark, [(left, right)], "a STRING, b STRING", partitions=1)
    sketches = texts.select(*(sketch(name, **kwargs).alias(name) for name in "ab"))
    return tuple(sketches.select(*(metric("a", "b") for metric in metrics)).first())


def both(left, right):
    return array(left, right)


def test_unsampled_sketch_gives_exact_metrics(spark):
    left = " ".join(words(300, 1) * 2)
    right = " ".join(words(300, 1)[:180] + words(400, 2))
    left_set = shingles(left)
    right_set = shingles(right)
    expected = len(left_set & right_set) / len(left_set), len(
        left_set & right_set
    ) / len(left_set | right_set)
    assert compute_sketch_metrics(
        spark, left, right, containment, resemblance, fraction=1
    ) == pytest.approx(expected)


def test_sketch_contains_exactly_the_hashes_below_sampling_threshold(spark):
    text = " ".join(words(4000, 3))
    [[full, _]], [[sampled, _]] = (
        compute_sketch_metrics(spark, text, "", both, fraction=fraction)
        for fraction in (1, 1 / 8)
    )
    assert sampled == [value for value in full if value < 2**60] and len(
        sampled
    ) == pytest.approx(500, rel=0.15)


def test_containment_detects_overlap_with_much_larger_document(spark):
    doc_words = words(100_000, 4)
    half_copied_text = " ".join(doc_words[-1000:] + words(1000, 5))
    containment_score, resemblance_score = compute_sketch_metrics(
        spark, half_copied_text, " ".join(doc_words), containment, resemblance
    )
    assert containment_score == pytest.approx(0.5, abs=0.1) and resemblance_score < 0.02


def test_merged_sketches_of_overlapping_chunks_match_full_document_sketch(spark):
    doc_words = words(2000, 6)
    [merged] = compute_sketch_metrics(
        spark, " ".join(doc_words[:904]), " ".join(doc_words[900:]), merge
    )
    assert merged == compute_sketch_metrics(spark, " ".join(doc_words), "", both)[0][0]


def test_sketch_ignores_case_and_whitespace_and_short_text_is_one_shingle(spark):
    [[left, right]] = compute_sketch_metrics(
        spark, "Öl  and\nWater", "öl and water ", both, fraction=1
    )
    assert left == right and len(left) == 1


def test_empty_sketch_matches_only_empty_sketch(spark):
    assert compute_sketch_metrics(spark, None, " ", containment, resemblance) == (1, 1)
    assert compute_sketch_metrics(
        spark, "", " ".join(words(200, 7)), containment, resemblance
    ) == (0, 0)


def test_distinct_short_texts_without_sampled_hashes_do_not_match(spark):
    left = " ".join(words(9, 8))
    right = " ".join(words(9, 9))
    fraction = 2**-40
    [[left_hashes, right_hashes]] = compute_sketch_metrics(
        spark, left, right, both, fraction=1
    )
    actual = compute_sketch_metrics(
        spark,
        left,
        right,
        both,
        resemblance,
        partial(merge, fraction=fraction),
        fraction=fraction,
    )
    assert actual == (
        [left_hashes[:1], right_hashes[:1]],
        0,
        [min(left_hashes + right_hashes)],
    )
    containment_fn = partial(containment, fraction=fraction)
    ordered = (left, right) if left_hashes < right_hashes else (right, left)
    assert [
        compute_sketch_metrics(spark, *pair, containment_fn, fraction=fraction)
        for pair in (ordered, ordered[::-1])
    ] == [(0,), (None,)]
    assert compute_sketch_metrics(
        spark, left, left.upper(), containment_fn, resemblance, fraction=fraction
    ) == (1, 1)


def test_containment_of_short_passage_in_source_is_one_or_null(spark):
    doc_words = words(2400, 11)
    passages = table(
        spark,
        [
            (start, " ".join(doc_words[start : start + 12]))
            for start in range(0, 2400, 12)
        ],
    )
    scores = passages.select(
        containment(sketch("text"), sketch(lit(" ".join(doc_words))))
    ).collect()
    assert {score for (score,) in scores} == {1, None}


def test_merge_at_smaller_fraction_downsamples_sketch(spark):
    text = " ".join(words(2000, 10))
    [merged] = compute_sketch_metrics(spark, text, "", partial(merge, fraction=1 / 64))
    assert (
        merged == compute_sketch_metrics(spark, text, "", both, fraction=1 / 64)[0][0]
    )


def test_handles_edge_case_rows_and_empty_input_without_python_udf(spark):
    sketches_df = fingerprint_documents(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )
    rows = sketches_df.select(
        "doc_id", "sketch", sketch_to_hex("sketch").alias("written")
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and not uses_python_udf(sketches_df)
    assert all(
        row.sketch == [int(part, 16) for part in row.written.split(",") if part]
        for row in rows
    )
    assert {row.written for row in rows if row.doc_id in (1, 2, 3)} == {""}
    assert len({row.written for row in rows if row.doc_id in (5, 6)}) == 3
    assert fingerprint_documents(table(spark, [])).collect() == []
