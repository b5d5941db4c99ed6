import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh3_64_intdigest

from cartcast.llm.language_model import ModelSize, fit_language_model, score_language
from cartcast.llm.log_bilinear import LogBilinear
from cartcast.llm.queries import language_scores
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, with_conflicting_columns

# Small enough that most words fall outside the broadcast vocabulary and are looked up through the join.
SMALL_MODEL_SIZE = ModelSize(
    broadcast_words=40,
    predicted_words=30,
    context_words=25,
    ending_buckets=8,
    dimensions=8,
    phases=2,
)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_tokens in map(tokens, texts):
        yield len(doc_tokens), sum(token in counts for token in doc_tokens), sum(
            math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens
        )


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(1500))
    network = LogBilinear.untrained(6, unigram, 8, seed=0)
    contexts = rng.integers(6, size=(50_000, 2))
    network.learn(contexts, contexts[:, 0] * 6 + contexts[:, 1], rng)
    for context in product(range(6), repeat=2):
        log_lifts = network.log_lifts(
            np.tile(context, (1500, 1)), np.arange(1500), network.log_normalisers()
        )
        assert (
            np.exp(log_lifts) @ unigram == pytest.approx(1, abs=1e-4)
            and log_lifts.std() > 0.1
        )


def test_learns_word_order_from_both_context_words(spark):
    def make_sentence(seed):
        suffixes = random.Random(seed).choices(range(8), k=100)
        return " ".join(f"from{suffix} and to{suffix}" for suffix in suffixes)

    model = fit_language_model(
        table(spark, [(seed, make_sentence(seed)) for seed in range(1200)]),
        SMALL_MODEL_SIZE,
    )
    original = make_sentence(-1)
    mismatched = re.sub(
        r"to(\d)", lambda match: f"to{(int(match[1]) + 1) % 8}", original
    )
    shuffled = " ".join(random.Random(0).sample(original.split(), 300))
    scored = score_language(
        table(spark, list(enumerate([original, mismatched, shuffled]))), model
    ).orderBy("doc_id")
    original_row, *corrupted_rows = scored.collect()
    assert original_row.score > original_row.base_score + 100 and all(
        original_row.score > row.score + 50 for row in corrupted_rows
    )


def test_averages_model_replicas_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    rows = [
        (seed, " ".join(random.Random(seed).choices(["ab", "cd"][seed % 2], k=3000)))
        for seed in range(600)
    ]
    model = fit_language_model(
        table(spark, rows), replace(SMALL_MODEL_SIZE, shard_tokens=46_000)
    )
    [scored] = score_language(table(spark, rows[:1]), model).collect()
    assert (scored.base_score, scored.score) == pytest.approx(
        (3000 * math.log10(1 / 4), 3000 * math.log10(1 / 2)), 0.1
    )


def test_scores_are_independent_of_partitioning_and_batch_size(spark, configure):
    rows = [(doc_id, prose(400, doc_id % 150)) for doc_id in range(200)]
    scores = []
    for input_partitions, shuffle_partitions, batch_size in (1, "1", "10000"), (
        32,
        "5",
        "7",
    ):
        configure({"spark.sql.shuffle.partitions": shuffle_partitions})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        documents = table(spark, rows, partitions=input_partitions)
        scored = score_language(
            documents,
            fit_language_model(documents, replace(SMALL_MODEL_SIZE, shard_tokens=6000)),
        )
        scores.append([row.score for row in sorted(scored.collect())])
    np.testing.assert_allclose(*scores, rtol=1e-9)


def test_document_score_matches_full_softmax_reference(spark):
    train_texts = [prose(300, seed) for seed in range(100)]
    model = fit_language_model(
        table(spark, list(enumerate(train_texts))), SMALL_MODEL_SIZE
    )
    num_buckets = SMALL_MODEL_SIZE.ending_buckets
    counts = Counter(token for text in train_texts for token in tokens(text))
    vocab = sorted(counts, key=lambda word: (-counts[word], word))

    def get_symbol_id(word, vocab_size):
        return (
            num_buckets + vocab.index(word)
            if word in vocab[:vocab_size]
            else xxh3_64_intdigest(word[::-1][:3]) % num_buckets
        )

    smoothed_counts = np.array(
        [1.0] * num_buckets + [0.0] * SMALL_MODEL_SIZE.predicted_words
    )
    for word, count in counts.items():
        smoothed_counts[get_symbol_id(word, SMALL_MODEL_SIZE.predicted_words)] += (
            count + 1
        )
    offsets = np.cumsum(
        [
            num_buckets + SMALL_MODEL_SIZE.context_words,
            len(smoothed_counts),
            SMALL_MODEL_SIZE.dimensions,
        ]
    )
    embeddings, output_weights, prev1_weights, prev2_weights = np.split(
        model.network.table[:, :-1].astype(float), offsets
    )

    def reference_score(text):
        padded_tokens = [b"", b"", *tokens(text)]
        log_prob = 0
        for prev2, prev1, word in zip(
            padded_tokens, padded_tokens[1:], padded_tokens[2:]
        ):
            prev1_vec, prev2_vec = (
                embeddings[get_symbol_id(token, SMALL_MODEL_SIZE.context_words), :-1]
                for token in (prev1, prev2)
            )
            unnormalised = smoothed_counts * np.exp(
                output_weights
                @ np.append(
                    prev1_vec @ prev1_weights[:, :-1]
                    + prev2_vec @ prev2_weights[:, :-1],
                    1,
                )
            )
            target = get_symbol_id(word, SMALL_MODEL_SIZE.predicted_words)
            log_prob += math.log10(
                unnormalised[target]
                / unnormalised.sum()
                * (counts[word] + 1)
                / smoothed_counts[target]
            )
        return log_prob

    texts = [train_texts[0], prose(80, -1) + " Never-Seen", ""]
    scored = (
        score_language(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.score for row in scored], list(map(reference_score, texts)), rtol=1e-6
    )


def test_edge_case_rows_match_reference_counts_and_scores(spark):
    train_rows = [*EDGE_CASE_DOCUMENTS, (20, "Mixed CASE ÖL\x0bvertical\xa0tab")]
    rows = [*train_rows, (21, prose(300, 77) + " never-seen never-seen")]
    model = fit_language_model(
        with_conflicting_columns(table(spark, train_rows)), SMALL_MODEL_SIZE
    )
    scored = score_language(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    expected = unigram_scores([row[1] for row in train_rows], [row[1] for row in rows])
    assert Counter((*row[:3], round(row.base_score, 4)) for row in scored) == Counter(
        (row[0], n_tokens, n_known, round(score, 4))
        for row, (n_tokens, n_known, score) in zip(rows, expected)
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(table(spark, []), SMALL_MODEL_SIZE)
    [row] = score_language(table(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(SMALL_MODEL_SIZE.ending_buckets)
    )
    assert score_language(table(spark, []), model).collect() == []


def test_query_beats_unigram_baseline_on_held_out_texts(spark, medium_data):
    records = (
        pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    held_out_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in records
    ]
    train_texts = [
        row["text"]
        for row, is_held_out in zip(records, held_out_mask)
        if not is_held_out
    ]
    scored = language_scores(spark, medium_data).orderBy("doc_id").collect()
    assert [row.held_out for row in scored] == held_out_mask
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    expected = list(unigram_scores(train_texts, [row["text"] for row in records]))
    np.testing.assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in scored],
        expected,
        rtol=1e-10,
    )
    held_out_rows = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
