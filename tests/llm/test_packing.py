import os
import random
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm.batches import WordCache, rebatch_by_size, iter_chunk_slices
from cartcast.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_as_stored,
    pack_documents,
)
from cartcast.llm.queries import default_tokenizer, packed_pieces
from cartcast.llm.tokens import Encoder
from cartcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZs1é日🙂\x1c\x7f\x85\xa0    　",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer()))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer().read_text("utf-8"))


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_and_validate_sequences(pieces_df, window):
    """Group pieces by sequence, asserting that each sequence is contiguous and fits the context window."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for seq in sequences:
        ends = np.cumsum([piece.length for piece in seq]).tolist()
        assert [piece.offset for piece in seq] == [0, *ends[:-1]] and ends[-1] <= window
    return sequences


def unpack_sequences(sequences):
    documents = []
    for piece in (piece for seq in sequences for piece in seq):
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][1]))
        documents[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    return documents


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [[*ids[start:end], 1] for start, end in pairwise(offsets)] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = prose(200, 1)
    ids, _ = Encoder(path.read_text("utf-8")).encode(pa.array([text]))
    assert [*ids, 1] == encode_with_eos(Tokenizer.from_file(str(path)), text)


def test_word_cache_returns_correct_values_after_eviction():
    cache = WordCache(
        lambda words: pa.array(map(len, words.to_pylist()), pa.int64()),
        capacity=4,
        step=2,
    )
    for batch in (
        ["a", "bb", "a"],
        ["ccc", "dddd", "eeeee", "a"],
        ["eeeee", "bb", "ccc"],
    ):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))


def test_chunks_cover_all_rows_and_end_after_long_text():
    texts = pa.array(["ab", "", "c" * 30, "d", "e"])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 20)] == [
        ["ab", "", "c" * 30],
        ["d", "e"],
    ]
    assert not list(iter_chunk_slices(texts[:0]))


@given(st.lists(st.text("ab", max_size=12), min_size=1), st.integers(1, 5))
def test_rebatching_is_independent_of_input_batch_size(texts, batch_rows):
    batch_lists = map(pa.table({"text": texts}).to_batches, (batch_rows, None))
    actual, expected = (
        [chunk["text"].to_pylist() for chunk in rebatch_by_size(batches, 10)]
        for batches in batch_lists
    )
    assert (
        actual == expected
        and sum(actual, []) == texts
        and all(len("-".join(chunk[:-1])) < 10 for chunk in actual)
    )


@pytest.mark.parametrize("seed", range(30))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng, window = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 7) for _ in range(12))]).tolist()
    penalties = {position: rng.choice([0, 3, 9, 20]) for position in positions}

    def compute_cost(cuts):
        return sum(
            window - (end - start) + penalties[end] for start, end in pairwise(cuts)
        )

    interior = positions[1:-1]
    candidates = (
        [0, *cuts, positions[-1]]
        for count in range(len(interior) + 1)
        for cuts in combinations(interior, count)
    )
    feasible = [cuts for cuts in candidates if max(np.diff(cuts)) <= window]
    actual = find_optimal_cuts(positions, list(penalties.values()), window)
    assert actual in feasible and compute_cost(actual) == min(
        map(compute_cost, feasible)
    )


def test_preserves_document_order_and_splits_only_at_sentence_boundaries(
    spark, tokenizer
):
    rows = [(doc_id, prose(20 + 37 * doc_id % 300, doc_id)) for doc_id in range(120)]
    config = PackingConfig(window=256, run_on_tokens=256)
    sequences = group_and_validate_sequences(
        pack_documents(table(spark, rows), default_tokenizer(), ["doc_id"], config), 256
    )
    assert unpack_sequences(sequences) == [
        (doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows
    ]
    split_pieces = [
        seq[-1]
        for seq in sequences
        if seq[-1].start + seq[-1].length < seq[-1].doc_tokens
    ]
    assert {
        tokenizer.decode(np.frombuffer(piece.ids, "<u4").tolist())[-1]
        for piece in split_pieces
    } == {".", "\n"}


def test_prefers_document_boundary_when_no_extra_sequence_is_needed(spark):
    documents_df = table(
        spark, [(1, "a b. c d."), (2, "e. f g h.")], partitions=1
    ).sortWithinPartitions("doc_id")
    pieces_df = pack_documents(
        documents_df, default_tokenizer(), packing=PackingConfig(window=10)
    )
    assert [
        [(piece.doc_id, piece.length) for piece in seq]
        for seq in group_and_validate_sequences(pieces_df, 10)
    ] == [[(1, 7)], [(2, 7)]]


@pytest.mark.parametrize("broadcast_rows", ["100", "1"])
def test_stored_order_follows_file_names_regardless_of_sizes_or_splits(
    spark, configure, tmp_path, broadcast_rows
):
    configure({BROADCAST_ROWS_SETTING: broadcast_rows})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, doc_ids, length in (
        ("a", [7, 3], 5),
        ("b", [9, 1, 7, 4], 3000),
        ("c", [2], 9),
    ):
        texts = [prose(length, doc_id) for doc_id in doc_ids]
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": texts}),
            tmp_path / name,
            row_group_size=1,
        )
    pieces_df = pack_as_stored(
        with_conflicting_columns(spark.read.parquet(str(tmp_path))), default_tokenizer()
    )
    assert [
        doc_id
        for doc_id, _ in unpack_sequences(group_and_validate_sequences(pieces_df, 2048))
    ] == [7, 3, 9, 1, 7, 4, 2]


def test_sequence_ids_stay_unique_when_one_task_packs_multiple_partitions(spark):
    documents_df = table(
        spark, [(doc_id, prose(30, doc_id)) for doc_id in range(12)], partitions=4
    )
    assert (
        len(
            group_and_validate_sequences(
                pack_documents(documents_df, default_tokenizer()).coalesce(1), 2048
            )
        )
        > 1
    )


def test_cuts_are_independent_of_input_partitioning_and_batch_size_and_sequences_span_chunks(
    spark, configure, tokenizer
):
    rows = [
        (doc_id, prose(300 + 4000 * (doc_id % 50 == 0), doc_id))
        for doc_id in range(5000)
    ]
    results = []
    for partitions, batch_rows in (1, "10000"), (7, "90"):
        configure(
            {
                "spark.sql.shuffle.partitions": "3",
                "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
            }
        )
        pieces_df = pack_documents(
            table(spark, rows, partitions=partitions), default_tokenizer(), ["doc_id"]
        )
        results.append(group_and_validate_sequences(pieces_df, 2048))
    assert results[0] == results[1] and {
        seq[0].sequence_id >> 32 for seq in results[0]
    } == {0, 1, 2}
    documents = unpack_sequences(results[0])
    assert [doc_id for doc_id, _ in documents] == list(range(5000))
    assert tokenizer.decode_batch([ids[:-1] for _, ids in documents]) == [
        text for _, text in rows
    ]
    assert sum(seq[-1].offset + seq[-1].length < 1500 for seq in results[0]) <= 3


def test_packs_all_edge_case_rows_without_truncation(spark, tokenizer):
    pieces_df = pack_documents(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)),
        default_tokenizer(),
        ["doc_id"],
    )
    actual = Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in unpack_sequences(
            group_and_validate_sequences(pieces_df, 2048)
        )
    )
    assert actual == Counter(
        (doc_id, tuple(encode_with_eos(tokenizer, text)))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(table(spark, []), default_tokenizer(), ["doc_id"]).collect()
        == []
    )


def test_query_checksums_all_token_ids_and_keeps_padding_low(
    spark, small_data, tokenizer
):
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: np.array(encode_with_eos(tokenizer, row["text"]), "<u4")
        for row in documents
    }
    sequences = group_and_validate_sequences(packed_pieces(spark, small_data), 2048)
    pieces = [piece for seq in sequences for piece in seq]
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert all(piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces)
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, ids.values()))
        > 0.97 * 2048 * len(sequences)
    )
