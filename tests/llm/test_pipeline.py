from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, with_conflicting_columns

FOOTER = "Subscribe to our newsletter."
TOXIC_DOC_IDS = range(0, 200, 5)
DUPLICATE_TO_ORIGINAL_ID = {201: 1, 202: 1, 203: 7}


def write_inputs(spark, data_dir, rows):
    documents_df = table(spark, rows).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long")}
    )
    with_conflicting_columns(documents_df).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(140)]
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    # Nonsense words stand in for toxic terms.
    texts = {
        n: prose(150, 100 + n) + (" grolsk vrommel" * 2 if n in TOXIC_DOC_IDS else "")
        for n in range(200)
    }
    texts |= {
        duplicate_id: texts[original_id] + " more"
        for duplicate_id, original_id in DUPLICATE_TO_ORIGINAL_ID.items()
    }
    rows = [
        (n, f"{text}\n{FOOTER}" if n % 3 else text, "aaabcd"[n % 6])
        for n, text in texts.items()
    ]
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), rows)


def run_stages(spark, documents_df, data_dir, output_dir):
    for name, stage in STAGES:
        stage(spark, documents_df, data_dir).write.parquet(str(output_dir / name))
        documents_df = spark.read.parquet(str(output_dir / name))
        yield pq.read_table(output_dir / name)


def test_stage_outputs_propagate_downstream(spark, inputs, tmp_path):
    documents_df = spark.read.parquet(f"{inputs}/documents.parquet")
    *outputs, pieces = run_stages(spark, documents_df, inputs, tmp_path)
    assert all(output.column_names == documents_df.columns for output in outputs)
    non_toxic_ids, trimmed_ids, deduped_ids, mixed_ids = (
        output["doc_id"].to_pylist() for output in outputs
    )

    assert (
        sorted(non_toxic_ids)
        == sorted(trimmed_ids)
        == [
            n
            for n in (*range(200), *DUPLICATE_TO_ORIGINAL_ID)
            if n not in TOXIC_DOC_IDS
        ]
    )
    assert all(
        FOOTER not in row["text"] and 500 < row["n_chars"] == len(row["text"])
        for row in outputs[1].to_pylist()
    )
    assert sorted(deduped_ids) == sorted(
        set(non_toxic_ids) - set(DUPLICATE_TO_ORIGINAL_ID)
    )
    assert (
        set(mixed_ids) < set(deduped_ids) and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    sorted_pieces = pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist()
    assert [
        piece["doc_id"] for piece in sorted_pieces if piece["start"] == 0
    ] == mixed_ids


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_every_stage_handles_edge_case_rows(spark, inputs, name, stage):
    documents_df = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS).withColumn("n_chars", lit(None).cast("long"))
    )
    result_df = stage(spark, documents_df, inputs)
    doc_ids = {row.doc_id for row in result_df.collect()}
    # Mixing upsamples the small sources, which leaves too little budget for the longest text.
    dropped_ids = {"near_dedup": {2, 3}, "mixing": {1, 2, 3, 2**63 - 1}}.get(
        name, set()
    )
    assert doc_ids == {doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS} - dropped_ids
    assert name == "packing" or result_df.columns == documents_df.columns


def test_mixing_does_not_truncate_long_texts(spark, inputs):
    rows = [
        (doc_id, prose(30_000, doc_id), source)
        for doc_id, source in enumerate("abbccc")
    ]
    assert (
        sorted(
            map(
                tuple,
                dict(STAGES)["mixing"](spark, table(spark, rows), inputs).collect(),
            )
        )
        == rows
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_article_across_partitions(
    spark, inputs, tmp_path, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "17"})
    texts = [
        prose(150, 1000 + (doc_id if doc_id < 200 else 7)) for doc_id in range(500)
    ]
    documents_df = table(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)], partitions=17
    )
    _, _, deduped, _, pieces = run_stages(spark, documents_df, inputs, tmp_path)
    assert deduped.sort_by("doc_id")["text"].to_pylist() == texts[:200]
    assert sorted(
        piece["doc_id"] for piece in pieces.to_pylist() if piece["start"] == 0
    ) == list(range(200))


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run(spark, write_inputs(spark, tmp_path, [])).collect() == []
