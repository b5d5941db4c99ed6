from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, spark_partition_id, xxhash64

from cartcast.llm.mixing import plan_mix
from cartcast.llm.queries import source_mix
from cartcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def documents(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(pairs)
    ]


def collect_totals_by_source(report_df):
    totals_df = report_df.groupBy("source").agg(
        first("target"), F.sum("taken"), F.max("size")
    )
    return {source: metrics for source, *metrics in totals_df.collect()}


def test_redistributes_excess_budget_from_capped_sources_iteratively(spark):
    # Weights follow code point order: Z=1, a=2, é=3, null=1. With a 1,000-word budget, é hits its cap first, then a.
    rows = documents({"a": [10] * 12, "é": [10], "Z": [10] * 57, None: [10] * 30})
    totals = collect_totals_by_source(plan_mix(table(spark, rows), (1, 2, 3)).report())
    assert totals == {
        "é": [30, 30, 10],
        "a": [360, 360, 10],
        "Z": [305, 300, 10],
        None: [305, 310, 10],
    }


def test_mix_matches_global_weighted_fair_queue(spark):
    rows = documents(
        {
            "hot": [1 + n * 7 % 23 for n in range(300)],
            "b": range(1, 60),
            "c": range(5, 30),
        }
    )
    documents_df = table(spark, rows)
    mix = plan_mix(documents_df, {"hot": 1, "b": 2.5, "c": 1.5}, share=0.8, seed=7)
    targets = {
        source: target
        for source, (target, *_) in collect_totals_by_source(mix.report()).items()
    }

    queues, schedule = defaultdict(list), []
    for row in documents_df.orderBy(xxhash64(lit(7), "doc_id", "text")).collect():
        queues[row.source].append((row.doc_id, len(row.text.split())))
    for source, queue in queues.items():
        cumulative_words = 0
        for doc_id, size in queue * 3:
            cumulative_words += size
            schedule.append((cumulative_words / targets[source], source, doc_id, size))
    expected = []
    remaining_budget = 0.8 * sum(len(text.split()) for _, text, _ in rows)
    for *_, doc_id, size in sorted(schedule):
        if (remaining_budget := remaining_budget - size) >= 0:
            expected.append(doc_id)

    assert [row.doc_id for row in mix.documents().collect()] == expected
    assert {
        row.doc_id: row.taken // row.size for row in mix.report().collect() if row.taken
    } == Counter(expected)


def test_plan_depends_on_seed_but_not_on_partitioning(spark, configure):
    rows = documents({"a": range(1, 80), "b": range(1, 20)})

    def run_mix(partitions, seed):
        configure(
            {
                "spark.sql.shuffle.partitions": str(partitions),
                "spark.sql.adaptive.enabled": "false",
            }
        )
        return (
            plan_mix(table(spark, rows, partitions=partitions), (1, 1), seed=seed)
            .documents()
            .collect()
        )

    assert run_mix(1, 0) == run_mix(7, 0) != run_mix(2, 1)


@pytest.mark.parametrize(
    "broadcast_rows", ["1000", "-1"], ids=["runs-broadcast", "runs-shuffled"]
)
def test_skewed_source_is_partitioned_evenly_in_planned_order(
    spark, configure, as_if_large, broadcast_rows
):
    configure(
        {"spark.sql.shuffle.partitions": "19", BROADCAST_ROWS_SETTING: broadcast_rows}
    )
    rows = documents(
        {
            "hot": [n * 7 % 23 for n in range(2000)],
            "b": range(40),
            None: [3, 0, 5],
            "": [2],
        }
    )
    rows += [
        rows[5],
        rows[5],
        (None, "w w", "b"),
        (None, None, "b"),
        (7, "other words", "hot"),
    ]
    mix = plan_mix(table(spark, rows), (1, 2, 3), share=0.7)
    planned_rows = (
        mix.rows.join(mix.takes, ["queue", "draw"])
        .orderBy("position")
        .select("row.*")
        .collect()
    )
    mixed_rows = mix.documents().withColumn("part", spark_partition_id()).collect()
    assert [row[:-1] for row in mixed_rows] == list(map(tuple, planned_rows))

    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.part] += len(row.text.split())
    assert (
        len(word_counts) == 19
        and max(word_counts.values()) < 2 * word_counts.total() / 19
    )


def test_shuffles_texts_once_when_plan_is_too_large_to_broadcast(
    spark, configure, folder
):
    configure(
        {BROADCAST_ROWS_SETTING: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    mix = plan_mix(
        folder.save(
            "documents", table(spark, documents({"a": [3] * 900, "b": [5] * 100}))
        ),
        (1, 2),
    )
    plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert (
        mix.takes.count() > 200
        and plan.count(" Exchange ") == plan.count("BroadcastExchange") == 1
    )


def test_excludes_unlisted_sources_and_enforces_max_repeats_regardless_of_budget(spark):
    mix = plan_mix(
        table(spark, documents({"a": [3, 4], "b": [50], None: [2]})),
        {"a": 1, None: 1},
        5,
        max_repeats=2,
    )
    assert collect_totals_by_source(mix.report()) == {
        "a": [14, 14, 4],
        "b": [0, 0, 50],
        None: [4, 4, 2],
    }


def test_reports_all_edge_case_rows_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    mix = plan_mix(documents_df, (1, 2, 3), share=3)
    report_rows = mix.report().collect()
    mixed_df = mix.documents()
    sizes = [
        (doc_id, len((text or "").split())) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter((row.doc_id, row.size) for row in report_rows) == Counter(sizes)
    assert all(row.taken == 3 * row.size for row in report_rows)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        [doc_id for doc_id, size in sizes if size] * 3
    )
    assert mixed_df.columns == documents_df.columns and not uses_python_udf(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["no-rows", "no-words"])
def test_empty_input_returns_empty_mix(spark, rows):
    mix = plan_mix(table(spark, rows), (1, 2, 3))
    assert mix.documents().collect() == [] and [
        row[2:] for row in mix.report().collect()
    ] == [(0, 0, 0, 0)] * len(rows)


def test_query_meets_every_target_within_one_document(spark, medium_data):
    report_df = source_mix(spark, medium_data)
    source_totals = collect_totals_by_source(report_df).values()
    total_words = report_df.agg(F.sum("size")).first()[0]
    assert sum(target for target, *_ in source_totals) == pytest.approx(total_words)
    assert all(
        abs(sampled_words - target) < max_doc_size
        for target, sampled_words, max_doc_size in source_totals
    )
