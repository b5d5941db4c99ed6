"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartcast.cli import main
from cartcast.operators.joins import BROADCAST_ROWS_SETTING
from cartcast.operators.scope import CatalogScope
from cartcast.queries.streams import DAY_AFTER_DELIVERIES
from cartcast.sources.inputs import SCHEMAS, Inputs
from cartcast.sources.models import load_ensemble
from cartcast.sources.versioned import KeyedTable
from cartcast.streaming import blending, conversions, counts, deliveries, sessions
from tests.compare import assert_same_table, expected
from tests.faults import stop_after_writing
from tests.shop import (
    AS_OF,
    append_parquet_file,
    make_event,
    line,
    rows_of,
    list_scratch_folders,
)

# Query name -> (streaming source table, output version where a table's second write is interrupted, job factory).
JOBS = {
    "stream_item_daily_counts": (
        "behavior_log",
        "table/version=1",
        lambda df, inputs, folder: counts.item_daily_counts(
            df, CatalogScope(inputs.catalog), folder
        ),
    ),
    "stream_candidate_state": (
        "behavior_log",
        "table/version=1",
        lambda df, inputs, folder: counts.candidate_state(
            df, CatalogScope(inputs.catalog), AS_OF, folder
        ),
    ),
    "stream_category_sliding_counts": (
        "behavior_log",
        "table/version=1",
        lambda df, inputs, folder: counts.category_sliding_counts(
            df, CatalogScope(inputs.catalog), folder
        ),
    ),
    "stream_cart_conversions": (
        "behavior_log",
        "table/version=1",
        lambda df, _, folder: conversions.cart_conversions(df, folder),
    ),
    "stream_user_sessions": (
        "behavior_log",
        "table/version=1",
        lambda df, _, folder: sessions.user_sessions(df, folder),
    ),
    "stream_blend_predictions": (
        "model_predictions",
        "table/version=1",
        lambda df, _, folder: blending.blend_predictions(df, folder),
    ),
    "stream_ingest_deliveries": (
        "log_lines",
        "ledger/version=2",
        lambda df, _, folder: deliveries.ingest_deliveries(df, folder),
    ),
    "stream_rescore_candidates": (
        "log_lines",
        "rollup/version=2",
        lambda df, inputs, folder: deliveries.rescore_candidates(
            inputs, df, load_ensemble(inputs, [50]), DAY_AFTER_DELIVERIES, folder
        ),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, small_data, folder, tmp_path, name
):
    source_table, failure_path, make_job = JOBS[name]
    input_dir = tmp_path / "input"
    for table in SCHEMAS:
        rows = pq.read_table(f"{small_data}/{table}.parquet")
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(rows)),
            3 if table == source_table else 1,
        ):
            append_parquet_file(input_dir, table, rows.take(indices))
    inputs = Inputs(spark, input_dir)

    def create_job():
        return make_job(inputs.stream(source_table, files_per_batch=1), inputs, folder)

    with pytest.raises(StreamingQueryException, match="Stopped"), stop_after_writing(
        failure_path, marked=True
    ):
        create_job().catch_up()
    assert_same_table(create_job().catch_up().toArrow(), expected(small_data, name))


@pytest.mark.parametrize("name", ["stream_item_daily_counts", "stream_candidate_state"])
def test_stream_resumes_after_catalog_exceeds_broadcast_limit(
    spark, tiny, folder, configure, name
):
    for new_user_id, limit in enumerate(["100", "1", "100"], start=7):
        configure(
            {
                BROADCAST_ROWS_SETTING: limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        append_parquet_file(
            tiny.folder,
            "behavior_log",
            [
                make_event(user_id, 102, 1, 10, "2014-12-18 10")
                for user_id in (1, new_user_id)
            ],
        )
        result_df = JOBS[name][2](tiny.stream("behavior_log"), tiny, folder).catch_up()
    assert_same_table(result_df.toArrow(), expected(tiny.folder, name))


def test_backlog_is_processed_in_bounded_batches_that_rewrite_only_affected_days(
    spark, tiny, folder
):
    append_parquet_file(
        tiny.folder, "behavior_log", [make_event(1, 1, 1, 1, "2014-12-15 10")]
    )
    os.utime(
        f"{tiny.folder}/behavior_log.parquet/part-0000.parquet", (0, 1_000_000_000)
    )
    main(
        f"stream --name sessions --input {tiny.folder} --output {folder.root} --files-per-batch 1".split(),
        spark,
    )
    table = KeyedTable(folder.child("table"), ["user_id", "day"])
    assert table.versions() == [0, 1]
    assert rows_of(table.newest(), "user_id", "start_ts", "end_ts") == [
        (1, make_timestamp(15, 8), make_timestamp(15, 10))
    ]


def make_timestamp(day, hour):
    return datetime(2014, 12, day, hour)


def test_late_event_merges_two_sessions(spark, folder, tmp_path):
    def ingest_and_get_sessions(*event_times):
        append_parquet_file(
            tmp_path,
            "behavior_log",
            [make_event(1, 1, 1, 1, time) for time in event_times],
        )
        job = sessions.user_sessions(
            Inputs(spark, tmp_path).stream("behavior_log"), folder
        )
        return rows_of(job.catch_up(), "start_ts", "end_ts", "view_count")

    assert ingest_and_get_sessions("2014-12-01 23", "2014-12-02 01") == [
        (make_timestamp(1, 23), make_timestamp(1, 23), 1),
        (make_timestamp(2, 1), make_timestamp(2, 1), 1),
    ]
    assert ingest_and_get_sessions("2014-12-02 00", "2014-12-02 00") == [
        (make_timestamp(1, 23), make_timestamp(2, 1), 4)
    ]


def test_purchase_converts_carts_from_previous_24_hours_inclusive(
    spark, folder, tmp_path
):
    append_parquet_file(
        tmp_path, "behavior_log", [make_event(1, 1, 4, 1, "2014-12-02 23")]
    )
    cart_times = ("2014-12-01 22", "2014-12-01 23", "2014-12-02 23", "2014-12-03 00")
    append_parquet_file(
        tmp_path, "behavior_log", [make_event(1, 1, 3, 1, time) for time in cart_times]
    )
    job = conversions.cart_conversions(
        Inputs(spark, tmp_path).stream("behavior_log", files_per_batch=1), folder
    )
    assert [
        hours for _, hours in rows_of(job.catch_up(), "cart_ts", "hours_to_buy")
    ] == [None, 24, 0, None]


def test_text_files_are_ingested_regardless_of_modification_time(
    spark, folder, tmp_path
):
    (tmp_path / "log_lines").mkdir()
    valid_line = line(1, 2, 3, "", 4, "2014-12-20 10")
    for name, mtime in (("a.txt", 1_700_000_000), ("b.txt", 1_000_000_000)):
        (tmp_path / "log_lines" / name).write_text(f"{valid_line}\n\n{valid_line}\n")
        os.utime(tmp_path / "log_lines" / name, (mtime, mtime))
        ledger_df = deliveries.ingest_deliveries(
            Inputs(spark, tmp_path).stream("log_lines"), folder
        ).catch_up()
    assert rows_of(ledger_df, "file_name", "ok_lines", "rejected_lines") == [
        ("a.txt", 2, 1),
        ("b.txt", 2, 1),
    ]


def test_long_running_stream_cleans_up_scratch_and_old_versions_and_matches_rebuild(
    spark, tiny, folder
):
    for batch in range(20):
        late_line = line(batch % 6, 101, 1, "", 10, f"2014-12-{2 + batch:02} 10")
        append_parquet_file(
            tiny.folder,
            "log_lines",
            [(f"file {batch}", 1, make_timestamp(22, 0), late_line)],
        )
    lines_df = tiny.stream("log_lines", files_per_batch=1)
    ensemble = load_ensemble(tiny, [0])
    scratch_snapshots = []
    job = deliveries.rescore_candidates(
        tiny, lines_df, ensemble, DAY_AFTER_DELIVERIES, folder
    )

    def recording_sink(batch_df, batch_id):
        scratch_snapshots.append(list_scratch_folders(spark))
        job.sink(batch_df, batch_id)

    replace(job, sink=recording_sink).start(retire=True).awaitTermination()
    assert len(scratch_snapshots) >= 20 and all(
        folders == list_scratch_folders(spark) for folders in scratch_snapshots
    )
    assert len(job.tables[-1].versions()) == 2
    all_lines_df = tiny.stream("log_lines")
    rebuild_folder = folder.child("anew")
    rebuild_job = deliveries.rescore_candidates(
        tiny, all_lines_df, ensemble, DAY_AFTER_DELIVERIES, rebuild_folder
    )
    assert rows_of(job.result()) == rows_of(rebuild_job.catch_up()) != []
