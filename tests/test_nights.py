"""Incremental nightly runs on the stored tables match a full rebuild while processing only changed data."""

import os
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartcast.cli import main
from cartcast.operators.events import PAIR_KEY
from cartcast.operators.features import GRAINS, FeatureSettings
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.nightly import Cascade
from cartcast.plans.nights import run_night, select_pairs
from cartcast.queries.features import (
    WEEKLY_FAST_DECAY_SETTINGS,
    rebuild_features_with_settings,
)
from cartcast.queries.selection import advance_nightly_run, select_pairs_cascade
from cartcast.queries.sql import build_statement
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble
from cartcast.sources.store import TableFolder
from tests.compare import assert_same_table, connect, expected
from tests.shop import (
    AS_OF,
    CATALOG,
    LOG,
    append_parquet_file,
    index_rows_by_key,
    delivered,
    make_event,
    create_df,
    read_result_pairs,
    rows_of,
    write_inputs,
)

CASCADE = Cascade(prefilter=[0], models=range(3), gate=1.25, budget=10)
NEXT_DAY = date(2014, 12, 20)


def test_deliveries_match_full_rebuild_and_leave_previous_run_unchanged(
    spark, tiny, folder, tmp_path
):
    events = [
        make_event(7, 101, 1, 10, "2014-12-19 20"),
        make_event(3, 201, 1, 20, "2014-12-18 22"),
        make_event(2, 301, 1, 30, "2014-12-17 01"),
    ]
    shop = StoredShop(folder)
    models = load_ensemble(tiny)
    shop.take_in(tiny)

    def run_for_day(day, **deliveries):
        return rows_of(
            run_night(shop, models, [tmp_path / str(day)], day, CASCADE, **deliveries)
        )

    first_run = run_for_day(AS_OF)
    baseline_run = run_for_day(NEXT_DAY)
    update_df = create_df(spark, [("new", 1, "301\t\t30")], "catalog_lines")
    reruns = [
        run_for_day(
            NEXT_DAY, log_lines=delivered(spark, events), catalog_lines=update_df
        )
        for _ in range(2)
    ]
    full_input_dir = write_inputs(
        tmp_path / "whole",
        behavior_log=LOG + events,
        item_catalog=[*CATALOG, (301, None, 30)],
    )
    rebuilt_df = select_pairs(
        Inputs(spark, full_input_dir),
        folder.child("anew"),
        [tmp_path / "anew"],
        NEXT_DAY,
        CASCADE,
    )
    assert reruns == [rows_of(rebuilt_df)] * 2 and read_result_pairs(
        tmp_path / str(NEXT_DAY)
    ) == read_result_pairs(tmp_path / "anew")
    assert {row[:2] for row in reruns[0]} - {row[:2] for row in baseline_run} == {
        (7, 101),
        (2, 301),
    }
    assert run_for_day(AS_OF) == first_run


def test_incremental_run_skips_ingested_files_and_rejects_modified_files(
    tiny, folder, tmp_path
):
    select_pairs(tiny, folder, [tmp_path / "result"], AS_OF, CASCADE)
    ingested_file = Path(tiny.folder, "behavior_log.parquet", "part-0000.parquet")
    # Deliberately corrupt the ingested file so that reading it fails, preserving its size and mtime.
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_parquet_file(
        tiny.folder, "behavior_log", [make_event(7, 401, 1, 40, "2014-12-19 12")]
    )
    select_pairs(tiny, folder, [tmp_path / "result"], NEXT_DAY, CASCADE)
    assert {"7\t401", "2\t201"} <= set(read_result_pairs(tmp_path / "result"))
    assert StoredShop(folder).rollup.table.partitions(1) == ["event_date=2014-12-19"]
    ingested_file.write_bytes(b"changed")
    with pytest.raises(ValueError, match="not the file that was merged"):
        StoredShop(folder).take_in(tiny)


def test_single_event_delivery_reaggregates_only_affected_keys(spark, tiny, folder):
    feature_names = ["u_total", "i_total", "ui_d5_total_rank", "c_d3_view", "uc_view"]
    late_event = make_event(3, 101, 1, 10, "2014-12-17 10")
    shop = StoredShop(folder)
    shop.take_in(tiny)
    store = shop.features(AS_OF)
    store.build(feature_names)
    shop.rollup.add_deliveries(delivered(spark, [late_event]))
    append_parquet_file(tiny.folder, "behavior_log", [late_event])
    rebuilt_store = FeatureStore(folder.child("anew"), AS_OF, LogSource(tiny))
    assert rows_of(store.matrix(feature_names)) == rows_of(
        rebuilt_store.matrix(feature_names)
    )
    upserted_keys = [
        rows_of(store.stored[grain].newest(), *grain.keys) for grain in GRAINS
    ]
    assert upserted_keys == [[(3,)], [(101,)], [(3, 101), (3, 201)], [(10,)], [(3, 10)]]


def test_consecutive_incremental_runs_match_full_rebuilds(spark, small_data, tmp_path):
    incremental_rows = rows_of(advance_nightly_run(spark, small_data))
    for day, catalog_table in (date(2014, 12, 21), "item_catalog"), (
        date(2014, 12, 22),
        "stated",
    ):
        events_sql = f"""SELECT user_id, item_id, behavior, NULL::VARCHAR AS user_geohash, category_id,
                            strftime(ts, '%Y-%m-%d %H') AS event_time, 0 AS shard
                     FROM stated SEMI JOIN (FROM log_lines WHERE closed_at <= '{day}') USING (file_name, line_no)
                     WHERE status = 'ok'"""
        full_input_dir = tmp_path / str(day)
        for name in "behavior_log", "feature_manifest", "score_models", "model_nodes":
            append_parquet_file(
                full_input_dir, name, pq.read_table(f"{small_data}/{name}.parquet")
            )
        append_parquet_file(
            full_input_dir,
            "behavior_log",
            expected(small_data, "ingest_log_files", events_sql),
        )
        append_parquet_file(
            full_input_dir,
            "item_catalog",
            expected(small_data, "upsert_catalog", f"FROM {catalog_table}"),
        )
        assert [row[1:] for row in incremental_rows if row[0] == day] == rows_of(
            select_pairs_cascade(spark, full_input_dir, day)
        )


def test_changed_settings_rebuild_features_without_reusing_tables(spark, tiny, folder):
    def build_matrix(feature_names, settings):
        return index_rows_by_key(
            FeatureStore(folder, AS_OF, LogSource(tiny), settings).matrix(
                feature_names
            ),
            *PAIR_KEY,
        )

    assert (
        build_matrix(["u_d5_view"], FeatureSettings())[1, 101]["u_d5_view"]
        == 3 / 2 + 2 / 5
    )
    names = ["u_d5_view", "ui_d5_total", "uc_d5_total", "ui_d7_total_rank", "uc_view"]
    actual = {
        pair: [row[name] for name in names]
        for pair, row in build_matrix(names, WEEKLY_FAST_DECAY_SETTINGS).items()
    }
    assert actual[1, 101] == [11 / 9, 1 / 3, 2 / 3, 2, 5] and actual[1, 102][1:4] == [
        2 / 3,
        2 / 3,
        3,
    ]
    assert actual[4, 101] == [None, None, None, 1, 1] and len(actual) == 6
    with pytest.raises(ValueError, match="ui_d10_view"):
        build_matrix(["ui_d10_view"], WEEKLY_FAST_DECAY_SETTINGS)
    packed_row = index_rows_by_key(
        rebuild_features_with_settings(spark, tiny.folder), *PAIR_KEY
    )[1, 101]
    assert [len(packed_row[f"{grain.prefix}features"]) for grain in GRAINS] == [
        114,
        24,
        30,
        114,
        30,
    ]
    assert packed_row["ui_features"][10:17] == [0, 0, 0, 1 / 3, 1 / 3, None, 2]


def test_feature_matrix_with_custom_settings_matches_equivalent_sql(spark, small_data):
    replacements = {
        "age <= 5": "age <= 7",
        "age <= 10": "age <= 5",
        "3465 // (1 + 2 * age)": "840 // (1 + age)",
        "27720 // (1 + age)": "27720 // (1 + 2 * age)",
        "range(1, 11)": "range(1, 6)",
        "d5_": "d7_",
        "d10_": "d5_",
    }
    adjusted_sql = re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        build_statement("feature_matrix"),
    )
    with connect(small_data) as connection:
        expected_table = connection.sql(adjusted_sql).to_arrow_table()
    assert_same_table(
        rebuild_features_with_settings(spark, small_data).toArrow(), expected_table
    )


def test_nightly_command_runs_from_stored_tables_without_original_input(
    spark, small_data, tmp_path
):
    command = f"nightly --work {tmp_path}/work --result {tmp_path}/result --models {small_data} --rank-coefficient 1"
    main(f"{command} --day 2014-12-19 --input {small_data}".split(), spark)
    first_pairs = read_result_pairs(tmp_path / "result")
    main(f"{command} --day 2014-12-22 --deliveries {small_data}".split(), spark)
    assert first_pairs and read_result_pairs(tmp_path / "result") not in (
        [],
        first_pairs,
    )
    run_folder = TableFolder(spark, tmp_path / "work" / "as_of=2014-12-22")
    assert (
        FeatureStore(
            run_folder, date(2014, 12, 22), settings=FeatureSettings(rank_coefficient=1)
        )
        .candidates()
        .count()
    )
    with pytest.raises(FileNotFoundError):
        FeatureStore(run_folder, date(2014, 12, 22)).candidates()
