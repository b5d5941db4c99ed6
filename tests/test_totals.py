"""Tests that features built from running totals match a full rebuild and that nightly runs read only changed data."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

from cartcast.cli import main
from cartcast.operators.features import GRAINS, ITEM, USER, FeatureSettings
from cartcast.operators.rollups import rollup
from cartcast.plans.day import PredictionDay
from cartcast.plans.feature_store import FeatureStore
from cartcast.plans.maintenance import StoredShop
from cartcast.sources.inputs import Inputs
from tests.shop import (
    AS_OF,
    CATALOG,
    append_parquet_file,
    list_data_files,
    delivered,
    make_event,
    create_df,
    rows_of,
    write_inputs,
)

FEATURE_NAMES = (
    "u_total u_d10_view i_total i_d10_total c_buy c_d10_cart ui_total ui_buy_hours ui_d5_total_rank uc_view"
    " uc_fav_hours uc_view_to_buy_hours"
).split()
NEXT_DAY = AS_OF + timedelta(1)


def make_random_events(count, days, seed):
    rng = random.Random(seed)
    times = (
        f"2014-12-{rng.choice(days):02} {rng.randrange(24):02}" for _ in range(count)
    )
    item_ids = [101, 102, 201, 301]
    category_ids = [10, 20, 30]
    return [
        make_event(
            *map(rng.choice, (range(12), item_ids, range(1, 5), category_ids)), time
        )
        for time in times
    ]


LOG = make_random_events(500, range(1, 22), seed=0)


def test_incremental_run_skips_unchanged_old_partitions_and_matches_rebuild(
    spark, folder, tmp_path
):
    shop = StoredShop(folder)
    late_events = make_random_events(40, [3, 19], seed=1)
    shop.take_in(Inputs(spark, write_inputs(tmp_path / "first", behavior_log=LOG)))
    shop.features(AS_OF).build(FEATURE_NAMES)
    # Corrupt the partitions that precede the first run's lookback window and get no late data, so reading them fails.
    for day in 1, 2, 4, 5, 6, 7, 8:
        (data_file,) = list_data_files(
            folder.path(f"rollup/version=0/event_date=2014-12-{day:02}")
        )
        data_file.write_bytes(bytes(data_file.stat().st_size))
    shop.rollup.add_deliveries(delivered(spark, late_events))
    shop.catalog.update(create_df(spark, [("new", 1, "301\t\t30")], "catalog_lines"))

    full_input_dir = write_inputs(
        tmp_path / "whole",
        behavior_log=LOG + late_events,
        item_catalog=[*CATALOG, (301, None, 30)],
    )
    rebuilt_df = PredictionDay(Inputs(spark, full_input_dir), NEXT_DAY).matrix(
        FEATURE_NAMES
    )
    assert rows_of(
        shop.features(NEXT_DAY).matrix(FEATURE_NAMES), *rebuilt_df.columns
    ) == rows_of(rebuilt_df)
    added_count = sum(row[5].startswith("2014-12-09") for row in LOG) + sum(
        row[5].startswith("2014-12-03") for row in late_events
    )
    for grain in GRAINS:
        assert rows_of(shop.totals[grain].table.newest().selectExpr("sum(cnt)")) == [
            (added_count,)
        ]
        scanned_dirs = {
            Path(path).parent.name
            for path in shop.totals[grain].activity(NEXT_DAY, 10).inputFiles()
        }
        assert scanned_dirs == {
            "version=1",
            "version=2",
            *(f"event_date=2014-12-{day}" for day in range(10, 20)),
        }


def test_totals_stay_correct_after_compaction_rewind_and_log_replacement(
    spark, folder, tmp_path
):
    shop = StoredShop(folder)
    inputs = Inputs(spark, write_inputs(tmp_path / "first", behavior_log=LOG))
    shop.take_in(inputs)
    totals = shop.totals[USER]
    totals.compact_every = 3

    def advance_and_count_layers(day):
        cutoff = AS_OF.replace(day=day)
        totals.advance(cutoff)
        actual_df = totals.table.read()
        expected_df = shop.rollup.activity().filter(f"event_date < '{cutoff}'")
        assert rows_of(rollup(actual_df, ["user_id", "behavior"])) == rows_of(
            rollup(expected_df, ["user_id", "behavior"])
        )
        return len(totals.table.layers())

    assert [advance_and_count_layers(day) for day in (1, 4, 4, 5, 9, 10, 6)] == [
        1,
        2,
        2,
        3,
        1,
        2,
        1,
    ]
    append_parquet_file(
        inputs.folder, "behavior_log", make_random_events(20, [2, 5], seed=2)
    )
    shop.take_in(inputs)
    assert advance_and_count_layers(6) == 2
    shop.rollup.replace_log(
        Inputs(spark, write_inputs(tmp_path / "second", behavior_log=LOG[:200]))
    )
    assert advance_and_count_layers(6) == 1


def test_longer_candidate_window_extends_lookback(spark, folder, tmp_path):
    shop = StoredShop(folder)
    inputs = Inputs(spark, write_inputs(tmp_path, behavior_log=LOG))
    shop.take_in(inputs)
    shop.features(AS_OF).build(["u_total"])
    settings = FeatureSettings(candidate_days=14, decay_days=1)
    feature_names = ["u_total", "u_d1_view", "ui_d14_total_rank"]
    rebuilt_df = PredictionDay(inputs, AS_OF, settings).matrix(feature_names)
    assert rows_of(
        shop.features(AS_OF, settings).matrix(feature_names), *rebuilt_df.columns
    ) == rows_of(rebuilt_df)


def test_features_command_reuses_precomputed_totals(spark, tiny, folder):
    main(
        f"advance-totals --input {tiny.folder} --work {folder.root} --day {AS_OF}".split(),
        spark,
    )
    files_before = list_data_files(folder.root)
    main(
        f"features --work {folder.root} --features {folder.root}/day --day {AS_OF}".split(),
        spark,
    )
    assert (
        list_data_files(folder.root) - list_data_files(folder.path("day"))
        == files_before
    )
    rebuilt_df = PredictionDay(tiny, AS_OF).matrix(FEATURE_NAMES)
    assert rows_of(
        FeatureStore(folder.child("day"), AS_OF).matrix(FEATURE_NAMES),
        *rebuilt_df.columns,
    ) == rows_of(rebuilt_df)


def get_scanned_partition_days(activity_df):
    dir_names = {Path(path).parent.name for path in activity_df.inputFiles()}
    return sorted(
        int(name[-2:]) for name in dir_names if name.startswith("event_date=")
    )


def test_backfill_reuses_historical_totals_without_writing_new_ones(
    spark, folder, tmp_path
):
    shop = StoredShop(folder)
    inputs = Inputs(spark, write_inputs(tmp_path / "input", behavior_log=LOG))
    shop.take_in(inputs)
    shop.advance_totals(AS_OF)
    snapshot_versions = shop.versions()
    shop.rollup.add_deliveries(
        delivered(spark, make_random_events(40, [3, 15], seed=1))
    )
    shop.refresh_totals()
    shop.advance_totals(NEXT_DAY)
    files_before = list_data_files(folder.path("totals"))

    rebuilt_df = PredictionDay(inputs, AS_OF).matrix(FEATURE_NAMES)
    assert rows_of(
        shop.features(AS_OF, data=snapshot_versions).matrix(FEATURE_NAMES),
        *rebuilt_df.columns,
    ) == rows_of(rebuilt_df)
    for totals in shop.totals.values():
        for version in snapshot_versions.rollup, None:
            assert get_scanned_partition_days(
                totals.activity(AS_OF, 10, version)
            ) == list(range(9, 19))
    assert list_data_files(folder.path("totals")) == files_before


def test_historical_totals_are_reused_with_deltas_unless_incomplete_or_stale_after_erasure(
    spark, folder, tmp_path
):
    shop = StoredShop(folder)
    shop.rollup.add_log(
        Inputs(spark, write_inputs(tmp_path / "input", behavior_log=LOG))
    )
    totals = shop.totals[ITEM]
    lookback_days = list(range(9, 19))
    totals.compact_every = 2
    for day in 5, 8, 12:
        totals.advance(AS_OF.replace(day=day))
    shop.rollup.add_deliveries(
        delivered(spark, make_random_events(40, [3, 15], seed=1))
    )

    def verify_and_get_scanned_days(version):
        actual_df = totals.activity(AS_OF, 10, version)
        expected_df = shop.rollup.activity(version)
        aggregates = [
            rows_of(rollup(df.filter(f"event_date < '{AS_OF}'"), totals.keys))
            for df in (actual_df, expected_df)
        ]
        assert aggregates[0] == aggregates[1]
        return get_scanned_partition_days(actual_df)

    assert verify_and_get_scanned_days(0) == [
        8,
        *lookback_days,
    ] and verify_and_get_scanned_days(1) == [3, 8, *lookback_days]
    shutil.rmtree(totals.table.folder.path("version=1"))
    assert (
        verify_and_get_scanned_days(0) == list(range(1, 22))
        and verify_and_get_scanned_days(1) == lookback_days
    )
    shop.rollup.erase(create_df(spark, [(3,)], "user_id BIGINT"))
    assert verify_and_get_scanned_days(1) == list(range(1, 22))
