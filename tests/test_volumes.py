"""Query plan tests for broadcasts, shuffles and per-task memory use. All rows are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cartcast.operators.events import filter_before
from cartcast.operators.features import GRAINS, USER_ITEM, FeatureSettings
from cartcast.operators.joins import BROADCAST_ROWS_SETTING
from cartcast.operators.matrix import feature_vectors, build_packed_matrix
from cartcast.operators.rollups import merge_rollups
from cartcast.operators.scope import CatalogScope
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.nightly import Cascade, CascadeStages
from cartcast.plans.shards import PARTIAL_GRAINS, ShardRollups
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.sources.models import load_ensemble
from tests.shop import AS_OF, delivered, make_event, create_df, rows_of
from tests.test_plans import get_physical_plan

FEATURES_OF_EACH_GRAIN = [
    "u_view",
    "i_view",
    "ui_view",
    "ui_d5_total_rank",
    "c_view",
    "uc_view",
]


@pytest.fixture
def written():
    """Capture the physical plan of each Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def stored_tables(folder, settings):
    def save_feature_table(grain):
        id_columns = [
            *grain.keys,
            *(["category_id"] if grain.name == "user_item" else []),
        ]
        columns = (
            f"id AS {name}" for name in [*id_columns, *grain.features_under(settings)]
        )
        return folder.save(
            grain.name, folder.spark.range(3, numPartitions=1).selectExpr(*columns)
        )

    return {grain: save_feature_table(grain) for grain in GRAINS}


def test_packed_tables_are_not_broadcast_despite_small_size_estimates(folder):
    tables = stored_tables(folder, FeatureSettings())
    for joined_df in build_packed_matrix(tables), feature_vectors(
        tables, [grain.features[0] for grain in GRAINS]
    ):
        assert (
            "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 3
        )


def test_packed_tables_are_not_broadcast_with_custom_settings(folder):
    assert "Broadcast" not in get_physical_plan(
        build_packed_matrix(stored_tables(folder, FeatureSettings(7, 5, 2, 1)))
    )


def test_log_is_shuffled_once_and_not_reshuffled_on_delivery(
    spark, tiny, folder, written
):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    rollup.add_deliveries(
        delivered(spark, [make_event(1, 102, 1, 10, "2014-12-15 10")])
    )
    ingest_plan = next(iter(written.values()))
    assert (
        ingest_plan.count("Exchange") == 1
        and "Exchange" not in written[folder.path("rollup/version=0")]
    )
    assert (
        "Exchange"
        not in written[folder.path("rollup/version=1")].partition("FileScan")[0]
    )


def test_predictions_are_partitioned_by_model_without_shuffle(tiny, folder, written):
    cascade = Cascade(range(3), range(3), gate=0)
    features = FeatureStore(folder, AS_OF, LogSource(tiny))
    stages = CascadeStages(features, load_ensemble(tiny, cascade.models), cascade)
    assert stages.predictions().count() == 3 * stages.survivors().count() > 0
    assert "Exchange" not in written[folder.path("predictions")]


def test_shard_rollups_skip_rebalance_with_few_shards(tiny, folder, written):
    ShardRollups(folder).load(tiny, AS_OF)
    assert not any(
        "REBALANCE" in written[folder.path(grain)] for grain in PARTIAL_GRAINS
    )


def test_rollup_outcomes_skip_map_side_aggregation(tiny, folder):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    after_shuffle, before_shuffle = get_physical_plan(rollup.outcomes()).split(
        "Exchange"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_rebuild_does_not_broadcast_ranks_or_underlying_scores(tiny, folder, written):
    store = FeatureStore(folder, AS_OF, LogSource(tiny), FeatureSettings(7, 5, 2, 1))
    assert (
        store.matrix(["ui_d7_total_rank"]).dropna().count()
        == store.candidates().count()
        > 0
    )
    assert (
        "BroadcastHashJoin [user_id"
        not in written[folder.path("user_item_features/version=1")]
    )


def test_nightly_run_does_not_broadcast_user_keyed_tables(tiny, folder, written):
    shop = StoredShop(folder)
    shop.take_in(tiny)
    vectors_df = shop.features(AS_OF).vectors(FEATURES_OF_EACH_GRAIN)
    assert not any(
        "BroadcastHashJoin [user_id" in plan
        for plan in [*written.values(), get_physical_plan(vectors_df)]
    )


def test_erasure_filters_user_keyed_tables_and_matches_fresh_build(
    spark, tiny, folder, written
):
    def collect_matrix(shop):
        feature_names = [
            "u_view",
            "i_view",
            "ui_view",
            "ui_d2_total_rank",
            "c_view",
            "uc_view",
        ]
        return rows_of(
            shop.features(AS_OF, FeatureSettings(2, 2)).matrix(feature_names)
        )

    prebuilt_shop = StoredShop(folder.child("built"))
    fresh_shop = StoredShop(folder.child("fresh"))
    for shop in prebuilt_shop, fresh_shop:
        shop.take_in(tiny)
    rows_before_erasure = collect_matrix(prebuilt_shop)
    for shop in prebuilt_shop, fresh_shop:
        shop.rollup.erase(create_df(spark, [(1,)], "user_id BIGINT"))
        shop.refresh_totals()
    assert (
        rows_before_erasure
        != collect_matrix(prebuilt_shop)
        == collect_matrix(fresh_shop)
    )
    for grain in GRAINS:
        assert rows_of(prebuilt_shop.totals[grain].rows()) == rows_of(
            fresh_shop.totals[grain].rows()
        )
        for table in f"totals/{grain.name}", f"as_of={AS_OF}/{grain.name}_features":
            assert (
                "Aggregate" in written[prebuilt_shop.folder.path(f"{table}/version=2")]
            ) == ("user_id" not in grain.keys)


def test_log_rows_are_validated_and_pruned_before_shuffle(tiny, folder, written):
    StoredRollup(folder).add_log(tiny)
    after_shuffle, before_shuffle = next(iter(written.values())).split("Exchange")
    assert "RLIKE" in before_shuffle and "RLIKE" not in after_shuffle


def test_net_changes_after_late_delivery_exclude_existing_events(spark, tiny, folder):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    existing = rollup.activity().first()
    late_event = make_event(
        existing.user_id,
        existing.item_id,
        existing.behavior,
        existing.category_id,
        f"{existing.event_date} 10",
    )
    rollup.add_deliveries(delivered(spark, [late_event]))
    assert rows_of(rollup.changes(0).filter("cnt <> old_cnt"), "old_cnt", "cnt") == [
        (existing.cnt, existing.cnt + 1)
    ]
    assert rows_of(rollup.changes(0, net=True), "item_id", "old_cnt", "cnt") == [
        (existing.item_id, 0, 1)
    ]


def test_pair_totals_aggregate_in_ranges_and_use_only_delivered_rows_for_late_dates(
    spark, tiny, folder, written
):
    shop = StoredShop(folder)
    shop.rollup.add_log(tiny)
    totals = shop.totals[USER_ITEM]
    totals.advance(AS_OF)
    (first_day,) = shop.rollup.activity().selectExpr("min(event_date)").first()
    shop.rollup.add_deliveries(
        delivered(spark, [make_event(1, 102, 1, 10, f"{first_day} 00")])
    )
    totals.refresh()
    expected_df = merge_rollups(
        [filter_before(shop.rollup.activity(), AS_OF)], totals.keys
    )
    assert rows_of(totals.rows()) == rows_of(expected_df)
    full_plan, incremental_plan = (
        written[folder.path(f"totals/user_item/version={version}")]
        for version in (1, 2)
    )
    after_shuffle, before_shuffle = full_plan.split("Exchange")
    assert "Sort" in after_shuffle and "Aggregate" not in before_shuffle
    assert (
        len(re.findall(r"Filter .*origin#\d+L = 0", incremental_plan))
        == incremental_plan.count("FileScan")
        == 2
    )


def test_shard_rollups_do_not_reshuffle_finest_grain_and_merge_in_ranges(
    tiny, folder, written
):
    shards = ShardRollups(folder)
    shards.load(tiny, AS_OF)
    assert not re.search(
        r"Exchange \w+partitioning\(.*user_id", written[folder.path("user_item")]
    )
    for grain in "user", "recent_pair", "user_category", "user_item":
        after_shuffle, before_shuffle = get_physical_plan(shards.merged(grain)).split(
            "Exchange"
        )
        assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_delivered_events_are_merged_into_rollup_with_single_shuffle(
    spark, tiny, folder, written
):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    rollup.add_deliveries(
        delivered(spark, [make_event(9, 102, 1, 10, "2014-12-15 10")] * 2)
    )
    assert written[folder.path("rollup/version=1")].count("Exchange") == 1
    assert rows_of(rollup.changes(0).filter("cnt <> old_cnt"), "user_id", "cnt") == [
        (9, 2)
    ]


def find_unbounded_broadcast_keys(plans):
    """Return the first join key of each broadcast hash join on user_id or item_id, ignoring category joins."""
    return re.findall(r"BroadcastHashJoin \[(user_id|item_id)", "\n".join(plans))


def test_features_from_log_broadcast_items_once(tiny, folder, written):
    vectors_df = FeatureStore(folder, AS_OF, LogSource(tiny)).vectors(
        FEATURES_OF_EACH_GRAIN
    )
    assert find_unbounded_broadcast_keys(
        [*written.values(), get_physical_plan(vectors_df)]
    ) == ["item_id"]


@pytest.fixture
def ungated(tiny, folder):
    cascade = Cascade(range(3), range(3), gate=0)
    return CascadeStages(
        FeatureStore(folder, AS_OF, LogSource(tiny)),
        load_ensemble(tiny, cascade.models),
        cascade,
    )


def test_first_scoring_stage_broadcasts_items_once_and_never_users(ungated, written):
    assert not ungated.prefilter_scores().isEmpty()
    assert find_unbounded_broadcast_keys(written.values()) == ["item_id"]


def test_second_scoring_stage_broadcasts_items_once_and_never_users(ungated, written):
    assert not ungated.predictions().isEmpty()
    assert find_unbounded_broadcast_keys(written.values()) == ["item_id"]


def rebuild_stages(stages, inputs):
    features = FeatureStore(
        stages.features.folder.child("anew"), AS_OF, LogSource(inputs)
    )
    return CascadeStages(features, stages.ensemble, stages.cascade)


def test_first_scoring_stage_does_not_broadcast_items_above_row_limit(
    tiny, ungated, written, configure
):
    expected = rows_of(ungated.prefilter_scores())
    written.clear()
    configure({BROADCAST_ROWS_SETTING: str(tiny.catalog.count() - 1)})
    assert rows_of(rebuild_stages(ungated, tiny).prefilter_scores()) == expected != []
    assert find_unbounded_broadcast_keys(written.values()) == []
    assert any("BroadcastHashJoin [category_id" in plan for plan in written.values())


def test_second_scoring_stage_does_not_broadcast_above_row_limit(
    tiny, ungated, written, configure
):
    expected = rows_of(ungated.predictions())
    written.clear()
    configure({BROADCAST_ROWS_SETTING: "1"})
    assert rows_of(rebuild_stages(ungated, tiny).predictions()) == expected != []
    assert [path for path, plan in written.items() if "BroadcastExchange" in plan] == []


def test_flag_categories_does_not_broadcast_above_row_limit(spark, tiny, configure):
    configure({BROADCAST_ROWS_SETTING: "1"})
    flagged_df = CatalogScope(tiny.catalog).flag_categories(
        create_df(spark, [(10,), (30,), (None,)], "category_id BIGINT")
    )
    assert "BroadcastExchange" not in get_physical_plan(flagged_df)
    assert dict(flagged_df.collect()) == {10: True, 30: False, None: False}
