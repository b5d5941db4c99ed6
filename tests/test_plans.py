"""Test the physical plan properties that let the jobs scale to a large log."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from cartcast.analysis.shortlists import top_items_per_user
from cartcast.operators.blending import blend
from cartcast.operators.features import CATEGORY, FEATURES
from cartcast.operators.joins import BROADCAST_ROWS_SETTING, fits_broadcast, lookup_join
from cartcast.operators.ordered import number_rows
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.queries import prediction_day
from tests.shop import rows_of


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def day(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return prediction_day(spark, small_data)


def test_candidate_scan_uses_predicate_pushdown_and_column_pruning(day):
    (scan,) = (
        line
        for line in get_physical_plan(day.candidates()).splitlines()
        if "FileScan" in line and "behavior_log" in line
    )
    assert (
        "GreaterThanOrEqual(event_time,2014-12-14)" in scan
        and "LessThan(event_time,2014-12-19)" in scan
    )
    assert "user_geohash" not in scan and "shard" not in scan


def test_text_line_is_split_once_despite_downstream_filters(spark, tmp_path):
    (tmp_path / "behavior_log").mkdir()
    assert (
        get_physical_plan(prediction_day(spark, tmp_path).recent()).count("split(") == 1
    )


def test_features_run_in_jvm_and_use_only_equi_joins(day):
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop|SinglePartition",
        get_physical_plan(day.vectors(FEATURES)),
    )


def test_grains_not_in_manifest_are_not_computed(day):
    scans = [
        line
        for line in get_physical_plan(
            day.vectors(["ui_view", "ui_buy_hours"])
        ).splitlines()
        if "FileScan" in line
    ]
    assert sum("item_catalog" not in scan for scan in scans) == 1


def test_matrix_avoids_category_shuffle_when_category_table_fits_broadcast(
    day, folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = FeatureStore(folder, day.as_of, LogSource(day.inputs))
    feature_names = CATEGORY.features[:39]
    shuffle_pattern, category_count = (
        r"Exchange hashpartitioning\(category_id#\d+L, \d",
        store.tables(feature_names)[CATEGORY].count(),
    )
    configure({BROADCAST_ROWS_SETTING: str(10 * category_count)})
    assert not re.search(
        shuffle_pattern, get_physical_plan(store.vectors(feature_names))
    )
    configure({BROADCAST_ROWS_SETTING: str(10 * category_count - 1)})
    assert re.search(shuffle_pattern, get_physical_plan(store.vectors(feature_names)))


def test_large_log_is_read_once_without_broadcasts(day, as_if_large):
    vectors_df = day.vectors(["u_view", "c_view", "i_view", "uc_view"], days=2)
    assert "behavior_log" not in get_physical_plan(
        vectors_df
    ) and "Broadcast" not in get_physical_plan(vectors_df)
    assert (
        len(
            {
                path.rsplit("/", 1)[0]
                for path in vectors_df.inputFiles()
                if "item_catalog" not in path
            }
        )
        == 1
    )


def test_only_tables_within_row_limit_can_be_broadcast(spark, configure):
    configure({BROADCAST_ROWS_SETTING: "100"})
    assert fits_broadcast(spark.range(100)) and not fits_broadcast(spark.range(101))


def test_small_file_with_many_rows_is_not_broadcast(spark, configure, tmp_path):
    configure({BROADCAST_ROWS_SETTING: "100000"})
    spark.range(1_000_000, numPartitions=1).selectExpr(
        "id DIV 100000 AS id"
    ).write.parquet(str(tmp_path / "ids"))
    assert sum(file.stat().st_size for file in (tmp_path / "ids").iterdir()) < 100_000
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "ids")))


def test_top_n_limit_is_applied_before_shuffle(day):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(top_items_per_user(blend(day.inputs.predictions))),
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(30_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = (
        lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key", "id")
        .agg(F.max("count"))
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_number_rows_matches_window_row_number_for_skewed_group(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS owner", "xxhash64(id) AS value"
    )
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("owner").orderBy("value"))
    )
    assert rows_of(number_rows(df, ["owner"], ["value"], "place")) == rows_of(
        expected_df
    )
