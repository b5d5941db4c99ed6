"""Tests for persisted and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cartcast.concurrency import run_concurrently
from cartcast.sources.files import get_shared_folder
from cartcast.sources.store import COMMIT_MARKER, materialize, scratch_scope
from cartcast.sources.versioned import KeyedTable, LayeredTable, PartitionedTable
from tests.faults import Stopped, stop_after_writing
from tests.shop import create_df, rows_of, list_scratch_folders

SCHEMA = "key INT, value STRING"


def test_empty_table_preserves_schema(spark, folder):
    folder.write("empty", create_df(spark, [], SCHEMA), "key")
    assert sorted(folder.load("empty").dtypes) == [("key", "int"), ("value", "string")]


def test_truncated_commit_marker_is_treated_as_uncommitted(spark, folder):
    folder.write("table", create_df(spark, [(1, "a")], SCHEMA))
    # Truncate the commit marker to simulate a crash mid-write.
    marker = Path(folder.path("table")) / COMMIT_MARKER
    marker.write_text(marker.read_text()[:10])
    assert not folder.has("table")


def test_failed_partition_overwrite_blocks_reads_until_retried(spark, folder):
    folder.write("table", create_df(spark, [(1, "a"), (2, "b")], SCHEMA), "key")
    failing_df = spark.range(2).selectExpr(
        "2 AS key", "if(id = 0, 'c', raise_error('task lost')) AS value"
    )
    with pytest.raises(Exception, match="task lost"):
        folder.write_partition("table", failing_df, "key", 2)
    with pytest.raises(FileNotFoundError):
        folder.load("table")
    folder.write_partition("table", create_df(spark, [(2, "d")], SCHEMA), "key", 2)
    assert rows_of(folder.load("table"), "key", "value") == [(1, "a"), (2, "d")]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_rejects_table_names_that_resolve_to_or_escape_the_root(folder, name):
    with pytest.raises(ValueError, match="not a name"):
        folder.path(name)


def test_upsert_replaces_all_rows_per_key_across_compactions_and_replays(spark, folder):
    table, expected = KeyedTable(folder, ["key"], compact_every=2), {}
    batches = [{1: ["a"], 2: ["b", "c"]}, {2: ["d"]}, {3: ["e"]}, {}, {1: ["f", "g"]}]
    for version, batch in enumerate(batches):
        updates_df = create_df(
            spark,
            [(key, value) for key, values in batch.items() for value in values],
            SCHEMA,
        )
        table.upsert(updates_df, version)
        table.upsert(updates_df, version)
        expected |= batch
        assert rows_of(table.read()) == sorted(
            (key, value) for key, values in expected.items() for value in values
        )
    assert all("version=4" in path for path in table.read().inputFiles())
    assert table.superseded() == [
        folder.path(f"version={version}") for version in range(4)
    ]


def test_retire_removes_only_current_run_versions_and_allows_replay(spark, folder):
    KeyedTable(folder.child("table"), ["key"]).upsert(
        create_df(spark, [(0, "earlier run")], SCHEMA), 0
    )
    table = KeyedTable(folder.child("table"), ["key"], compact_every=2)
    for version in (1, 2, 3, 4, 4):
        table.upsert(create_df(spark, [(version, "this run")], SCHEMA), version)
        table.retire()
    assert table.versions() == [0, 2, 3, 4] and rows_of(table.read(), "key") == [
        (key,) for key in range(5)
    ]


def test_reads_latest_version_of_each_partition(spark, folder):
    table = PartitionedTable(folder)
    table.write(0, create_df(spark, [(1, "a"), (2, "b")], SCHEMA), "key")
    table.write(1, create_df(spark, [(2, "c")], SCHEMA), "key")
    with pytest.raises(Stopped), stop_after_writing("version=2", marked=True):
        table.write(2, create_df(spark, [(2, "d"), (3, "e")], SCHEMA), "key")
    assert rows_of(table.read()) == [(1, "a"), (2, "d"), (3, "e")]
    assert table.superseded() == [folder.path("version=1")]


def test_partition_deletion_survives_crash_and_earlier_versions_stay_readable(
    spark, folder
):
    table = PartitionedTable(folder)
    table.write(0, create_df(spark, [(1, "a"), (2, "b")], SCHEMA), "key")
    with pytest.raises(Stopped), stop_after_writing("version=1", marked=True):
        table.write(
            1, create_df(spark, [(3, "c")], SCHEMA), "key", replaced=["key=2", "key=3"]
        )
    assert rows_of(table.read()) == [(1, "a"), (3, "c")] and rows_of(
        table.read(version=0)
    ) == [(1, "a"), (2, "b")]
    assert table.superseded_partitions() == [folder.path("version=0/key=2")]
    with pytest.raises(FileNotFoundError):
        table.read(version=2)


def test_layered_table_unions_layers_from_latest_full_snapshot(spark, folder):
    table = LayeredTable(folder)
    for key, write in enumerate(
        [table.append, table.append, table.replace, table.append]
    ):
        write(create_df(spark, [(key, "a")], SCHEMA), stamp=f"step;{key}")
    assert rows_of(table.read(), "key") == [(2,), (3,)] and rows_of(
        table.read(before=3), "key"
    ) == [(0,), (1,)]
    assert table.stamp() == "step;3"


def test_scratch_scope_cleans_up_only_its_own_tables_even_on_failure(spark):
    unscoped_df = materialize(spark.range(1))
    initial_folders = list_scratch_folders(spark)
    with pytest.raises(Stopped), scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope():
            run_concurrently(spark, *[lambda: materialize(outer_df)] * 2)
            assert len(list_scratch_folders(spark) - initial_folders) == 3
        assert (
            len(list_scratch_folders(spark) - initial_folders) == 1
            and outer_df.count() == 2
        )
        raise Stopped
    assert list_scratch_folders(spark) == initial_folders and unscoped_df.count() == 1


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
