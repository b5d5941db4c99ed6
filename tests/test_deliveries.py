"""Repeated, truncated or interrupted deliveries never duplicate or lose records. All input lines are synthetic."""

import os
from datetime import date, datetime

import pytest

from cartcast.operators.features import ITEM
from cartcast.plans.day import PredictionDay
from cartcast.plans.ingest import CatalogDeliveries, EventStore
from cartcast.plans.maintenance import (
    StoredCatalog,
    StoredShop,
    restate_items,
    roll_candidates,
)
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.sources.versioned import VersionedTable
from tests.faults import Stopped, stop_after_writing
from tests.shop import (
    AS_OF,
    append_parquet_file,
    index_rows_by_key,
    list_data_files,
    create_df,
    line,
    rows_of,
)

CLOSED_AT = datetime(2014, 12, 20, 8)
LATE_VIEW = line(1, 102, 1, "", 10, "2014-12-15 23")
FIRST_DELIVERY = [
    ("a", 1, CLOSED_AT, LATE_VIEW),
    ("a", 1, CLOSED_AT, LATE_VIEW),
    ("a", 2, CLOSED_AT, "garbled"),
]
SECOND_DELIVERY = [
    *FIRST_DELIVERY,
    ("a", 3, CLOSED_AT, LATE_VIEW),
    ("b", 1, CLOSED_AT, line(8, 201, 4, "", 20, "2014-12-19 08")),
]


def test_redelivery_completes_truncated_file(spark, folder):
    store = EventStore(folder)
    store.load(create_df(spark, FIRST_DELIVERY, "log_lines"))
    with pytest.raises(Stopped), stop_after_writing("ledger/version=2"):
        store.load(create_df(spark, SECOND_DELIVERY, "log_lines"))
    assert store.events().count() == 1
    for _ in range(2):
        store.load(create_df(spark, SECOND_DELIVERY, "log_lines"))
    assert store.loads() == [1, 2]
    assert rows_of(store.events(), "file_name", "line_no") == [
        ("a", 1),
        ("a", 3),
        ("b", 1),
    ]
    assert rows_of(store.quarantine()) == [("a", 2, "garbled", "bad_fields")]
    assert [row[:5] for row in rows_of(store.ledger())] == [
        ("a", 3, 2, 1, 2),
        ("b", 1, 1, 0, 0),
    ]


def test_merge_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tiny, folder
):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    rollup.add_deliveries(create_df(spark, FIRST_DELIVERY, "log_lines"))
    with pytest.raises(Stopped), stop_after_writing("rollup/version=2"):
        rollup.add_deliveries(create_df(spark, SECOND_DELIVERY, "log_lines"))
    for _ in range(2):
        rollup.add_deliveries(create_df(spark, SECOND_DELIVERY, "log_lines"))
    assert rollup.table.versions() == [0, 1, 2]
    assert rollup.table.partitions(2) == [
        "event_date=2014-12-15",
        "event_date=2014-12-19",
    ]
    assert rows_of(
        rollup.outcomes().filter("outcome <> 'kept'"),
        "user_id",
        "cnt",
        "last_ts",
        "outcome",
    ) == [
        (1, 4, datetime(2014, 12, 15, 23), "updated"),
        (8, 1, datetime(2014, 12, 19, 8), "inserted"),
    ]
    assert rows_of(rollup.activity().selectExpr("sum(cnt)")) == [(18 + 3,)]


def test_delivery_with_only_malformed_lines_leaves_counts_unchanged(
    spark, tiny, folder
):
    rollup = StoredRollup(folder)
    rollup.add_log(tiny)
    rollup.add_deliveries(create_df(spark, FIRST_DELIVERY[2:], "log_lines"))
    assert rows_of(rollup.outcomes().groupBy("outcome").sum("cnt")) == [("kept", 18)]


def test_restatement_updates_only_items_with_new_events_before_prediction_day(
    spark, tiny, folder
):
    shop = StoredShop(folder)
    shop.take_in(tiny)

    def restate(lines):
        return rows_of(
            restate_items(shop, create_df(spark, lines, "log_lines"), AS_OF),
            "item_id",
            "old_total",
            "i_total",
        )

    assert [
        restate(lines) for lines in (FIRST_DELIVERY, SECOND_DELIVERY, SECOND_DELIVERY)
    ] == [[(102, 10, 12)], [(102, 12, 14)], []]
    restated_files = list_data_files(folder.path(f"as_of={AS_OF}/item_features"))
    assert rows_of(shop.features(AS_OF).tables(["i_total"])[ITEM]) == [
        (101, 5),
        (102, 14),
        (201, 3),
    ]
    assert restated_files == list_data_files(
        folder.path(f"as_of={AS_OF}/item_features")
    )


def test_reloading_catalog_file_replaces_only_that_file(spark, folder):
    store = CatalogDeliveries(folder)
    store.load(
        create_df(
            spark,
            [("a", 1, "1\tx\t2"), ("a", 2, "garbled"), ("b", 1, "3\t\t4")],
            "catalog_lines",
        )
    )
    store.load(create_df(spark, [("a", 1, "5\tx\t6")], "catalog_lines"))
    assert rows_of(store.line_statuses()) == [
        ("a", 1, "ok", 5, "x", 6),
        ("b", 1, "ok", 3, None, 4),
    ]


def test_catalog_update_is_atomic_and_idempotent(spark, tiny, folder):
    def update_catalog(*lines):
        lines_df = create_df(
            spark,
            [("u", line_no, text) for line_no, text in enumerate(lines)],
            "catalog_lines",
        )
        catalog = StoredCatalog(folder)
        catalog.start(tiny)
        catalog.update(lines_df)
        return catalog.table.newest()

    lines = ("102\tc\t11", "500\td\t50", "500\td\t50", "101\tgarbled")
    updated_rows = rows_of(update_catalog(*lines))
    assert [row for row in updated_rows if row[-1] != "kept"] == [
        (102, "c", 11, "replaced"),
        *[(500, "d", 50, "added")] * 2,
    ]
    assert [row[0] for row in updated_rows if row[-1] == "kept"] == [
        None,
        101,
        201,
        401,
    ]
    with pytest.raises(Stopped), stop_after_writing("catalog/version=3"):
        update_catalog("101\te\t12")
    assert rows_of(VersionedTable(folder.child("catalog")).newest()) == updated_rows
    assert [row[:3] for row in rows_of(update_catalog(*lines))] == [
        row[:3] for row in updated_rows
    ]


def test_catalog_updates_survive_mtime_change_but_reset_when_source_listings_change(
    spark, tiny, folder
):
    catalog = StoredCatalog(folder)
    catalog.start(tiny)
    catalog.update(create_df(spark, [("u", 1, "500\td\t50")], "catalog_lines"))
    os.utime(
        f"{tiny.folder}/item_catalog.parquet/part-0000.parquet", (0, 1_000_000_000)
    )
    catalog.start(tiny)
    assert rows_of(catalog.table.newest().filter("item_id >= 500"), "item_id") == [
        (500,)
    ]
    append_parquet_file(tiny.folder, "item_catalog", [(600, None, 60)])
    catalog.start(tiny)
    assert rows_of(catalog.table.newest().filter("item_id >= 500"), "item_id") == [
        (600,)
    ]


def test_incremental_candidates_match_full_rebuild(tiny, folder):
    day = date(2014, 12, 20)
    assert (
        index_rows_by_key(roll_candidates(tiny, folder, day), "user_id", "item_id")[
            6, 101
        ]["outcome"]
        == "added"
    )
    files_before = list_data_files(folder.root)
    roll_candidates(tiny, folder, day)
    assert list_data_files(folder.root) == files_before
    later_day = date(2014, 12, 22)
    assert (
        index_rows_by_key(
            roll_candidates(tiny, folder, later_day), "user_id", "item_id"
        )[3, 201]["outcome"]
        == "expired"
    )
    for as_of in (day, later_day):
        assert rows_of(folder.load(f"candidates/as_of={as_of}")) == rows_of(
            PredictionDay(tiny, as_of).candidates()
        )
