"""Intact stored tables reconcile after every kind of change, and corruption is traced to its table and partition."""

import shutil
from datetime import date

import pytest

from cartcast.cli import main
from cartcast.operators.features import ITEM, USER
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.reconciliation import reconcile
from cartcast.sources.inputs import Inputs
from tests.faults import Stopped, stop_after_writing
from tests.shop import (
    AS_OF,
    FUTURE_LOG,
    VALID_LOG,
    append_parquet_file,
    list_data_files,
    delivered,
    make_event,
    create_df,
    rows_of,
    write_inputs,
)

LATE_EVENTS = [
    make_event(1, 101, 3, 10, "2014-12-02 05"),
    make_event(7, 101, 1, 10, "2014-12-18 20"),
]


@pytest.fixture
def shop(spark, tiny, folder):
    stored_shop = StoredShop(folder)
    stored_shop.rollup.add_log(tiny)
    stored_shop.rollup.add_deliveries(delivered(spark, LATE_EVENTS))
    return stored_shop


def count_reconciled_events(shop):
    report_rows = rows_of(reconcile(shop), "stored_table", "stored_events", "verdict")
    assert {verdict for *_, verdict in report_rows} == {"equal"}
    return sum(
        event_count for table, event_count, _ in report_rows if table.endswith("rollup")
    )


def test_tables_reconcile_after_erasure_append_and_log_replacement(
    spark, shop, tiny, tmp_path
):
    assert count_reconciled_events(shop) == 18 + 2
    shop.totals[USER].advance(AS_OF)
    with pytest.raises(Stopped), stop_after_writing("withheld/version=2"):
        shop.rollup.erase(create_df(spark, [(1,)], "user_id BIGINT"))
    remaining_count = sum(
        user != 1 for user, *_ in VALID_LOG + FUTURE_LOG + LATE_EVENTS
    )
    assert count_reconciled_events(shop) == remaining_count
    append_parquet_file(
        tiny.folder,
        "behavior_log",
        [make_event(user, 101, 1, 10, "2014-12-20 10") for user in (1, 8)],
    )
    shop.rollup.add_log(tiny)
    shop.totals[ITEM].advance(AS_OF)
    assert count_reconciled_events(shop) == remaining_count + 1
    shop.rollup.replace_log(
        Inputs(spark, write_inputs(tmp_path / "export", behavior_log=VALID_LOG))
    )
    assert count_reconciled_events(shop) == sum(
        user != 1 for user, *_ in VALID_LOG + LATE_EVENTS
    )


def test_missing_duplicate_and_altered_rows_are_reported_and_fail_verify(
    spark, shop, folder, capsys
):
    shop.advance_totals(AS_OF)
    main(["verify", "--work", folder.root], spark)
    assert "tables agree" in capsys.readouterr().out

    # Simulate data corruption.
    (deleted_file,), (duplicated_file,) = (
        list_data_files(folder.path(f"rollup/version=0/event_date=2014-12-{day}"))
        for day in (15, 16)
    )
    deleted_file.unlink()
    shutil.copy(duplicated_file, duplicated_file.with_name("part-copy.parquet"))
    user_totals = shop.totals[USER].table
    user_totals.replace(
        user_totals.read().replace(1, 2, "user_id"), user_totals.stamp()
    )
    assert rows_of(reconcile(shop).filter("verdict <> 'equal'")) == [
        ("logged_rollup", date(2014, 12, 15), None, 3, 0, "fewer"),
        ("logged_rollup", date(2014, 12, 16), None, 2, 4, "more"),
        ("user_totals", None, 1, 1, 1, "altered"),
        ("user_totals", None, 3, 1, 1, "altered"),
    ]
    with pytest.raises(SystemExit, match="2014-12-15.*fewer"):
        main(["verify", "--work", folder.root], spark)
