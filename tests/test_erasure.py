"""After an erasure, tables and results match those built from a log that never contained the erased accounts."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartcast.cli import main
from cartcast.operators.selection import EmptySelectionError
from cartcast.plans.erasure import candidate_report, erase_accounts
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.nightly import Cascade
from cartcast.plans.nights import Night, rescore_night, run_night
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble
from tests.faults import Stopped, stop_after_writing
from tests.shop import (
    AS_OF,
    LOG,
    append_parquet_file,
    list_data_files,
    delivered,
    make_event,
    create_df,
    read_result_pairs,
    rows_of,
    write_inputs,
)

CASCADE = Cascade(prefilter=[0], models=range(3), gate=1.25, budget=10)
NEXT_DAY = date(2014, 12, 20)
LATE_EVENTS = [
    make_event(1, 201, 1, 20, "2014-12-19 20"),
    make_event(7, 101, 1, 10, "2014-12-18 20"),
    make_event(1, "garbled", 1, 10, "2014-12-19 20"),
    make_event(7, "garbled", 1, 10, "2014-12-19 20"),
]
# With this event, user 4 passes the prefilter threshold only after user 1's events are removed from item 101's total.
FULL_LOG = [*LOG, make_event(4, 101, 2, 10, "2014-12-16 10")]


class Shop:
    """A work folder with ``nights`` nightly runs published, omitting users in ``without`` from the log and deliveries."""

    def __init__(self, spark, folder, place, nights, without=()):
        log, late_events = (
            [row for row in rows if row[0] not in without]
            for rows in (FULL_LOG, LATE_EVENTS)
        )
        manifest = [(0, "ui_view_hours"), (1, "i_total")]
        self.inputs = Inputs(
            spark,
            write_inputs(place / "input", behavior_log=log, feature_manifest=manifest),
        )
        self.spark = spark
        self.place = place
        self.days = [AS_OF, NEXT_DAY][:nights]
        self.stored, self.models = StoredShop(folder.child(place.name)), load_ensemble(
            self.inputs
        )
        self.stored.take_in(self.inputs)
        for day, lines in zip(self.days, [None, delivered(spark, late_events)]):
            self.run(day, lines)

    def run(self, day, lines=None):
        run_night(
            self.stored,
            self.models,
            [self.place / str(day)],
            day,
            CASCADE,
            log_lines=lines,
        )

    def erase(self, *user_ids):
        return erase_accounts(
            self.stored,
            create_df(
                self.spark, [(user_id,) for user_id in user_ids], "user_id BIGINT"
            ),
        )

    def state(self):
        tables = [self.stored.rollup.outcomes(), self.stored.rollup.invalid_rows()]
        tables += [
            candidate_report(Night(self.stored, day), ["i_total"]) for day in self.days
        ]
        return [
            *map(rows_of, tables),
            *(read_result_pairs(self.place / str(day)) for day in self.days),
        ]

    def files_of(self, user_id):
        def belongs_to_user(row):
            return row.get("user_id") == user_id or str(
                row.get("line_text")
            ).startswith(f"{user_id}\t")

        data_files = (
            path
            for path in list_data_files(self.stored.folder.root)
            if "erased_accounts" not in path.parts
        )
        return [
            path
            for path in data_files
            if any(map(belongs_to_user, pq.ParquetFile(path).read().to_pylist()))
        ]


def test_erasure_corrects_all_runs_and_leaves_erased_rows_only_in_reported_paths(
    spark, folder, tmp_path
):
    scenario = Shop(spark, folder, tmp_path / "erased", nights=2)
    assert "4\t101" not in read_result_pairs(scenario.place / str(AS_OF))
    scenario.erase(5)
    stale_paths = scenario.erase(1, 1, None, 999)
    expected_state = Shop(
        spark, folder, tmp_path / "never", nights=2, without=(1, 5)
    ).state()
    assert scenario.state() == expected_state and "4\t101" in read_result_pairs(
        scenario.place / str(AS_OF)
    )

    assert scenario.files_of(1) and all(
        Path(path).is_relative_to(tmp_path) for path in stale_paths
    )
    for path in stale_paths:
        shutil.rmtree(path)
    assert (
        not scenario.files_of(1)
        and scenario.files_of(7)
        and scenario.state() == expected_state
    )
    files_before = list_data_files(scenario.stored.folder.root)
    assert (
        scenario.erase(1, 5) == []
        and list_data_files(scenario.stored.folder.root) == files_before
    )
    assert (
        rescore_night(
            scenario.stored, scenario.models, [], AS_OF, Cascade([0], [1], 1.25, 10)
        ).count()
        == 3
    )
    candidates_with_late_events = scenario.stored.features(AS_OF).candidates()
    assert rows_of(candidates_with_late_events, "user_id") == [(2,), (3,), (4,), (7,)]
    assert scenario.stored.day_folder(AS_OF).root in scenario.erase(7)


def test_erased_account_is_not_restored_by_deliveries_log_files_or_reruns(
    spark, folder, tmp_path
):
    scenario = Shop(spark, folder, tmp_path / "erased", nights=1)
    create_df(spark, [(1,)], "user_id BIGINT").write.parquet(f"{tmp_path}/accounts")
    command = f"erase --work {scenario.stored.folder.root} --accounts {tmp_path}/accounts --result {tmp_path}/other"
    main(command.split(), spark)
    erased_state = scenario.state()
    assert (
        read_result_pairs(tmp_path / "other")
        == erased_state[-1]
        == ["2\t201", "3\t201", "4\t101", "5\t102"]
    )

    append_parquet_file(
        scenario.inputs.folder,
        "behavior_log",
        [make_event(1, 101, 1, 10, "2014-12-18 10"), make_event(1, 101, 9, 10, "")],
    )
    scenario.stored.take_in(scenario.inputs)
    scenario.run(AS_OF, delivered(spark, [row for row in LATE_EVENTS if row[0] == 1]))
    scenario.stored.rollup.replace_log(
        Inputs(spark, write_inputs(tmp_path / "again", behavior_log=FULL_LOG))
    )
    scenario.run(
        AS_OF,
        create_df(spark, [("odd", 1, datetime(2014, 12, 20), ' "1",101')], "log_lines"),
    )
    assert (
        scenario.state() == erased_state
        and scenario.stored.rollup.deliveries.quarantine().isEmpty()
    )


def test_erasure_resumes_after_interruption_at_any_stage(spark, folder, tmp_path):
    scenario = Shop(spark, folder, tmp_path / "erased", nights=2)
    for table in (
        "erased_accounts/version=1",
        "ledger/version=2",
        "rollup/version=2",
        "scores",
        "selection/version=2",
    ):
        with pytest.raises(Stopped), stop_after_writing(table):
            scenario.erase(1)
    scenario.stored.rollup.add_deliveries(delivered(spark, LATE_EVENTS))
    scenario.erase()
    assert (
        scenario.state()
        == Shop(spark, folder, tmp_path / "never", nights=2, without=[1]).state()
    )


def test_erasure_persists_despite_empty_selection_error(spark, folder, tmp_path):
    scenario = Shop(spark, folder, tmp_path / "erased", nights=1)
    with pytest.raises(EmptySelectionError, match=str(AS_OF)):
        scenario.erase(*range(1, 6))
    assert rows_of(scenario.stored.rollup.activity(), "user_id") == [(6,)]
