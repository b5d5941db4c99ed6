"""Rescoring a past nightly run matches a fresh run on its original data, regardless of later deliveries."""

from dataclasses import replace
from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

from cartcast.cli import main
from cartcast.operators.features import FeatureSettings
from cartcast.operators.selection import EmptySelectionError
from cartcast.plans.erasure import erase_accounts
from cartcast.plans.maintenance import StoredShop, restate_items
from cartcast.plans.nightly import Cascade
from cartcast.plans.nights import (
    Night,
    NightRecord,
    find_late_event_changes,
    rescore_night,
    restore_night,
    run_night,
    select_pairs,
)
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import Ensemble, load_ensemble
from tests.faults import Stopped, stop_after_writing
from tests.shop import (
    AS_OF,
    LOG,
    list_data_files,
    delivered,
    make_event,
    create_df,
    read_result_pairs,
    rows_of,
    write_inputs,
)

CASCADE = Cascade(prefilter=[0], models=[0, 1, 2], gate=1.25, budget=10)
NEXT_DAY = date(2014, 12, 20)
LATE_EVENTS = [
    make_event(7, 101, 1, 10, "2014-12-18 20"),
    *[make_event(3, 201, 1, 20, "2014-12-02 22")] * 5,
]


class TwoNightScenario:
    """Two nightly runs, where the second ingests a new item and late events for dates covered by the first."""

    def __init__(self, spark, inputs, folder, results_dir):
        self.inputs = inputs
        self.folder = folder
        self.results = results_dir
        self.shop = StoredShop(folder)
        self.models = load_ensemble(inputs)
        self.update = create_df(spark, [("new", 1, "301\t\t30")], "catalog_lines")
        self.shop.take_in(inputs)
        self.first = self.run(AS_OF)
        self.run(
            NEXT_DAY, log_lines=delivered(spark, LATE_EVENTS), catalog_lines=self.update
        )

    def run(self, day, models=None, cascade=CASCADE, **kwargs):
        return rows_of(
            run_night(
                self.shop,
                models or self.models,
                [self.results / str(day)],
                day,
                cascade,
                **kwargs,
            )
        )

    def rescore(self, ensemble=None, **overrides):
        destinations = [self.results / str(AS_OF)]
        return rescore_night(
            self.shop,
            ensemble or self.models,
            destinations,
            AS_OF,
            replace(CASCADE, **overrides),
        )

    def fresh(self, name, *args):
        return rows_of(
            select_pairs(
                self.inputs,
                self.folder.child(name),
                [self.results / name],
                AS_OF,
                *args,
            )
        )

    def published(self, name=AS_OF):
        return read_result_pairs(self.results / str(name))

    def files(self):
        return list_data_files(self.folder.root) | set(self.results.rglob("part-*"))


@pytest.fixture
def nights(spark, tiny, folder, tmp_path):
    return TwoNightScenario(spark, tiny, folder, tmp_path / "results")


def make_retrained_models(ensemble, manifest=None):
    """Simulate retraining by shifting base scores while keeping the same model numbers."""
    shifted_models = {
        model_no: replace(model, base_score=model.base_score + model_no)
        for model_no, model in ensemble.models.items()
    }
    return Ensemble(manifest or ensemble.manifest, shifted_models)


def test_rerun_with_changed_gate_models_manifest_or_window_matches_fresh_run(
    spark, nights
):
    restate_items(nights.shop, delivered(spark, LATE_EVENTS), AS_OF)
    rerun_configs = {
        "gate": (replace(CASCADE, gate=1.75), nights.models, FeatureSettings()),
        "models": (CASCADE, make_retrained_models(nights.models), FeatureSettings()),
        "manifest": (
            CASCADE,
            make_retrained_models(nights.models, ("uc_view_hours", "i_total")),
            FeatureSettings(),
        ),
        "window": (CASCADE, nights.models, FeatureSettings(candidate_days=7)),
    }
    for name, (cascade, models, settings) in rerun_configs.items():
        rerun_rows = nights.run(AS_OF, models, cascade, settings=settings)
        assert (
            rerun_rows == nights.fresh(name, cascade, models, settings) != nights.first
        )
        assert nights.published() == nights.published(name)
    assert nights.run(AS_OF) == nights.first


def test_rescore_reports_changes_preserves_other_files_and_is_idempotent(nights):
    unrelated_files = {path for path in nights.files() if f"{AS_OF}/" not in str(path)}
    assert rows_of(
        nights.rescore(
            make_retrained_models(nights.models), gate=0.5, budget=Fraction(2, 5)
        )
    ) == [
        (1, 101, 2.25, 3.25, "kept", 2.75),
        (2, 201, 1.75, None, "dropped", 2.75),
        (3, 201, 1.75, None, "dropped", 2.75),
        (5, 102, 2.25, 3.25, "kept", 2.75),
    ]
    assert nights.published() == ["1\t101", "5\t102"]
    files = nights.files()
    assert {path for path in files if f"{AS_OF}/" not in str(path)} == unrelated_files
    rerun_df = nights.rescore(
        make_retrained_models(nights.models), gate=0.5, budget=Fraction(2, 5)
    )
    assert rows_of(rerun_df, "outcome") == [("kept",)] * 2 and nights.files() == files

    nightly_run = Night(nights.shop, AS_OF)
    assert NightRecord.from_json(nightly_run.record().to_json()) == nightly_run.record()
    assert nightly_run.record().cascade.budget == Fraction(
        2, 5
    ) and nightly_run.stages().ensemble == make_retrained_models(nights.models)
    assert rows_of(nights.rescore(gate=0.5).filter("outcome = 'added'"), "user_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_failed_rescore_preserves_result_and_run_record(nights):
    nightly_run = Night(nights.shop, AS_OF)
    original_state = nights.published(), nightly_run.record()
    with pytest.raises(EmptySelectionError):
        nights.rescore(gate=9)
    with pytest.raises(ValueError, match="missing models"):
        nights.rescore(models=range(4))
    with pytest.raises(ValueError, match="unknown features"):
        nights.rescore(make_retrained_models(nights.models, ("ui_d7_view", "u_total")))
    with pytest.raises(Stopped), stop_after_writing("scores"):
        nights.rescore(gate=1.75)
    with pytest.raises(FileNotFoundError, match="not been published"):
        rescore_night(nights.shop, nights.models, [], date(2014, 12, 18), CASCADE)
    assert (nights.published(), nightly_run.record()) == original_state and rows_of(
        nightly_run.selections.newest()
    ) == nights.first


def test_closed_run_rejects_catalog_updates_and_ignores_late_events_until_reopened(
    spark, nights
):
    with pytest.raises(ValueError, match="is closed"):
        nights.run(AS_OF, catalog_lines=nights.update)
    late_delivery_df = delivered(
        spark, [make_event(8, 101, 1, 10, "2014-12-18 21")], "later still"
    )
    assert nights.run(AS_OF, log_lines=late_delivery_df) == nights.first
    reopened_rows = nights.run(AS_OF, reopen=True)
    assert {(7, 101), (8, 101), (1, 301)} <= {
        row[:2] for row in reopened_rows
    } and nights.run(AS_OF) == reopened_rows


def test_mistyped_future_date_does_not_close_earlier_runs(spark, nights):
    with pytest.raises(EmptySelectionError):
        nights.run(date(2041, 12, 20))
    rerun_rows = nights.run(
        NEXT_DAY,
        log_lines=delivered(
            spark, [make_event(8, 101, 1, 10, "2014-12-19 21")], "more"
        ),
    )
    assert (8, 101) in {row[:2] for row in rerun_rows}


def test_rescore_command_uses_run_record_and_history_prints_it(spark, nights, capsys):
    work_args = f"--work {nights.folder.root}"
    main(
        f"rescore {work_args} --day {AS_OF} --result {nights.results}/again --ensemble 1 2 --gate 1.75".split(),
        spark,
    )
    assert (
        nights.published("again") == ["1\t101", "5\t102"]
        and "dropped" in capsys.readouterr().out
    )
    main(f"history {work_args}".split(), spark)
    records = dict(line.split(" ", 1) for line in capsys.readouterr().out.splitlines())
    cascades = {
        day: NightRecord.from_json(record).cascade for day, record in records.items()
    }
    assert cascades == {
        str(AS_OF): replace(CASCADE, models=[1, 2], gate=1.75),
        str(NEXT_DAY): CASCADE,
    }


def test_retrying_failed_run_does_not_revert_later_catalog_update(spark, tiny, folder):
    shop = StoredShop(folder)
    models = load_ensemble(tiny)
    failing_cascade = replace(CASCADE, gate=9)
    shop.take_in(tiny)
    for day, geohash, expected_geohash in (
        (19, "x", "x"),
        (20, "y", "y"),
        (19, "x", "y"),
        (21, "x", "x"),
    ):
        update_df = create_df(
            spark, [("update", 1, f"101\t{geohash}\t10")], "catalog_lines"
        )
        with pytest.raises(EmptySelectionError):
            run_night(
                shop,
                models,
                [],
                AS_OF.replace(day=day),
                failing_cascade,
                catalog_lines=update_df,
            )
        assert rows_of(
            shop.catalog.table.newest().filter("item_id = 101"), "item_geohash"
        ) == [(expected_geohash,)]


def test_restoring_earlier_edition_excludes_erased_accounts(spark, nights, capsys):
    run_args = f"--work {nights.folder.root} --day {AS_OF}"
    result_dir = nights.results / str(AS_OF)
    original_pairs = nights.published()
    nights.run(AS_OF, make_retrained_models(nights.models), reopen=True)
    assert nights.published() != original_pairs
    main(f"restore {run_args} --edition 1 --result {result_dir}".split(), spark)
    assert nights.published() == original_pairs and "dropped" in capsys.readouterr().out
    main(f"history {run_args}".split(), spark)
    editions = dict(line.split(" ", 1) for line in capsys.readouterr().out.splitlines())
    assert (
        list(editions) == ["1", "2", "3"]
        and editions["1"] == editions["3"] != editions["2"]
    )

    erase_accounts(nights.shop, create_df(spark, [(5,)], "user_id BIGINT"))
    changes_df = restore_night(nights.shop, [result_dir], AS_OF, 2)
    assert (7, 101) in rows_of(
        changes_df.filter("outcome = 'added'"), "user_id", "item_id"
    )
    assert "5\t102" in original_pairs and "5\t102" not in nights.published()
    with pytest.raises(ValueError, match="no edition 9"):
        restore_night(nights.shop, [result_dir], AS_OF, 9)


def test_late_event_report_reads_only_changed_date_partitions(spark, nights, tmp_path):
    late_rows = [
        (3, 201, 5, 0, date(2014, 12, 2), False, True),
        (7, 101, 1, 0, date(2014, 12, 18), True, False),
    ]
    changes_df = find_late_event_changes(Night(nights.shop, AS_OF))
    assert (
        rows_of(changes_df) == late_rows
        and rows_of(find_late_event_changes(Night(nights.shop, NEXT_DAY))) == []
    )
    scanned_partitions = {
        Path(path).parent.name for path in changes_df.inputFiles() if "/rollup/" in path
    }
    assert scanned_partitions == {"event_date=2014-12-02", "event_date=2014-12-18"}

    filtered_log = [row for row in LOG if row[0] != 5]
    nights.shop.rollup.replace_log(
        Inputs(spark, write_inputs(tmp_path / "export", behavior_log=filtered_log))
    )
    main(
        f"missed --work {nights.folder.root} --day {AS_OF} --output {tmp_path}/report".split(),
        spark,
    )
    retraction_row = (5, 102, 0, 2, date(2014, 12, 18), True, True)
    assert rows_of(spark.read.parquet(f"{tmp_path}/report/missed")) == sorted(
        [*late_rows, retraction_row]
    )
