"""Test the batch jobs' persisted outputs and their rerun and restart behavior."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from cartcast.operators import rollups
from cartcast.operators.selection import EmptySelectionError
from cartcast.plans.day import PredictionDay
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.plans.nightly import (
    Cascade,
    CascadeStages,
    SingleModel,
    read_predictions,
    select_with_one_model,
)
from cartcast.plans.nights import select_pairs
from cartcast.plans.shards import ShardRollups, ShardSource
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.queries.features import export_training_matrix
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble
from tests.compare import assert_same_table, expected
from tests.faults import Stopped, stop_after_writing, stop_in_rewriting
from tests.shop import (
    AS_OF,
    LOG,
    append_parquet_file,
    list_data_files,
    make_event,
    read_result_pairs,
    rows_of,
    write_inputs,
)

CASCADE = Cascade(prefilter=[0], models=range(3), gate=1.25, budget=2)


def test_interrupted_nightly_run_resumes_after_last_completed_stage(
    tiny, folder, tmp_path
):
    result_dir = tmp_path / "result"
    with pytest.raises(Stopped), stop_after_writing("survivors"):
        select_pairs(tiny, folder, [result_dir], AS_OF, CASCADE)
    assert not result_dir.exists() and not folder.child(f"as_of={AS_OF}").has(
        "predictions"
    )
    completed_files = list_data_files(folder.root) - list_data_files(
        folder.path(f"as_of={AS_OF}/survivors")
    )

    selected_df = select_pairs(tiny, folder, [result_dir], AS_OF, CASCADE)
    assert rows_of(selected_df) == [(1, 101, 2.25, 1.75), (5, 102, 2.25, 1.75)]
    assert read_result_pairs(result_dir) == ["1\t101", "5\t102"]
    assert completed_files < list_data_files(folder.root)
    assert StoredRollup(folder).invalid_rows().count() == 9


def test_changed_input_invalidates_stored_stages(tiny, folder, tmp_path):
    select_pairs(tiny, folder, [tmp_path / "result"], AS_OF, CASCADE)
    append_parquet_file(
        tiny.folder, "behavior_log", [make_event(7, 401, 1, 40, "2014-12-18 12")]
    )
    select_pairs(tiny, folder, [tmp_path / "result"], AS_OF, CASCADE)
    assert "7\t401" in read_result_pairs(tmp_path / "result")


def test_run_fails_before_writing_when_no_candidates_pass_prefilter(
    tiny, folder, tmp_path
):
    with pytest.raises(EmptySelectionError):
        select_pairs(
            tiny, folder, [tmp_path / "result"], AS_OF, Cascade([0], range(3), gate=9)
        )
    assert not (tmp_path / "result").exists()


def test_restart_reuses_completed_feature_tables_and_downstream_jobs_need_no_log(
    tiny, folder, tmp_path
):
    models = load_ensemble(tiny)
    with pytest.raises(Stopped), stop_after_writing("user_features/version=1"):
        FeatureStore(folder, AS_OF, LogSource(tiny)).build(models.manifest)
    completed_files = list_data_files(folder.path("user_item_features"))
    FeatureStore(folder, AS_OF, LogSource(tiny)).build(models.manifest)
    assert completed_files and completed_files == list_data_files(
        folder.path("user_item_features")
    )

    run_config = SingleModel(model=1, gate=1.3, budget=10)
    assert (
        select_with_one_model(
            FeatureStore(folder, AS_OF), models, [tmp_path / "result"], run_config
        ).count()
        == 4
    )
    with pytest.raises(FileNotFoundError):
        FeatureStore(folder, AS_OF).matrix(["i_view"])
    with pytest.raises(FileNotFoundError):
        FeatureStore(folder, date(2014, 12, 18)).candidates()


def test_scoring_models_individually_matches_scoring_all(tiny, folder):
    stages = CascadeStages(
        FeatureStore(folder, AS_OF, LogSource(tiny)), load_ensemble(tiny), CASCADE
    )
    for model_no in (2, 0, 1):
        stages.rescore(model_no)
    other_model_files = list_data_files(folder.path("predictions/model_no=0"))
    rescored_rows = rows_of(stages.rescore(2))
    assert other_model_files == list_data_files(folder.path("predictions/model_no=0"))
    assert len(rescored_rows) == 12 and rescored_rows == rows_of(stages.predictions())
    assert stages.survivors().columns == [
        "user_id",
        "item_id",
        "category_id",
        "features",
    ]

    stricter_stages = CascadeStages(
        stages.features, stages.ensemble, Cascade([0], range(3), gate=1.75)
    )
    assert rows_of(stricter_stages.rescore(1), "model_no", "user_id") == [
        (1, 1),
        (1, 5),
    ]


def test_gate_change_after_interrupted_rescore_does_not_expose_stale_predictions(
    spark, tiny, folder
):
    stages = CascadeStages(
        FeatureStore(folder, AS_OF, LogSource(tiny)), load_ensemble(tiny), CASCADE
    )
    stages.predictions()
    with pytest.raises(Stopped), stop_in_rewriting("predictions"):
        stages.rescore(1)
    stricter_stages = CascadeStages(
        stages.features, stages.ensemble, Cascade([0], range(3), gate=1.75)
    )
    assert rows_of(stricter_stages.rescore(1), "model_no", "user_id") == [
        (1, 1),
        (1, 5),
    ]
    assert not folder.has("predictions")
    with pytest.raises(ValueError, match="other survivors"):
        read_predictions(spark, folder.path("predictions"))
    for model_no in (0, 2):
        stricter_stages.rescore(model_no)
    assert (
        folder.has("predictions")
        and read_predictions(spark, folder.path("predictions")).count() == 6
    )


def test_rerunning_shard_overwrites_only_its_output(spark, tiny, folder, tmp_path):
    shards = ShardRollups(folder)
    shards.load(tiny, AS_OF)
    other_shard_files = {
        path for path in list_data_files(folder.root) if "shard=4" not in path.parts
    }

    corrected_log = [row for row in LOG if row[-1] != 4] + [
        make_event(9, 999, 1, 99, "2014-12-01 00", 4)
    ]
    corrected_day = PredictionDay(
        Inputs(spark, write_inputs(tmp_path / "corrected", behavior_log=corrected_log)),
        AS_OF,
    )
    shards.load(corrected_day.inputs, AS_OF, shard=4)
    assert other_shard_files < list_data_files(folder.root)
    assert rows_of(shards.partials().filter("shard = 4"), "grain", "user_id") == [
        ("user", 9)
    ]
    unsharded_df = rollups.user_daily_counts(corrected_day.activity, AS_OF)
    assert rows_of(shards.merged("user"), *unsharded_df.columns) == rows_of(
        unsharded_df
    )
    assert rows_of(shards.candidate_pairs()) == rows_of(corrected_day.candidates())
    assert rows_of(shards.candidate_user_categories()) == [
        (1, 10),
        (2, 10),
        (2, 20),
        (3, 20),
    ]


def merged_candidates(shards, inputs, as_of):
    store = FeatureStore(
        shards.folder.child("features"), as_of, ShardSource(shards, inputs)
    )
    return rows_of(store.candidates())


def test_merge_requires_all_shards_and_matching_catalog(spark, tiny, folder, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "two", behavior_log=[(*row[:-1], row[-1] % 2) for row in LOG]
        ),
    )
    shards = ShardRollups(folder)
    shards.load(inputs, AS_OF, shard=1)
    with pytest.raises(ValueError, match=r"shards \[0\]"):
        merged_candidates(shards, inputs, AS_OF)
    shards.load(inputs, AS_OF, shard=0)
    assert merged_candidates(shards, inputs, AS_OF) == rows_of(
        PredictionDay(tiny, AS_OF).candidates()
    )
    with pytest.raises(ValueError, match=r"shards \[2\]"):
        shards.require_all(inputs, AS_OF, range(3))
    append_parquet_file(inputs.folder, "item_catalog", [(301, None, 30)])
    with pytest.raises(ValueError, match=r"shards \[0, 1\]"):
        merged_candidates(shards, inputs, AS_OF)


def test_reloading_interrupted_shard_for_another_date_does_not_mix_dates(tiny, folder):
    shards = ShardRollups(folder)
    other_day = date(2014, 12, 18)
    shards.load(tiny, AS_OF)
    with pytest.raises(Stopped), stop_in_rewriting("user"):
        shards.load(tiny, AS_OF, shard=2)
    with pytest.raises(ValueError, match=r"shards \[2\]"):
        merged_candidates(shards, tiny, AS_OF)
    shards.load(tiny, other_day, shard=2)
    with pytest.raises(ValueError, match=r"shards \[0, 1, 3, 4\]"):
        merged_candidates(shards, tiny, other_day)
    with pytest.raises(FileNotFoundError):
        shards.merged("user")


def test_exported_matrix_matches_training_examples(spark, small_data):
    exported_table = export_training_matrix(spark, small_data).toArrow()
    assert sorted(exported_table["shuffle_pos"].to_pylist()) == list(
        range(exported_table.num_rows)
    )
    assert_same_table(
        exported_table.drop_columns("shuffle_pos"),
        expected(small_data, "training_examples"),
    )
