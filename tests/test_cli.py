"""Tests for the command-line interface."""

import json

import pytest

from cartcast.cli import COMMANDS, main
from cartcast.plans.feature_store import FeatureStore
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble, load_gate
from cartcast.sources.store import TableFolder
from tests.compare import expected
from tests.shop import AS_OF, line, read_result_pairs, rows_of
from tests.test_models import make_xgboost_model


def test_running_stages_separately_matches_nightly_selection(
    spark, small_data, tmp_path
):
    def run_cli(command):
        main(command.split(), spark)

    feature_args = f"--features {tmp_path}/features --day 2014-12-19"
    run_cli(f"prefilter {feature_args} --input {small_data}")
    run_cli(f"score {feature_args} --models {small_data}")
    run_cli(
        f"blend --predictions {tmp_path}/features/predictions --result {tmp_path}/cascade"
    )
    run_cli(
        f"single-model {feature_args} --models {small_data} --result {tmp_path}/single_model"
    )
    for name in ("cascade", "single_model"):
        expected_rows = expected(small_data, f"select_pairs_{name}").to_pylist()
        assert read_result_pairs(tmp_path / name) == sorted(
            f"{row['user_id']}\t{row['item_id']}" for row in expected_rows
        )


def test_separately_loaded_text_shards_merge_into_features(spark, tmp_path):
    (tmp_path / "behavior_log").mkdir()
    (tmp_path / "item_catalog").mkdir()
    (tmp_path / "item_catalog" / "items.txt").write_text("101\ta\t10\n101\tb\t10\n")
    common_args = f"--input {tmp_path} --shards {tmp_path}/shards --day 2014-12-19"
    for shard in range(2):
        (tmp_path / "behavior_log" / f"log_{shard}.txt").write_text(
            line(1, 101, 1, "", 10, f"2014-12-18 1{shard}")
        )
        main(f"load-shards {common_args} --shard {shard}".split(), spark)
    main(f"merge-shards {common_args} --features {tmp_path}/features".split(), spark)
    feature_store = FeatureStore(TableFolder(spark, tmp_path / "features"), AS_OF)
    feature_names = [
        "ui_view",
        "ui_view_hours",
        "i_view",
        "uc_view",
        "c_view",
        "u_d1_view",
    ]
    assert rows_of(feature_store.matrix(feature_names), *feature_names) == [
        (4, 13, 4, 2, 2, 1)
    ]


def test_query_accepts_custom_day_and_saves_output(spark, tiny, folder):
    main(
        f"query --name candidate_pairs --input {tiny.folder} --day 2014-12-14 --output {folder.root}".split(),
        spark,
    )
    assert rows_of(folder.load("candidate_pairs")) == [(1, 101, 10), (4, 101, 10)]


def test_models_trained_on_an_export_can_be_loaded(spark, tiny, tmp_path):
    main(
        f"export-training --input {tiny.folder} --export {tmp_path}/export --day 2014-12-19".split(),
        spark,
    )
    main(f"train --export {tmp_path}/export --output {tmp_path}/models".split(), spark)
    ensemble = load_ensemble(Inputs(spark, tmp_path / "models"))
    assert (list(ensemble.models), ensemble.manifest) == (
        list(range(50)),
        ("ui_view_hours", "u_total"),
    )
    assert load_gate(TableFolder(spark, tmp_path / "models")) == 1 + 4 * (1 / 5)


def test_imported_models_can_be_loaded(spark, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps(make_xgboost_model()))
    (tmp_path / "names.txt").write_text("u_view\nu_conv1\n")
    file_args = f"--json {tmp_path}/model.json --manifest {tmp_path}/names.txt"
    main(f"import-models {file_args} --output {tmp_path}".split(), spark)
    assert load_ensemble(Inputs(spark, tmp_path)).manifest == ("u_view", "u_conv1")


def test_unknown_query_error_lists_available_queries(spark, tmp_path):
    with pytest.raises(SystemExit, match="select_pairs_cascade"):
        main(f"query --name nothing --input {tmp_path}".split(), spark)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"usage: cartcast {command}" in capsys.readouterr().out
