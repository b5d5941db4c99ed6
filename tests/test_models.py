"""Tests for loading, validating, importing and evaluating tree models."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.functions.trees import (
    FlatTree,
    Split,
    all_splits_at_once,
    batch_tree,
    branches,
)
from cartcast.learning.importing import import_xgboost_ensemble
from cartcast.operators.scoring import model_predictions
from cartcast.queries.selection import explain_selected_pairs
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import load_ensemble, save_ensemble
from tests.compare import assert_same_table, expected
from tests.shop import MODELS, NODES, create_df, rows_of, write_inputs

VALUES = st.sampled_from([0.0, float(np.float32(0.1)), 1.0, 2.5])


@st.composite
def splits(draw, children):
    yes = draw(children)
    no = draw(children)
    missing = draw(children)
    return Split(
        draw(st.integers(0, 2)),
        draw(VALUES),
        yes,
        no,
        (yes, no, missing)[draw(st.integers(0, 2))],
    )


def traverse_tree(tree, row):
    while isinstance(tree, Split):
        value = row[tree.slot]
        tree = (
            tree.missing
            if math.isnan(value)
            else tree.yes if value < tree.value else tree.no
        )
    return tree


@settings(deadline=None, database=None)
@given(
    st.recursive(st.floats(-4, 4), splits, max_leaves=30),
    st.lists(st.tuples(*[VALUES | st.just(math.nan)] * 3), min_size=1, max_size=20),
)
def test_vectorized_evaluation_matches_row_by_row_traversal(tree, rows):
    for evaluate in all_splits_at_once(tree), FlatTree.of(tree).leaf_values:
        leaf_values = np.broadcast_to(evaluate(np.array(rows, np.float32).T), len(rows))
        assert leaf_values.tolist() == [traverse_tree(tree, row) for row in rows]


def test_supports_trees_with_more_than_256_leaves():
    def build_search_tree(low, high):
        if high - low == 1:
            return float(low)
        middle = (low + high) // 2
        left = build_search_tree(low, middle)
        return Split(0, float(middle), left, build_search_tree(middle, high), left)

    column = np.arange(700, dtype=np.float32)
    for make_evaluator in all_splits_at_once, batch_tree:
        assert (
            make_evaluator(build_search_tree(0, 700))([column]).tolist()
            == column.tolist()
        )


def test_split_uses_strict_less_than_and_distinguishes_null_from_zero(spark, tiny):
    rows = [
        (1, 1, [24.0, 5.0]),
        (1, 2, [23.0, 4.0]),
        (1, 3, [None, None]),
        (1, 4, [0.0, 0.0]),
    ]
    vectors = create_df(
        spark, rows, "user_id BIGINT, item_id BIGINT, features ARRAY<FLOAT>"
    )
    scores = rows_of(
        model_predictions(vectors, load_ensemble(tiny, [2])),
        "model_no",
        "item_id",
        "score",
    )
    assert scores == [(2, 1, 1.5), (2, 2, 3.0), (2, 3, 1.5), (2, 4, 3.0)]


def test_explanations_attribute_change_in_mean_leaf_value_to_split_feature(
    spark, small_data
):
    ensemble = load_ensemble(Inputs(spark, small_data), range(50))
    candidates = expected(small_data, "feature_vectors")
    rows = np.array(candidates["features"].to_pylist(), float)
    contributions = np.zeros(rows.shape)
    baseline = np.mean([model.base_score for model in ensemble.models.values()])

    def accumulate_contributions(node, node_mask, leaf_values):
        if isinstance(node, Split):
            values = rows[:, node.slot]
            next_node_ids = np.select(
                [np.isnan(values), values < node.value],
                [id(node.missing), id(node.yes)],
                id(node.no),
            )
            for child in branches(node):
                if (child_mask := node_mask & (next_node_ids == id(child))).any():
                    contributions[child_mask, node.slot] += (
                        leaf_values[child_mask].mean() - leaf_values[node_mask].mean()
                    ) / 50
                    accumulate_contributions(child, child_mask, leaf_values)

    for tree in (tree for model in ensemble.models.values() for tree in model.trees):
        leaf_values = np.array([traverse_tree(tree, row) for row in rows])
        baseline += leaf_values.mean() / 50
        accumulate_contributions(tree, np.ones(len(rows), bool), leaf_values)

    explanations = explain_selected_pairs(spark, small_data).toArrow()
    assert_same_table(
        explanations.select(range(3)),
        expected(small_data, "select_pairs_cascade").select(range(3)),
    )
    expected_by_pair = {
        (row["user_id"], row["item_id"]): row_contributions
        for row, row_contributions in zip(candidates.to_pylist(), contributions)
    }
    for row in explanations.to_pylist():
        np.testing.assert_allclose(
            row["contributions"],
            expected_by_pair[row["user_id"], row["item_id"]],
            rtol=0,
            atol=1e-12,
        )
        assert (row["baseline"], row["score"]) == pytest.approx(
            (baseline, baseline + sum(row["contributions"])), 1e-12
        )


def test_saved_models_load_unchanged(spark, small_data, folder):
    original = load_ensemble(Inputs(spark, small_data))
    save_ensemble(folder, original)
    reloaded = load_ensemble(Inputs(spark, folder.root))
    assert reloaded == original and reloaded.digest() == original.digest()


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"score_models": MODELS[:2]}, r"missing models: \[2\]"),
        ({"model_nodes": NODES[6:]}, r"missing models: \[0\]"),
        ({"model_nodes": NODES[1:]}, "lacks node 0"),
        ({"model_nodes": NODES[:-1]}, "lacks node 2"),
        (
            {"model_nodes": [(0, 0, 0, 0, 1.0, 0, 2, 2, 0.0), *NODES[1:]]},
            "reaches it twice",
        ),
        ({"model_nodes": [(0, 0, 0, 2, 1.0, 1, 2, 2, 0.0), *NODES[1:]]}, "bad slot"),
        (
            {"model_nodes": [(0, 0, 0, 1, 1.0, 1, 2, 2, 0.0), *NODES]},
            "two nodes numbered 0",
        ),
        ({"feature_manifest": [(0, "u_view"), (1, "shoe_size")]}, "shoe_size"),
        ({"feature_manifest": [(0, "u_view"), (2, "u_buy")]}, "without gaps"),
    ],
)
def test_rejects_invalid_models(spark, tmp_path, tables, message):
    with pytest.raises(ValueError, match=message):
        load_ensemble(Inputs(spark, write_inputs(tmp_path, **tables)), range(3))


def make_xgboost_model(objective="reg:squarederror"):
    """Build a synthetic model in XGBoost's JSON format."""
    tree = {
        "split_indices": [1, 0, 0],
        "split_conditions": [0.1, -1.0, 2.0],
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "default_left": [1, 0, 0],
        "split_type": [0, 0, 0],
    }
    return {
        "learner": {
            "feature_names": ["first", "second"],
            "learner_model_param": {"base_score": "5E-1", "num_feature": "2"},
            "objective": {"name": objective},
            "gradient_booster": {"name": "gbtree", "model": {"trees": [tree]}},
        }
    }


def test_import_preserves_default_split_direction():
    model = import_xgboost_ensemble(
        [make_xgboost_model()], ["u_view", "u_conv1"]
    ).models[0]
    assert (model.base_score, model.trees) == (
        0.5,
        (Split(1, float(np.float32(0.1)), -1.0, 2.0, -1.0),),
    )


def test_import_rejects_non_additive_models():
    with pytest.raises(ValueError, match="plain sum"):
        import_xgboost_ensemble(
            [make_xgboost_model("binary:logistic")], ["u_view", "u_conv1"]
        )
