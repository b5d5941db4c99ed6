"""Importer for XGBoost models saved with ``save_model("name.json")``. Does not require XGBoost."""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np

from cartcast.functions.trees import LEAF
from cartcast.sources.models import Ensemble, Model, build_tree

# Objectives whose prediction is the untransformed sum of the base score and leaf values.
_ADDITIVE_OBJECTIVES = (
    "reg:squarederror",
    "reg:linear",
    "reg:absoluteerror",
    "reg:pseudohubererror",
    "rank:pairwise",
    "rank:ndcg",
    "rank:map",
)


def _parse_nodes(tree: Mapping[str, Any]) -> dict[int, tuple]:
    if any(tree.get("split_type", ())):
        raise ValueError("categorical splits are not supported")
    columns = (
        "split_indices",
        "split_conditions",
        "left_children",
        "right_children",
        "default_left",
    )
    nodes = {}
    for node_no, (slot, value, left, right, default_left) in enumerate(
        zip(*(tree[name] for name in columns))
    ):
        value = float(np.float32(value))
        is_leaf = left == LEAF
        nodes[node_no] = (
            LEAF if is_leaf else slot,
            value,
            left,
            right,
            left if default_left else right,
            value,
        )
    return nodes


def import_xgboost_ensemble(
    json_models: Sequence[Mapping[str, Any]], manifest: Sequence[str] | None = None
) -> Ensemble:
    """Convert parsed XGBoost JSON models to an ensemble, numbering the models from 0.

    ``manifest`` lists this library's feature name for each input column. It is required unless the models were trained
    with those names.
    """
    learners = [model["learner"] for model in json_models]
    if len({tuple(learner.get("feature_names", ())) for learner in learners}) != 1:
        raise ValueError(
            "there must be at least one model, and all must read the same features in the same order"
        )
    manifest = tuple(manifest or learners[0].get("feature_names", ()))
    models = {}
    for model_no, learner in enumerate(learners):
        params, booster = learner["learner_model_param"], learner["gradient_booster"]
        if (
            learner["objective"]["name"] not in _ADDITIVE_OBJECTIVES
            or booster["name"] != "gbtree"
        ):
            raise ValueError(f"model {model_no} is not a plain sum of trees")
        if int(params["num_feature"]) != len(manifest):
            raise ValueError(
                f"model {model_no} reads {params['num_feature']} features, not {len(manifest)}"
            )
        trees = tuple(
            build_tree(
                _parse_nodes(tree), len(manifest), f"tree {tree_no} of model {model_no}"
            )
            for tree_no, tree in enumerate(booster["model"]["trees"])
        )
        models[model_no] = Model(
            float(np.float32(params["base_score"].strip("[]"))), trees
        )
    return Ensemble(manifest, models)
