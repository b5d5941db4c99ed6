"""Gradient-boosted tree models stored as three small tables: feature manifest, base scores and tree nodes."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from cartcast.concurrency import run_concurrently
from cartcast.functions.trees import LEAF, Split, Tree, node_rows
from cartcast.operators.features import validate_manifest
from cartcast.sources.inputs import SCHEMAS, Inputs
from cartcast.sources.parameters import create_local_df, collect_parameter_rows
from cartcast.sources.store import TableFolder

_GATE_FILE = "gate.json"


@dataclass(frozen=True)
class Model:
    """A model that scores a row as ``base_score`` plus one leaf value per tree, summed in double precision."""

    base_score: float
    trees: tuple[Tree, ...]


@dataclass(frozen=True)
class Ensemble:
    """Models keyed by model number that share the same input features, ordered by ``manifest``."""

    manifest: tuple[str, ...]
    models: dict[int, Model]

    def __post_init__(self) -> None:
        validate_manifest(self.manifest)

    def only(self, model_numbers: Iterable[int]) -> Ensemble:
        model_numbers = list(model_numbers)
        _require_models(model_numbers, self.models)
        return Ensemble(
            self.manifest,
            {model_no: self.models[model_no] for model_no in model_numbers},
        )

    def base_rows(self) -> list[tuple]:
        """Return the rows of the ``score_models`` table."""
        return [(model_no, model.base_score) for model_no, model in self.models.items()]

    def node_rows(self) -> list[tuple]:
        """Return the rows of the ``model_nodes`` table."""
        return [
            (model_no, tree_no, *node)
            for model_no, model in self.models.items()
            for tree_no, tree in enumerate(model.trees)
            for node in node_rows(tree)
        ]

    def digest(self) -> str:
        """Return a hash of the models and manifest, used to stamp the tables scored with them."""
        return hashlib.sha256(
            repr((self.manifest, self.base_rows(), self.node_rows())).encode()
        ).hexdigest()


def _require_models(required: Iterable[int], available: Iterable[int]) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"missing models: {missing}")


def build_tree(nodes: dict[int, Sequence], num_features: int, label: str) -> Tree:
    """Build and validate a tree rooted at node 0 from ``node_no: (slot, split, yes, no, missing, leaf)`` entries."""
    visited = set()

    def build_subtree(node_no: int) -> Tree:
        if node_no not in nodes or node_no in visited:
            raise ValueError(
                f"broken tree: {label} lacks node {node_no} or reaches it twice"
            )
        visited.add(node_no)
        slot, threshold, yes, no, missing, leaf = nodes[node_no]
        if slot == LEAF and math.isfinite(leaf):
            return float(leaf)
        if not 0 <= slot < num_features or math.isnan(threshold):
            raise ValueError(
                f"broken tree: node {node_no} of {label} has a bad slot or value"
            )
        children = {child: build_subtree(child) for child in {yes, no, missing}}
        return Split(slot, threshold, children[yes], children[no], children[missing])

    return build_subtree(0)


def load_manifest(inputs: Inputs) -> tuple[str, ...]:
    """Load the names of the models' input features, in slot order."""
    entries = sorted(collect_parameter_rows(inputs.table("feature_manifest")))
    manifest = tuple(feature for _, feature in entries)
    if not entries or [slot for slot, _ in entries] != list(range(len(set(manifest)))):
        raise ValueError(
            "the manifest must give distinct features the slots from 0 without gaps"
        )
    validate_manifest(manifest)
    return manifest


def load_ensemble(
    inputs: Inputs, model_numbers: Iterable[int] | None = None
) -> Ensemble:
    """Load the given models (all by default). Raises on a missing model, malformed tree or unknown feature."""
    requested = None if model_numbers is None else list(model_numbers)

    def collect_rows(name: str) -> list[tuple]:
        df = inputs.table(name)
        return collect_parameter_rows(
            df
            if requested is None
            else df.filter(f"model_no IN ({', '.join(map(str, requested))})")
        )

    manifest, base_rows, node_rows = run_concurrently(
        inputs.spark,
        lambda: load_manifest(inputs),
        lambda: collect_rows("score_models"),
        lambda: collect_rows("model_nodes"),
    )
    return _build_ensemble(manifest, base_rows, node_rows, requested)


def _build_ensemble(
    manifest: Sequence[str],
    base_rows: Iterable[Sequence],
    node_rows: Iterable[Sequence],
    requested: list[int] | None,
) -> Ensemble:
    base_scores = dict(base_rows)
    nodes = defaultdict(lambda: defaultdict(dict))
    for model_no, tree_no, node_no, *node in node_rows:
        if nodes[model_no][tree_no].setdefault(node_no, node) != node:
            raise ValueError(
                f"broken tree: tree {tree_no} of model {model_no} has two nodes numbered {node_no}"
            )
    requested = sorted(base_scores) if requested is None else requested
    _require_models(requested, base_scores.keys() & nodes.keys())

    def build_model(model_no: int) -> Model:
        trees = sorted(nodes[model_no].items())
        return Model(
            base_scores[model_no],
            tuple(
                build_tree(tree, len(manifest), f"tree {tree_no} of model {model_no}")
                for tree_no, tree in trees
            ),
        )

    return Ensemble(
        tuple(manifest), {model_no: build_model(model_no) for model_no in requested}
    )


def _save_table(folder: TableFolder, name: str, rows: Sequence[tuple]) -> None:
    folder.write(f"{name}.parquet", create_local_df(folder.spark, rows, SCHEMAS[name]))


def save_manifest(folder: TableFolder, manifest: Sequence[str]) -> None:
    _save_table(folder, "feature_manifest", list(enumerate(manifest)))


def load_gate(folder: TableFolder) -> float | None:
    """Load the prefilter threshold saved with the models, if any."""
    return (folder.files.read_note(folder.path(_GATE_FILE)) or {}).get("gate")


def save_ensemble(
    folder: TableFolder, ensemble: Ensemble, prefilter_threshold: float | None = None
) -> None:
    """Write the three tables read by ``load_ensemble`` and the prefilter threshold for these models' scores."""
    folder.files.write_note(folder.path(_GATE_FILE), {"gate": prefilter_threshold})
    run_concurrently(
        folder.spark,
        lambda: save_manifest(folder, ensemble.manifest),
        lambda: _save_table(folder, "model_nodes", ensemble.node_rows()),
        lambda: _save_table(folder, "score_models", ensemble.base_rows()),
    )


class ModelArchive:
    """Stores ensembles by digest so past runs remain reproducible after their models are replaced."""

    def __init__(self, folder: TableFolder):
        self._folder = folder

    def keep(self, ensemble: Ensemble) -> str:
        digest = ensemble.digest()
        files = self._folder.files
        path = self._folder.path(f"{digest}.json")
        if not files.exists(path):
            payload = {
                "manifest": ensemble.manifest,
                "bases": ensemble.base_rows(),
                "nodes": ensemble.node_rows(),
            }
            files.write_note(f"{path}.unfinished", payload)
            files.move(f"{path}.unfinished", path)
        return digest

    def load(self, digest: str) -> Ensemble:
        payload = self._folder.files.read_note(self._folder.path(f"{digest}.json"))
        if payload is None:
            raise FileNotFoundError(f"{self._folder.root} lacks the models {digest}")
        return _build_ensemble(
            payload["manifest"], payload["bases"], payload["nodes"], None
        )
