"""Decision tree structures and vectorized batch evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1

# Traversing one level for all rows costs about as much as this many full-column comparisons.
_SPLITS_PER_LEVEL = 8


class Split(NamedTuple):
    """A split node that routes to ``yes`` if the float32 feature at ``slot`` is below ``value``, else to ``no``."""

    slot: int
    value: float
    yes: Tree
    no: Tree
    missing: Tree


# A tree is represented by its root split, or by a leaf value if it has no splits.
Tree = Split | float


def branches(split: Split) -> list[Tree]:
    """Return the distinct children of a split. ``missing`` is almost always the same node as ``yes`` or ``no``."""
    is_shared = split.missing is split.yes or split.missing is split.no
    return [split.yes, split.no] if is_shared else [split.yes, split.no, split.missing]


def iter_splits(tree: Tree) -> Iterator[Split]:
    if isinstance(tree, Split):
        yield tree
        for branch in branches(tree):
            yield from iter_splits(branch)


def node_rows(tree: Tree) -> Iterator[tuple]:
    """Yield ``node_no, slot, split, yes, no, missing, leaf`` for each node in breadth-first order."""
    queue = [tree]
    for node_no, node in enumerate(queue):
        if not isinstance(node, Split):
            yield node_no, LEAF, 0.0, LEAF, LEAF, LEAF, node
            continue
        first_child, children = len(queue), branches(node)
        missing_offset = next(
            i for i, child in enumerate(children) if child is node.missing
        )
        yield node_no, node.slot, node.value, first_child, first_child + 1, first_child + missing_offset, 0.0
        queue.extend(children)


def depth_of(tree: Tree) -> int:
    return 1 + max(map(depth_of, branches(tree))) if isinstance(tree, Split) else 0


def batch_columns(vectors: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert a batch of feature vectors to one contiguous float32 column per feature, with NaN for missing values."""
    rows = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), n_features)
    )
    return np.ascontiguousarray(rows.T, np.float32)


class FlatTree(NamedTuple):
    """A tree as node-indexed arrays. ``children`` holds yes, no and missing per node; leaves point to themselves."""

    slots: np.ndarray
    bounds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Tree) -> FlatTree:
        node_ids, slots, thresholds, *children, values = map(
            np.array, zip(*node_rows(tree))
        )
        child_ids = np.where(slots == LEAF, node_ids, children).T.ravel()
        return cls(
            np.maximum(slots, 0),
            thresholds.astype(np.float32),
            child_ids,
            values,
            depth_of(tree),
        )

    def descend(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the node index of every row of ``batch_columns`` at each level, starting from the root."""
        n_rows = len(columns[0])
        flat = np.ravel(columns)
        offsets = self.slots * n_rows
        rows = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.intp)
        yield nodes
        for _ in range(self.depth):
            features = flat.take(offsets.take(nodes) + rows)
            branch = (features >= self.bounds.take(nodes)).view(
                np.uint8
            ) + 2 * np.isnan(features).view(np.uint8)
            nodes = self.children.take(3 * nodes + branch)
            yield nodes

    def leaf_values(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return self.values.take(deque(self.descend(columns), maxlen=1)[0])


def batch_tree(tree: Tree) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
    """Return a function mapping ``batch_columns`` to each row's leaf value, at a cost at most linear in tree depth."""
    is_dense = sum(1 for _ in iter_splits(tree)) > _SPLITS_PER_LEVEL * depth_of(tree)
    return FlatTree.of(tree).leaf_values if is_dense else all_splits_at_once(tree)


def all_splits_at_once(tree: Tree) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
    """Build an evaluator that compares whole columns and selects leaf indices with small-integer arithmetic.

    This is the fastest strategy for trees with few splits.
    """
    leaves: list[float] = []
    instructions: list[tuple] = []

    def compile_node(node: Tree) -> None:
        if not isinstance(node, Split):
            instructions.append((None, len(leaves), None))
            leaves.append(node)
            return
        defaults_to_yes = node.missing is node.yes
        for child in (node.yes, node.no) if defaults_to_yes else (node.no, node.yes):
            compile_node(child)
        instructions.append(
            (
                np.greater_equal if defaults_to_yes else np.less,
                node.slot,
                np.float32(node.value),
            )
        )
        if not defaults_to_yes and node.missing is not node.no:
            compile_node(node.missing)
            instructions.append((lambda column, _: np.isnan(column), node.slot, None))

    compile_node(tree)
    values = np.array(leaves)
    index_type = np.min_scalar_type(len(leaves)).type

    def evaluate(columns: Sequence[np.ndarray]) -> np.ndarray:
        stack = []
        with np.errstate(over="ignore"):
            for predicate, index, threshold in instructions:
                if predicate is None:
                    stack.append(index_type(index))
                else:
                    if_true, if_false = stack.pop(), stack.pop()
                    stack.append(
                        if_false
                        + predicate(columns[index], threshold).view(np.uint8)
                        * (if_true - if_false)
                    )
        return values.take(stack.pop())

    return evaluate
