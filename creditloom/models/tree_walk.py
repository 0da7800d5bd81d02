"""Executor-side tree traversal and feature attribution for a single Arrow batch.

Attributions are the path-dependent Shapley values of Lundberg, Erion and Lee (2018). A leaf's
contribution depends only on which features' split conditions a row satisfies along its path. Neighbouring
leaves share most of their path, so their contributions are summed once per combination of split outcomes
and then looked up for all rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Up to this many splits or features, all patterns are precomputed; above it, only observed patterns are computed.
_MAX_TABULATED_SPLITS = 8


class Node(NamedTuple):
    """A split, or a leaf if ``feature`` is None. ``cover`` counts the training rows that reached it."""

    node_no: int
    feature: str | None = None
    threshold: float | None = None
    categories: list[str] | None = None
    missing_left: bool | None = None
    left_no: int | None = None
    right_no: int | None = None
    gain: float | None = None
    cover: int = 1
    leaf_value: float | None = None


Tree = Sequence[Node]
# A subtree and its ancestor splits, keyed by node number.
Branch = Mapping[int, Node]


class FeatureBatch:
    """A batch of nullable double or string feature columns. Nulls and absent features are treated as missing."""

    def __init__(self, size: int, columns: Mapping[str, pa.Array]):
        self.size = size
        self.numbers, self.texts = {}, {}
        for name, column in columns.items():
            if column.type in (pa.string(), pa.large_string()):
                encoded = column.dictionary_encode(null_encoding="encode")
                self.texts[
                    name
                ] = encoded.dictionary.to_pylist(), encoded.indices.to_numpy().astype(
                    np.intp
                )
            else:
                values = column.to_numpy(zero_copy_only=False)
                self.numbers[name] = np.where(np.isinf(values), np.nan, values)

    def go_left(self, split: Node) -> np.ndarray:
        """Return a boolean mask of the rows routed to the split's left child."""
        if split.feature in self.texts:
            categories, codes = self.texts[split.feature]
            left_categories = set(split.categories or ())
            return np.array(
                [
                    (
                        split.missing_left
                        if category is None
                        else category in left_categories
                    )
                    for category in categories
                ]
            )[codes]
        if split.feature not in self.numbers:
            return np.full(self.size, split.missing_left)
        threshold = -np.inf if split.threshold is None else split.threshold
        values = self.numbers[split.feature]
        return ~(values > threshold) if split.missing_left else values <= threshold


def predict_leaf_values(tree: Tree, batch: FeatureBatch) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaf_indices(node: Node) -> np.ndarray:
        if node.feature is None:
            return index_type(node.node_no)
        left = find_leaf_indices(tree[node.left_no])
        right = find_leaf_indices(tree[node.right_no])
        # Branchless equivalent of np.where.
        return right ^ (batch.go_left(node) * (left ^ right))

    values = np.array([node.leaf_value or 0.0 for node in tree])
    return np.broadcast_to(values.take(find_leaf_indices(tree[0])), batch.size)


def log_odds(trees: Sequence[Tree], batch: FeatureBatch) -> np.ndarray:
    """Sum each row's leaf values in tree order."""
    return sum(
        (predict_leaf_values(tree, batch) for tree in trees), np.zeros(batch.size)
    )


def matrix_columns_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    list_size, n_lists = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )


class _SplitOutcomes:
    """A ``FeatureBatch`` substitute that enumerates all split outcomes. Each set bit in a row index means go left."""

    def __init__(self, splits: Sequence[Node]):
        self.size = 1 << len(splits)
        self._flags = {
            split.node_no: self.size >> position
            for position, split in enumerate(splits, 1)
        }

    def go_left(self, split: Node) -> np.ndarray:
        return np.arange(self.size) & self._flags[split.node_no] > 0


def _collect_subtree(tree: Tree, node: Node) -> list[Node]:
    if node.feature is None:
        return [node]
    return [
        node,
        *_collect_subtree(tree, tree[node.left_no]),
        *_collect_subtree(tree, tree[node.right_no]),
    ]


def _iter_branches(
    tree: Tree, node: Node, ancestors: Sequence[Node] = ()
) -> Iterator[tuple[Branch, list[Node]]]:
    """Yield the largest branches that fit a lookup table, with their splits. Deeper leaves get one branch each."""
    nodes = [*ancestors, *_collect_subtree(tree, node)]
    splits = [branch_node for branch_node in nodes if branch_node.feature is not None]
    if node.feature is None or len(splits) <= _MAX_TABULATED_SPLITS:
        yield {branch_node.node_no: branch_node for branch_node in nodes}, splits
    else:
        for child_no in (node.left_no, node.right_no):
            yield from _iter_branches(tree, tree[child_no], [*ancestors, node])


def _paths(
    branch: Branch,
    batch: FeatureBatch | _SplitOutcomes,
    node: Node,
    cover_fractions: dict[str, float],
    mismatch_bits: np.ndarray,
) -> Iterator[tuple[float, dict[str, float], np.ndarray]]:
    """Yield each leaf's value, the cover fraction of each feature on its path, and a mismatch bitmask per row.

    Bit i is set if the path's i-th feature routes the row off the path.
    """
    if node.feature is None:
        if cover_fractions:
            yield node.leaf_value, cover_fractions, mismatch_bits
        return
    feature_bit = 1 << [*cover_fractions, node.feature].index(node.feature)
    feature_bit = np.min_scalar_type(feature_bit).type(feature_bit)
    left_mask = batch.go_left(node)
    for child_no, off_path in ((node.left_no, ~left_mask), (node.right_no, left_mask)):
        if child := branch.get(child_no):
            fraction = cover_fractions.get(node.feature, 1.0) * child.cover / node.cover
            yield from _paths(
                branch,
                batch,
                child,
                cover_fractions | {node.feature: fraction},
                mismatch_bits | (off_path * feature_bit),
            )


class Explainer:
    """Exact attributions to ``features``. Any other features of the trees take part, but are not reported."""

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]):
        self.trees = trees
        self.places = {
            name: feature_index for feature_index, name in enumerate(features)
        }
        self._tables, self._quadratures = {}, {}

    def prepared(self) -> Explainer:
        """Precompute the lookup tables so that tasks receiving this explainer do not have to rebuild them."""
        self._tabulate(None)
        return self

    def attributions(self, batch: FeatureBatch) -> np.ndarray:
        """Return SHAP values with shape (n_features, n_rows)."""
        return self._share_out(batch, None)

    def interactions(self, batch: FeatureBatch, feature: str) -> np.ndarray:
        """Return SHAP interaction values between ``feature`` and all others, with shape (n_features, n_rows)."""
        return self._share_out(batch, feature)

    def _share_out(
        self, batch: FeatureBatch, interaction_feature: str | None
    ) -> np.ndarray:
        result = np.zeros((len(self.places), batch.size))
        for tables, deep_leaves in self._tabulate(interaction_feature):
            left_masks = {}
            for splits, table in tables:
                outcome_indices = np.zeros(batch.size, np.uint8)
                for split in splits:
                    if split.node_no not in left_masks:
                        left_masks[split.node_no] = batch.go_left(split).view(np.uint8)
                    outcome_indices += outcome_indices + left_masks[split.node_no]
                outcome_indices = outcome_indices.astype(np.intp)
                for feature_index, contributions in table.items():
                    result[feature_index] += contributions[outcome_indices]
            for branch in deep_leaves:
                for feature_index, contributions in self._parts(
                    branch, batch, interaction_feature
                ).items():
                    result[feature_index] += contributions
        return result

    def _tabulate(
        self, interaction_feature: str | None
    ) -> list[tuple[list, list[Branch]]]:
        """Return, per tree, each branch's splits and cached lookup table, plus the leaves too deep to precompute."""
        if interaction_feature not in self._tables:
            tables_by_tree = [([], []) for _ in self.trees]
            for tree, (tables, deep_leaves) in zip(
                self.trees, tables_by_tree, strict=True
            ):
                for branch, splits in _iter_branches(tree, tree[0]):
                    if len(splits) > _MAX_TABULATED_SPLITS:
                        deep_leaves.append(branch)
                    elif table := self._parts(
                        branch, _SplitOutcomes(splits), interaction_feature
                    ):
                        tables.append((splits, table))
            self._tables[interaction_feature] = tables_by_tree
        return self._tables[interaction_feature]

    def _parts(
        self,
        branch: Branch,
        batch: FeatureBatch | _SplitOutcomes,
        interaction_feature: str | None,
    ) -> dict[int, np.ndarray]:
        """Sum the per-row contributions of a branch's leaves, keyed by feature index."""
        totals = defaultdict(float)
        for leaf_value, cover_fractions, mismatch_bits in _paths(
            branch, batch, branch[0], {}, np.zeros(batch.size, np.uint8)
        ):
            if (
                interaction_feature is None or interaction_feature in cover_fractions
            ) and not self.places.keys().isdisjoint(cover_fractions):
                shapley_args = tuple(cover_fractions.values()), (
                    None
                    if interaction_feature is None
                    else list(cover_fractions).index(interaction_feature)
                )
                table, pattern_indices = self._lookup(shapley_args, mismatch_bits)
                for feature, contributions in zip(
                    cover_fractions,
                    (leaf_value * table).take(pattern_indices, axis=1),
                    strict=True,
                ):
                    if feature in self.places:
                        totals[self.places[feature]] += contributions
        return totals

    def _lookup(
        self, shapley_args: tuple, mismatch_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_features = len(shapley_args[0])
        if n_features > _MAX_TABULATED_SPLITS:
            patterns, pattern_indices = np.unique(mismatch_bits, return_inverse=True)
            return (
                self._shapley_table(*shapley_args, patterns.astype(np.int64)),
                pattern_indices,
            )
        return (
            self._shapley_table(*shapley_args, np.arange(1 << n_features)),
            mismatch_bits,
        )

    def _shapley_table(
        self,
        cover_fractions: tuple[float, ...],
        interaction_index: int | None,
        patterns: np.ndarray,
    ) -> np.ndarray:
        """Compute each path feature's contribution for a leaf value of 1, per mismatch pattern.

        If each other feature is in the coalition with probability t, the probability of reaching the leaf is
        a polynomial in t. Shapley weighting averages it over t, which Gauss-Legendre quadrature does exactly.
        """
        n_features = len(cover_fractions)
        if n_features not in self._quadratures:
            points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
            self._quadratures[n_features] = (points + 1) / 2, weights / 2
        t, weights = self._quadratures[n_features]
        baseline_probs = np.array(cover_fractions)[:, None]
        effect = 1 - (patterns >> np.arange(n_features)[:, None] & 1) - baseline_probs
        pass_probs = baseline_probs[..., None] + effect[..., None] * t
        leave_one_out_probs = pass_probs.prod(axis=0) / pass_probs
        if interaction_index is None:
            return effect * (leave_one_out_probs @ weights)
        table = (
            effect
            * effect[interaction_index]
            / 2
            * ((leave_one_out_probs / pass_probs[interaction_index]) @ weights)
        )
        table[interaction_index] = 0
        return table
