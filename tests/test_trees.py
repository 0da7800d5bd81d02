"""Test scores and attributions against reference implementations, using random trees and edge-case rows."""

import itertools
import math
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from creditloom.errors import DataCheckError, ModelNotFoundError, TooLargeError
from creditloom.models import tree_walk, trees
from creditloom.models.tree_walk import Explainer, Node, FeatureBatch
from creditloom.models.trees import TreeEnsemble
from creditloom.operators import attribution
from tests.support import collect_sorted_rows

SCHEMA = "sk_id_curr INT, a DOUBLE, b BIGINT, c DOUBLE, kind STRING"
ROWS = [
    (1, 0.0, 1, 2.0, "x"),
    (2, 1.0, None, math.nan, "X"),
    (3, math.inf, 2, -math.inf, None),
    (4, None, -(2**62), 0.5, ""),
    (5, 2.5, 3, 1.0, "协"),
]


def generate_random_tree(rng, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_no = len(nodes)
        nodes.append(
            Node(node_no, cover=rng.randint(1, 50), leaf_value=rng.uniform(-1, 1))
        )
        if remaining_depth and rng.random() < 0.85:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            feature = rng.choice(["a", "b", "c", "kind", "absent"])
            split_kwargs = (
                {"categories": rng.sample(["x", "", "协"], 2)}
                if feature == "kind"
                else {}
            )
            nodes[node_no] = Node(
                node_no,
                feature,
                **(split_kwargs or {"threshold": float(rng.randint(0, 2))}),
                missing_left=rng.random() < 0.5,
                left_no=left.node_no,
                right_no=right.node_no,
                gain=1.0,
                cover=left.cover + right.cover,
            )
        return nodes[node_no]

    build_subtree(max_depth)
    return nodes


def make_value_function(model, row):
    """Return a cached function mapping a subset of the row's known features to the expected log-odds."""

    def expected_value(tree, node, subset):
        if node.feature is None:
            return node.leaf_value
        left = tree[node.left_no]
        right = tree[node.right_no]
        value = row.get(node.feature)
        if node.feature not in subset:
            return (
                sum(
                    child.cover * expected_value(tree, child, subset)
                    for child in (left, right)
                )
                / node.cover
            )
        if isinstance(value, str):
            goes_left = value in node.categories
        else:
            goes_left = (
                node.missing_left
                if value is None or not math.isfinite(value)
                else value <= node.threshold
            )
        return expected_value(tree, left if goes_left else right, subset)

    return cache(
        lambda subset: sum(
            expected_value(tree, tree[0], subset) for tree in model.trees
        )
    )


def exact_shapley_value(value_fn, features, feature):
    others = [name for name in features if name != feature]
    return sum(
        (value_fn(frozenset([*subset, feature])) - value_fn(frozenset(subset)))
        / math.comb(len(others), size)
        / len(features)
        for size in range(len(features))
        for subset in itertools.combinations(others, size)
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(5)
    return TreeEnsemble(
        "random", [generate_random_tree(rng, depth) for depth in (0, 1, 3, 5, 5, 10)]
    )


def test_scores_and_attributions_match_reference(table, model):
    df = table(SCHEMA, *ROWS)
    assert max(map(len, model.trees)) > 256
    for row in model.explain(df, df.columns).table.collect():
        value_fn = make_value_function(model, row.asDict())
        assert model.base_value == pytest.approx(value_fn(frozenset()))
        assert row.log_odds == pytest.approx(value_fn(frozenset(model.features)))
        assert row.probability == pytest.approx(1 / (1 + math.exp(-row.log_odds)))
        assert row.attributions == pytest.approx(
            [exact_shapley_value(value_fn, model.features, f) for f in model.features],
            abs=1e-12,
        )


def test_attributions_are_exact_for_paths_with_many_features(table):
    names, nodes = [f"f{i}" for i in range(10)], []
    for i, name in enumerate(names):
        nodes.append(
            Node(2 * i, name, 0.0, None, False, 2 * i + 1, 2 * i + 2, 1.0, 11 - i)
        )
        nodes.append(Node(2 * i + 1, leaf_value=i / 7))
    chain_model = TreeEnsemble("chain", [[*nodes, Node(20, leaf_value=-3.0)]])
    df = table(
        ", ".join(f"{name} INT" for name in names),
        [1] * 10,
        [0] + [1] * 9,
        [1] * 8 + [0, 0],
    )
    for row in chain_model.explain(df, names).table.collect():
        value_fn = make_value_function(chain_model, row.asDict())
        assert row.attributions == pytest.approx(
            [exact_shapley_value(value_fn, names, name) for name in names], abs=1e-12
        )


def test_interactions_match_reference(table, model):
    df = table(SCHEMA, *ROWS)
    value_fns = [make_value_function(model, row.asDict()) for row in df.collect()]
    others = [name for name in model.features if name != "a"]

    def interaction_with_a(value_fn, partner):
        return (
            exact_shapley_value(
                lambda subset: value_fn(subset | {"a"}) - value_fn(subset),
                others,
                partner,
            )
            / 2
        )

    expected = {
        partner: np.mean([abs(interaction_with_a(fn, partner)) for fn in value_fns])
        for partner in others
    }
    interactions_df = model.interactions(df, ["a", "unused"])
    assert dict(
        interactions_df.filter("feature = 'a'").drop("feature").collect()
    ) == pytest.approx(expected | {"a": 0})
    strongest_df = attribution.find_strongest_interactions(interactions_df).select(
        "feature", "partner"
    )
    assert collect_sorted_rows(strongest_df) == [
        ("a", max(expected, key=expected.get)),
        ("unused", None),
    ]


def test_subsequent_batches_do_not_recompute_leaf_paths(model, monkeypatch):
    shallow_model = model.cut(5)
    names = ["a", "b", "c"]
    explainer = Explainer(shallow_model.trees, shallow_model.features)
    explainer.attributions(FeatureBatch(1, {}))
    monkeypatch.setattr(tree_walk, "_paths", None)
    values = list(itertools.product([None, 0.0, 1.0, 2.0, 3.0], repeat=3))
    batch = FeatureBatch(
        len(values),
        dict(zip(names, map(pa.array, zip(*values, strict=True)), strict=True)),
    )
    for row, actual in zip(values, explainer.attributions(batch).T, strict=True):
        value_fn = make_value_function(
            shallow_model, dict(zip(names, row, strict=True))
        )
        assert actual == pytest.approx(
            [
                exact_shapley_value(value_fn, shallow_model.features, f)
                for f in shallow_model.features
            ],
            abs=1e-12,
        )


@pytest.mark.parametrize("wanted", [[], ["b", "kind"]])
def test_feature_subset_attributions_match_full_explanation(table, model, wanted):
    df = table(SCHEMA, *ROWS)
    explanation = model.explain(
        df, explainer=model.explainer(["unused", *reversed(wanted)])
    )
    assert explanation.features == wanted
    all_rows = collect_sorted_rows(model.explain(df).long("sk_id_curr", "log_odds"))
    assert collect_sorted_rows(explanation.long("sk_id_curr", "log_odds")) == [
        row for row in all_rows if row[2] in wanted
    ]


def test_per_round_scores_match_truncated_model(table, model):
    df = table(SCHEMA, *ROWS)
    third_round_df = model.score_by_round(df).filter("round_no = 3").drop("round_no")
    assert collect_sorted_rows(third_round_df) == collect_sorted_rows(
        model.cut(3).score(df).drop("probability")
    )


def test_model_without_splits_scores_every_row(table, model):
    constant_model = model.cut(1)
    df = table(SCHEMA, *ROWS)
    assert [
        row.log_odds for row in constant_model.score(df, keep=[]).collect()
    ] == pytest.approx([constant_model.base_value] * 5)
    summary = attribution.summarize_row_attributions(constant_model.explain(df)).first()
    assert (summary.risk_up, summary.risk_down, summary.top_feature) == (0, 0, None)


@pytest.mark.parametrize(("n_steps", "last"), [(3, "other features"), (4, "c")])
def test_waterfall_groups_remaining_features_at_step_limit(table, n_steps, last):
    explanation = attribution.Explanation(
        table("attributions ARRAY<DOUBLE>", [[2.0, -2.0, 0.5]]), ["a", "b", "c"], 1.0
    )
    steps_df = attribution.explain_rows(explanation, n_steps)
    assert collect_sorted_rows(steps_df) == [
        (1, "a", 2, 3),
        (2, "b", -2, 1),
        (3, last, 0.5, 1.5),
    ]


def test_from_table_validates_model(spark, model, monkeypatch):
    model_df = model.to_table(spark)
    assert TreeEnsemble.from_table(model_df, "random") == model
    with pytest.raises(ModelNotFoundError, match="other"):
        TreeEnsemble.from_table(model_df, "other")
    with pytest.raises(DataCheckError):
        TreeEnsemble.from_table(model_df.filter("round_no != 2"), "random")
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 10)
    with pytest.raises(TooLargeError):
        TreeEnsemble.from_table(model_df, "random")


@pytest.mark.parametrize("row", ROWS)
def test_scores_with_fixed_feature_values_match_full_model(table, model, row):
    df = table(SCHEMA, row)
    pruned_model = model.given({"a": row[1], "c": row[3], "kind": row[4]})
    assert set(pruned_model.features) <= {"b", "absent"}
    assert collect_sorted_rows(pruned_model.score(df)) == collect_sorted_rows(
        model.score(df)
    )
