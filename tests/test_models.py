"""Test model fitting on small synthetic datasets against NumPy references and MLlib predictions."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from creditloom.models.tree_walk import Node
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.columns import nullify_non_finite
from creditloom.operators.ranking import roc_auc_from_counts
from creditloom.operators.sampling import held_out_rows, training_rows
from creditloom.plans.training.jobs import tune_boosted_model


@pytest.fixture(scope="module")
def applicants():
    """Generate applicants whose default risk falls with rating and rises for two job categories and missing debt."""
    rng, n = np.random.default_rng(6), 3000
    rating = rng.random(n)
    job = rng.choice(["a", "B", "", "it's", None], n)
    debt = np.where(
        rng.random(n) < 0.3,
        rng.choice([math.nan, math.inf], n),
        rng.lognormal(12, 1, n),
    )
    log_odds = (
        -1.5 - 4 * rating + 1.5 * np.isin(job, ["B", "it's"]) + 1.5 * ~np.isfinite(debt)
    )
    return pd.DataFrame(
        {
            "sk_id_curr": np.arange(n),
            "target": (rng.logistic(size=n) < log_odds).astype("int32"),
            "split_name": np.where(np.arange(n) < 2000, "train", "test"),
            "rating": rating,
            "debt": debt,
            "constant": 0.1,
            "empty": math.nan,
            "job": np.where(np.arange(n) >= 2990, "unseen", job),
        }
    )


@pytest.fixture(scope="module")
def split(spark, applicants):
    return spark.createDataFrame(pa.table(applicants)).coalesce(2)


def probabilities(model, df):
    return model.score(df).toPandas().sort_values("sk_id_curr").probability.to_numpy()


def reference_logistic_probabilities(design_matrix, labels, weights):
    """Fit an L2-regularized logistic regression and return the predicted probability for each row.

    Minimizes weighted log loss plus half the sum of squared coefficients, excluding the intercept.
    """
    x = np.column_stack([np.ones(len(design_matrix)), design_matrix]).astype(float)
    beta = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - labels)) + penalty @ beta
        beta -= np.linalg.solve(x.T * (weights * p * (1 - p)) @ x + penalty, gradient)
    return p


def reference_early_stopping(aucs, patience):
    """Apply early stopping sequentially and return the best round (1-based)."""
    best_index = 0
    for index, auc in enumerate(aucs):
        if index - best_index > patience:
            break
        best_index = index if auc > aucs[best_index] else best_index
    return best_index + 1


@pytest.fixture(scope="module")
def stumps():
    """Build an ensemble of 40 random decision stumps on rating, most of them predictive.

    Early rounds produce large groups of tied scores.
    """
    rng = np.random.default_rng(3)
    trees = [
        [
            Node(0, "rating", threshold, None, True, 1, 2),
            Node(1, leaf_value=leaf_value),
            Node(2, leaf_value=-leaf_value),
        ]
        for threshold, leaf_value in zip(
            rng.random(40), rng.normal(0.1, 0.2, 40), strict=True
        )
    ]
    return TreeEnsemble("stumps", trees)


def test_aggregated_counts_give_auc_by_round_without_exploding_rows(spark, stumps):
    """Cover a single task that reads more batches than it buffers, with some null and non-binary labels."""
    df = spark.range(0, 90_000, 1, 1).selectExpr(
        "id % 1000 / 1000 AS rating",
        "CASE id % 97 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE int(id % 1000 < pmod(hash(id), 700)) END AS target",
    )
    rounds = [1, 2, 17, 40]
    exact = dict(stumps.auc_by_round(df, rounds).collect())
    counts = stumps.tally_by_round(df, rounds, None, 0.5)
    assert counts.count() < 200
    assert (
        dict(
            roc_auc_from_counts(counts, ["round_no"])
            .select("round_no", "auc")
            .collect()
        )
        == exact
    )
    bounds = roc_auc_from_counts(
        stumps.tally_by_round(df, rounds, 0.3, 0.5), ["round_no"]
    ).collect()
    assert (
        sorted(
            row.round_no
            for row in bounds
            if row.min_auc <= exact[row.round_no] <= row.max_auc
        )
        == rounds
    )
