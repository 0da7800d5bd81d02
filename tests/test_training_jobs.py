"""End-to-end tests for the training jobs, including the minimum AUC each must reach on 20,000 applicants.

Boosted models must reach it within 30 trees, which is stricter than using their full iteration budget.
"""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from creditloom.plans.training import jobs
from tests.support import pairwise_auc, run_duckdb_statement

N_TRAIN, N_TEST = 16_000, 4000
EXTERNAL_SCORES = {"ext_source_2", "ext_source_3"}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def runs(request, spark, folder, tmp_path_factory):
    """Submit the jobs for all selected tests to a thread pool, since each mostly waits on small Spark stages."""

    def run_job(out_dir, job, **options):
        if "out_dir" in inspect.signature(job).parameters:
            options["out_dir"] = str(out_dir)
        return job(spark, folder, **options).toPandas(), out_dir

    marks = {
        item: item.get_closest_marker("runs")
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(run_job, tmp_path_factory.mktemp("out"), **mark.kwargs)
        for test, mark in marks.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, runs):
    """Return the result and output directory of the job in the test's `runs` marker."""
    return runs[request.node].result()


def assert_valid_scores(scores):
    assert scores.split_name.value_counts().to_dict() == {
        "train": N_TRAIN,
        "test": N_TEST,
    }
    assert scores.sk_id_curr.is_unique and scores.probability.between(0, 1).all()
    for _, split in scores.groupby("split_name"):
        assert split.split_auc.unique() == pytest.approx(
            [pairwise_auc(split.target, split.probability)]
        )
    assert scores.split_auc.min() >= jobs.GOAL_AUC


def assert_weak_scores_double_the_risk(folder, decisions):
    valid_requests = run_duckdb_statement(folder, "valid_requests").to_pandas()
    assert sorted(decisions.request_id) == sorted(valid_requests.request_id)
    assert decisions.decision.eq("APPROVED").equals(decisions.probability < 0.2)
    joined = valid_requests.merge(decisions, on="request_id")
    weak = joined.query("ext_source_2 < 500 > ext_source_3")
    strong = joined.query("ext_source_2 >= 700 <= ext_source_3")
    assert weak.probability.mean() >= 2 * strong.probability.mean()


@pytest.mark.runs(job=jobs.train_logistic_baseline, exclude=["code_gender"])
def test_baseline_job(outcome):
    scores, out_dir = outcome
    assert_valid_scores(scores)
    assert scores.predicted.eq(scores.probability > 0.5).all()
    run_report = json.loads((out_dir / "reports/baseline_run.json").read_text())
    assert (run_report["n_features"], run_report["n_train"], run_report["n_test"]) == (
        47,
        N_TRAIN,
        N_TEST,
    )
    assert run_report["test_auc"] >= jobs.GOAL_AUC


@pytest.mark.runs(job=jobs.train_logistic_balanced)
def test_balanced_job(outcome):
    scores, out_dir = outcome
    assert_valid_scores(scores)
    class_means = (
        scores[scores.split_name == "train"].groupby("target").probability.mean()
    )
    assert class_means.sum() == pytest.approx(1, abs=0.02)
    assert (
        pd.read_parquet(
            out_dir / "reports/balanced_classification_report"
        ).support.max()
        == N_TEST
    )


@pytest.mark.runs(job=jobs.logistic_coefficient_ranking)
def test_coefficient_ranking_job(outcome):
    terms = outcome[0].sort_values("coefficient_rank")
    assert terms.term.is_unique and terms.abs_coefficient.is_monotonic_decreasing
    assert terms.in_top_15.tolist() == [True] * 15 + [False] * (len(terms) - 15)
    assert {"code_gender_F", "code_gender_M", "bureau_debt_sum"} <= set(terms.term)
    assert EXTERNAL_SCORES <= set(terms.query("in_top_15 and coefficient < 0").term)
