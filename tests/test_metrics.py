import math

import numpy as np
import pyarrow as pa
import pytest

from creditloom.operators import ranking
from creditloom.plans.evaluation import jobs
from creditloom.plans.inputs import load_saved_model
from creditloom.sources.tables import load
from tests.support import pairwise_auc, collect_sorted_rows

SCORED_SCHEMA = "target INT, probability DOUBLE"


@pytest.fixture(scope="module")
def four(table):
    return table(SCORED_SCHEMA, (0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9))


def test_auc_matches_pairwise_reference(spark):
    rng, n = np.random.default_rng(4), 900
    groups = rng.choice(["hot", "warm", None], n, p=[0.8, 0.15, 0.05])
    labels = rng.integers(0, 2, n)
    scores = np.where(rng.random(n) < 0.35, 0.5, rng.normal(labels, 2).round(2))
    df = spark.createDataFrame(
        pa.table({"g": groups, "target": labels, "probability": scores})
    )
    actual = ranking.roc_auc(df, ["g"]).collect()
    assert len(actual) == 3
    for group, n_rows, n_defaults, auc in actual:
        mask = groups == group
        assert (n_rows, n_defaults) == (mask.sum(), labels[mask].sum())
        assert auc == pytest.approx(pairwise_auc(labels[mask], scores[mask]), rel=1e-12)


def test_auc_requires_both_classes_and_skips_missing_scores(table, four):
    assert collect_sorted_rows(
        ranking.roc_auc(four.union(table(SCORED_SCHEMA, (0, math.nan), (1, None))))
    ) == [(4, 2, 0.875)]
    assert collect_sorted_rows(ranking.roc_auc(four.where("target = 1"))) == [
        (2, 2, None)
    ]
    assert collect_sorted_rows(ranking.roc_auc(table(SCORED_SCHEMA))) == [(0, 0, None)]


def test_auc_is_exact_across_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    scored = session.range(600).selectExpr(
        "id % 2 AS g", "int(id % 7 < 2) AS target", "sin(id) AS probability"
    )
    expected = {
        g: pairwise_auc(group_pdf.target, group_pdf.probability)
        for g, group_pdf in scored.toPandas().groupby("g")
    }
    assert dict(
        ranking.roc_auc(scored, ["g"]).select("g", "auc").collect()
    ) == pytest.approx(expected, rel=1e-12)


def test_approx_auc_refines_bins_for_clustered_scores(spark, monkeypatch):
    monkeypatch.delattr(ranking, "roc_auc")
    score_expr = "CASE id % 3 WHEN 0 THEN id * 1e-15 WHEN 1 THEN id * 1e-7 ELSE 5 END AS log_odds"
    scored = spark.range(1000).selectExpr(
        "int(id >= 900 OR id % 17 = 0) AS target", score_expr
    )
    exact = pairwise_auc(*zip(*scored.collect()))
    assert collect_sorted_rows(ranking.approx_roc_auc(scored)) == [
        (1000, 153, pytest.approx(exact, abs=0.001))
    ]


def test_approx_auc_is_within_tolerance_for_saved_model(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact = (
        jobs.model_auc_by_segment(spark, data_dir)
        .where("segment_column = 'all'")
        .first()
    )
    assert tuple(jobs.approx_model_auc(spark, data_dir).first()) == pytest.approx(
        exact[2:], abs=0.001
    )


def test_histogram_auc_bounds_are_tight_for_each_round(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    model = load_saved_model(spark, data_dir, "intake")
    applications = load(spark, data_dir, "application_train")
    exact = dict(model.auc_by_round(applications, [1, 40, 90]).collect())
    bounds = ranking.roc_auc_bounds(
        model.score_by_round(applications, ["target"], list(exact)), ["round_no"]
    ).collect()
    assert sorted(row.round_no for row in bounds) == [1, 40, 90]
    assert all(
        row.min_auc <= exact[row.round_no] <= row.max_auc < row.min_auc + 0.01
        for row in bounds
    )


def test_roc_curve_keeps_endpoints_and_corners(table):
    scored = table(
        SCORED_SCHEMA, *zip([1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.75, 0.25, 0.2, 0.1])
    )
    curve = ranking.roc_curve(scored)
    assert collect_sorted_rows(curve) == [
        (0, 0, None, 0, 0),
        (0, 1, 0.9, 0, 1 / 3),
        (0, 3, 0.75, 0, 1),
        (3, 3, 0.1, 1, 1),
    ]
    full_curve = ranking.roc_curve(scored, drop_intermediate=False)
    assert full_curve.count() == 7
    assert collect_sorted_rows(ranking.nearest_roc_points(full_curve, [50])) == [
        (50, 0.75, 0, 1)
    ]
    assert collect_sorted_rows(
        ranking.roc_curve(scored.where("probability = 0.1"))
    ) == [(0, 0, None, 0, None), (1, 0, 0.1, 1, None)]


def test_early_stopping_picks_earliest_best_round_within_patience(table):
    aucs = table("round_no INT, auc DOUBLE", *enumerate([0.6, 0.7, 0.7, 0.65, 0.9], 1))
    assert [
        row[2] for row in collect_sorted_rows(ranking.early_stopping(aucs, patience=2))
    ] == [1, 2, 2, 2]
    assert [
        row[2] for row in collect_sorted_rows(ranking.early_stopping(aucs, patience=3))
    ] == [1, 2, 2, 2, 5]


def test_model_report_computes_lift_over_baseline_auc(four):
    scored = four.selectExpr(
        "*", "'m' AS model_name", "explode(array('train', 'test')) AS split_name"
    )
    assert collect_sorted_rows(ranking.model_report(scored, 0.5)) == [
        ("m", 4, 4, 0.875, 0.875, 0.375, 75)
    ]
