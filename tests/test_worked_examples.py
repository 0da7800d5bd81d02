"""Test reports on small synthetic datasets against hand-calculated results."""

import math

import pytest

from creditloom.catalog import JOBS
from creditloom.models.tree_walk import Node
from creditloom.models.trees import TreeEnsemble
from creditloom.operators import (
    attribution,
    categories,
    checks,
    correlation,
    encoding,
    history,
    profile,
)
from creditloom.operators.joins import coverage_matrix
from creditloom.sources import deliveries
from creditloom.sources.schemas import SCHEMAS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def applicants(table):
    return table(
        "sk_id_curr BIGINT, target INT, name_income_type STRING, amt_credit DOUBLE",
        (1, 0, "wage", 10.0),
        (2, 1, "wage", 30.0),
        (3, 0, "pension", 20.0),
        (4, 1, None, math.nan),
    )


def test_shares_and_default_rates_skip_null_categories(applicants):
    shares_df = categories.value_counts(applicants, ["name_income_type"]).drop(
        "column_name"
    )
    assert collect_sorted_rows(shares_df) == [
        ("pension", 1, pytest.approx(100 / 3)),
        ("wage", 2, pytest.approx(200 / 3)),
    ]
    rates_df = categories.target_rate(applicants, ["name_income_type"]).drop(
        "segment_column"
    )
    assert collect_sorted_rows(rates_df) == [
        ("pension", 1, 0, 0, 2),
        ("wage", 2, 1, 50, 1),
    ]


def test_overviews_count_nan_as_missing(applicants):
    assert collect_sorted_rows(
        profile.table_overview(applicants).select("column_no", "n_rows", "n_present")
    ) == [
        (1, 4, 4),
        (2, 4, 4),
        (3, 4, 3),
        (4, 4, 3),
    ]
    (overview,) = collect_sorted_rows(profile.missingness_overview(applicants))
    assert overview == pytest.approx(
        (4, 2, 2, 12.5, math.sqrt(4 * 12.5**2 / 3), 0, 0, 12.5, 25, 25)
    )


def test_target_correlation_skips_missing_values(applicants):
    assert collect_sorted_rows(correlation.target_correlation(applicants)) == [
        ("amt_credit", pytest.approx(math.sqrt(3) / 2), 2),
        ("sk_id_curr", pytest.approx(1 / math.sqrt(5)), 3),
        ("target", 1, 1),
    ]


def test_one_hot_encoding_imputes_nulls_with_mode(applicants):
    indicators_df = encoding.one_hot_encode_sparse(
        applicants, applicants, ["name_income_type"]
    )
    assert collect_sorted_rows(
        indicators_df.select("sk_id_curr", "indicator_name")
    ) == [
        (1, "name_income_type_wage"),
        (2, "name_income_type_wage"),
        (3, "name_income_type_pension"),
        (4, "name_income_type_wage"),
    ]


def test_card_features_fanout_and_coverage(table, applicants):
    snapshots = (
        (1, 7, -1, 10.0, 0),
        (1, 7, -2, math.inf, 6),
        (1, 8, -1, 50.0, None),
        (9, None, -1, None, None),
    )
    cards_df = table(SCHEMAS["credit_card_balance"], *snapshots)
    assert collect_sorted_rows(history.card_features(cards_df)) == [
        (1, 2, 30, 50, 3, 6),
        (9, 0, None, None, None, None),
    ]
    assert collect_sorted_rows(checks.key_fanout(cards_df)) == [(4, 2, 2, 3)]
    assert collect_sorted_rows(
        coverage_matrix({"known": applicants}, {"cards": cards_df})
    ) == [("known", "cards", 4, 1, 25)]


def test_single_mismatched_value_widens_inferred_csv_type(table):
    csv_lines = ["a,b,c,d", "1,1,1,NA", "2,2.5,x,", "cut"]
    lines_df = table(
        SCHEMAS["bureau_csv"],
        *(("f", line_no, line) for line_no, line in enumerate(csv_lines, 1))
    )
    types_df = deliveries.infer_column_types(lines_df).select(
        "column_name", "n_whole", "inferred_type"
    )
    assert collect_sorted_rows(types_df) == [
        ("a", 2, "bigint"),
        ("b", 1, "double"),
        ("c", 1, "string"),
        ("d", 0, "double"),
    ]


def test_attributions_are_summarized_by_value_and_interacting_feature(table):
    attributions_df = table(
        "x STRING, y STRING, attributions ARRAY<DOUBLE>",
        ("low", "p", [-1.0, 0.5]),
        ("low", "q", [-3.0, 0.5]),
        ("high", "q", [2.0, -0.5]),
    )
    explanation = attribution.Explanation(attributions_df, ["x", "y"], 0.0)
    groups = {"x": "x", "y": "y"}
    assert collect_sorted_rows(
        attribution.attribution_summary(explanation, groups, k=1)
    ) == [
        ("x", "high", 1, 1, 2, 2, 2),
        ("x", "low", 1, 2, -2, -3, -1),
    ]
    assert collect_sorted_rows(
        attribution.attribution_dependence(explanation, groups, {"x": "y"})
    ) == [
        ("x", "high", "q", "y", 1, 2),
        ("x", "low", "p", "y", 1, -1),
        ("x", "low", "q", "y", 1, -3),
    ]


def test_debt_is_summed_per_applicant_before_averaging(
    spark, table, applicants, tmp_path
):
    credits = [(1, 100.0, 50.0), (1, 300.0, 50.0), (2, 10.0, 7.5), (9, 5.0, 5.0)]
    bureau_df = table(
        SCHEMAS["bureau"],
        *(
            (key, 1, *[None] * 5, total, debt, None, None)
            for key, total, debt in credits
        )
    )
    bureau_df.write.parquet(str(tmp_path / "bureau.parquet"))
    applicants.write.parquet(str(tmp_path / "application_train.parquet"))
    report_df = JOBS["default_and_debt_by_income"](spark, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        ("pension", 1, 0, 0, 0, None),
        ("wage", 2, 50, 2, 107.5, 0.5),
    ]


def test_risk_bands_and_gender_parity_for_single_split_model(
    spark, applicants, tmp_path
):
    """The model predicts a 10% default probability for amt_credit <= 20, and 50% for larger or missing values."""
    split = Node(0, "amt_credit", 20.0, None, False, 1, 2, 1.0, 2)
    paths = {
        "model_dir": str(tmp_path / "model"),
        "features_dir": str(tmp_path / "application_train.parquet"),
    }
    tree = [split, Node(1, leaf_value=-math.log(9)), Node(2, leaf_value=0.0)]
    TreeEnsemble("m", [tree]).save(spark, paths["model_dir"])
    gender_expr = "elt(int(sk_id_curr), 'F', 'F', 'M', 'XNA') AS code_gender"
    applicants.fillna(40.0).selectExpr("*", gender_expr).write.parquet(
        paths["features_dir"]
    )

    assert collect_sorted_rows(
        JOBS["risk_band_default_rates"](spark, str(tmp_path), **paths)
    ) == [
        ("High Risk", 2, 2, 100, 50, 70),
        ("Low Risk", 2, 0, 0, pytest.approx(10), 30),
    ]
    assert collect_sorted_rows(
        JOBS["audit_gender_fairness"](spark, str(tmp_path), **paths).filter(
            "threshold_pct IN (5, 50)"
        )
    ) == [
        ("F", 5, 2, 0, 0, 100, 0, None),
        ("F", 50, 2, 1, 50, 0, 0, 0.5),
        ("M", 5, 1, 0, 0, 100, None, None),
        ("M", 50, 1, 1, 100, 0, None, 1),
    ]
