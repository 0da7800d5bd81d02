import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.catalog import JOBS
from creditloom.operators import (
    correlation,
    ordering,
    pair_moments,
    quantiles,
    screening,
)
from creditloom.operators.categories import class_balance
from creditloom.operators.distributions import box_stats, histogram
from creditloom.operators.profile import describe, missing_summary
from creditloom.sources.schemas import LOAN_KEYS
from tests.support import collect_sorted_rows

PROBABILITIES = (0, 0.25, 0.3, 0.5, 0.999, 1)


@pytest.mark.parametrize(
    ("small_cell", "cells_per_scan"), [(50_000, 4096), (20, 16), (0, 4096)]
)
def test_quantiles_are_exact_regardless_of_scan_count(
    spark, monkeypatch, small_cell, cells_per_scan
):
    monkeypatch.setattr(quantiles, "SMALL_CELL", small_cell)
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", cells_per_scan)
    rng, n = np.random.default_rng(1), 2000
    series = {
        "smooth": rng.normal(size=n),
        "piled_up": np.where(rng.random(n) < 0.4, 0.5, rng.random(n)),
        "heavy_tail": rng.lognormal(0, 4, n),
        "close_ids": 2.0**52 + rng.integers(0, 500, n),
        "extremes": rng.choice([-1.7e308, -0.0, 0.0, 5e-324, 1.7e308], n),
        "gaps": rng.choice([math.nan, math.inf, -math.inf, 1, 2, 3], n),
    }
    summaries = quantiles.summarize_columns(
        spark.createDataFrame(pa.table(series)), list(series), PROBABILITIES
    )
    for name, values in series.items():
        finite_values = values[np.isfinite(values)]
        assert summaries[name].n_values == len(finite_values)
        assert summaries[name].quantiles == pytest.approx(
            np.quantile(finite_values, PROBABILITIES), rel=1e-15, abs=1e-300
        )


def test_describe_handles_all_missing_single_value_and_constant_columns(table):
    df = table(
        "none DOUBLE, one DOUBLE, same DOUBLE",
        (None, 7.0, 0.1),
        (math.nan, None, 0.1),
        (None, None, 0.1),
    )
    assert collect_sorted_rows(describe(df)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 7, None, *[7] * 5),
        ("same", 3, 0.1, 0, *[0.1] * 5),
    ]
    assert [
        row[0] for row in collect_sorted_rows(missing_summary(df, only_missing=False))
    ] == ["none", "one", "same"]


def test_running_totals_span_partition_boundaries(spark):
    df = spark.range(500).selectExpr(
        "IF(id < 400, 'hot', 'cold') AS g", "(id * 37) % 500 AS place", "id AS x"
    )
    actual = (
        ordering.add_running_totals(df, ["x"], order=["place"], by=["g"])
        .toPandas()
        .sort_values(["g", "place"])
    )
    grouped_x = actual.groupby("g").x
    assert actual.running_x.tolist() == grouped_x.cumsum().tolist()
    assert actual.total_x.tolist() == grouped_x.transform("sum").tolist()
    assert actual.next_x.fillna(-1).tolist() == grouped_x.shift(-1).fillna(-1).tolist()


def test_row_selection_is_independent_of_input_order(table):
    df = table("id INT, x INT", (3, 5), (1, None), (4, 9), (2, 5))
    assert [row.id for row in ordering.top_k(df, "x", "id", 2).collect()] == [4, 2]
    assert [row.id for row in ordering.top_k(df, "x", "id").collect()] == [4, 2, 3, 1]
    assert [row.id for row in ordering.preview(df, "id", 2, offset=1).collect()] == [
        2,
        3,
    ]
    assert collect_sorted_rows(
        ordering.get_rows_at_positions(df, "id", [0, 3, 42])
    ) == [(0, 1, None), (3, 4, 9)]


def test_class_proportions_sum_to_one_per_group(table):
    df = table("part STRING, target INT", ("a", 0), ("a", 1), ("a", None), ("b", 0))
    assert collect_sorted_rows(class_balance(df, by=["part"])) == [
        ("a", 0, 1, 0.5, 50),
        ("a", 1, 1, 0.5, 50),
        ("b", 0, 1, 1, 100),
    ]


def test_histogram_includes_maximum_and_widens_range_for_constant_column(table):
    df = table(
        "x INT, same INT, none INT", (0, 3, None), (5, 3, None), (10, None, None)
    )
    assert collect_sorted_rows(histogram(df, df.columns, bins=2)) == [
        ("same", 0, 2.5, 3, 0),
        ("same", 1, 3, 3.5, 2),
        ("x", 0, 0, 5, 1),
        ("x", 1, 5, 10, 2),
    ]


def test_histogram_match_edges_bins_boundary_values_by_reported_edges(table):
    values = [0.1 + i * (0.8 - 0.1) / 50 for i in range(50)] + [0.8]
    counts = histogram(
        table("x DOUBLE", *([value] for value in values)),
        ["x"],
        bins=50,
        match_edges=True,
    )
    assert [row[-1] for row in collect_sorted_rows(counts)] == [1] * 49 + [2]


def test_box_plot_whiskers_include_fence_values_and_are_clamped_to_quartiles(table):
    values = {0: [-1, 2, 3, 4, 8], 1: [0, 0, 0, 100]}
    df = table(
        "target INT, x INT",
        (2, None),
        *((label, x) for label, xs in values.items() for x in xs),
    )
    assert collect_sorted_rows(box_stats(df, ["x"])) == [
        ("x", 0, 5, 2, 3, 4, -1, 4, 1),
        ("x", 1, 4, 0, 0, 25, 0, 25, 1),
    ]


@pytest.fixture(scope="module")
def awkward_columns():
    rng, n = np.random.default_rng(2), 600
    base = rng.normal(size=n).round(3)
    is_even_row = np.arange(n) % 2 == 0
    return pd.DataFrame(
        {
            "base": base,
            "far_from_zero": np.round(base * 64 + rng.normal(size=n) * 30) + 1e9,
            "half_present": np.where(is_even_row, np.nan, base + rng.normal(size=n)),
            "constant_on_that_half": np.where(is_even_row, rng.normal(size=n), 0.1),
            "huge_elsewhere": np.where(is_even_row, 1e12, base + rng.normal(size=n)),
            "constant": 0.3,
            "single": [1.0] + [np.nan] * (n - 1),
            "empty": np.nan,
        }
    )


def test_correlations_use_pairwise_complete_rows(spark, awkward_columns):
    matrix = correlation.correlation_matrix(
        spark.createDataFrame(pa.table(awkward_columns)).repartition(5)
    ).collect()
    assert len(matrix) == 64
    for a, b, n_pairs, actual in matrix:
        pair = awkward_columns[[a, b]].dropna().to_numpy()
        has_variance = len(pair) > 1 and np.ptp(pair, axis=0).all()
        assert n_pairs == len(pair)
        assert actual == (
            pytest.approx(np.corrcoef((pair - pair[0]).T)[0, 1], abs=1e-9)
            if has_variance
            else None
        ), (a, b)


def test_correlations_are_independent_of_partitioning_and_fan_in(
    spark, awkward_columns
):
    df = spark.createDataFrame(pa.table(awkward_columns))
    expected = sorted(correlation.pair_correlations(df.coalesce(1)).collect())
    merged = sorted(
        correlation.pair_correlations(df.repartition(7), fan_in=2).collect()
    )
    assert [row[:3] for row in merged] == [row[:3] for row in expected]
    assert [row.correlation for row in merged] == pytest.approx(
        [row.correlation for row in expected], abs=1e-8
    )


def test_moments_are_independent_of_batch_boundaries(awkward_columns):
    values = awkward_columns.to_numpy().T
    expected = pair_moments.compute_batch_moments(values)
    merged = pair_moments.merge(
        pair_moments.compute_batch_moments(values[:, :1]),
        pair_moments.compute_batch_moments(values[:, 1:]),
    )
    assert ((merged.spread == 0) == (expected.spread == 0)).all()
    np.testing.assert_allclose(merged.spread, expected.spread, rtol=1e-7)
    np.testing.assert_allclose(merged.co_spread, expected.co_spread, rtol=1e-7)


def test_collinearity_check_compares_against_already_flagged_columns(spark):
    rng = np.random.default_rng(3)
    a, c = rng.multivariate_normal([0, 0], [[1, 0.65], [0.65, 1]], 500).T
    assert screening.collinear_columns(
        spark.createDataFrame(pa.table({"a": a, "b": -a - c, "c": c}))
    ) == ["b", "c"]


def test_constant_column_detection_ignores_nulls_and_text_columns(table):
    schema = "target INT, same INT, none INT, t STRING, slight DOUBLE"
    df = table(schema, (1, 4, None, "a", 0.0), (1, None, None, "a", 0.2))
    assert screening.drop_constant(df).columns == ["target", "t", "slight"]
    assert screening.constant_columns(df, threshold=0.02) == ["same", "none", "slight"]
    assert screening.collinear_columns(df.select("t")) == []


def _read_finite_values(data_dir, table_name, column):
    values = pd.read_parquet(data_dir / f"{table_name}.parquet", columns=[column])[
        column
    ].to_numpy(float)
    return values[np.isfinite(values)]


def _assert_near_rank(values, estimate, p):
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error(spark, data_root):
    estimates = JOBS["approx_history_quartiles"](
        spark, str(data_root / "sf0.1")
    ).collect()
    assert len(estimates) == 22
    for row in estimates:
        values = _read_finite_values(
            data_root / "sf0.1", row.table_name, row.column_name
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in zip(quantiles.QUARTILES, (row.q1, row.median_value, row.q3)):
            _assert_near_rank(values, estimate, p)


def test_approx_median_imputation_changes_only_missing_values(
    spark, data_root, tmp_path
):
    report = JOBS["approx_median_imputation"](
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).collect()
    raw = pd.read_parquet(data_root / "sf0.1/application_train.parquet").sort_values(
        "sk_id_curr"
    )
    imputed = pd.read_parquet(tmp_path / "filled_applications").sort_values(
        "sk_id_curr"
    )
    assert len(report) == 40
    for name, n_missing, n_values, fill_value in report:
        is_finite = np.isfinite(raw[name])
        assert (n_missing, n_values) == ((~is_finite).sum(), is_finite.sum())
        _assert_near_rank(raw[name][is_finite], fill_value, 0.5)
        assert imputed[name].tolist() == raw[name].where(is_finite, fill_value).tolist()


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    for row in JOBS["approx_history_fanout"](spark, str(data_root / "sf0.1")).collect():
        applicant_ids = _read_finite_values(
            data_root / "sf0.1", row.table_name, "sk_id_curr"
        )
        loan_ids = _read_finite_values(
            data_root / "sf0.1", row.table_name, LOAN_KEYS[row.table_name]
        )
        assert row.n_rows == len(applicant_ids)
        assert (row.approx_applicants, row.approx_loans) == pytest.approx(
            (len(set(applicant_ids)), len(set(loan_ids))), rel=0.03
        )
