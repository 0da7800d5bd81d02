"""Pearson correlations over pairwise complete rows, where neither column is missing.

A correlation is null if either column is constant over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from creditloom.functions.numeric import safe_ratio
from creditloom.functions.sqltext import literal, literal_at_index, quote
from creditloom.names import LABEL
from creditloom.operators import pair_moments
from creditloom.operators.columns import aggregate, numeric_columns, unpivot_numeric
from creditloom.operators.ordering import over, top_k

# Serialize the module with the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pair_moments)


def _with_correlation(moments_df: DataFrame) -> DataFrame:
    """Add ``correlation``, computed from the variance and covariance terms, or null unless ``both_vary``."""
    ratio_expr = safe_ratio(
        "co_spread",
        "IF(spread_a = spread_b, spread_a, sqrt(spread_a) * sqrt(spread_b))",
    )
    unclipped_df = moments_df.selectExpr("*", f"IF(both_vary, {ratio_expr}, NULL) AS r")
    return unclipped_df.selectExpr("*", "IF(abs(r) > 1, sign(r), r) AS correlation")


def _merge_moments(partial_moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments by ``keys``. A constant column keeps its exact mean, so its variance stays 0."""
    window = over(keys)

    def pooled_mean_expr(mean_col: str) -> str:
        min_expr = f"min({mean_col}) {window}"
        max_expr = f"max({mean_col}) {window}"
        return f"IF({min_expr} = {max_expr}, {min_expr}, try_divide(sum(n * {mean_col}) {window}, sum(n) {window}))"

    pooled_means_df = partial_moments_df.selectExpr(
        "*", *(f"{pooled_mean_expr(f'mean_{x}')} AS centre_{x}" for x in "ab")
    )
    return aggregate(
        pooled_means_df.selectExpr(
            "*", *(f"mean_{x} - centre_{x} AS gap_{x}" for x in "ab")
        ),
        keys,
        "sum(n) AS n",
        *(f"max(centre_{x}) AS mean_{x}" for x in "ab"),
        *(f"sum(spread_{x} + n * gap_{x} * gap_{x}) AS spread_{x}" for x in "ab"),
        "sum(co_spread + n * gap_a * gap_b) AS co_spread",
    )


def pair_correlations(
    df: DataFrame, columns: Sequence[str] | None = None, fan_in: int = 1024
) -> DataFrame:
    """Compute one correlation per pair in a single scan, with ``column_a`` at or before ``column_b`` in ``columns``.

    Moments are merged in a two-level tree aggregation with ``fan_in`` tasks per branch, so even a million
    tasks produce only about a thousand rows in any group.
    """
    columns = numeric_columns(df) if columns is None else columns
    values_df = df.selectExpr(
        *(f"double({quote(name)}) AS v{i}" for i, name in enumerate(columns))
    )
    task_moments_df = values_df.mapInArrow(
        pair_moments.task_moments, pair_moments.SCHEMA
    ).filter("n > 0")
    with_branch_df = task_moments_df.selectExpr(
        "*", f"spark_partition_id() DIV {fan_in} AS branch"
    )
    branch_moments_df = _merge_moments(with_branch_df, ["a", "b", "branch"])
    # Ensure every pair gets an output row, even if it has no pairwise complete rows.
    all_pairs_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS a",
        f"explode(sequence(int(id), {len(columns) - 1})) AS b",
        "0L AS n",
    )
    totals_df = _merge_moments(
        branch_moments_df.unionByName(all_pairs_df, allowMissingColumns=True),
        ["a", "b"],
    )
    moments_df = totals_df.selectExpr(
        "*", "n AS n_pairs", "spread_a > 0 AND spread_b > 0 AS both_vary"
    )
    return _with_correlation(moments_df).selectExpr(
        f"{literal_at_index(columns, 'STRING', 'a')} AS column_a",
        f"{literal_at_index(columns, 'STRING', 'b')} AS column_b",
        "n_pairs",
        "IF(a = b AND both_vary, 1D, correlation) AS correlation",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the symmetric correlation matrix as one row per ordered column pair, including the diagonal."""
    symmetric_pairs_expr = "array(struct(column_a AS a, column_b AS b), struct(column_b AS a, column_a AS b))"
    return pair_correlations(df, columns).selectExpr(
        f"inline(array_distinct({symmetric_pairs_expr})) AS (column_a, column_b)",
        "n_pairs",
        "correlation",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return the unique pairs of different columns whose absolute correlation exceeds ``threshold``."""
    return pair_correlations(df, columns).filter(
        f"column_a != column_b AND abs(correlation) > {literal(threshold)}"
    )


def target_correlation(df: DataFrame, label: str = LABEL, k: int = 10) -> DataFrame:
    """Return the top ``k`` numeric columns by signed correlation with the label, including the label itself."""
    columns = numeric_columns(df)
    unpivoted_df = unpivot_numeric(
        df, map(quote, columns), keep=[label]
    ).withColumnRenamed(label, "outcome")
    moments_df = aggregate(
        unpivoted_df.filter("outcome IS NOT NULL"),
        ["position"],
        "var_pop(value) AS spread_a",
        "var_pop(outcome) AS spread_b",
        "covar_pop(value, outcome) AS co_spread",
        "min(value) < max(value) AND min(outcome) < max(outcome) AS both_vary",
    )
    correlations_df = _with_correlation(moments_df).filter("correlation IS NOT NULL")
    named_correlations_df = correlations_df.selectExpr(
        f"{literal_at_index(columns, 'STRING', 'position')} AS column_name",
        f"IF(position = {columns.index(label)}, 1D, correlation) AS correlation",
    )
    rank_expr = (
        "row_number() OVER (ORDER BY correlation DESC, column_name) AS correlation_rank"
    )
    return top_k(named_correlations_df, "correlation", "column_name", k).selectExpr(
        "*", rank_expr
    )
