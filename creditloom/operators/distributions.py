"""Histogram and box plot statistics. Both scan their input more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import bin_edge, equal_width_bin
from creditloom.functions.sqltext import literal, literal_at_index, quote
from creditloom.names import LABEL
from creditloom.operators.columns import aggregate, unpivot_numeric
from creditloom.operators.quantiles import (
    QUARTILES,
    summarize_columns,
    summarize_expressions,
)
from creditloom.runtime import collect_bounded, create_local_dataframe

WHISKER_IQR_MULTIPLIER = 1.5
MAX_BOX_CLASSES = 100


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 40, match_edges: bool = False
) -> DataFrame:
    """Count each column's values in equal-width bins over its range, including empty bins.

    A constant column's range is padded by 0.5 on each side, and an all-missing column produces no rows.
    Floating-point rounding can assign a value on a bin edge to the adjacent bin;
    ``match_edges`` corrects the assignment to match the reported edges.
    """
    ranges = {
        name: (s.low - 0.5, s.high + 0.5) if s.is_constant else (s.low, s.high)
        for name, s in summarize_columns(df, columns).items()
        if s.n_values
    }
    low, high = (
        literal_at_index(
            (bounds[i] for bounds in ranges.values()), "DOUBLE", "position"
        )
        for i in (0, 1)
    )
    bin_low, bin_high = (
        bin_edge(edge, low, high, bins) for edge in ("bin_no", "bin_no + 1")
    )

    binned_df = unpivot_numeric(df, map(quote, ranges)).selectExpr(
        "*", f"{equal_width_bin('value', low, high, bins)} AS bin_no"
    )
    if match_edges:
        offset_expr = f"CASE WHEN value < {bin_low} THEN -1 WHEN value >= {bin_high} THEN 1 ELSE 0 END"
        binned_df = binned_df.selectExpr(
            "position", f"least(bin_no + {offset_expr}, {bins - 1}) AS bin_no"
        )
    counts_df = aggregate(binned_df, ["position", "bin_no"], "count(*) AS n")

    features_df = create_local_dataframe(
        df.sparkSession, enumerate(ranges), "position INT, feature STRING"
    )
    all_bins_df = features_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins_df.join(counts_df, ["position", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        f"{bin_low} AS bin_low",
        f"{bin_high} AS bin_high",
        "coalesce(n, 0) AS n_values",
    )


def box_stats(df: DataFrame, columns: Sequence[str], by: str = LABEL) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and class."""
    classes_df = df.select(quote(by)).dropna().distinct()
    classes = [
        row[0]
        for row in collect_bounded(classes_df, MAX_BOX_CLASSES, f"classes of {by}")
    ]
    feature_class_pairs = [(name, value) for name in columns for value in classes]
    value_exprs = [
        f"IF({quote(by)} = {literal(value)}, {quote(name)}, NULL)"
        for name, value in feature_class_pairs
    ]
    summaries = summarize_expressions(df, value_exprs, QUARTILES)

    q1, median, q3 = (
        literal_at_index((s.quantiles[i] for s in summaries), "DOUBLE", "position")
        for i in range(3)
    )
    iqr_margin = f"{literal(WHISKER_IQR_MULTIPLIER)} * ({q3} - {q1})"
    flagged_df = unpivot_numeric(df, value_exprs).selectExpr(
        "*",
        f"value < {q1} - {iqr_margin} AS too_low",
        f"value > {q3} + {iqr_margin} AS too_high",
    )
    return aggregate(
        flagged_df,
        ["position"],
        "count(*) AS n_values",
        "min(value) FILTER (WHERE NOT too_low) AS lowest",
        "max(value) FILTER (WHERE NOT too_high) AS highest",
        "count_if(too_low OR too_high) AS n_outliers",
    ).selectExpr(
        f"{literal_at_index((name for name, _ in feature_class_pairs), 'STRING', 'position')} AS feature",
        f"{literal_at_index((value for _, value in feature_class_pairs), df.schema[by].dataType.simpleString(), 'position')} AS {quote(by)}",
        "n_values",
        f"{q1} AS q1",
        f"{median} AS median_value",
        f"{q3} AS q3",
        f"least(lowest, {q1}) AS whisker_low",
        f"greatest(highest, {q3}) AS whisker_high",
        "n_outliers",
    )
