"""Fairness metrics that compare model decisions across applicant groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import percent
from creditloom.functions.sqltext import array_literal, quote
from creditloom.names import LABEL, PROBABILITY
from creditloom.operators.columns import aggregate
from creditloom.runtime import checkpoint


def approval_parity(
    scored_df: DataFrame, group_col: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute the approval rate, its ratio to the highest group's rate, and both error rates per group and threshold.

    Approval requires a probability strictly below the threshold. Rates with a zero denominator are null. Rows are
    aggregated once, by the lowest threshold that approves them, so extra thresholds need no extra scans.
    """
    thresholds_expr = array_literal(threshold_pcts, "INT")
    min_threshold_expr = f"array_min(filter({thresholds_expr}, pct -> {PROBABILITY} < pct / 100)) AS approved_from"
    min_thresholds_df = scored_df.selectExpr(
        quote(group_col), LABEL, min_threshold_expr
    )
    counts_df = checkpoint(
        aggregate(
            min_thresholds_df, [group_col, LABEL, "approved_from"], "count(*) AS n"
        )
    )
    decisions_df = counts_df.selectExpr(
        "*", f"explode({thresholds_expr}) AS threshold_pct"
    ).selectExpr("*", "coalesce(threshold_pct >= approved_from, false) AS approved")

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, n, 0))"

    rates_df = aggregate(
        decisions_df,
        [group_col, "threshold_pct"],
        "sum(n) AS n_applicants",
        f"{count_where('approved')} AS n_approved",
        f"{percent(count_where('approved'), 'sum(n)')} AS approval_pct",
        f"{percent(count_where(f'{LABEL} = 0 AND NOT approved'), count_where(f'{LABEL} = 0'))} AS repaid_denied_pct",
        f"{percent(count_where(f'{LABEL} = 1 AND approved'), count_where(f'{LABEL} = 1'))} AS defaulted_approved_pct",
    )
    max_rates_df = aggregate(
        rates_df, ["threshold_pct"], "max(approval_pct) AS highest_pct"
    )
    return rates_df.join(max_rates_df.hint("broadcast"), "threshold_pct").selectExpr(
        *map(quote, rates_df.columns),
        "try_divide(approval_pct, highest_pct) AS approval_ratio",
    )
