"""Summaries of per-feature attributions. Attributions are in log-odds; positive values increase default risk."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from creditloom.functions.numeric import equal_width_bin
from creditloom.functions.sqltext import (
    array_literal,
    inline_rows,
    is_in,
    literal,
    literal_at_index,
    quote,
)
from creditloom.operators.columns import (
    aggregate,
    numeric_columns,
    value_or_null,
    explode_with_position,
    text_columns,
)
from creditloom.operators.importance import share_pct
from creditloom.operators.quantiles import summarize_columns
from creditloom.runtime import checkpoint

VALUE_BINS = 10
# Attributions below this magnitude are treated as floating-point noise.
ATTRIBUTION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Explanation:
    """A DataFrame whose ``attributions`` array holds one value per entry of ``features``, sorted by name.

    A row's attributions across all model features plus ``base_value`` sum to its log-odds. Storing
    them in one row lets every per-applicant summary run without a shuffle.
    """

    table: DataFrame
    features: list[str]
    base_value: float

    def of(self, feature: str) -> str:
        """Return a SQL expression for a feature's attribution, which is 0 if the model does not use it."""
        return (
            f"attributions[{self.features.index(feature)}]"
            if feature in self.features
            else "0D"
        )

    def named(self) -> str:
        """Return a SQL expression for the row's array of (``feature``, ``attribution``) structs."""
        pairs_expr = (
            f"arrays_zip({array_literal(self.features, 'STRING')}, attributions)"
        )
        return (
            f"CAST({pairs_expr} AS ARRAY<STRUCT<feature: STRING, attribution: DOUBLE>>)"
        )

    def long(self, *keep: str) -> DataFrame:
        """Return attributions in long format, with one row per input row and feature."""
        return self.table.selectExpr(
            *keep, "posexplode(attributions) AS (position, attribution)"
        ).selectExpr(
            *keep,
            f"{literal_at_index(self.features, 'STRING', 'position')} AS feature",
            "attribution",
        )

    def wide(self, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
        """Return attributions in wide format, with ``base_value`` and one column per listed feature."""
        attribution_exprs = (f"{self.of(name)} AS {quote(name)}" for name in features)
        return self.table.selectExpr(
            *keep, f"{literal(self.base_value)} AS base_value", *attribution_exprs
        )

    def checkpointed(self) -> Explanation:
        """Return a checkpointed copy that multiple summaries can reuse without recomputation."""
        return replace(self, table=checkpoint(self.table))


def attribution_importance(explanation: Explanation) -> DataFrame:
    """Compute each feature's mean absolute attribution and row count (``n_rows``)."""
    exploded_df = explanation.table.selectExpr(
        "posexplode(attributions) AS (position, attribution)"
    )
    means_df = aggregate(
        exploded_df,
        ["position"],
        "count(*) AS n_rows",
        "avg(abs(attribution)) AS mean_abs_attribution",
    )
    feature_expr = literal_at_index(explanation.features, "STRING", "position")
    return means_df.selectExpr(
        f"{feature_expr} AS feature", "n_rows", "mean_abs_attribution"
    )


def summarize_row_attributions(explanation: Explanation) -> DataFrame:
    """Replace each row's attributions with their positive and negative totals and the top feature by magnitude."""
    magnitudes_df = explanation.table.selectExpr(
        "*", "transform(attributions, x -> abs(x)) AS sizes"
    )
    top_index_df = magnitudes_df.selectExpr(
        "*", "int(array_position(sizes, array_max(sizes)) - 1) AS top"
    )
    return top_index_df.selectExpr(
        "* EXCEPT (attributions, sizes, top)",
        f"{literal(explanation.base_value)} AS base_value",
        "aggregate(attributions, 0D, (total, x) -> total + greatest(x, 0D)) AS risk_up",
        "aggregate(attributions, 0D, (total, x) -> total + least(x, 0D)) AS risk_down",
        f"{literal_at_index(explanation.features, 'STRING', 'top')} AS top_feature",
        "get(attributions, top) AS top_attribution",
    )


def _sort_by_magnitude_desc(pairs_expr: str) -> str:
    fields = "-abs(p.attribution) AS rank, p.feature AS feature, p.attribution AS attribution"
    return f"sort_array(transform({pairs_expr}, p -> struct({fields})))"


def explain_rows(explanation: Explanation, n_steps: int = 15) -> DataFrame:
    """Build waterfall steps for each row, from the base value to its log-odds, largest magnitude first.

    The last of the ``n_steps`` sums all remaining features under 'other features'.
    """
    n_top_features = n_steps - 1
    steps_expr = f"slice(ranked, 1, {n_top_features})"
    if len(explanation.features) > n_top_features:
        remainder_expr = f"aggregate(slice(ranked, {n_steps}, size(ranked)), 0D, (total, p) -> total + p.attribution)"
        steps_expr = f"concat({steps_expr}, array(struct(0D AS rank, 'other features' AS feature, {remainder_expr} AS attribution)))"
    running_total_expr = f"aggregate(slice(sizes, 1, position + 1), {literal(explanation.base_value)}, (total, x) -> total + x)"
    return (
        explanation.table.selectExpr(
            "* EXCEPT (attributions)",
            f"{_sort_by_magnitude_desc(explanation.named())} AS ranked",
        )
        .selectExpr("* EXCEPT (ranked)", f"{steps_expr} AS steps")
        .selectExpr(
            "* EXCEPT (steps)",
            "steps.attribution AS sizes",
            "posexplode(steps) AS (position, step)",
        )
        .selectExpr(
            "* EXCEPT (sizes, position, step)",
            "position + 1 AS step_no",
            "step.feature",
            "step.attribution",
            f"{running_total_expr} AS running_log_odds",
        )
    )


def adverse_reasons(
    explanation: Explanation, candidates: Sequence[str], n_reasons: int = 4
) -> DataFrame:
    """Return the candidate features that increase each row's risk the most, omitting rows that have none."""
    adverse_predicate = f"p -> p.attribution > {literal(ATTRIBUTION_TOLERANCE)} AND {is_in('p.feature', candidates)}"
    reasons_expr = f"slice({_sort_by_magnitude_desc(f'filter({explanation.named()}, {adverse_predicate})')}, 1, {n_reasons})"
    reasons_df = explanation.table.selectExpr(
        "* EXCEPT (attributions)", f"posexplode({reasons_expr}) AS (position, reason)"
    )
    return reasons_df.selectExpr(
        "* EXCEPT (position, reason)",
        "position + 1 AS reason_no",
        "reason.feature",
        "reason.attribution",
    )


def build_value_group_exprs(
    df: DataFrame, features: Sequence[str], bins: int = VALUE_BINS
) -> dict[str, str]:
    """Build a SQL expression per feature that labels its values 'bin:<n>', 'text:<value>' or 'missing'.

    Bins are equal-width over the feature's range in ``df``. Features not in ``df`` are always 'missing'.
    """
    group_exprs = dict.fromkeys(features, "NULL")
    for name in set(features) & set(text_columns(df)):
        group_exprs[name] = f"concat('text:', {quote(name)})"
    for name, summary in summarize_columns(
        df, [name for name in numeric_columns(df) if name in group_exprs]
    ).items():
        if summary.n_values:
            value_expr = f"double({value_or_null(df, name)})"
            bin_expr = equal_width_bin(
                value_expr, literal(summary.low), literal(summary.high), bins
            )
            group_exprs[name] = literal_at_index(
                (f"bin:{i}" for i in range(bins)), "STRING", bin_expr
            )
    return {name: f"coalesce({expr}, 'missing')" for name, expr in group_exprs.items()}


def attribution_summary(
    explanation: Explanation, group_exprs: Mapping[str, str], k: int = 20
) -> DataFrame:
    """Summarize attributions by value group for the ``k`` most important features.

    ``explanation.table`` must still contain the feature values. A single scan yields both the
    group statistics and the feature ranks.
    """
    group_labels = F.expr(
        f"array({', '.join(group_exprs[name] for name in explanation.features)})"
    )
    exploded_df = explode_with_position(
        explanation.table, group_labels, "value_group", keep=["attributions"]
    )
    group_stats_df = aggregate(
        exploded_df.selectExpr(
            "position", "value_group", "attributions[position] AS attribution"
        ),
        ["position", "value_group"],
        "sum(abs(attribution)) AS size",
        "count(*) AS n_applicants",
        "avg(attribution) AS mean_attribution",
        "min(attribution) AS min_attribution",
        "max(attribution) AS max_attribution",
    )
    named_stats_df = checkpoint(
        group_stats_df.selectExpr(
            "*",
            f"{literal_at_index(explanation.features, 'STRING', 'position')} AS feature",
        )
    )
    ranks_df = aggregate(
        named_stats_df,
        ["feature"],
        "row_number() OVER (ORDER BY sum(size) DESC, feature) AS feature_rank",
    )
    top_features_df = named_stats_df.join(
        broadcast(ranks_df.orderBy("feature_rank").limit(k)), "feature"
    )
    return top_features_df.select(
        "feature", "value_group", "feature_rank", *group_stats_df.columns[3:]
    )


def attribution_dependence(
    explanation: Explanation,
    group_exprs: Mapping[str, str],
    partners: Mapping[str, str],
) -> DataFrame:
    """Compute each feature's mean attribution by its own value group and that of its interaction partner."""
    inline_expr = inline_rows(
        {
            "feature": literal(feature),
            "value_group": group_exprs[feature],
            "partner_group": group_exprs[partner],
            "partner": literal(partner),
            "attribution": explanation.of(feature),
        }
        for feature, partner in partners.items()
    )
    return aggregate(
        explanation.table.selectExpr(inline_expr),
        ["feature", "value_group", "partner_group", "partner"],
        "count(*) AS n_applicants",
        "avg(attribution) AS mean_attribution",
    )


def find_strongest_interactions(interactions_df: DataFrame) -> DataFrame:
    """Return each feature's top partner by mean absolute interaction, with its share of the feature's total.

    The partner is null for features with no interactions.
    """
    ranked_df = interactions_df.selectExpr(
        "*",
        f"{share_pct('mean_abs_interaction', ['feature'])} AS interaction_pct",
        "row_number() OVER (PARTITION BY feature ORDER BY mean_abs_interaction DESC, partner) AS place",
    )
    partner_expr = f"IF(mean_abs_interaction > {literal(ATTRIBUTION_TOLERANCE)}, partner, NULL) AS partner"
    return ranked_df.filter("place = 1").selectExpr(
        "feature", partner_expr, "mean_abs_interaction", "interaction_pct"
    )
