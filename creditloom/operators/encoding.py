"""Categorical encoding and numeric feature scaling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.sqltext import (
    inline_rows,
    literal,
    literal_at_index,
    category_index,
    quote,
)
from creditloom.names import KEY
from creditloom.operators.categories import build_category_vocabulary, summarize_texts
from creditloom.operators.columns import value_or_null, replace_columns
from creditloom.operators.quantiles import summarize_columns
from creditloom.runtime import (
    broadcast_if_small,
    checkpoint,
    create_local_dataframe,
    run_concurrently,
)

MAX_INLINE_CATEGORIES = 128


def label_encode(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace categories with their indices from ``build_category_vocabulary``. Unseen categories become null."""
    vocabulary_df = broadcast_if_small(vocabulary_df)
    for name in columns:
        lookup_df = vocabulary_df.filter(f"feature = {literal(name)}").selectExpr(
            "category AS _text", "category_no AS _code"
        )
        joined_df = df.join(lookup_df, expr(f"{quote(name)} = _text"), "left")
        df = joined_df.withColumn(name, expr("_code")).drop("_text", "_code")
    return df


def map_categories(
    df: DataFrame, mappings: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Map each column's categories to a model's numeric codes. Unseen categories become null.

    Small mappings are inlined as lookup expressions. Larger ones are applied with a join.
    """
    inline_mappings = {
        name: mapping
        for name, mapping in mappings.items()
        if len(mapping) <= MAX_INLINE_CATEGORIES
    }
    high_cardinality_cols = [name for name in mappings if name not in inline_mappings]
    if high_cardinality_cols:
        rows = (
            (name, category, code)
            for name in high_cardinality_cols
            for category, code in mappings[name].items()
        )
        vocabulary_df = create_local_dataframe(
            df.sparkSession, rows, "feature STRING, category STRING, category_no DOUBLE"
        )
        df = label_encode(df, vocabulary_df, high_cardinality_cols)
    lookup_exprs = {
        name: literal_at_index(
            mapping.values(), "DOUBLE", category_index(quote(name), mapping)
        )
        for name, mapping in inline_mappings.items()
    }
    return replace_columns(df, lookup_exprs)


def one_hot_encode(df: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each column with one 0/1 indicator column ``<column>_<category>`` per known category.

    Null and unseen values are encoded as all zeros.
    """
    indicators = (
        expr(f"int({quote(name)} <=> {literal(value)})").alias(f"{name}_{value}")
        for name, values in categories.items()
        for value in values
    )
    return df.select(
        *(quote(name) for name in df.columns if name not in categories), *indicators
    )


def one_hot_encode_sparse(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return the active one-hot indicator for each row and column. Supports vocabularies of any size.

    The vocabulary is fitted on ``train_df``. Nulls are imputed with the training mode, and
    unseen values have no active indicator.
    """
    vocabulary_df, summaries = run_concurrently(
        df.sparkSession,
        lambda: broadcast_if_small(
            checkpoint(build_category_vocabulary(train_df, columns))
        ),
        lambda: summarize_texts(train_df, columns),
    )
    inline_expr = inline_rows(
        {
            "feature": literal(name),
            "category": f"coalesce({quote(name)}, {literal(summary.mode)})",
            "n_indicators": f"int({summary.n_distinct})",
        }
        for name, summary in summaries.items()
    )
    joined_df = df.selectExpr(quote(key), inline_expr).join(
        vocabulary_df, ["feature", "category"], "left"
    )
    return joined_df.selectExpr(
        quote(key),
        "feature AS column_name",
        "IF(category_no IS NULL, NULL, concat(feature, '_', category)) AS indicator_name",
        "category_no AS indicator_no",
        "n_indicators",
    )


@dataclass(frozen=True)
class ScalerModel:
    """Per-column training mean and population standard deviation. Constant columns use a standard deviation of 1."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> ScalerModel:
        """Compute the means and standard deviations in a single scan."""
        summaries = summarize_columns(train_df, columns)
        return cls(
            {name: summary.mean for name, summary in summaries.items()},
            {
                name: math.sqrt(summary.variance or 1.0)
                for name, summary in summaries.items()
            },
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize the columns. Columns that were entirely missing in the training data become null."""
        scaled_exprs = {
            name: f"(double({value_or_null(df, name)}) - {literal(mean)}) / {literal(self.deviations[name])}"
            for name, mean in self.means.items()
        }
        return replace_columns(df, scaled_exprs)
