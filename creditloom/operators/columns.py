"""Choosing, checking and reshaping columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from creditloom.errors import MissingColumnError
from creditloom.functions.numeric import finite_or_null, is_finite
from creditloom.functions.sqltext import Scalar, literal, literal_at_index, quote
from creditloom.names import KEY, LABEL, SPLIT


def classify_data_type(data_type: DataType) -> str:
    """'integer', 'float', 'text' or 'other'."""
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, NumericType):
        return "float"
    return "text" if isinstance(data_type, StringType) else "other"


def numeric_columns(df: DataFrame) -> list[str]:
    """The names of the columns that hold numbers, in table order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """The names of the columns that hold text, in table order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def feature_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """The numeric and text columns that describe an applicant, so neither key, label nor split."""
    left_out = {KEY, LABEL, SPLIT, *exclude}
    return [
        field.name
        for field in df.schema
        if classify_data_type(field.dataType) != "other" and field.name not in left_out
    ]


def numeric_features(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """The feature columns that hold numbers."""
    numeric = set(numeric_columns(df))
    return [name for name in feature_columns(df, exclude) if name in numeric]


def require_columns(
    available: Collection[str], required: Iterable[str], table: str = "The table"
) -> None:
    """Stop with the names of all required columns that are not available."""
    absent = [name for name in required if name not in available]
    if absent:
        raise MissingColumnError(
            f"{table} is missing required column(s): {', '.join(absent)}"
        )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names, each once."""
    return df.select(*map(quote, dict.fromkeys(names)))


def drop_columns(
    df: DataFrame, names: Collection[str], strict: bool = True
) -> DataFrame:
    """Remove columns. In strict mode a name that is not in the table is an error."""
    if strict:
        require_columns(df.columns, names)
    return select_columns(df, (name for name in df.columns if name not in names))


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the 'numeric', 'text' or 'non-numeric' columns."""
    numeric = numeric_columns(df)
    kinds = {
        "numeric": numeric,
        "text": text_columns(df),
        "non-numeric": [name for name in df.columns if name not in numeric],
    }
    if kind not in kinds:
        raise ValueError(f"kind must be one of {list(kinds)}, not {kind!r}")
    return select_columns(df, kinds[kind])


def select_by_name(
    df: DataFrame,
    prefix: str | tuple[str, ...] = (),
    contains: Collection[str] = (),
    names: Collection[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Keep the first ``limit`` columns that have the prefix, contain one of the words or are named."""
    chosen = [
        name
        for name in df.columns
        if name.startswith(prefix)
        or name in names
        or any(word in name for word in contains)
    ]
    return select_columns(df, chosen[:limit])


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Recompute some columns in place, in one projection."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        )
    )


def exclude_value(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Remove the rows that hold a placeholder value. Rows in which the column is null stay."""
    return df.filter(f"NOT ({quote(column)} <=> {literal(value)})")


def value_or_null(df: DataFrame, name: str) -> str:
    """An expression for a column's value that is null wherever the value is missing."""
    return (
        finite_or_null(quote(name))
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
        else quote(name)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Turn NaN and infinities into null in every column."""
    floats = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return replace_columns(df, {name: finite_or_null(quote(name)) for name in floats})


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """``groupBy(...).agg(...)`` with the aggregates written as SQL."""
    return df.groupBy(*map(quote, by)).agg(*map(expr, expressions))


def explode_with_position(
    df: DataFrame, array: Column, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per element of an array: the ``keep`` columns, its ``position`` from 0, and the element.

    The array gets a projection of its own, and the outer generator keeps Catalyst from copying it
    into a filter. The loop over elements then stays a small method, which the JVM compiles; with a
    hundred columns it runs about seven times faster than ``posexplode(array(...))``.
    """
    kept = [quote(column) for column in keep]
    packed = df.select(*kept, array.alias("_elements"))
    rows = packed.selectExpr(
        *kept, f"posexplode_outer(_elements) AS (position, {quote(name)})"
    )
    return rows.filter("position IS NOT NULL")


def unpivot_numeric(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per finite ``value`` of each expression, with the expression's ``position`` from 0.

    One narrow aggregate over this handles any number of columns in a single scan.
    """
    values = expr(
        f"CAST(array({', '.join(f'double({value})' for value in expressions)}) AS ARRAY<DOUBLE>)"
    )
    return explode_with_position(df, values, "value", keep).filter(is_finite("value"))


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    names: tuple[str, str],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per cell of the columns, nulls included, with the column's name and the value under ``names``."""
    cells = explode_with_position(
        df, F.array(*map(quote, columns)).cast(f"ARRAY<{value_type}>"), names[1], keep
    )
    return cells.selectExpr(
        *map(quote, keep),
        f"{literal_at_index(columns, 'STRING', 'position')} AS {names[0]}",
        names[1],
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``stack_columns`` for text, as ``column_name`` and ``category``."""
    return unpivot_columns(df, columns, ("column_name", "category"), "STRING", keep)


def union_with_source_name(
    tables: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Put tables of one shape under each other, with each table's name in a new first column."""
    named = (
        df.selectExpr(f"{literal(name)} AS {quote(name_column)}", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, named)
