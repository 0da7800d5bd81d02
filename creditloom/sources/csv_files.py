"""Header-aware CSV reading with type inference and strict casting.

Spark's reader applies the header of one file to all others by position, which would silently swap
columns. To avoid this, files are grouped by header and the groups are unioned by column name.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.errors import DataCheckError
from creditloom.functions import csv_fields
from creditloom.functions.sqltext import is_in, literal, quote
from creditloom.operators.columns import aggregate, require_columns, unpivot_text
from creditloom.sources import files

# Standard CSV: embedded quotes are escaped by doubling; whitespace and line breaks in values are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    required: Collection[str] = (),
    gaps: Collection[str] = ("",),
    lower_case: bool = False,
) -> DataFrame:
    """Read CSV files with all columns as strings, converting the values listed in ``gaps`` to null.

    Each file must have the ``required`` columns, in any order and case; any other missing column
    is null for that file's rows. Files are split across tasks unless they contain multiline values.
    """
    lines = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "value",
        "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        """(length(value) - length(replace(value, '"'))) % 2 = 1 AS has_open_quote""",
    )
    file_headers = aggregate(
        lines,
        ["file"],
        "min_by(value, place) AS header",
        "any(has_open_quote) AS spans_lines",
    )
    layouts = aggregate(file_headers, ["header", "spans_lines"], "array_agg(file)")
    group_dfs = []
    for header, is_multiline, uris in sorted(layouts.collect()):
        column_names, group_paths = next(
            csv.reader([header.lower() if lower_case else header])
        ), sorted(map(unquote, uris))
        distinct_names = {name.lower() for name in column_names}
        if len(distinct_names) < len(column_names):
            raise DataCheckError(
                f"The header of {group_paths[0]} names a column twice."
            )
        require_columns(distinct_names, map(str.lower, required), group_paths[0])
        # When it auto-detects line endings, Spark also normalizes line breaks inside values.
        options = (
            CSV_OPTIONS
            | {"multiLine": is_multiline}
            | ({} if header.endswith("\r") else {"lineSep": "\n"})
        )
        schema = StructType([StructField(name, StringType()) for name in column_names])
        group_dfs.append(
            spark.read.load(
                list(map(files.as_pattern, group_paths)),
                "csv",
                schema,
                mode="FAILFAST",
                **options,
            )
        )
    if not group_dfs:
        raise DataCheckError(f"There is no CSV header in {', '.join(paths)}.")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs
    )
    columns = map(quote, combined_df.columns)
    return combined_df.selectExpr(
        *(f"IF({is_in(name, gaps)}, NULL, {name}) AS {name}" for name in columns)
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each column. All-null columns default to double."""
    if not columns:
        return {}
    non_null_values = unpivot_text(df, columns).filter("category IS NOT NULL")
    value_types = non_null_values.selectExpr(
        "column_name", f"{csv_fields.infer_field_type('category')} AS class"
    )
    type_expr = "IF(any(class = 'text'), 'string', IF(every(class = 'whole'), 'bigint', 'double'))"
    return dict.fromkeys(columns, "double") | dict(
        aggregate(value_types, ["column_name"], type_expr).collect()
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast them to their SQL types. A value that cannot be cast fails the job."""

    def build_cast_expr(name: str, sql_type: str) -> str:
        error_expr = f"raise_error(concat({literal(f'Column {name} holds a value that is no {sql_type}: ')}, {quote(name)}))"
        return f"coalesce(try_cast({quote(name)} AS {sql_type}), IF({quote(name)} IS NULL, NULL, {error_expr}))"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, sql_type)} AS {quote(name)}"
            for name, sql_type in column_types.items()
        )
    )
