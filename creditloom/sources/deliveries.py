"""Read CSV deliveries as line-level tables (``file_name``, ``line_no``, ``raw_line``) and validate each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from creditloom.errors import DataCheckError
from creditloom.functions import csv_fields
from creditloom.functions.sqltext import literal, quote
from creditloom.operators.columns import aggregate
from creditloom.operators.ordering import add_row_numbers
from creditloom.runtime import create_local_dataframe
from creditloom.sources import files

_FIELD_TYPES = ("missing", "whole", "decimal", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines. Large files are split across tasks like any other input.

    File names are relative to the delivery root, so a file is still recognized when read from another directory.
    """
    root_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{files.depth(spark, path)}}}/"
    lines_df = spark.read.text(path).selectExpr(
        f"regexp_replace(_metadata.file_path, {literal(root_pattern)}, '') AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )
    numbered_df = add_row_numbers(
        lines_df, "line_no", order=["block_start", "place"], by=["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "raw_line")


def _build_field_exprs(column: StructField, field: str) -> tuple[str, str]:
    """Return SQL expressions for a field's missing-value check and its typed value (null if parsing fails)."""
    is_missing = csv_fields.is_missing_field(field)
    sql_type = column.dataType.simpleString()
    if isinstance(column.dataType, IntegralType):
        return is_missing, csv_fields.parse_integer(field, sql_type)
    if isinstance(column.dataType, FractionalType):
        return (
            f"({is_missing} OR {csv_fields.is_infinity(field)})",
            csv_fields.parse_decimal(field, sql_type),
        )
    return is_missing, f"IF({is_missing}, NULL, try_cast({field} AS {sql_type}))"


def parse_lines(lines_df: DataFrame, schema: str, key: str) -> DataFrame:
    """Parse lines against the schema, skipping headers and empty lines, and set ``reject_reason`` on invalid ones.

    Only rejected lines retain their raw text, so the result is cheap to materialize before splitting it
    with ``accepted_rows`` and ``rejected_lines``.
    """
    columns = StructType.fromDDL(schema).fields
    values = []
    checks = {
        "fields IS NULL": "broken quotes",
        f"size(fields) != {len(columns)}": "wrong field count",
    }
    for position, column in enumerate(columns):
        is_missing, value = _build_field_exprs(column, f"get(fields, {position})")
        values.append(f"{value} AS {quote(column.name)}")
        checks[f"{quote(column.name)} IS NULL AND NOT {is_missing}"] = (
            f"unreadable {column.name}"
        )
    checks[f"{quote(key)} IS NULL"] = f"no {key}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for condition, reason in checks.items()
    )
    return (
        lines_df.filter("line_no > 1 AND raw_line != ''")
        .selectExpr(
            "file_name",
            "line_no",
            "raw_line AS line",
            f"{csv_fields.split_record('raw_line')} AS fields",
        )
        .selectExpr("*", *values)
        .selectExpr("*", f"CASE {when_clauses} END AS reject_reason")
        .selectExpr(
            "* EXCEPT (line, fields)",
            "IF(reject_reason IS NULL, NULL, line) AS raw_line",
        )
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_df.filter("reject_reason IS NULL").drop(
        "file_name", "line_no", "raw_line", "reject_reason"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number, raw text and reject reason."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "file_name", "line_no", "raw_line", "reject_reason"
    )


def header_names(lines_df: DataFrame) -> list[str]:
    """Return the column names that all files in a delivery must share, or an empty list if there are no files."""
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        f"{csv_fields.split_record('raw_line')} AS names"
    )
    headers = [header.names for header in headers_df.distinct().take(2)]
    if len(headers) > 1 or None in headers:
        raise DataCheckError(
            f"The delivered files do not share one readable header: {headers}"
        )
    return headers[0] if headers else []


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count each column's values by narrowest compatible type and infer the column type from the counts."""
    names = header_names(lines_df)
    # Filter inside the generator so that Catalyst does not split each line twice.
    fields_df = (
        lines_df.filter("line_no > 1")
        .selectExpr(f"{csv_fields.split_record('raw_line')} AS fields")
        .selectExpr(
            f"posexplode(IF(size(fields) = {len(names)}, fields, NULL)) AS (position, field)"
        )
        .selectExpr(
            "position + 1 AS column_no",
            f"{csv_fields.infer_field_type('field')} AS field_class",
        )
    )
    type_counts_df = aggregate(fields_df, ["column_no", "field_class"], "count(*) AS n")
    columns_df = create_local_dataframe(
        lines_df.sparkSession, enumerate(names, 1), "column_no INT, column_name STRING"
    )
    return aggregate(
        columns_df.join(type_counts_df, "column_no", "left"),
        ["column_no", "column_name"],
        *(
            f"sum(IF(field_class = '{field_type}', n, 0)) AS n_{field_type}"
            for field_type in _FIELD_TYPES
        ),
    ).selectExpr(
        "*",
        """CASE WHEN n_text > 0 THEN 'string' WHEN n_whole > 0 AND n_decimal = 0 THEN 'bigint'
           ELSE 'double' END AS inferred_type""",
    )
