"""Join per-applicant feature tables to applications and measure join coverage.

History tables are aggregated before the join, so both sides have one row per join key and there is
no key skew. No broadcast hints are used: Spark broadcasts a side only if it is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from creditloom.errors import DataCheckError
from creditloom.functions.numeric import percent
from creditloom.functions.sqltext import inline_rows, literal, quote
from creditloom.names import KEY
from creditloom.operators.columns import aggregate


def join_features(
    df: DataFrame, feature_tables: Iterable[DataFrame], join_key: str = KEY
) -> DataFrame:
    """Left-join feature tables that have one row per join key. Unmatched rows get nulls."""
    for table in feature_tables:
        duplicate_columns = sorted((set(df.columns) & set(table.columns)) - {join_key})
        if duplicate_columns:
            raise DataCheckError(
                f"Both sides of the join have column(s): {', '.join(duplicate_columns)}"
            )
        df = df.join(table, join_key, "left")
    return df


def fill_nulls_by_prefix(
    joined: DataFrame, prefix: str, value: int | float = 0
) -> DataFrame:
    """Fill all nulls in numeric columns that start with ``prefix``, including nulls in matched rows."""
    return joined.fillna(
        value, [quote(name) for name in joined.columns if name.startswith(prefix)]
    )


def join_coverage(joined: DataFrame, match_condition: str) -> DataFrame:
    """Return the count and percentage of rows with history, as defined by the SQL ``match_condition``."""
    counts = joined.selectExpr(
        "count(*) AS n_applicants", f"count_if({match_condition}) AS n_with_history"
    )
    return counts.selectExpr(
        "*", f"{percent('n_with_history', 'n_applicants')} AS coverage_pct"
    )


def coverage_matrix(
    applications: Mapping[str, DataFrame],
    histories: Mapping[str, DataFrame],
    join_key: str = KEY,
) -> DataFrame:
    """Count the applicants with history for each pair of application table and history table.

    Each key is reduced to a bitmask of the tables that contain it, so one shuffle covers all pairs.
    """
    tables = {**applications, **histories}
    table_bits = {name: 1 << position for position, name in enumerate(tables)}
    tagged_keys = (
        df.selectExpr(quote(join_key), f"{table_bits[name]}L AS seen_in")
        for name, df in tables.items()
    )
    key_masks = aggregate(
        reduce(DataFrame.union, tagged_keys), [join_key], "bit_or(seen_in) AS seen_in"
    )

    def count_matching_keys(mask: int) -> str:
        return f"count_if(seen_in & {mask} = {mask})"

    rows_expr = inline_rows(
        {
            "application_table": literal(application),
            "history_table": literal(history),
            "n_applicants": count_matching_keys(table_bits[application]),
            "n_with_history": count_matching_keys(
                table_bits[application] | table_bits[history]
            ),
        }
        for application in applications
        for history in histories
    )
    return key_masks.selectExpr(rows_expr).selectExpr(
        "*", f"{percent('n_with_history', 'n_applicants')} AS coverage_pct"
    )
