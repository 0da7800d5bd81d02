"""Helpers for rows with arbitrary schemas and possibly null or duplicate ids, using only Spark SQL built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from creditloom.functions.sqltext import quote

# Maximum number of copies of a row generated by a single explode.
_COPIES_PER_CHUNK = 4096


def column(name: str) -> Column:
    """Return a column reference, quoted so that the name may contain any character."""
    return col(quote(name))


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so that their names cannot collide with the added ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in extra_columns.items()),
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the struct from ``pack_rows`` and append ``result_columns``, replacing columns of the same name."""
    retained_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_columns), *result_columns
    )


def content_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all values in a row, regardless of their types."""
    return xxhash64(
        *(
            part
            for name in df.columns
            for part in (column(name).isNull(), column(name).cast("string"))
        )
    )


def row_key(df: DataFrame, id_column: str) -> Column:
    """Build a non-null join key from the id and content hash, shared only by identical rows."""
    return struct(column(id_column).alias("id"), content_hash(df).alias("content"))


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across runs and task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Each task deduplicates locally before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def replicate_rows(df: DataFrame, count_column: str, max_copies: int) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, adding a 0-based ``copy`` index.

    ``max_copies`` is an upper bound on that column. If it is large, the work is first chunked and repartitioned.
    """
    nonzero_df = df.filter(col(count_column) > 0)
    last_index = col(count_column).cast("long") - 1
    if max_copies <= _COPIES_PER_CHUNK:
        return nonzero_df.withColumn("copy", explode(sequence(lit(0), last_index)))
    chunks_df = nonzero_df.withColumn(
        "_run", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(df), content_hash(chunks_df)
    )
    copy_indices = sequence(
        "_run", least(col("_run") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return chunks_df.withColumn("copy", explode(copy_indices)).drop("_run")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
