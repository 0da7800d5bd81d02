"""Read and write Parquet and CSV tables.

Values are read as stored. The built-in operators treat NaN and infinities as missing; use
``nullify_non_finite`` to get the same behavior in custom code.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from creditloom.functions.csv_fields import MISSING_MARKERS
from creditloom.operators.columns import nullify_non_finite, require_columns
from creditloom.runtime import new_scratch_path, run_concurrently, materialize
from creditloom.sources import csv_files, files
from creditloom.sources.schemas import APPLICATION_TABLES, SCHEMAS

_WRITE_OPTIONS = {"csv": csv_files.CSV_OPTIONS | {"emptyValue": "", "lineSep": "\n"}}

_ENTRIES_TO_INSPECT = 50
_MIN_TASK_BYTES = 2**19
_ROW_GROUP_BYTES = 2**27


def _sql_types(schema: StructType | str) -> dict[str, str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in fields}


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table. Each CSV file uses its own header; without a schema, types are inferred in an extra pass."""
    if format != "csv":
        return spark.read.load(path, format, schema)
    declared_types = _sql_types(schema) if schema else {}
    raw_df = csv_files.read_fields(spark, [path], declared_types)
    return csv_files.cast_columns(
        raw_df, declared_types or csv_files.infer_types(raw_df, raw_df.columns)
    )


def write_table(
    df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write a table in overwrite mode. Raise ``FileExistsError`` if non-Spark files are found at the path."""
    for name in islice(files.list_dir(df.sparkSession, path), _ENTRIES_TO_INSPECT):
        if not (
            name.startswith(("part-", "_", ".spark-staging"))
            or name.endswith(".crc")
            or "=" in name
        ):
            raise FileExistsError(
                f"Will not replace {path}: {name} is not part of a table written by Spark."
            )
    output_df = nullify_non_finite(df) if format == "csv" else df
    output_df.write.save(
        path,
        format,
        "overwrite",
        list(partition_by) or None,
        **_WRITE_OPTIONS.get(format, {}),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table with few input files to increase parallelism before expensive per-row work.

    A Parquet row group is read by one task, so such a table may leave most cores idle. A table with
    at least one file per core, or with too little or too much data to benefit, is returned unchanged.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= n_cores:
        return df
    n_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < n_cores * _ROW_GROUP_BYTES
        else df
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Find ``<table>.parquet``, falling back to ``<table>.csv``, ignoring case. Either may be a file or directory."""
    for file_name in (f"{table}.parquet", f"{table}.csv"):
        if files.exists(spark, f"{data_dir}/{file_name}"):
            return f"{data_dir}/{file_name}"
        if matches := [
            name
            for name in files.list_dir(spark, data_dir)
            if name.lower() == file_name
        ]:
            return f"{data_dir}/{min(matches)}"
    raise FileNotFoundError(
        f"Neither {table}.parquet nor {table}.csv is in {data_dir}."
    )


class _CsvCacheEntry:
    """Cached Parquet copy of a raw CSV table in shared storage, rebuilt only when the source files change."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._versions = self._folder = None

    def read(self, spark: SparkSession, path: str, table: str) -> DataFrame:
        with self._lock:
            if (file_stats := files.get_file_stats(spark, path)) != self._versions:
                cache_dir = new_scratch_path(spark, table)
                _parse_csv(spark, [path], table).write.parquet(cache_dir)
                self._versions, self._folder = file_stats, cache_dir
            return spark.read.parquet(self._folder)


_csv_cache: dict[tuple[str, str], _CsvCacheEntry] = {}


def _parse_csv(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    types = _sql_types(SCHEMAS[table])
    raw_df = csv_files.read_fields(
        spark, paths, types, MISSING_MARKERS, lower_case=True
    )
    if table in APPLICATION_TABLES:
        raw_df = materialize(raw_df, f"{table}-fields")
        types |= csv_files.infer_types(
            raw_df, [name for name in raw_df.columns if name not in types]
        )
    return csv_files.cast_columns(
        raw_df, dict.fromkeys(raw_df.columns, "string") | types
    )


def load(
    spark: SparkSession, data_dir: str, table: str, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read a raw table, or a subset of its files, with its declared schema and lowercase column names.

    Column names are validated first, because Spark would fill a missing column with nulls. CSV is
    parsed once per Spark application and cached for later loads and scans; its NA, N/A, NaN and null
    values are treated as missing.
    """
    path = resolve_table_path(spark, data_dir, table)
    selected_paths = (
        list(map(files.as_pattern, only_files))
        if only_files and files.is_dir(spark, path)
        else []
    )
    if path.lower().endswith(".csv"):
        cache_entry = _csv_cache.setdefault(
            (spark.sparkContext.applicationId, path), _CsvCacheEntry()
        )
        return (
            _parse_csv(spark, selected_paths, table)
            if selected_paths
            else cache_entry.read(spark, path, table)
        )
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[table])
    }
    require_columns(stored_types, declared_types, table)
    reader = spark.read.schema(
        StructType(
            [StructField(*column) for column in (stored_types | declared_types).items()]
        )
    )
    return (
        reader.option("basePath", path).parquet(*selected_paths)
        if selected_paths
        else reader.parquet(path)
    )


def load_all(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several raw tables by name, listing their files concurrently."""
    dfs = run_concurrently(
        spark, *(partial(load, spark, data_dir, table) for table in tables)
    )
    return dict(zip(tables, dfs, strict=True))
