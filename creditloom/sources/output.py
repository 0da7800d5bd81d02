"""Output directory for a job's tables, reports and models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import (
    create_local_dataframe,
    new_scratch_path,
    run_concurrently,
)
from creditloom.sources import files
from creditloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


class JobOutput:
    """Named outputs stored under ``out_dir``, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
        write_table(df, self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with headers in overwrite mode and return a DataFrame that reads them back."""
        write_table(df, self.path(name), "csv")
        log.info("Wrote %s", self.path(name))
        return read_table(self.spark, self.path(name), "csv", df.schema)

    def save_list(self, name: str, header: str, items: Sequence[str]) -> None:
        """Write a short list, such as feature names, to a single CSV file, preserving order."""
        df = create_local_dataframe(
            self.spark, ([item] for item in items), f"{header} STRING"
        )
        write_table(df.coalesce(1), self.path(name), "csv")

    def read(self, name: str) -> DataFrame:
        """Read a previously saved Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def record(self, name: str, metadata: dict[str, Any]) -> None:
        """Log run metadata and write it to ``reports/<name>.json``."""
        log.info("%s: %s", name, metadata)
        files.write_json(self.spark, self.path(f"reports/{name}.json"), metadata)

    def report(self, **reports: DataFrame) -> None:
        """Write each table to ``reports/<name>``."""
        run_concurrently(
            self.spark,
            *(
                partial(self.save, f"reports/{name}", df)
                for name, df in reports.items()
            ),
        )
