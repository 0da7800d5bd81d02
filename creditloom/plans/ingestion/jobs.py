"""Jobs that load, inspect and export CSV data.

Incoming CSV lines are read from the ``bureau_csv`` table, or directly from the files at ``csv_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.names import KEY
from creditloom.plans.inputs import load_raw_lines
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources import deliveries
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.tables import load


def ingest_bureau_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse incoming credit bureau CSV lines into a typed table, and quarantine malformed lines.

    Writes ``bureau_delivery`` and ``bureau_delivery_rejects``, and returns the accepted rows.
    """
    output = JobOutput(spark, out_dir)
    parsed = checkpoint(
        deliveries.parse_lines(
            load_raw_lines(spark, data_dir, csv_path), SCHEMAS["bureau"], KEY
        )
    )
    accepted, _ = run_concurrently(
        spark,
        lambda: output.save("bureau_delivery", deliveries.accepted_rows(parsed)),
        lambda: output.save(
            "bureau_delivery_rejects", deliveries.rejected_lines(parsed)
        ),
    )
    return accepted


def infer_csv_schema(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Infer each CSV column's type from all lines, and count the values matching each type."""
    return deliveries.infer_column_types(load_raw_lines(spark, data_dir, csv_path))


def export_applications_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training applications to ``applications_csv``, and return the data read back from those files."""
    return JobOutput(spark, out_dir).save_csv(
        "applications_csv", load(spark, data_dir, "application_train")
    )
