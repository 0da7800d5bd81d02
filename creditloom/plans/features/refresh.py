"""Incremental bureau features, updated from incoming files without rescanning the existing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.errors import DataCheckError
from creditloom.names import KEY
from creditloom.operators.columns import aggregate
from creditloom.operators.history import BUREAU
from creditloom.runtime import broadcast_if_small, checkpoint, create_local_dataframe
from creditloom.sources import deliveries
from creditloom.sources.batches import BATCH_NO, BatchTable, UpsertTable
from creditloom.sources.schemas import SCHEMAS

_FILE_SIGNATURE_SCHEMA = "file_name STRING, n_lines BIGINT, checksum BIGINT"
_REJECTED_LINE_SCHEMA = (
    "file_name STRING, line_no BIGINT, raw_line STRING, reject_reason STRING"
)


def _compute_partial_aggregates(bureau: DataFrame) -> DataFrame:
    return BUREAU.partial(bureau).selectExpr("*", "false AS was_known")


class IncrementalBureauFeatures:
    """Mergeable partial aggregates per applicant, with a ledger of processed files.

    Batch 0 is the initial history and each merge adds a batch. The aggregates are written last, and a
    ledger entry is valid only once its aggregates are committed, so an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = _compute_partial_aggregates(
            create_local_dataframe(spark, [], SCHEMAS["bureau"])
        ).schema
        self.totals = UpsertTable(spark, f"{path}/totals", schema, [KEY])
        self.ledger = BatchTable(
            spark, f"{path}/merged_files", StructType.fromDDL(_FILE_SIGNATURE_SCHEMA)
        )
        self.rejects = BatchTable(
            spark, f"{path}/rejects", StructType.fromDDL(_REJECTED_LINE_SCHEMA)
        )

    def initialize(self, bureau: DataFrame) -> None:
        """Write the partial aggregates of the existing history as batch 0, unless already initialized."""
        if self.totals.last_batch() is None:
            self.totals.write_batch(_compute_partial_aggregates(bureau), 0)

    def merge(self, lines: DataFrame) -> None:
        """Merge incoming files whose name or content is new, upserting only the affected applicants."""
        batch_no = self._last_batch() + 1
        signatures = aggregate(
            lines,
            ["file_name"],
            "count(*) AS n_lines",
            "bit_xor(xxhash64(line_no, raw_line)) AS checksum",
        )
        merged_files = self.ledger.read(up_to=batch_no - 1)
        self.ledger.write_batch(
            signatures.join(merged_files, signatures.columns, "left_anti"), batch_no
        )
        new_files = self.ledger.read().filter(f"{BATCH_NO} = {batch_no}")
        if new_files.isEmpty():
            return

        new_lines = lines.join(broadcast_if_small(new_files), "file_name", "left_semi")
        parsed = checkpoint(deliveries.parse_lines(new_lines, SCHEMAS["bureau"], KEY))
        self.rejects.write_batch(deliveries.rejected_lines(parsed), batch_no)
        new_totals = _compute_partial_aggregates(deliveries.accepted_rows(parsed))
        affected_totals = self.totals.read().join(
            new_totals.select(KEY), KEY, "left_semi"
        )
        previous_totals = affected_totals.selectExpr(
            f"* EXCEPT (was_known, {BATCH_NO})", "true AS was_known"
        )
        self.totals.write_batch(
            BUREAU.merge(
                previous_totals.unionByName(new_totals), "any(was_known) AS was_known"
            ),
            batch_no,
        )

    def read(self) -> DataFrame:
        """Return the current features, with each applicant's ``change_kind`` from the latest merge."""
        change_kind = f"""
            CASE WHEN {BATCH_NO} = 0 OR {BATCH_NO} < {self._last_batch()} THEN 'unchanged'
                 WHEN was_known THEN 'updated' ELSE 'inserted' END AS change_kind"""
        return BUREAU.finish(
            self.totals.read().selectExpr("*", change_kind), keep=["change_kind"]
        )

    def _last_batch(self) -> int:
        if (batch_no := self.totals.last_batch()) is None:
            raise DataCheckError(
                "There are no saved bureau features yet; call initialize first."
            )
        return batch_no
