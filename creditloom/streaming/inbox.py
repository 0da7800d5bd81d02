"""Shared streaming logic: reading an inbox directory, starting and resuming queries, and backfilling from a table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.errors import DataCheckError
from creditloom.operators.sampling import SEED
from creditloom.runtime import create_local_dataframe
from creditloom.sources import files
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.tables import load, resolve_table_path, write_table

# Late rows are never dropped, so state never expires and must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 1000


def _create_stream_session(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    """Copy the session and apply the streaming config to the copy, so that other queries are unaffected."""
    parent_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    partition_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    session = spark.newSession()
    for key, value in (STATE_SETTINGS | parent_conf | partition_conf).items():
        session.conf.set(key, value)
    return session


class InboxStream(ABC):
    """Base class for a stream over one raw table, with its checkpoint and outputs stored under ``path``.

    Writes are idempotent: a batch retried after a restart overwrites its own output, so no data is lost or duplicated.
    """

    source_table: str
    output_mode: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the stream's stateful transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stream's output table as of the last completed batch."""

    def empty_batch(self) -> DataFrame:
        """Return an empty batch from which to derive the output schemas."""
        return self.transform(
            create_local_dataframe(self.spark, [], SCHEMAS[self.source_table])
        )

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on a Parquet directory. Trigger every ``interval``, or else stop once caught up.

        State store settings on the session take precedence. The number of state partitions is fixed
        permanently on the first start and defaults to the session's shuffle partitions.
        """
        session = _create_stream_session(self.spark, state_partitions)
        reader = session.readStream.schema(SCHEMAS[self.source_table]).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        stream_df = self.transform(reader.parquet(inbox, recursiveFileLookup=True))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def backfill(
        self, data_dir: str, n_deliveries: int = 3, state_partitions: int | None = None
    ) -> None:
        """Replay the raw table in ``data_dir`` through ``<path>/inbox`` as out-of-order deliveries.

        The query is restarted after the first delivery to surface checkpoint recovery failures
        early. Rerunning the backfill processes pending deliveries and any new source files.
        Raises ``DataCheckError`` if a previously staged source file has changed or been removed.
        """
        inbox = f"{self.path}/inbox"
        files.make_dir(self.spark, inbox)
        deliveries = [
            (f"{load_dir}/{name}", f"{inbox}/load-{load_id}-{name.replace('=', '-')}")
            for load_id, load_dir in enumerate(
                self._deal_out_new_files(data_dir, n_deliveries)
            )
            for name in sorted(files.list_dir(self.spark, load_dir))
            if name.startswith("delivery=")
        ]
        for run_deliveries in (deliveries[:1], deliveries[1:]):
            query = self.start(inbox, "100 milliseconds", state_partitions)
            try:
                query.processAllAvailable()
                for staged_path, inbox_path in run_deliveries:
                    files.move(self.spark, staged_path, inbox_path)
                    _wait_until_idle(query)
            finally:
                query.stop()

    def _deal_out_new_files(self, data_dir: str, n_deliveries: int) -> list[str]:
        """Stage new source files and return all load directories. Each load's marker stores its source file stats."""
        spark, load_dirs, staged_files = self.spark, [], {}
        while (
            marker := files.read_completion_marker(
                spark, load_dir := f"{self.path}/waiting/load-{len(load_dirs)}"
            )
        ) is not None:
            load_dirs.append(load_dir)
            staged_files |= marker
        current_files = files.get_file_stats(
            spark, resolve_table_path(spark, data_dir, self.source_table)
        )
        if changed := sorted(
            file
            for file, stats in staged_files.items()
            if current_files.get(file) != stats
        ):
            raise DataCheckError(
                f"{changed[0]} has changed or gone since it was streamed; backfill into a new folder."
            )
        if new_files := {
            file: stats
            for file, stats in current_files.items()
            if file not in staged_files
        }:
            source_df = load(
                spark, data_dir, self.source_table, only_files=sorted(new_files)
            )
            deliveries_df = source_df.selectExpr(
                "*", f"int(rand({SEED}) * {n_deliveries}) AS delivery"
            )
            write_table(deliveries_df, load_dir, partition_by=["delivery"])
            files.write_completion_marker(spark, load_dir, new_files)
            load_dirs.append(load_dir)
        return load_dirs


def _wait_until_idle(query: StreamingQuery) -> None:
    """Wait for two idle polls, since the first may have listed the inbox before the files arrived."""
    query.processAllAvailable()
    query.processAllAvailable()
