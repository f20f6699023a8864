"""Write streams to stored tables with exactly-once semantics.

Append-only tables use Spark's file sink. Mutable tables are written from ``foreachBatch`` and
record their last committed batch.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import default_settings, is_local
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.growing import IncrementalTable
from tallyhouse.sources.stored import Batch, StorageLayout, StoredTable
from tallyhouse.sources.tables import read_stream, read_table, resolve_stream_input
from tallyhouse.streaming.upserts import upsert

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store config, with one shuffle partition per core in local mode.

    The state partition count is fixed on the first run, and 200 is too many for a single machine.
    """
    if not is_local(spark):
        return _ROCKSDB_STATE_CONFIG
    num_cores = spark.sparkContext.defaultParallelism
    return {**_ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": str(num_cores)}


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, resuming from the last run that wrote to ``folder``.

    It stops after processing all available data, unless ``poll_seconds`` is set to poll for new
    files. Checkpoints and state are stored in the ``progress`` subfolder, next to the output tables.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    progress: str = "_progress"
    _inputs: list[str] = field(default_factory=list, init=False)
    _polling: list[StreamingQuery] = field(default_factory=list, init=False)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        path = resolve_stream_input(self.spark, self.source, name)[0]
        self._inputs.append(path.rpartition("/")[2])
        return read_stream(self.spark, self.source, name, self.files_per_batch)

    def static(self, name: str) -> DataFrame:
        """Read the current contents of an input table as a static DataFrame."""
        return read_table(self.spark, self.source, name)

    def table(self, name: str) -> StoredTable:
        """Return the output table with the given name."""
        return StoredTable(self.spark, self.folder, name)

    @contextmanager
    def appending(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> Iterator[IncrementalTable]:
        """Append a stream to a table and yield the table for downstream streams to read.

        In polling mode, all the queries run concurrently. Otherwise, this query has processed all
        available data before the ``with`` block starts.
        """
        table = IncrementalTable(self.spark, self.folder, name, stream_df.schema)
        with self._running(
            table.sink(stream_df, self._progress_of(name), partition_by)
        ):
            yield table

    def append(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a stream to a table and return the table's rows."""
        with self.appending(stream_df, name, partition_by) as table:
            self._wait()
        return table.read()

    def drain(
        self,
        changes_df: DataFrame,
        last_table: str,
        write_batch: Callable[[DataFrame, Batch | None], None],
    ) -> None:
        """Call ``write_batch`` with each micro-batch's new or updated rows and its ``Batch``.

        ``write_batch`` must commit its tables with that batch, writing ``last_table`` last. If Spark
        replays a batch after a failure, tables that already committed it skip it. The tables reject
        all batches if the checkpoint is lost, and a lost table also fails the stream. If no input
        file has arrived yet, the tables are created from an empty DataFrame with no batch.
        """
        checkpoint_dir = self._progress_of(last_table)

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(
                json.loads(checkpoint_dir.read_text("metadata"))["id"], batch_id
            )
            if batch_id and not self.table(last_table).exists():
                raise ValueError(
                    f"{last_table} has lost earlier batches; use a new output folder"
                )
            if self.table(last_table).has_batch(batch):
                # Already committed, but the state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch)

        writer = changes_df.writeStream.outputMode("update").foreachBatch(
            write_batch_once
        )
        with self._running(writer.option("checkpointLocation", checkpoint_dir.path)):
            self._wait()
        if not self.table(last_table).exists():
            write_batch(self.spark.createDataFrame([], changes_df.schema), None)

    def upsert(
        self,
        changes_df: DataFrame,
        name: str,
        key_columns: Sequence[str],
        layout: StorageLayout = StorageLayout(),
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``finish`` to each micro-batch, upsert the result, and return the table's rows."""
        table = self.table(name)

        def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
            upsert(table, finish(batch_df), key_columns, batch, layout)

        self.drain(changes_df, name, write_batch)
        return table.read()

    @contextmanager
    def _running(self, writer: DataStreamWriter) -> Iterator[None]:
        if self.poll_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        with default_settings(self.spark, _get_state_store_config(self.spark)):
            query = writer.trigger(**trigger).start()
        try:
            if self.poll_seconds is None:
                query.awaitTermination()
            else:
                self._polling.append(query)
            yield
        finally:
            query.stop()

    def _wait(self) -> None:
        """Block until any polling query terminates, raising if it failed."""
        while self._polling and not any(
            query.awaitTermination(1) for query in self._polling
        ):
            continue

    def _progress_of(self, table_name: str) -> Folder:
        """Return the checkpoint directory for a table's stream, raising if an input was replaced.

        A replaced input has new files, so the stream would reprocess its existing rows as new data.
        """
        checkpoint_dir = Folder(
            self.spark, f"{self.folder}/{self.progress}/{table_name}"
        )
        inputs = ", ".join(sorted(set(self._inputs)))
        if not checkpoint_dir.has("inputs"):
            checkpoint_dir.add_text("inputs", inputs)
        elif (previous_inputs := checkpoint_dir.read_text("inputs")) != inputs:
            raise ValueError(
                f"The input {previous_inputs} was replaced; use a new output folder"
            )
        return checkpoint_dir
