"""Append-only Parquet tables with exactly-once writes, usable as streaming sources.

A table is written either by a stream, through Spark's file sink, or by batch jobs, as numbered
``delivery`` partitions. Any Spark session can read it as a plain Parquet folder. The file sink
records absolute file paths, so a table written by it cannot be moved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder, escape_glob

DELIVERY_COLUMN = "delivery"


class IncrementalTable:
    """An append-only table stored at ``folder/name``. Partition columns come last in the schema."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        self._spark = spark
        self._schema = schema.toNullable()
        self._folder = Folder(spark, f"{folder.rstrip('/')}/{name}")
        if escape_glob(self._folder.path) != self._folder.path:
            # Spark would treat the path as a glob and also read files from failed batches.
            raise ValueError(f"{self._folder.path} must hold no pattern characters")

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        df = self._spark.read.schema(self._schema).parquet(self._folder.path)
        return df.select(self._schema.names)

    def follow(self) -> DataFrame:
        """Read the table as a stream of existing rows followed by newly appended ones."""
        stream_df = self._spark.readStream.schema(self._schema).parquet(
            self._folder.path
        )
        return stream_df.select(self._schema.names)

    def deliver(self, df: DataFrame, delivery_id: int) -> None:
        """Write ``df`` as the partition ``delivery=<delivery_id>``, atomically and idempotently.

        Columns are matched by name, and missing columns are filled with null.
        """
        partition = f"{DELIVERY_COLUMN}={delivery_id:d}"
        if not self._folder.has(partition):
            data_schema = StructType(
                [field for field in self._schema if field.name != DELIVERY_COLUMN]
            )
            with self._folder.draft_of(partition) as staging_path:
                df.to(data_schema).write.parquet(staging_path)

    def sink(
        self, stream_df: DataFrame, checkpoint: Folder, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` to the table, using the given checkpoint.

        The file sink skips batch ids it has already committed, so a checkpoint that is behind the
        table would silently drop new rows. Raises ``ValueError`` if the checkpoint is behind or
        ahead of the table.
        """
        last_written = max(self._folder.numbers("_spark_metadata"), default=-1)
        last_started, last_committed = (
            max(checkpoint.numbers(log), default=-1) for log in ("offsets", "commits")
        )
        if not last_committed <= last_written <= last_started:
            raise ValueError(
                f"{self._folder.path} ends with batch {last_written} and its stream with {last_started}. One of "
                "them was lost or replaced; restore it, or use a new output folder"
            )
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        return writer.options(
            path=self._folder.path, checkpointLocation=checkpoint.path
        )
