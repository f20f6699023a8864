"""Helpers to run vectorized Python over a DataFrame in bounded batches and materialize the results."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import batch_slices, run_offsets
from tallyhouse.operators.partitioning import repartition_for_explode
from tallyhouse.session import default_settings
from tallyhouse.sources import scratch
from tallyhouse.sources.folders import Folder

# Arrow arrays, numpy arrays or lists, in output schema order.
Columns = Sequence

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LIBRARY_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tallyhouse-sources.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def _distribute_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_LIBRARY_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(
        spark,
        Folder(spark, scratch.get_checkpoint_dir(spark)).temporary_path("library"),
    )
    folder.add_file(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors, and cap the Arrow batch size unless already set.

    A library running from an archive has already been distributed by ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    with _DISTRIBUTION_LOCK:
        is_distributed = any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        )
        if _LIBRARY_DIR.is_dir() and not is_distributed:
            _distribute_library(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage, then clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.stage(rows)


def bounded_sample(
    rows: DataFrame, max_rows: int, *key_cols: Column | str
) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, selected and ordered by a hash of ``key_cols``.

    Rows are prefiltered to avoid fetching ``max_rows`` rows from every partition.
    """
    fraction = min(1.0, (1.2 * max_rows + 50) / max(rows.count(), 1))
    sample_hash = shiftrightunsigned(xxhash64(*key_cols), 1)
    return (
        rows.where(sample_hash <= fraction * 2.0**63)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in string columns, with U+FFFD."""
    try:
        if column.type in (pa.string(), pa.large_string()):
            column.validate(full=True)
    except pa.ArrowInvalid:
        values = column.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value and value.decode(errors="replace") for value in values], column.type
        )
    return column


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sanitized_batches = (
            pa.record_batch(list(map(sanitize_utf8, batch.columns)), batch.column_names)
            for batch in batches
            if batch.num_rows
        )
        for columns in work(sanitized_batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Spark keeps idle Python workers alive, so release the memory this task used.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each Arrow batch."""
    return map_partitions(rows, lambda batches: map(work, batches), schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Like ``map_batches``, but each batch has at most ``batch_bytes`` of ``text``, or a single row."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                yield work(batch[row_slice])

    return map_partitions(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``work`` to batches of complete groups, passing the group offsets with each batch.

    Unlike ``applyInArrow``, this passes many groups per call, so small groups add little overhead.
    The keys must not be null, and the caller must bound the group size.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            offsets = get_group_offsets(batch)[:-1]
            if offsets[-1]:
                yield from work(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from work(batch, get_group_offsets(batch))

    grouped = repartition_for_explode(rows, *keys).sortWithinPartitions(*keys, *order)
    return map_partitions(grouped, process_partition, schema)
