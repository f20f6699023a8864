"""Versioned output tables with atomic overwrites.

Spark's overwrite mode deletes a table before writing it, so a failed run loses the data. Here each
version is written to a new numbered directory and becomes visible only once a commit marker
references it::

    daily_nutrients/table_version=1/year_month=2025-01/part-*.parquet
    daily_nutrients/table_version=2/year_month=2025-01/part-*.parquet
    daily_nutrients/_published/2

Only the latest marker is read. Nothing is ever deleted; see ``StoredTable.obsolete_folders``. A
table supports one writer at a time and any number of concurrent readers.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, escape_glob
from tallyhouse.sources.formats import PARQUET, read_options, write_options

_VERSION = "table_version="
_MARKERS = "_published"


class StorageLayout(NamedTuple):
    """A table's storage settings. ``compression`` falls back to the format's default codec."""

    file_format: str = PARQUET
    partition_by: str | None = None
    compression: str | None = None


class Batch(NamedTuple):
    """A micro-batch identifier. Its ``number`` is unique only within its ``stream``."""

    stream: str
    number: int


class _CommitMarker(NamedTuple):
    """Commit metadata. ``versions`` maps each partition ('' if unpartitioned) to its version."""

    version: int
    schema: StructType
    layout: StorageLayout
    versions: dict[str, int]
    batch: Batch | None


class StoredTable:
    """A versioned table stored at ``output_dir/name``."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self._spark = spark
        self._folder = Folder(spark, f"{output_dir.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folder.numbers(_MARKERS))

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether the latest commit was made for this micro-batch.

        Spark replays only its latest batch. An earlier batch, or one from another stream, means
        that the streaming checkpoint no longer matches this table, and raises ``ValueError``.
        """
        last_batch = self._current().batch if batch and self.exists() else None
        if last_batch and (
            batch.stream != last_batch.stream or batch.number < last_batch.number
        ):
            raise ValueError(
                f"{self._folder.path} ends with {last_batch} and cannot take {batch}. The stream's "
                "progress was lost or replaced; restore it, or use a new output folder"
            )
        return last_batch is not None and batch == last_batch

    @contextmanager
    def new_version(
        self,
        schema: StructType,
        layout: StorageLayout = StorageLayout(),
        batch: Batch | None = None,
        keep_other_partitions: bool = False,
    ) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the ``with`` block succeeds."""
        version = max(self._folder.numbers(".", _VERSION), default=0) + 1
        yield self._location(version)
        written_partitions = [""]
        if layout.partition_by:
            written_partitions = [
                name
                for name in self._folder.names(f"{_VERSION}{version}")
                if "=" in name
            ]
        retained_versions = self._current().versions if keep_other_partitions else {}
        self._mark(
            _CommitMarker(
                version,
                schema,
                layout,
                retained_versions | dict.fromkeys(written_partitions, version),
                batch,
            )
        )

    def replace(
        self,
        df: DataFrame,
        layout: StorageLayout = StorageLayout(),
        batch: Batch | None = None,
        keep_other_partitions: bool = False,
    ) -> None:
        """Atomically overwrite the table with ``df``, or only the partitions present in ``df``."""
        with self.new_version(
            df.schema, layout, batch, keep_other_partitions
        ) as location:
            _write(df, location, layout, "errorifexists")

    def revise(self, df: DataFrame) -> None:
        """Overwrite the table with data derived from it, keeping its layout and last batch ID.

        Preserving the batch ID lets the stream that writes to the table resume.
        """
        marker = self._current()
        self.replace(df, marker.layout, marker.batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the current version, like a SQL insert; streaming readers pick them up.

        Columns are matched by name, and missing columns are null. An interrupted call may already
        have written its rows, so a caller that retries must exclude rows already in the table.
        """
        marker = self._current()
        if set(df.columns) - set(marker.schema.names) or marker.layout.partition_by:
            raise ValueError(
                f"{self._folder.path} has other columns, or is partitioned"
            )
        _write(df.to(marker.schema), self.location(), marker.layout, "append")
        if batch:
            self._mark(marker._replace(batch=batch))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        _, schema, layout, versions, _ = self._current()
        if not versions:
            return self._spark.createDataFrame([], schema)
        df = self._spark.read.load(
            [
                escape_glob(f"{self._location(version)}/{partition}")
                for partition, version in versions.items()
            ],
            format=layout.file_format,
            schema=schema,
            basePath=self._folder.path,
            **read_options(layout.file_format, schema, line_breaks=True),
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def layout(self) -> StorageLayout:
        """Return the table's current storage layout."""
        return self._current().layout

    def location(self) -> str:
        """Return the current version's directory, for tools that read its files directly."""
        marker = self._current()
        if set(marker.versions.values()) - {marker.version}:
            raise ValueError(
                f"The partitions of {self._folder.path} lie in several folders"
            )
        return self._location(marker.version)

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded versions and aborted writes for a retention job to delete."""
        marker = self._current()
        unreferenced = set(self._folder.numbers(".", _VERSION)) - set(
            marker.versions.values()
        )
        return [
            self._location(version)
            for version in sorted(unreferenced)
            if version < marker.version
        ]

    def _location(self, version: int) -> str:
        return f"{self._folder.path}/{_VERSION}{version}"

    def _mark(self, marker: _CommitMarker) -> None:
        payload = marker._asdict() | {"schema": marker.schema.toNullable().jsonValue()}
        commit_number = max(self._folder.numbers(_MARKERS), default=0) + 1
        self._folder.add_text(f"{_MARKERS}/{commit_number}", json.dumps(payload))

    def _current(self) -> _CommitMarker:
        if not (commit_numbers := self._folder.numbers(_MARKERS)):
            raise FileNotFoundError(f"No table has been stored in {self._folder.path}")
        raw_marker = _CommitMarker(
            **json.loads(self._folder.read_text(f"{_MARKERS}/{max(commit_numbers)}"))
        )
        return raw_marker._replace(
            schema=StructType.fromJson(raw_marker.schema),
            layout=StorageLayout(*raw_marker.layout),
            batch=raw_marker.batch and Batch(*raw_marker.batch),
        )


def _write(df: DataFrame, location: str, layout: StorageLayout, mode: str) -> None:
    options = write_options(layout.file_format)
    if layout.compression:
        options["compression"] = layout.compression
    df.write.save(location, layout.file_format, mode, layout.partition_by, **options)


def publish(
    df: DataFrame, output_dir: str, name: str, layout: StorageLayout = StorageLayout()
) -> DataFrame:
    """Overwrite a stored table with ``df`` and return the committed snapshot."""
    table = StoredTable(df.sparkSession, output_dir, name)
    table.replace(df, layout)
    return table.read()


def publish_all(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
    layout: StorageLayout = StorageLayout(),
) -> dict[str, StoredTable]:
    """Build and overwrite multiple stored tables concurrently."""
    tables = {name: StoredTable(spark, output_dir, name) for name in builders}
    run_concurrently(
        spark, lambda name: tables[name].replace(builders[name](), layout), builders
    )
    return tables
