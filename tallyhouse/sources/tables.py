"""Input table discovery, with batch and streaming readers that apply the declared schemas.

A *source* is a directory that contains each table as one of

* ``NAME.parquet`` or ``NAME.csv``, either a single file or a directory of files;
* ``NAME``, a directory of Parquet or CSV files, optionally partitioned (e.g. ``month=3``);
* ``NAME``, a table that another job stored there, or that a stream appends to.

CSV files are read in splits, and by default a record must fit on one line. Enable
``spark.tallyhouse.csvLineBreaks`` to allow line breaks in quoted fields. Batch jobs then still read
in splits, at the cost of a shuffle, while streams read each file in a single task. Stored tables do
not need this setting.

Batch jobs also accept ``catalog:NAMESPACE`` for tables in the session's catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder, escape_glob
from tallyhouse.sources.formats import CSV, PARQUET, read_options
from tallyhouse.sources.records import parse_records, read_records
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable

CATALOG_PREFIX = "catalog:"
CSV_LINE_BREAKS_SETTING = "spark.tallyhouse.csvLineBreaks"

# Layoff reports are external data, with their own header names and a literal NULL for nulls.
_CSV_OPTION_OVERRIDES = {"layoffs": {"enforceSchema": "true", "nullValue": "NULL"}}


def allows_line_breaks(spark: SparkSession) -> bool:
    """Return whether the session allows line breaks in quoted fields of external CSV files."""
    return spark.conf.get(CSV_LINE_BREAKS_SETTING, "false").lower() == "true"


def _table_read_options(
    spark: SparkSession, name: str, file_format: str
) -> dict[str, str]:
    overrides = _CSV_OPTION_OVERRIDES.get(name, {}) if file_format == CSV else {}
    return {
        **read_options(file_format, SCHEMAS[name], allows_line_breaks(spark)),
        **overrides,
    }


def _find_files(folder: Folder, name: str) -> tuple[str, str] | None:
    """Return the relative path and format of an unversioned table, or None if there is none."""
    for file_format in (PARQUET, CSV):
        if folder.has(f"{name}.{file_format}"):
            return f"{name}.{file_format}", file_format
    partition_glob = name
    while not folder.matches(f"{name}/table_version=*") and folder.matches(
        partition_glob
    ):
        for file_format in (PARQUET, CSV):
            if folder.matches(f"{partition_glob}/*.{file_format}"):
                return name, file_format
        partition_glob += "/*=*"
    return None


def _qualified_name(source: str, name: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"


def list_tables(spark: SparkSession, source: str) -> list[str]:
    """List the tables in the source that have a declared schema."""
    if source.startswith(CATALOG_PREFIX):
        return [
            name
            for name in SCHEMAS
            if spark.catalog.tableExists(_qualified_name(source, name))
        ]
    folder = Folder(spark, source)
    return [
        name
        for name in SCHEMAS
        if _find_files(folder, name) or StoredTable(spark, source, name).exists()
    ]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame with its declared schema."""
    schema = SCHEMAS[name]
    if source.startswith(CATALOG_PREFIX):
        return spark.table(_qualified_name(source, name)).to(schema)
    folder = Folder(spark, source)
    file_match = _find_files(folder, name)
    if file_match is None:
        table = StoredTable(spark, source, name)
        if not table.exists():
            raise FileNotFoundError(
                f"{source} holds no table {name}, as Parquet or as CSV"
            )
        return table.read().to(schema)
    relative_path, file_format = file_match
    path = escape_glob(f"{folder.path}/{relative_path}")
    options = _table_read_options(spark, name, file_format)
    if options.pop("multiLine", None) == "true":
        records = read_records(spark.read.text(path, lineSep="\n"), ",")
        return parse_records(records, schema, options)
    return spark.read.load(path, file_format, schema, **options).select(schema.names)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple tables as batch DataFrames."""
    return [read_table(spark, source, name) for name in names]


def resolve_stream_input(
    spark: SparkSession, source: str, name: str
) -> tuple[str, str, dict[str, str]]:
    """Return the path, format and options for reading a table as a stream."""
    folder = Folder(spark, source)
    file_match = _find_files(folder, name)
    if file_match is None:
        table = StoredTable(spark, source, name)
        file_format = table.layout().file_format
        options = read_options(file_format, SCHEMAS[name], line_breaks=True)
        return escape_glob(table.location()), file_format, options
    relative_path, file_format = file_match
    # The file stream source requires a directory or a glob, so wrap a single file in a glob.
    pattern = f"{{{relative_path}}}" if folder.is_file(relative_path) else relative_path
    return (
        f"{escape_glob(folder.path)}/{pattern}",
        file_format,
        _table_read_options(spark, name, file_format),
    )


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    For a stored table, this monitors the current ``location()``, where appends and SQL inserts go.
    """
    path, file_format, options = resolve_stream_input(spark, source, name)
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    schema = SCHEMAS[name]
    return spark.readStream.load(path, file_format, schema, **options).select(
        schema.names
    )
