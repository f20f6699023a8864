"""Catalog helpers that register stored tables and snapshots for SQL access."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.constants import sql_string_literal
from tallyhouse.sources.scratch import checkpoint


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return f"`{name}`"


def _qualified_name(namespace: str, table: str) -> str:
    return f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    name = _quote_identifier(namespace)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
    )


def recreate_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if needed and drop its tables and views, without deleting any files.

    Dropping a view or an external table only removes its catalog entry. Dropping a managed table
    would delete its data, so a namespace that contains one raises ``ValueError``.
    """
    create_namespace(spark, namespace, location)
    drop_keywords = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}
    tables = [
        table for table in spark.catalog.listTables(namespace) if not table.isTemporary
    ]
    protected_tables = [
        table.name for table in tables if table.tableType not in drop_keywords
    ]
    if protected_tables:
        raise ValueError(
            f"Namespace {namespace} holds tables that are not external: {protected_tables}"
        )
    for table in tables:
        spark.sql(
            f"DROP {drop_keywords[table.tableType]} {_qualified_name(namespace, table.name)}"
        )


def create_external_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    column_definitions: str,
    location: str,
    bucket_spec: tuple[str, int] | None = None,
) -> None:
    """Register a directory of Parquet files as the external table ``namespace.table``.

    ``bucket_spec`` is the (column, count) of the sorted buckets that Spark wrote to ``location``.
    """
    bucket_clause = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1:d} BUCKETS"
    spark.sql(
        f"CREATE TABLE {_qualified_name(namespace, table)} ({column_definitions}) USING parquet "
        f"{bucket_clause.format(_quote_identifier(bucket_spec[0]), bucket_spec[1]) if bucket_spec else ''} "
        f"LOCATION {sql_string_literal(location)}"
    )


def create_union_view(
    spark: SparkSession, namespace: str, view: str, tables: Sequence[str]
) -> None:
    """Create a view over the ``UNION ALL`` of the given tables in the namespace."""
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM {_qualified_name(namespace, name)}" for name in tables
    )
    spark.sql(f"CREATE VIEW {_qualified_name(namespace, view)} AS {union_sql}")


def create_table_like(
    template_df: DataFrame,
    namespace: str,
    table: str,
    location: str,
    extra_columns: str = "",
) -> str:
    """Create an empty external table with the template's schema plus any extra columns.

    Returns the qualified table name. The table shares no files with the template, so changing it
    never affects the original. Populate it with ``df.write.insertInto(name)``, which resolves
    columns by position, not by name.
    """
    spark = template_df.sparkSession
    name = _qualified_name(namespace, table)
    temp_view = f"m{uuid.uuid4().hex}"
    template_df.createTempView(temp_view)
    try:
        spark.sql(
            f"CREATE TABLE {name} LIKE {temp_view} USING parquet LOCATION {sql_string_literal(location)}"
        )
    finally:
        spark.catalog.dropTempView(temp_view)
    if extra_columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({extra_columns})")
    return name


def set_table_location(
    spark: SparkSession, namespace: str, table: str, location: str
) -> None:
    """Atomically point an external table at the current contents of ``location``."""
    spark.sql(
        f"ALTER TABLE {_qualified_name(namespace, table)} SET LOCATION {sql_string_literal(location)}"
    )


def create_snapshot_view(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` and register it as a temp view; a plain view would re-read the source."""
    checkpoint(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
