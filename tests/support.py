"""Test helpers for building input tables and comparing results."""

import io
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING
from tallyhouse.plain_sql import load_statement
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable

Rows = Iterable[Mapping[str, object]]

# Simulate large data: disable auto-broadcast and partition coalescing, and lower the hot key threshold.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "5",
}


def date_from_offset(offset: int) -> date:
    """Return the date ``offset`` days after Wednesday, 1 January 2025."""
    return date(2025, 1, 1) + timedelta(days=offset)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build dict records from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def add_sequential_ids(id_column: str, rows: Rows) -> list[dict]:
    """Add a sequential ID to each row, starting at 1."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source(source_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return the source path. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def deliver(source_dir: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Stage and rename atomically so a running stream never sees a partially written file.
    pq.write_table(make_arrow_table(table_name, rows), source_dir / "arriving")
    (source_dir / "arriving").rename(table_dir / f"part-{part_number}.parquet")


def read_source_rows(source: str, table_name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def read_stored_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> DataFrame:
    """Read a table written by a job."""
    return StoredTable(spark, output_dir, table_name).read()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_count_is_likely(count: int, probabilities: Iterable[float]) -> None:
    """Assert that a count of independent events is within 5 sigma + 1 of its expected value."""
    probabilities = np.fromiter(probabilities, float)
    assert (
        abs(count - probabilities.sum())
        <= 5 * np.sqrt((probabilities * (1 - probabilities)).sum()) + 1
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_tuples(tuple(row) for row in selected_df.collect())


def sort_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, source: str) -> pa.Table:
    """Run SQL in DuckDB over a source's tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 4)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def assert_matches_reference_sql(df: DataFrame, query_name: str, source: str) -> None:
    """Assert that a DataFrame matches the result of the named reference SQL query."""
    assert_same_table(df.toArrow(), run_sql(load_statement(query_name), source))
