"""Tests for table reads, CSV round trips, stored tables and scratch storage."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyhouse.session import session_settings
from tallyhouse.sources import scratch
from tallyhouse.sources.folders import list_input_files
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.growing import IncrementalTable
from tallyhouse.sources.namespaces import create_table_like, recreate_namespace
from tallyhouse.sources.stored import Batch, StorageLayout, StoredTable, publish
from tallyhouse.sources.tables import CSV_LINE_BREAKS_SETTING, read_table
from tallyhouse.streaming.upserts import upsert
from tests.support import (
    date_from_offset,
    deliver,
    make_input_df,
    collect_sorted_tuples,
    write_source,
)

HEADER = "meal_log_id,user_id,meal_date,meal_name,food_id,grams"
EDGE_CASE_STRINGS = [
    *(None, "", " ", " x ", "\t", '"', '""', "\\", '\\"', "a,b", "#x", "NULL", "\\N"),
    *("a\nb", "a\r\nb", "a\rb", 'a\0"b', "\r", "\n", "\N{BYTE ORDER MARK}x", "技研 😀"),
]


def _make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


@pytest.mark.parametrize("place", ["fact_meal_logs.csv", "fact_meal_logs/part.csv"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_is_read_with_declared_schema(spark, tmp_path, place, line_end):
    path = tmp_path / place
    path.parent.mkdir(exist_ok=True)
    lines = [HEADER, '1,2,2025-01-01,"a, ""b""",3,4.5', '2,2,,"",,', ""]
    path.write_bytes(line_end.join(lines).encode())
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "fact_meal_logs")
    ) == [
        (1, 2, date_from_offset(0), 'a, "b"', 3, 4.5),
        (2, 2, None, "", None, None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\n1,2,2025-01-01,Lunch,3,lots\n",
        "user_id,meal_log_id,meal_date,meal_name,food_id,grams\n2,1,2025-01-01,Lunch,3,4\n",
    ],
)
def test_read_fails_on_malformed_value_or_mismatched_header(spark, tmp_path, content):
    (tmp_path / "fact_meal_logs.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "fact_meal_logs").collect()


def test_single_csv_file_with_string_column_is_splittable(spark, tmp_path):
    lines = (f'{number},2,2025-01-01,"a, b",3,4.5\n' for number in range(5000))
    (tmp_path / "fact_meal_logs.csv").write_text(f"{HEADER}\n{''.join(lines)}")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        meals_df = read_table(spark, str(tmp_path), "fact_meal_logs")
        assert meals_df.rdd.getNumPartitions() > 10
        assert collect_sorted_tuples(meals_df, "meal_log_id", "meal_name") == [
            (n, "a, b") for n in range(5000)
        ]


def test_external_multiline_csv_requires_line_breaks_setting(spark, tmp_path):
    (tmp_path / "layoffs.csv").write_text('a,b,c,d,e,f,g,h,i\n"Acme\nInc",,,,,,,,\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_sorted_tuples(read_table(spark, str(tmp_path), "layoffs"), "company")
    with session_settings(spark, {CSV_LINE_BREAKS_SETTING: "true"}):
        assert collect_sorted_tuples(
            read_table(spark, str(tmp_path), "layoffs"), "company"
        ) == [("Acme\nInc",)]


@pytest.mark.parametrize("entry", ["dim_users", "dim_users.parquet"])
def test_reads_partitioned_directory_as_table(spark, tmp_path, entry):
    users_df = make_input_df(
        spark, "dim_users", [{"user_id": 1, "sex": "F"}, {"user_id": 2}]
    )
    users_df.withColumn("m", lit(1)).write.partitionBy("m", "sex").parquet(
        str(tmp_path / entry)
    )
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "dim_users")
    ) == collect_sorted_tuples(users_df)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="layoffs"):
        read_table(spark, str(tmp_path), "layoffs")


def test_supports_paths_with_spaces_and_glob_characters(spark, tmp_path):
    source_dir = tmp_path / "q1 [final], {new}"
    deliver(source_dir, "dim_users", [{"user_id": 1}])
    users_df = publish(
        read_table(spark, str(source_dir), "dim_users"),
        str(source_dir / "out"),
        "dim_users",
    )
    assert collect_sorted_tuples(users_df, "user_id") == [(1,)]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.characters(codec="utf-8")), min_size=40),
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=40),
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, texts, amounts):
    meals = [{"meal_name": text} for text in EDGE_CASE_STRINGS + texts]
    meals += [{"grams": amount, "meal_date": date(1500, 2, 28)} for amount in amounts]
    meals_df = make_input_df(spark, "fact_meal_logs", meals)
    output_dir = str(tmp_path_factory.mktemp("csv"))
    publish(meals_df, output_dir, "fact_meal_logs", StorageLayout(CSV))
    assert collect_sorted_tuples(
        read_table(spark, output_dir, "fact_meal_logs")
    ) == collect_sorted_tuples(meals_df)


def test_replacing_table_does_not_affect_existing_readers(spark, output):
    first_df = publish(_make_key_value_df(spark, (1, "a"), (2, "b")), output, "pairs")
    second_df = publish(first_df.filter("key = 2"), output, "pairs")
    assert collect_sorted_tuples(first_df) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(second_df) == [(2, "b")]


def test_failed_write_preserves_previous_version(spark, output):
    table = StoredTable(spark, output, "pairs")
    table.replace(_make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", expr("string(raise_error('stopped'))"))
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.replace(_make_key_value_df(spark, (3, "c")))
    assert collect_sorted_tuples(table.read()) == [(3, "c")]
    assert table.obsolete_folders() and table.location() not in table.obsolete_folders()


def test_upsert_enforces_batch_order_and_is_idempotent(spark, output):
    def upsert_batch(batch, *rows):
        upsert(table, _make_key_value_df(spark, *rows), ["key"], batch)

    table = StoredTable(spark, output, "pairs")
    upsert_batch(Batch("s", 0), (1, "a"), (2, "b"))
    upsert_batch(Batch("s", 1))
    upsert_batch(Batch("s", 2), (2, None), (3, "c"))
    upsert_batch(Batch("s", 2), (2, "repeated"))
    for invalid_batch in (Batch("s", 1), Batch("other", 2), Batch("other", 3)):
        with pytest.raises(ValueError, match="progress"):
            upsert_batch(invalid_batch, (2, "stray"))
    expected = [(1, "a"), (2, None), (3, "c")]
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.location()))
        == expected
    )


def test_append_resolves_columns_by_name_and_allows_missing_columns(spark, output):
    table = StoredTable(spark, output, "pairs")
    table.replace(spark.sql("SELECT 1 AS key, 'a' AS value"))
    table.append(spark.sql("SELECT 'b' AS value, 2 AS key"))
    table.append(spark.sql("SELECT 3 AS key"))
    with pytest.raises(ValueError, match="other columns"):
        table.append(spark.sql("SELECT 4 AS key, 'd' AS surprise"))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, None)]


def test_incremental_write_is_atomic_and_idempotent(spark, output):
    schema = StructType.fromDDL("key int, value string, delivery int")
    table = IncrementalTable(spark, output, "pairs", schema)
    table.deliver(spark.sql("SELECT 1 AS key"), 1)
    with pytest.raises(Exception, match="stopped"):
        table.deliver(
            spark.range(9).selectExpr("if(id < 8, 2, raise_error('stopped')) AS key"), 2
        )
    assert collect_sorted_tuples(table.read()) == [(1, None, 1)]
    for value in "ab":
        table.deliver(spark.sql(f"SELECT '{value}' AS value, 2 AS key"), 2)
    assert collect_sorted_tuples(table.read()) == [(1, None, 1), (2, "a", 2)]


def test_create_table_like_supports_positional_inserts(spark, tmp_path):
    source = write_source(tmp_path, layoffs=[{"company": "Acme"}] * 2)
    raw_df = read_table(spark, source, "layoffs")
    original_bytes = Path(source, "layoffs.parquet").read_bytes()
    recreate_namespace(spark, "work", f"{source}/work.db")
    copy_table = create_table_like(raw_df, "work", "copy", f"{source}/copy")
    assert (
        spark.table(copy_table).schema == raw_df.schema
        and spark.table(copy_table).isEmpty()
    )
    raw_df.write.insertInto(copy_table)
    extended_table = create_table_like(
        spark.table(copy_table), "work", "wider", f"{source}/wider", "row_num INT"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY company ORDER BY company) AS num_row"
    )
    spark.table(copy_table).selectExpr("*", row_number_expr).write.insertInto(
        extended_table
    )
    assert collect_sorted_tuples(spark.table(extended_table), "company", "row_num") == [
        ("Acme", 1),
        ("Acme", 2),
    ]
    assert collect_sorted_tuples(spark.table(copy_table)) == collect_sorted_tuples(
        raw_df
    )
    assert Path(source, "layoffs.parquet").read_bytes() == original_bytes


def test_publish_does_not_modify_input_with_same_name(spark, tmp_path):
    source = write_source(tmp_path, dim_users=[{"user_id": 1}])
    original_bytes = Path(source, "dim_users.parquet").read_bytes()
    publish(read_table(spark, source, "dim_users").limit(0), source, "dim_users")
    assert Path(source, "dim_users.parquet").read_bytes() == original_bytes


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.CHECKPOINT_DIR_SETTING: str(tmp_path),
    }
    with session_settings(spark, overrides):
        files = scratch.stage(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in uri for uri in files)


def test_checkpoint_does_not_depend_on_source_or_executor_memory(spark, tmp_path):
    source = write_source(tmp_path, dim_users=[{"user_id": 1}])
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    checkpointed_df = scratch.checkpoint(read_table(spark, source, "dim_users"))
    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
    write_source(tmp_path)
    spark.catalog.clearCache()
    assert collect_sorted_tuples(checkpointed_df, "user_id") == [(1,)]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "contents", [{}, {"a.csv": "x", "é +%.csv": "y", "empty.csv": ""}]
)
def test_list_input_files_includes_empty_files(spark, tmp_path, contents):
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    scan_df = spark.read.text(str(tmp_path))
    uris = [uri for (uri,) in collect_sorted_tuples(list_input_files(scan_df), "uri")]
    assert uris == sorted(scan_df.inputFiles()) and len(uris) == len(contents)
