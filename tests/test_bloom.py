"""Tests for Bloom filter membership, size limits and shuffle reduction in joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from tallyhouse.operators.bloom import (
    FILTER_BYTES_SETTING,
    BloomFilter,
    bloom_filter_join,
)
from tallyhouse.operators.pruning import MAX_LISTED_IDS, IdFilter
from tallyhouse.session import session_settings
from tallyhouse.sources.stored import Batch, StorageLayout, StoredTable
from tallyhouse.streaming.upserts import upsert
from tests.support import get_physical_plan, collect_sorted_tuples

SINGLE_BLOCK_CONFIG = {FILTER_BYTES_SETTING: "4096"}


def _count_shuffled_rows(df, column: str) -> int:
    """Execute a DataFrame and count the records written by shuffles that include ``column``."""

    def count_shuffle_records(node) -> int:
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.toArrow()
        return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_no_false_negatives_and_few_false_positives(spark):
    with session_settings(spark, {FILTER_BYTES_SETTING: str(1 << 15)}):
        bloom = BloomFilter(spark.range(1 << 15), ["id"])
    assert bloom.ruled_out(spark.range(1 << 15)).isEmpty()
    assert 2000 < bloom.passed(spark.range(-100_000, 0)).count() < 4000


def test_filter_stays_within_configured_size(spark):
    with session_settings(spark, {FILTER_BYTES_SETTING: "20000"}):
        blocks_df = BloomFilter(spark.range(1_000_000), ["id"]).blocks
    assert collect_sorted_tuples(blocks_df.agg(F.sum(8 * size("_words")))) == [(16384,)]


def test_supports_null_nested_and_narrower_integer_keys(spark):
    schema = "number {}, place struct<name: string, code: binary>"
    keys = [(1, ("é", b"\xff")), (None, ("", None)), (-2, None)]
    build_df = spark.createDataFrame(keys * 2, schema.format("bigint"))
    probe_df = spark.createDataFrame([*keys, (1, ("e", b"\xff"))], schema.format("int"))
    bloom = BloomFilter(build_df, build_df.columns)
    assert bloom.passed(probe_df).collect() == probe_df.take(3)
    assert bloom.ruled_out(probe_df).collect() == probe_df.tail(1)


def test_rejects_incompatible_key_type(spark):
    with pytest.raises(ValueError):
        BloomFilter(spark.range(3), ["id"]).passed(
            spark.range(3).selectExpr("string(id) AS id")
        )


def test_empty_filter_excludes_all_rows(spark):
    bloom = BloomFilter(spark.range(0), ["id"])
    assert (
        bloom.passed(spark.range(9)).count(),
        bloom.ruled_out(spark.range(9)).count(),
    ) == (0, 9)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_bloom_join_matches_regular_join_when_filter_is_saturated(spark, how):
    left_df = spark.range(3000).selectExpr("id AS amount", "nullif(id div 2, 3) AS key")
    right_df = spark.range(0, 60_000, 3).selectExpr(
        "int(nullif(id, 6)) AS key", "-id AS other"
    )
    with session_settings(spark, SINGLE_BLOCK_CONFIG):
        actual = bloom_filter_join(left_df, right_df, ["key"], how, may_broadcast=False)
    expected = left_df.join(right_df, "key", how)
    assert actual.columns == expected.columns
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_bloom_join_avoids_shuffling_unmatched_rows(spark, as_if_large):
    left_df = spark.range(100_000).selectExpr("id", "string(id) AS payload")
    joined_df = bloom_filter_join(left_df, spark.range(0, 100_000, 100), ["id"], "left")
    assert 1000 <= _count_shuffled_rows(joined_df, "payload") < 1010


def test_bloom_join_skips_filter_for_broadcastable_input_and_rejects_full_join(spark):
    assert "_words" not in get_physical_plan(
        bloom_filter_join(spark.range(9), spark.range(3), ["id"])
    )
    with pytest.raises(ValueError):
        bloom_filter_join(spark.range(9), spark.range(3), ["id"], "full")


def test_id_filter_above_in_list_limit_avoids_shuffling_unmatched_rows(
    spark, as_if_large
):
    num_ids = MAX_LISTED_IDS + 1
    id_filter = IdFilter(spark.range(0, 20 * num_ids, 20), "id")
    filtered_df = id_filter.narrow(
        spark.range(20 * num_ids).selectExpr("id", "string(id) AS payload")
    )
    assert num_ids <= _count_shuffled_rows(filtered_df, "payload") < 1.01 * num_ids
    assert filtered_df.count() == num_ids


def test_upsert_without_broadcast_replaces_only_matching_keys(
    spark, output, as_if_large
):
    def make_batch_df(ids_df, state):
        return ids_df.selectExpr(
            "id", f"'{state}' AS state", "'part' || (id % 2) AS part"
        )

    table = StoredTable(spark, output, "states")
    layout = StorageLayout(partition_by="part")
    upsert(
        table,
        make_batch_df(spark.range(40_000), "old"),
        ["id"],
        Batch("changes", 0),
        layout,
    )
    with session_settings(spark, SINGLE_BLOCK_CONFIG):
        upsert(
            table,
            make_batch_df(spark.range(0, 48_000, 4), "new"),
            ["id"],
            Batch("changes", 1),
            layout,
        )
    assert collect_sorted_tuples(
        table.read().groupBy("state", expr("id % 4 = 0")).count()
    ) == [
        ("new", True, 12_000),
        ("old", False, 30_000),
    ]
