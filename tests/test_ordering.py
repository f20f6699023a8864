"""Tests for distributed row numbers, ranks and totals against Spark's single-task window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, rank, spark_partition_id

from tallyhouse.operators import ordering
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")
GROUPINGS = [[], ["team"]]


@pytest.fixture
def rows(spark):
    """Build data skewed toward one team, with one-third duplicates and null amounts at low scores."""
    return spark.range(900, numPartitions=9).selectExpr(
        "CASE WHEN id % 3 < 2 THEN 'big' WHEN id % 2 = 0 THEN 't' || id % 20 END AS team",
        "if(id % 3 = 0, 7, nullif(pmod(hash(id), 40), 0)) AS score",
        "if(id % 3 = 0, 1, if(pmod(hash(id), 40) < 5, NULL, id)) AS amount",
    )


@pytest.mark.parametrize("by", GROUPINGS)
def test_add_row_numbers(rows, by):
    order_by = [desc("score"), "amount"]
    expected = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(by).orderBy(order_by))
    )
    actual = ordering.add_row_numbers(rows, order_by, "n", by)
    columns = [*by, "score", "amount", "n"]
    assert collect_sorted_tuples(actual, *columns) == collect_sorted_tuples(
        expected, *columns
    )
    assert collect_sorted_tuples(actual.drop("n")) == collect_sorted_tuples(rows)


def test_add_row_numbers_splits_duplicates_across_partitions(spark):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr("1 AS value")
    numbered_df = ordering.add_row_numbers(duplicates_df, ["value"], "n")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_tuples(numbered_df, "n") == [
        (row_number,) for row_number in range(1, 801)
    ]


@pytest.mark.parametrize("by", GROUPINGS)
def test_add_running_totals(rows, by):
    window = Window.partitionBy(by).orderBy("score")
    expected = rows.withColumn("total", F.sum("amount").over(window))
    actual = ordering.add_running_totals(rows, ["score"], {"total": "amount"}, by)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("by", GROUPINGS)
def test_rank_descending(rows, by):
    window = Window.partitionBy(by).orderBy(desc("score"))
    expected = rows.withColumn("r", rank().over(window))
    assert collect_sorted_tuples(
        ordering.rank_descending(rows, "score", "r", by)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("by", GROUPINGS)
def test_add_rank_columns(rows, by):
    rank_window = Window.partitionBy(by).orderBy(desc("score"))
    tiebreak_window = Window.partitionBy(by).orderBy(desc("score"), "amount", "team")
    ranks = (
        F.row_number().over(tiebreak_window),
        rank().over(rank_window),
        dense_rank().over(rank_window),
    )
    actual = ordering.add_rank_columns(rows, "score", ["amount", "team"], by)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        rows.select("*", *ranks)
    )


def test_filter_top_ranks_keeps_ties(rows):
    window = Window.partitionBy("team").orderBy(desc("score"))
    expected = rows.withColumn("r", dense_rank().over(window)).filter("r <= 3")
    assert collect_sorted_tuples(
        ordering.filter_top_ranks(rows, "score", "r", ["team"], 3)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([3.0, None, -1.0, 2.0], 2.0),
        ([4.0, 1.0, 2.0, 9.0], 3.0),
        ([1.0, 5.0, 5.0, 9.0], 5.0),
        ([1.0, 1.0, 2.0, 2.0], 1.5),
        ([7.0], 7.0),
        ([None], None),
    ],
)
def test_exact_median(spark, values, median):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert collect_sorted_tuples(ordering.exact_median(df, "x")) == [(median,)]
