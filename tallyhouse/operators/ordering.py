"""Scalable row numbers, ranks and running totals for groups of any size.

A standard window processes each group in a single task. These operators range-partition the data,
process the partitions in parallel, and offset each one by the subtotals of the preceding
partitions. The sort is executed eagerly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.joins import null_safe_join, lookup_join, materialize_if_large
from tallyhouse.sources.scratch import checkpoint

Order = Sequence[Column | str]


def sorted_ranges(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows, adding a partition ID (``_range``) and a 0-based ``_index`` within it.

    The result is checkpointed because range boundaries are sampled and must be identical for all
    downstream consumers.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this ID hold the row index within the partition.
    index_expr = f"monotonically_increasing_id() % {2**33} AS _index"
    return checkpoint(
        sorted_df.selectExpr("*", "spark_partition_id() AS _range", index_expr)
    )


def _with_range_offsets(
    sorted_df: DataFrame,
    sum_cols: Mapping[str, Column | str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Add each column's sum over the group's preceding ranges, or null in its first range."""
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.withColumns(dict.fromkeys(sum_cols, lit(None)))
    subtotals = sorted_df.groupBy("_range", *partition_by).agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    range_window = Window.partitionBy(*partition_by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sum_cols}
    )
    # Only one group can span each range boundary, so there is at most one row per range.
    offsets = broadcast(offsets.dropna(how="all", subset=list(sum_cols)))
    return null_safe_join(sorted_df, offsets, ["_range", *partition_by], "left")


def _number_within_groups(
    sorted_df: DataFrame, output_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Number rows per group and range, then add the offset from preceding ranges.

    Only the last group in a range can extend into the next range.
    """
    range_window = Window.partitionBy("_range", *partition_by).orderBy("_index")
    numbered = sorted_df.withColumn(
        output_col, row_number().over(range_window).cast("bigint")
    )
    last_row = max_by(struct(*partition_by, output_col), "_index").alias("_last")
    boundary_rows = numbered.groupBy("_range").agg(last_row).select("_range", "_last.*")
    offsets = boundary_rows.withColumns(
        {
            "_carried": F.sum(output_col).over(
                Window.partitionBy(*partition_by).orderBy("_range")
            ),
            "_range": lead("_range").over(Window.orderBy("_range")),
        }
    )
    join_keys = ["_range", *partition_by]
    joined = null_safe_join(
        numbered, broadcast(offsets.drop(output_col)), join_keys, "left"
    )
    return joined.withColumn(
        output_col, expr(f"coalesce(_carried, 0) + `{output_col}`")
    )


def add_row_numbers(
    rows: DataFrame, order: Order, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add gapless, 1-based row numbers per group. Tied rows get consecutive numbers."""
    # Breaking ties by input partition ID lets a large set of equal rows span several ranges.
    with_partition_id = rows.withColumn("_source", spark_partition_id())
    sorted_df = sorted_ranges(with_partition_id, [*partition_by, *order, "_source"])
    if partition_by:
        numbered = _number_within_groups(sorted_df, output_col, partition_by)
    else:
        with_offsets = _with_range_offsets(sorted_df, {"_carried": lit(1)}, ())
        numbered = with_offsets.withColumn(
            output_col, expr("coalesce(_carried, 0) + _index + 1")
        )
    return numbered.drop("_source", "_range", "_index", "_carried")


def add_running_totals(
    rows: DataFrame,
    order: Order,
    sum_cols: Mapping[str, Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group for each of ``sum_cols``; null until the first non-null value.

    Rows that tie on ``order`` get the same total and run in the same task, so pre-aggregate
    heavily duplicated sort keys to avoid skew.
    """
    sorted_df = sorted_ranges(rows, [*partition_by, *order])
    offset_cols = {f"_carried_{name}": column for name, column in sum_cols.items()}
    range_window = Window.partitionBy("_range", *partition_by).orderBy(*order)
    totals = {
        name: expr(f"coalesce(`{name}` + `{offset_col}`, `{name}`, `{offset_col}`)")
        for name, offset_col in zip(sum_cols, offset_cols)
    }
    return (
        _with_range_offsets(sorted_df, offset_cols, partition_by)
        .withColumns(
            {
                name: F.sum(column).over(range_window)
                for name, column in sum_cols.items()
            }
        )
        .withColumns(totals)
        .drop("_range", "_index", *offset_cols)
    )


def _rank_distinct_values(
    rows: DataFrame, measure: str, partition_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's distinct values with their descending ``_rank`` and ``_dense_rank``."""
    value_counts = rows.groupBy(*partition_by, measure).agg(
        expr("count(*) AS _tied"), *aggregates
    )
    sum_cols = {"_through": "_tied", "_dense_rank": lit(1)}
    return add_running_totals(
        value_counts, [desc(measure)], sum_cols, partition_by
    ).selectExpr("* EXCEPT (_through, _tied)", "_through - _tied + 1 AS _rank")


def rank_descending(
    rows: DataFrame, measure: str, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by ``measure`` descending, nulls last, with gaps after ties.

    Only distinct values are sorted, so ties add no sort cost. ``rows`` is evaluated twice;
    materialize it first if it is expensive to compute.
    """
    ranks = _rank_distinct_values(rows, measure, partition_by).drop("_dense_rank")
    join_keys = [*partition_by, measure]
    ranked = lookup_join(
        rows,
        materialize_if_large(ranks),
        join_keys,
        match_nulls=True,
        row_id=rows.columns,
    )
    return ranked.withColumnRenamed("_rank", output_col)


def add_rank_columns(
    rows: DataFrame, measure: str, tie_breakers: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` by ``measure`` descending, nulls last."""
    numbered = add_row_numbers(
        rows, [*partition_by, desc(measure), *tie_breakers], "_position"
    )
    ranks = _rank_distinct_values(
        numbered, measure, partition_by, expr("min(_position) AS _first")
    )
    join_keys = [*partition_by, measure]
    ranked = lookup_join(
        numbered,
        materialize_if_large(ranks),
        join_keys,
        match_nulls=True,
        row_id=["_position"],
    )
    return ranked.selectExpr(
        "* EXCEPT (_position, _first, _rank, _dense_rank)",
        "_rank + _position - _first AS row_number",
        "_rank AS rank",
        "_dense_rank AS dense_rank",
    )


def filter_top_ranks(
    rows: DataFrame,
    measure: str,
    output_col: str,
    partition_by: Sequence[str],
    max_rank: int,
) -> DataFrame:
    """Keep rows with each group's top ``max_rank`` distinct values and add their dense rank.

    Spark applies the rank limit within each task before shuffling the distinct values by group.
    ``rows`` is evaluated twice; materialize it first if it is expensive to compute.
    """
    join_keys = [*partition_by, measure]
    rank_window = Window.partitionBy(*partition_by).orderBy(desc(measure))
    top_values = (
        rows.select(*join_keys)
        .distinct()
        .withColumn(output_col, dense_rank().over(rank_window))
        .filter(col(output_col) <= max_rank)
    )
    return lookup_join(
        rows,
        materialize_if_large(top_values),
        join_keys,
        "inner",
        match_nulls=True,
        row_id=rows.columns,
    )


def exact_median(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's exact ``median``, which is null if there are no values.

    Avoids Spark's built-in ``median``, which collects all distinct values in a single task.
    """
    value_counts = (
        rows.filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(expr("count(*) AS copies"))
    )
    cumulative_counts = add_running_totals(value_counts, ["value"], {"last": "copies"})
    midpoint = cumulative_counts.selectExpr("sum(copies) / 2").scalar()
    # The midpoint matches one value, or two if it falls exactly on the boundary between them.
    middle_values = cumulative_counts.filter(
        midpoint.between(expr("last - copies"), col("last"))
    )
    return middle_values.selectExpr("avg(value) AS median")


def rank_in_small_groups(measure: str, partition_by: str, decimals: int) -> Column:
    """Return a descending window rank for small groups bounded by catalog size or date range.

    Values are rounded to ``decimals`` places so floating-point summation order cannot break ties.
    """
    rank_window = Window.partitionBy(partition_by).orderBy(
        desc(F.round(measure, decimals))
    )
    return rank().over(rank_window)
