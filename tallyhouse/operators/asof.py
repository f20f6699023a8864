"""As-of join that matches each row to the nearest preceding and following facts in time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.ordering import sorted_ranges

PREVIOUS, NEXT = "previous", "next"

# For each direction, the sort order and the aggregate that selects a range's boundary fact.
_DIRECTIONS = {PREVIOUS: (asc, max_by), NEXT: (desc, min_by)}


def _last_preceding_value(
    value: Column | str, partition_by: Sequence[str], order: Column
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(order)
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_boundary_facts(ranges_df: DataFrame) -> DataFrame:
    """Return one row per range with the nearest ``_fact`` and its ``_key`` before and after it."""
    fact = struct("_key", "_fact")
    fact_index = when(isnotnull("_fact"), col("_index"))
    boundaries_df = ranges_df.groupBy("_range").agg(
        *(
            agg_fn(fact, fact_index).alias(name)
            for name, (_, agg_fn) in _DIRECTIONS.items()
        )
    )
    return boundaries_df.withColumns(
        {
            name: _last_preceding_value(name, [], order("_range"))
            for name, (order, _) in _DIRECTIONS.items()
        }
    )


def join_as_of(
    df: DataFrame,
    facts_df: DataFrame,
    by: Sequence[str],
    time_col: str,
    fact_time_col: str,
    *,
    same_time_is: str = PREVIOUS,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add the ``previous`` and ``next`` fact with the same ``by`` key to each row.

    Both are structs of ``fact_time_col`` and the other non-key fact columns, or null if there is no
    match. ``same_time_is`` sets the direction of a fact with the same time as the row. Among facts
    that tie on time, ``previous`` takes the largest and ``next`` the smallest. Null keys and times
    never match, and no rows are dropped or duplicated.

    Rows and facts are range-partitioned and sorted together, and each range propagates one boundary
    fact in each direction, so a key can have any number of both. Rows with the same key and time
    are distributed by input partition and ``row_id``. The sort runs eagerly.
    """
    if same_time_is not in _DIRECTIONS or set(_DIRECTIONS) & set(df.columns):
        raise ValueError(
            f"{list(_DIRECTIONS)} are the only sides, and must not be columns yet"
        )

    def to_timeline(
        side_df: DataFrame,
        ts_col: str,
        tiebreaker: int,
        salt_cols: Sequence[str],
        payload: Column,
    ):
        return side_df.select(
            struct(*by).alias("_key"),
            col(ts_col).alias("_time"),
            lit(tiebreaker).alias("_turn"),
            xxhash64(spark_partition_id(), *salt_cols).alias("_spread"),
            payload,
        )

    fact_struct = struct(
        fact_time_col, *facts_df.drop(*by, fact_time_col).columns
    ).alias("_fact")
    valid_facts_df = facts_df.dropna(subset=[*by, fact_time_col])
    timeline_df = to_timeline(
        df, time_col, 0, row_id, struct("*").alias("_row")
    ).unionByName(
        to_timeline(
            valid_facts_df,
            fact_time_col,
            -1 if same_time_is == PREVIOUS else 1,
            (),
            fact_struct,
        ),
        allowMissingColumns=True,
    )
    keys = [col("_key")[name] for name in by]
    ranges_df = sorted_ranges(
        timeline_df, [*keys, "_time", "_turn", "_fact", "_spread"]
    )

    def find_nearest_fact(direction: str) -> Column:
        in_range_fact = _last_preceding_value(
            "_fact", ["_range", "_key"], _DIRECTIONS[direction][0]("_index")
        )
        boundary_fact = when(
            col(direction)["_key"] == col("_key"), col(direction)["_fact"]
        )
        return when(isnotnull("_time"), coalesce(in_range_fact, boundary_fact))

    return (
        ranges_df.join(broadcast(_get_boundary_facts(ranges_df)), "_range")
        .withColumns(
            {direction: find_nearest_fact(direction) for direction in _DIRECTIONS}
        )
        .filter("_turn = 0")
        .select("_row.*", *_DIRECTIONS)
    )
