"""Joins that keep partitions balanced when the join keys are skewed.

A side within the session's broadcast threshold is broadcast, which avoids shuffling the other.
Otherwise, hot keys are counted and salted: their rows are distributed across several tasks and the
matching rows are replicated to each. Adaptive query execution (AQE) is not enough, because it does
not split a skewed join whose other side is an aggregate, or any join in a stateful stream.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tallyhouse.operators.partitioning import estimate_size_bytes
from tallyhouse.sources.scratch import stage

# Repartitions a DataFrame into the given number of partitions, or lets the session decide if None.
Partitioner = Callable[[DataFrame, int | None], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is
# joined unsalted.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
# Streaming keys cannot be counted in advance, so every key gets this many salts.
_STREAM_SALTS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def count_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the row count per key in a ``rows`` column."""
    return df.groupBy(*on).agg(expr("count(*) AS rows"))


def find_hot_keys(
    counts_df: DataFrame, on: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Return the keys with too many rows for one task, given one row per key with ``count_col``.

    The ``_salts`` column holds the number of tasks each key needs.
    """
    threshold = int(
        counts_df.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)
        )
    )
    return (
        counts_df.filter(col(count_col) > threshold)
        .orderBy(desc(count_col), *on)
        .limit(_MAX_HOT_KEYS)
        .select(
            *on,
            expr(
                f"int(least(ceil(`{count_col}` / {threshold}), {_MAX_SALTS})) AS _salts"
            ),
        )
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot: DataFrame | None,
    salt_col: str,
    row_id: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed_df`` row and explode each ``replicated_df`` row over its key's salts."""

    def with_salt_column(df: DataFrame, salt_expr: Column) -> DataFrame:
        if hot is None:
            with_salt_count_df = df.withColumn("_salts", lit(_STREAM_SALTS))
        else:
            with_salt_count_df = null_safe_join(df, broadcast(hot), on, "left")
        return with_salt_count_df.withColumn(salt_col, salt_expr).drop("_salts")

    # Unlike a random number, the input partition and row id are stable across task retries.
    row_hash = spark_partition_id().bitwiseXOR(F.hash(lit(0), *row_id))
    num_salts = coalesce("_salts", lit(1))
    return (
        with_salt_column(skewed_df, pmod(row_hash, num_salts)),
        with_salt_column(replicated_df, explode(sequence(lit(0), num_salts - 1))),
    )


def lookup_join(
    facts_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    row_id: Sequence[str] = (),
    count_keys_in: DataFrame | None = None,
    hot: DataFrame | None = None,
    may_broadcast: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Rows with a hot key are salted by their
    input partition, which separates even identical rows, and by ``row_id``, the columns that
    distinguish rows within a partition.

    Salting requires an extra scan of the keys in ``facts_df``. If its plan is expensive, pass its
    source table as ``count_keys_in``; if the keys are already counted, pass the result of
    ``find_hot_keys`` as ``hot``. Both affect only partition balance, never the result. With
    ``may_broadcast=False``, small inputs use the same plan as large ones. ``tasks`` sets the number
    of partitions for a salted join.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot keep unmatched dimension rows: how={how!r}")

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if match_nulls:
            return null_safe_join(left, right, keys, how)
        return left.join(right, keys, how)

    if may_broadcast and fits_broadcast(dim_df):
        return join(facts_df, broadcast(dim_df), list(on))
    key_source_df = facts_df if count_keys_in is None else count_keys_in
    if hot is None and not key_source_df.isStreaming:
        hot = find_hot_keys(count_keys(key_source_df, on), on)
    salted_df, replicated_df = _add_salt(facts_df, dim_df, on, hot, "_salt", row_id)
    if tasks:
        salted_df, replicated_df = (
            df.repartition(tasks, *on, "_salt") for df in (salted_df, replicated_df)
        )
    replicated_df = replicated_df if may_broadcast else replicated_df.hint("merge")
    return join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def _prune_dimension(
    dim_df: DataFrame, facts_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Prune a large dimension to the keys in ``facts_df`` and return it along with the hot keys.

    Once pruned and staged as Parquet, a dimension can often be broadcast even when the full table
    or its CSV source cannot.
    """
    if fits_broadcast(dim_df) or facts_df.isStreaming:
        return dim_df, None
    join_key = dim_df.columns[:1]
    counts_df = stage(count_keys(facts_df, join_key))
    return stage(dim_df.join(counts_df, join_key, "left_semi")), find_hot_keys(
        counts_df, join_key
    )


def lookup_join_all(
    facts_df: DataFrame,
    dimensions: Sequence[DataFrame],
    how: str = "left",
    *,
    row_id: Sequence[str] = (),
    count_keys_in: DataFrame | None = None,
    arrange: Partitioner | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` to each dimension on its first column, repartitioning with ``arrange``.

    Broadcast joins preserve their input's partitioning, so they are applied after the repartition.
    They then run across all ``tasks`` partitions, and their columns are never shuffled.

    Dimensions that are too large to broadcast are first eagerly pruned to the keys in use, so
    ``count_keys_in`` must contain every key in ``facts_df``.
    """
    lookups = [
        _prune_dimension(dim_df, facts_df if count_keys_in is None else count_keys_in)
        for dim_df in dimensions
    ]

    def join(df: DataFrame, lookup: tuple[DataFrame, DataFrame | None]) -> DataFrame:
        dim_df, hot = lookup
        join_key = dim_df.columns[:1]
        return lookup_join(
            df, dim_df, join_key, how, row_id=row_id, hot=hot, tasks=tasks
        )

    shuffle_joined_df = reduce(
        join, (lookup for lookup in lookups if not fits_broadcast(lookup[0])), facts_df
    )
    partitioned_df = arrange(shuffle_joined_df, tasks) if arrange else shuffle_joined_df
    return reduce(
        join,
        (lookup for lookup in lookups if fits_broadcast(lookup[0])),
        partitioned_df,
    )


def materialize_if_large(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate for ``lookup_join`` if its estimated size is too large to broadcast.

    Spark estimates an aggregate to be about as large as its input. Its actual size often allows a
    broadcast, which avoids shuffling the other side.
    """
    return agg_df if fits_broadcast(agg_df) else stage(agg_df)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on))
    left_hot_keys_df, right_hot_keys_df = (
        find_hot_keys(count_keys(df, on), on) for df in (left, right)
    )
    left, right = _add_salt(left, right, on, left_hot_keys_df, "_left_salt")
    right, left = _add_salt(right, left, on, right_hot_keys_df, "_right_salt")
    salt_cols = ["_left_salt", "_right_salt"]
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def cross_filter(df: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``selection_df`` on all of its columns.

    Matching is null-safe, and duplicates in ``selection_df`` do not duplicate output rows.
    """
    distinct_keys_df = materialize_if_large(selection_df.distinct())
    return lookup_join(
        df, distinct_keys_df, selection_df.columns, "left_semi", match_nulls=True
    )


def filter_by_values(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Keep the rows where ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(list(values)))
