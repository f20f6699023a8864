"""Grouping by normalized text, deduplication and null filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, min_by, struct, xxhash64

from tallyhouse.functions.text import fold_case_and_accents
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ordering import add_row_numbers


def normalized_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return named key expressions for case- and accent-insensitive comparison of ``columns``."""
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    return {
        f"_{name}_key": (
            fold_case_and_accents(f"`{name}`") if name in string_cols else col(name)
        )
        for name in columns
    }


def group_by_normalized(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group ignoring case and accents, keeping each key's smallest original value by code point.

    Without aggregates, this deduplicates. Spark uses sort-based aggregation for strings, so when
    there are few distinct values it is faster to pre-aggregate by exact value.
    """
    keys = normalized_keys(df, by)
    canonical_values = [expr(f"min(`{name}`) AS `{name}`") for name in by]
    # A leading hash lets the aggregation's sort compare one integer instead of several strings.
    keyed_df = df.withColumns(keys).withColumn("_hash", xxhash64(*keys))
    return (
        keyed_df.groupBy("_hash", *keys)
        .agg(*canonical_values, *aggregates)
        .drop("_hash", *keys)
    )


def number_duplicates(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Number rows from 1 within each normalized ``by`` key, ordered by their original values."""
    keys = normalized_keys(df, by)
    return add_row_numbers(
        df.withColumns(keys), df.columns, output_col, list(keys)
    ).drop(*keys)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Tied rows should be identical."""
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "_first.*")


def fill_nulls_by_group(
    df: DataFrame, column: str, by: Sequence[str], merge_copies: bool = False
) -> DataFrame:
    """Fill nulls in ``column`` with its minimum among rows with the same normalized ``by`` key.

    Rows with a null in ``by`` are not filled. Only rows missing a value are joined, at the cost of
    scanning ``df`` several times, so apply this before any shuffle. Callers that deduplicate
    afterwards should set ``merge_copies``, which drops exact duplicates among rows missing a value.
    """
    keys = normalized_keys(df, by)
    keyed_df = df.withColumns(keys)
    non_null_df = keyed_df.filter(isnotnull(column))
    null_df = keyed_df.filter(isnull(column)).drop(column)
    fill_values_df = materialize_if_large(
        non_null_df.dropna(subset=list(by))
        .groupBy(*keys)
        .agg(F.min(column).alias(column))
    )
    to_fill_df = null_df.distinct() if merge_copies else null_df
    filled_df = lookup_join(
        to_fill_df,
        fill_values_df,
        list(keys),
        row_id=null_df.columns,
        count_keys_in=null_df,
    )
    return non_null_df.unionByName(filled_df).drop(*keys)
