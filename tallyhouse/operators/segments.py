"""Assign rows to named, possibly overlapping segments in a single pass."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from tallyhouse.operators.joins import (
    join_many_to_many,
    lookup_join,
    materialize_if_large,
)
from tallyhouse.operators.partitioning import repartition_for_explode

_DEFAULT_POOL = "*"


def label_matches(
    df: DataFrame, rules: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Return each row once per matching rule, with the rule's label as the first column."""
    labels = array(*(when(rule, label) for label, rule in rules.items()))
    # This filter is logically redundant, but can be pushed down to the scan.
    candidates = df.filter(reduce(or_, rules.values()))
    return candidates.select(explode(labels).alias(output_col), "*").filter(
        isnotnull(output_col)
    )


def build_eligible_pools(
    items: DataFrame, rules: Mapping[str, Column], min_size: int
) -> DataFrame:
    """Assign each item to every ``pool`` whose rule it matches, and to the default pool.

    Pools with fewer than ``min_size`` items fall back to all items and set ``used_fallback``.
    """
    rules = {**rules, _DEFAULT_POOL: lit(True)}
    undersized_flags = items.agg(
        *((count_if(rule) < min_size) for rule in rules.values())
    ).first()
    fallback_pools = [
        pool for pool, is_undersized in zip(rules, undersized_flags) if is_undersized
    ]
    effective_rules = {**rules, **dict.fromkeys(fallback_pools, lit(True))}
    pools = label_matches(items, effective_rules, "pool")
    return pools.withColumn("used_fallback", col("pool").isin(fallback_pools))


def with_pool(
    groups: DataFrame, label_col: str, pool_names: Iterable[str]
) -> DataFrame:
    """Add ``pool``: the row's label if it is in ``pool_names``, otherwise the default pool."""
    label = col(label_col)
    pool = when(label.isin(*pool_names), label).otherwise(_DEFAULT_POOL)
    return groups.withColumn("pool", pool)


def join_pool_items(groups: DataFrame, pools: DataFrame) -> DataFrame:
    """Join each group to every item in its pool."""
    return join_many_to_many(
        repartition_for_explode(groups, *groups.columns), pools, ["pool"]
    )


def with_eligibility(df: DataFrame, pools: DataFrame, item_col: str) -> DataFrame:
    """Add ``is_eligible``: whether each row's item is in its ``pool``; null for an unknown item."""
    memberships = materialize_if_large(
        pools.groupBy(item_col).agg(collect_set("pool").alias("_pools"))
    )
    joined = lookup_join(df, memberships, [item_col], row_id=df.columns)
    return joined.withColumn("is_eligible", expr("array_contains(_pools, pool)")).drop(
        "_pools"
    )
