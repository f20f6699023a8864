"""Sample a few items per group from shared pools, for large numbers of groups.

Joining groups to their pools and taking the top k would cost O(groups * pool size). Instead, items
are assigned consecutive positions. Each group computes its sampled positions and looks up only
those, which costs O(groups * draws). The lookups are ordinary joins against a materialized table:
Spark broadcasts it if it is small, and otherwise handles skewed positions with adaptive execution.

``groups`` contains the ``keys`` columns and ``pool``; ``pools`` has one row per ``pool`` and item.
The output contains the group's columns, ``pool_size``, a 1-based ``draw_no`` and the item. Sampling
is without replacement unless the pool is smaller than the number of draws. An empty pool produces
no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.functions.randomness import random_int64
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_row_numbers, add_running_totals
from tallyhouse.sources.scratch import stage

# Weights are scaled to integers by this factor so that their intervals are exactly contiguous.
_UNITS_PER_WEIGHT = 1_000_000


def _with_pool_bounds(
    groups: DataFrame,
    keys: Sequence[str],
    pool_bounds: DataFrame,
    item_col: str,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Add pool bounds, random ``_bits`` and a without-replacement flag (``_use_up``) per group."""
    return lookup_join(groups, pool_bounds, ["pool"], "inner", row_id=keys).withColumns(
        {
            "_bits": random_int64(seed, item_col, keys),
            "_use_up": col("pool_size") >= num_draws,
        }
    )


def _unpivot_draws(
    samples: DataFrame, id_cols: Sequence[str], num_draws: int, prefix: str
) -> DataFrame:
    """Unpivot the columns ``<prefix>0``, ``<prefix>1``, etc. into one row per draw."""
    draw_cols = ", ".join(f"{prefix}{n}" for n in range(num_draws))
    exploded = samples.selectExpr(
        "*", f"posexplode(array({draw_cols})) AS (_draw, {prefix})"
    )
    return exploded.select(
        *id_cols, "pool_size", F.expr("_draw + 1 AS draw_no"), prefix
    )


def sample_uniform(
    groups: DataFrame,
    keys: Sequence[str],
    pools: DataFrame,
    item_col: str,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Sample items uniformly at random from each group's pool."""
    indexed_items = stage(
        add_row_numbers(pools.select("pool", item_col), ["pool", item_col], "_slot")
    )
    pool_bounds = indexed_items.groupBy("pool").agg(
        F.expr("min(_slot) AS _origin"), F.expr("count(*) AS pool_size")
    )
    # Draw n samples an index among the remaining items. Adjusting for previous draws in reverse
    # order maps it to an index in the full pool.
    index_exprs = [
        f"_origin + pmod(xxhash64(_bits, {n}), pool_size - if(_use_up, {n}, 0)) AS _slot{n}"
        for n in range(num_draws)
    ]
    samples = _with_pool_bounds(
        groups, keys, pool_bounds, item_col, num_draws, seed
    ).selectExpr("*", *index_exprs)
    for prev_draw in reversed(range(num_draws - 1)):
        samples = samples.withColumns(
            {
                f"_slot{n}": F.expr(
                    f"_slot{n} + int(_use_up AND _slot{n} >= _slot{prev_draw})"
                )
                for n in range(prev_draw + 1, num_draws)
            }
        )
    unpivoted = _unpivot_draws(samples, groups.columns, num_draws, "_slot")
    return unpivoted.join(indexed_items.drop("pool"), "_slot").drop("_slot")


def _sample_next_item(
    samples: DataFrame, draw_idx: int, bins: DataFrame, bin_width: int
) -> DataFrame:
    """Sample a point in the remaining weight range and look up the item whose interval contains it.

    When sampling without replacement, the interval is then removed, and its position (``_seam``)
    and width (``_cut``) are recorded. Adding back the widths removed before a point maps it to its
    position in the original range.
    """
    point_expr = f"_origin + pmod(xxhash64(_bits, {draw_idx}), _length)"
    offset_exprs = [f"if(_seam{n} <= _picked, _cut{n}, 0)" for n in range(draw_idx)]
    join_condition = (
        f"_cell = _point div {bin_width} AND _start <= _point AND _point < _end"
    )
    state_updates = {
        f"_item{draw_idx}": "_item",
        f"_seam{draw_idx}": "_picked - (_point - _start)",
        "_length": f"_length - _cut{draw_idx}",
        **{
            f"_seam{n}": f"_seam{n} - if(_seam{n} > _picked, _cut{draw_idx}, 0)"
            for n in range(draw_idx)
        },
    }
    return (
        samples.withColumn("_picked", F.expr(point_expr))
        .withColumn("_point", F.expr(" + ".join(["_picked", *offset_exprs])))
        .join(bins, F.expr(join_condition), "left")
        .withColumn(f"_cut{draw_idx}", F.expr("if(_use_up, _width, 0)"))
        .withColumns({name: F.expr(expr) for name, expr in state_updates.items()})
        .drop(*bins.columns)
    )


def sample_weighted(
    groups: DataFrame,
    keys: Sequence[str],
    pools: DataFrame,
    item_col: str,
    weight: Column,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Sample sequentially, with probability proportional to weight among the remaining items.

    Each item maps to an interval of the cumulative weight range, and each draw samples a point in
    that range. Binning the intervals turns the point-in-interval lookup into an equi-join.
    """
    scaled_weight = greatest(F.round(weight * _UNITS_PER_WEIGHT).cast("long"), lit(1))
    weighted_items = pools.select(
        "pool", col(item_col).alias("_item"), scaled_weight.alias("_width")
    )
    cumulative_weights = add_running_totals(
        weighted_items, ["pool", "_item"], {"_end": "_width"}
    )
    intervals = stage(cumulative_weights.withColumn("_start", F.expr("_end - _width")))
    bin_width = intervals.selectExpr("coalesce(ceil(avg(_width)), 1)").first()[0]
    bins = intervals.selectExpr(
        "* EXCEPT (pool)",
        f"explode(sequence(_start div {bin_width}, (_end - 1) div {bin_width})) AS _cell",
    )
    pool_bounds = intervals.groupBy("pool").agg(
        F.expr("min(_start) AS _origin"),
        F.expr("sum(_width) AS _length"),
        F.expr("count(*) AS pool_size"),
    )
    samples = _with_pool_bounds(groups, keys, pool_bounds, item_col, num_draws, seed)
    for draw_idx in range(num_draws):
        samples = _sample_next_item(samples, draw_idx, bins, bin_width)
    return _unpivot_draws(
        samples, groups.columns, num_draws, "_item"
    ).withColumnRenamed("_item", item_col)
