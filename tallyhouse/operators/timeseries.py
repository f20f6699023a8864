"""Per-key time series: trailing windows, moving averages, trend lines and clamped running totals.

Operators that take ``daily_df`` expect facts pre-aggregated to one row per key and date. The date
range then bounds the rows per key, so partitioning a window by key is safe even for skewed facts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    regr_slope,
    sequence,
    sort_array,
    unix_date,
)

from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    materialize_if_large,
)

_DAYS_PER_BLOCK = 32


def in_trailing_window(date: str, days: int) -> Column:
    """Check that the date is at most ``days`` before ``latest_date`` (``days + 1`` dates total)."""
    if days < 0:
        raise ValueError(f"A window cannot be {days} days long")
    return expr(f"datediff(latest_date, `{date}`) <= {days:d}")


def with_latest_date(daily_df: DataFrame, key: str, date: str) -> DataFrame:
    """Add each key's ``latest_date``."""
    return daily_df.withColumn("latest_date", F.max(date).over(Window.partitionBy(key)))


def filter_trailing_days(
    daily_df: DataFrame, key: str, date: str, days: int
) -> DataFrame:
    """Add each key's ``latest_date`` and filter to the trailing window ending on that date."""
    return with_latest_date(daily_df, key, date).filter(in_trailing_window(date, days))


def filter_trailing_rows(
    facts: DataFrame, key: str, date: str, days: int, row_id: Sequence[str] = ()
) -> DataFrame:
    """Like ``filter_trailing_days``, but for unaggregated facts with any number of rows per key.

    This joins every fact to its key's latest date, so prefer aggregating by day where possible.
    """
    latest_date = F.max(date).alias("latest_date")
    key_stats = materialize_if_large(
        facts.groupBy(key).agg(latest_date, expr("count(*) AS rows"))
    )
    hot_keys = find_hot_keys(key_stats, [key])
    joined = lookup_join(
        facts, key_stats.drop("rows"), [key], "inner", row_id=row_id, hot=hot_keys
    )
    return joined.filter(in_trailing_window(date, days))


def prune_old_rows(facts: DataFrame, key: str, date: str, days: int) -> DataFrame:
    """Prune facts older than their key's trailing window without shuffling the fact rows.

    All rows in the window are kept, so ``filter_trailing_days`` returns the same days from a much
    smaller input. If there are too many keys to broadcast, a Bloom filter on key and week is used
    instead, which also retains some older rows.
    """
    is_recent = in_trailing_window(date, days)
    bound_exprs = F.min(date).alias("first_date"), F.max(date).alias("latest_date")
    date_ranges = materialize_if_large(facts.groupBy(key).agg(*bound_exprs))
    if fits_broadcast(latest_dates := date_ranges.drop("first_date")):
        joined = lookup_join(facts, latest_dates, [key], "inner", match_nulls=True)
        return joined.filter(is_recent).drop("latest_date")

    def to_week_index(column: str, days_before: int = 0) -> Column:
        return expr(f"floor((unix_date(`{column}`) - {days_before:d}L) / 7)")

    weeks = sequence(
        greatest(to_week_index("first_date"), to_week_index("latest_date", days)),
        to_week_index("latest_date"),
    )
    bloom_filter = BloomFilter(
        date_ranges.withColumn("_week", explode(weeks)), [key, "_week"]
    )
    return bloom_filter.passed(facts.withColumn("_week", to_week_index(date))).drop(
        "_week"
    )


def moving_average(value: str, key: str, date: str, window_size: int = 7) -> Column:
    """Return the trailing moving average per key. The window counts rows, not calendar days."""
    window = (
        Window.partitionBy(key)
        .orderBy(date)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return avg(value).over(window)


def fit_trend_lines(
    daily_df: DataFrame, keys: list[str], date: str, value: str
) -> DataFrame:
    """Fit a least-squares line to each key's non-null values. The fit is null for a single point.

    ``intercept`` is the fitted value on ``first_date``.
    """
    epoch_day = f"unix_date(`{date}`)"
    slope = f"regr_slope(`{value}`, {epoch_day})"
    return (
        daily_df.filter(isnotnull(value))
        .groupBy(keys)
        .agg(
            expr("count(*) AS points"),
            expr(f"min(`{date}`) AS first_date"),
            expr(f"{slope} AS slope_per_day"),
            expr(
                f"avg(`{value}`) + {slope} * (min({epoch_day}) - avg({epoch_day})) AS intercept"
            ),
        )
    )


def with_trend(
    daily_df: DataFrame, key: str, date: str, value: str, output_col: str
) -> DataFrame:
    """Add each key's least-squares ``slope_per_day`` and the fitted value for each row."""
    window = Window.partitionBy(key)
    epoch_day = unix_date(date)
    slope = regr_slope(value, epoch_day).over(window)
    fitted_value = avg(value).over(window) + slope * (
        epoch_day - avg(epoch_day).over(window)
    )
    return daily_df.withColumns({"slope_per_day": slope, output_col: fitted_value})


class ClampedTotal(NamedTuple):
    """A running total of column ``step``, initialized from column ``start`` and clamped to bounds."""

    start: str
    step: str
    low: float
    high: float


def _with_clamped_total(
    blocks: DataFrame, key: str, output_col: str, spec: ClampedTotal
) -> DataFrame:
    """Add an array with the clamped running total after each entry in a block's ``_days``."""
    step = f"coalesce(day.`{spec.step}`, 0D)"
    start = f"double(_days[0].`{spec.start}`)"

    def apply_step(value: str) -> str:
        return f"least(greatest({value} + {step}, double('{spec.low}')), double('{spec.high}'))"

    # For any initial value, a block's result is bounded by the results of starting at -inf and inf.
    block_summary = f"""struct(
        aggregate(_days, 0D, (value, day) -> value + {step}) AS shift,
        aggregate(_days, double('-inf'), (value, day) -> {apply_step("value")}) AS low,
        aggregate(_days, double('inf'), (value, day) -> {apply_step("value")}) AS high)"""
    block_start = f"""aggregate(_earlier_blocks, {start},
        (value, block) -> least(greatest(value + block.shift, block.low), block.high))"""
    running_totals = f"""aggregate(_days, array({block_start}),
        (trail, day) -> trail || array({apply_step("element_at(trail, -1)")}),
        trail -> slice(trail, 2, size(_days)))"""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn(
            "_earlier_blocks", collect_list(expr(block_summary)).over(preceding_window)
        )
        .withColumn(output_col, expr(f"if({start} IS NULL, array(), {running_totals})"))
        .drop("_earlier_blocks")
    )


def add_clamped_running_totals(
    daily_df: DataFrame, key: str, date: str, specs: Mapping[str, ClampedTotal]
) -> DataFrame:
    """Add running totals clamped after every step, so each day continues from the clamped value.

    A null step is treated as zero, and a null start makes every total null.

    Window functions cannot express this, but a sequence of clamped steps composes into a single
    step with tighter bounds. Each block of days is reduced to one such step. Applying the preceding
    blocks' steps gives a block's initial value, from which its daily totals are accumulated.
    """
    blocks = (
        daily_df.repartition(key)
        .groupBy(key, expr(f"floor(unix_date(`{date}`) / {_DAYS_PER_BLOCK}) AS _block"))
        .agg(
            sort_array(collect_list(expr(f"struct(`{date}` AS _date, *)"))).alias(
                "_days"
            )
        )
    )
    for output_col, spec in specs.items():
        blocks = _with_clamped_total(blocks, key, output_col, spec)
    exploded = blocks.select(inline(arrays_zip("_days", *specs)))
    return exploded.select("_days.*", *specs).drop("_date")
