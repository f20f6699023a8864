"""Tests for trailing windows, trend lines and clamped running totals."""

import random

import numpy as np
import pytest

from tallyhouse.operators import timeseries
from tallyhouse.operators.timeseries import ClampedTotal
from tallyhouse.session import session_settings
from tests.support import date_from_offset, collect_sorted_tuples


@pytest.mark.parametrize(
    "keep", [timeseries.filter_trailing_days, timeseries.filter_trailing_rows]
)
def test_trailing_window_is_inclusive_and_anchored_per_key(spark, keep):
    rows = [
        (1, date_from_offset(0)),
        (1, date_from_offset(-30)),
        (1, date_from_offset(-31)),
        (1, None),
        (2, date_from_offset(-99)),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "key int, date date")
    actual = collect_sorted_tuples(keep(df, "key", "date", 30), "key", "date")
    assert actual == [
        (1, date_from_offset(-30)),
        (1, date_from_offset(0)),
        (2, date_from_offset(-99)),
    ]
    with pytest.raises(ValueError):
        keep(df, "key", "date", -1)


@pytest.mark.parametrize(("broadcast_bytes", "spare_days"), [("10m", 0), ("-1", 6)])
@pytest.mark.parametrize("days", [0, 30, 2**40])
def test_prune_old_rows_preserves_trailing_windows(
    spark, broadcast_bytes, spare_days, days
):
    latest_offsets = {1: 0, 2: -500, 3: -20_080, None: 3}
    rows = [
        (key, date_from_offset(offset - age))
        for key, offset in latest_offsets.items()
        for age in [0, *range(100)]
    ]
    df = spark.createDataFrame([*rows, (1, None), (4, None)], "key int, date date")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        pruned_df = timeseries.prune_old_rows(df, "key", "date", days)
    expected = collect_sorted_tuples(
        timeseries.filter_trailing_days(df, "key", "date", days)
    )
    assert (
        collect_sorted_tuples(
            timeseries.filter_trailing_days(pruned_df, "key", "date", days)
        )
        == expected
    )
    assert pruned_df.count() <= len(expected) + spare_days * len(latest_offsets)


def test_trend_lines_match_numpy_polyfit(spark):
    offsets = [5, 6, 9, 20]
    values = [80.0, 79.5, 79.9, 78.0]
    points = [
        (1, date_from_offset(offset), value) for offset, value in zip(offsets, values)
    ]
    points += [
        (1, date_from_offset(0), None),
        (2, date_from_offset(0), 60.0),
        (3, date_from_offset(0), None),
    ]
    df = spark.createDataFrame(points, "key int, date date, value double")
    multi_point_fit, single_point_fit = collect_sorted_tuples(
        timeseries.fit_trend_lines(df, ["key"], "date", "value")
    )
    assert multi_point_fit[:3] == (1, 4, date_from_offset(5))
    assert multi_point_fit[3:] == pytest.approx(
        np.polyfit(np.array(offsets) - 5, values, 1)
    )
    assert single_point_fit == (2, 1, date_from_offset(0), None, None)


def _compute_bounded_running_totals(spark, rows):
    df = spark.createDataFrame(rows, "key int, date date, start double, step double")
    total_specs = {"value": ClampedTotal("start", "step", 6.0, 45.0)}
    return collect_sorted_tuples(
        timeseries.add_clamped_running_totals(df, "key", "date", total_specs)
    )


def test_running_total_continues_from_clamped_value(spark):
    rows = [
        (1, date_from_offset(offset), 40.0, step)
        for offset, step in enumerate([5.0, 5.0, -3.0, None])
    ]
    actual = _compute_bounded_running_totals(
        spark,
        [
            *rows,
            (2, date_from_offset(0), None, 1.0),
            (2, date_from_offset(99), None, 1.0),
        ],
    )
    assert [row[-1] for row in actual] == [45.0, 45.0, 42.0, 42.0, None, None]


def test_long_clamped_series_match_reference_loop(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for key, (start, max_step) in enumerate([(20.0, 0.5), (90.0, 3.0), (0.0, 30.0)]):
        value = start
        for offset in sorted(rng.sample(range(-21_000, -19_000), 700)):
            step = rng.uniform(-max_step, max_step)
            value = min(max(value + step, 6.0), 45.0)
            rows.append((key, date_from_offset(offset), start, step))
            expected.append(value)
    rng.shuffle(rows)
    assert [
        row[-1] for row in _compute_bounded_running_totals(spark, rows)
    ] == pytest.approx(expected, abs=1e-9)
