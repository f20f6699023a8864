"""Tests for storage layouts (clustering, bucketing) and data skipping in joins and scans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.star.users import StarSchema
from tests.support import (
    make_arrow_table,
    date_from_offset,
    add_sequential_ids,
    make_records,
    collect_sorted_tuples,
    write_source,
)

BUCKETED_SOURCE = "catalog:bucketed"
TASKS, MONTHS = 12, 2


def _count_scanned_rows(df) -> int:
    """Execute a DataFrame and return its Parquet scan's row count. The plan must have no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def busy_month(tmp_path) -> str:
    """Write a source with 2,000 rows each of meals, body metrics and sets, all in one month."""
    user_dates = [(i % 40, date_from_offset(i % 28)) for i in range(2000)]
    meals = make_records(
        "user_id meal_date food_id", *((*user_date, 1) for user_date in user_dates)
    )
    sets = make_records(
        "session_id exercise_id", *((1 + i % 200, 1) for i in range(2000))
    )
    return write_source(
        tmp_path,
        dim_users=[{"user_id": user_id} for user_id in range(40)],
        dim_foods=[{"food_id": 1}],
        dim_exercises=[{"exercise_id": 1}],
        fact_meal_logs=add_sequential_ids("meal_log_id", meals),
        fact_body_metrics=add_sequential_ids(
            "metric_id", make_records("user_id metric_date", *user_dates)
        ),
        fact_workout_sessions=add_sequential_ids(
            "session_id", make_records("user_id session_date", *user_dates[:200])
        ),
        fact_workout_sets=add_sequential_ids("set_id", sets),
    )


def _read_bucketed_tables(spark, *table_names):
    return [spark.table(f"bucketed.{name}_bucketed") for name in table_names]


@pytest.fixture
def regulars(tmp_path) -> str:
    """Write a source with 20 sessions for each of 500 users, and sets spanning 200 row groups."""
    sessions = make_records(
        "session_id user_id", *((n, n % 500) for n in range(10_000))
    )
    source = write_source(tmp_path, fact_workout_sessions=sessions)
    sets = make_records("set_id session_id", *((n, n // 4) for n in range(40_000)))
    path = tmp_path / "fact_workout_sets.parquet"
    pq.write_table(
        make_arrow_table("fact_workout_sets", sets), path, row_group_size=200
    )
    return source


def test_single_user_filter_prunes_workout_set_row_groups(spark, regulars):
    sets_df = StarSchema(spark, regulars, user_ids=[7]).table("fact_workout_sets")
    assert _count_scanned_rows(sets_df) == 20 * 200
    assert sets_df.count() == 80


def test_user_filter_returns_same_rows_above_in_list_limit(
    spark, regulars, monkeypatch
):
    def collect_filtered_sets():
        return collect_sorted_tuples(
            StarSchema(spark, regulars, user_ids=[7, 8]).table("fact_workout_sets")
        )

    in_list_rows = collect_filtered_sets()
    monkeypatch.setattr("tallyhouse.operators.pruning.MAX_LISTED_IDS", 3)
    assert collect_filtered_sets() == in_list_rows and len(in_list_rows) == 160
