"""Tests that streams match batch results in any arrival order, across restarts and failures."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.staff.jobs import hr_database_load, hr_database_purge
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import jobs
from tallyhouse.streaming.deduplication import drop_recent_duplicates
from tests.support import (
    date_from_offset,
    deliver,
    make_input_df,
    make_records,
    read_stored_table,
    collect_sorted_tuples,
)

STREAMED_TABLES = {
    jobs.stream_layoffs_monthly: ["layoffs"],
    jobs.stream_meal_ingest: ["fact_meal_logs"],
    jobs.stream_meals_to_dashboard: ["fact_meal_logs"],
    jobs.stream_daily_macros: ["fact_meal_logs"],
    jobs.stream_latest_body_metrics: ["fact_body_metrics"],
    jobs.stream_weekly_training: ["fact_workout_sessions", "fact_workout_sets"],
}


def _fail_after_each_write(monkeypatch, run_job) -> None:
    """Retry ``run_job`` until it succeeds, injecting a failure whenever a table commits a batch."""
    original_mark = StoredTable._mark

    def commit_and_fail(table, marker):
        original_mark(table, marker)
        if marker.batch:
            raise OSError("power cut")

    failure_count = 0
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_mark", commit_and_fail)
        while True:
            try:
                run_job()
            except (StreamingQueryException, OSError) as error:
                failure_count += 1
                assert "power cut" in str(error) and failure_count < 5
            else:
                break
    assert failure_count


def _delete_last_commit(output: str, table_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between the sink write and commit."""
    commits_dir = Path(output, "_progress", table_name, "commits")
    last_commit = max(path.name for path in commits_dir.glob("[0-9]"))
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink()


def test_late_meal_rewrites_only_its_month_partition(spark, tmp_path, output):
    def ingest_meals(*day_offsets):
        meals = make_records(
            "user_id meal_date",
            *((1, date_from_offset(offset)) for offset in day_offsets),
        )
        deliver(tmp_path, "fact_meal_logs", meals)
        return jobs.stream_daily_macros(spark, str(tmp_path), output=output)

    def get_partition_dirs(totals_df, month):
        return {
            uri.rpartition("/")[0]
            for uri in totals_df.inputFiles()
            if f"={month}/" in uri
        }

    deliver(tmp_path, "dim_foods", [])
    first_df = ingest_meals(-2, -1, 0)
    second_df = ingest_meals(-1)
    assert len(get_partition_dirs(second_df, "2024-12")) == 1
    assert (
        get_partition_dirs(second_df, "2025-01")
        == get_partition_dirs(first_df, "2025-01")
        != set()
    )
    assert collect_sorted_tuples(second_df, "meal_date", "meal_rows") == [
        (date_from_offset(-2), 1),
        (date_from_offset(-1), 2),
        (date_from_offset(0), 1),
    ]


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (jobs.stream_meal_ingest, ValueError),
        (jobs.stream_daily_macros, StreamingQueryException),
    ],
)
def test_stream_fails_if_checkpoint_or_sink_table_is_missing(
    spark, tmp_path, output, job, error
):
    deliver(tmp_path, "dim_users", [])
    deliver(tmp_path, "dim_foods", [])
    deliver(
        tmp_path,
        "fact_meal_logs",
        make_records("meal_log_id meal_date", (1, date_from_offset(0))),
    )
    job(spark, str(tmp_path), output=output)
    deliver(
        tmp_path,
        "fact_meal_logs",
        make_records("meal_log_id meal_date", (2, date_from_offset(0))),
    )
    for missing_dirs in (["_progress"], ["checked_meals", "daily_nutrients"]):

        def get_ignored_names(directory, _):
            return missing_dirs if directory == output else []

        incomplete_output = shutil.copytree(
            output, f"{output}-without-{missing_dirs[0]}", ignore=get_ignored_names
        )
        with pytest.raises(error, match="use a new output folder"):
            job(spark, str(tmp_path), output=incomplete_output)


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path, output):
    deliver(tmp_path, "dim_users", [{"user_id": 1}])
    (tmp_path / "fact_body_metrics.parquet").mkdir()
    run_job = partial(
        jobs.stream_latest_body_metrics, spark, str(tmp_path), output=output
    )
    assert run_job().count() == 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job, poll_seconds=1)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        deliver(
            tmp_path,
            "fact_body_metrics",
            make_records("user_id metric_date", (1, date_from_offset(0))),
        )
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_tuples(future.result(), "user_id", "latest_date") == [
        (1, date_from_offset(0))
    ]


def test_two_polling_streams_run_concurrently_and_stop_together(
    spark, tmp_path, output
):
    def ingest_meals(*meals):
        columns = "meal_log_id meal_date grams user_id food_id"
        deliver(
            tmp_path,
            "fact_meal_logs",
            make_records(columns, *((*meal, 1, 1) for meal in meals)),
        )
        for query in queries * 2:
            query.processAllAvailable()

    deliver(tmp_path, "dim_users", [{"user_id": 1}])
    deliver(
        tmp_path, "dim_foods", make_records("food_id calories_per_100g", (1, 100.0))
    )
    (tmp_path / "fact_meal_logs.parquet").mkdir()
    run_job = partial(
        jobs.stream_meals_to_dashboard, spark, str(tmp_path), output=output
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job, poll_seconds=1)
        while len(queries := spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        ingest_meals((1, date_from_offset(0), 500.0), (2, date_from_offset(1), 100.0))
        # A later date advances the window; duplicate and rejected rows have no effect.
        ingest_meals(
            (3, date_from_offset(31), 300.0),
            (2, date_from_offset(1), 100.0),
            (4, date_from_offset(99), 0.0),
            (5, date_from_offset(1), 100.0),
        )
        queries[0].stop()
    assert collect_sorted_tuples(future.result()) == [
        (1, 4, date_from_offset(31), 2, 250.0, None, None, -2000.0)
    ]
    assert (
        not spark.streams.active
        and read_stored_table(spark, output, "recent_intake").count() == 3
    )


def test_meals_are_partitioned_by_outcome_and_state_holds_only_ids(
    spark, data_folder, output
):
    meals_df = jobs.stream_meal_ingest(
        spark, str(data_folder / "sf0.001"), output=output
    )
    file_outcomes = (
        meals_df.selectExpr("status = 'accepted'", "input_file_name()")
        .distinct()
        .collect()
    )
    for is_accepted, uri in file_outcomes:
        assert (
            "=accepted/year_month=20" if is_accepted else "/outcome=quarantined/"
        ) in uri
    state_df = spark.read.format("statestore").load(f"{output}/_progress/checked_meals")
    assert state_df.select("key.*").columns == ["meal_log_id"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} <= {"void"}


def test_hot_key_is_deduplicated_within_each_partition(spark):
    skewed_df = spark.range(0, 90_000, 1, 2).selectExpr("if(id % 3 = 0, -1, id) AS id")
    deduplicated_df = drop_recent_duplicates(skewed_df, "id")
    assert collect_sorted_tuples(
        deduplicated_df.selectExpr("count_if(id = -1)", "count(*)")
    ) == [(2, 60_002)]


def _deliver_salary_rows(source_dir, *employees):
    deliver(
        source_dir,
        "employee_salary",
        make_records("employee_id first_name last_name", *employees),
    )


@pytest.mark.parametrize("job", [jobs.hr_new_hire_stream, jobs.hr_hire_and_purge])
def test_duplicate_employee_id_is_inserted_once_with_name_from_single_row(
    spark, tmp_path, output, monkeypatch, job
):
    def run_job():
        return job(spark, str(tmp_path), output=output)

    deliver(tmp_path, "employee_demographics", [{"employee_id": 1}])
    _deliver_salary_rows(
        tmp_path, (1, "Ada", "Dorn"), (2, "Bo", "Zell"), (2, "Cy", "Ames")
    )
    if job is jobs.hr_new_hire_stream:
        assert collect_sorted_tuples(run_job(), "employee_id", "is_new") == [
            (1, False),
            (2, True),
        ]
        _delete_last_commit(output, "current_demographics")
    else:
        _fail_after_each_write(monkeypatch, run_job)
    _deliver_salary_rows(tmp_path, (2, "Al", "Ames"), (3, "Di", "Orr"))
    assert collect_sorted_tuples(
        run_job(), "employee_id", "first_name", "last_name"
    ) == [
        (1, None, None),
        (2, "Bo", "Zell"),
        (3, "Di", "Orr"),
    ]


def test_incremental_payroll_rehires_retirees_despite_repeated_failures(
    spark, tmp_path, output, monkeypatch
):
    def collect_summary(staff_df):
        return collect_sorted_tuples(staff_df, "employee_id", "age", "added_in", "jobs")

    employees = make_records("employee_id age", (1, 60), (2, 61), (3, 59))
    deliver(tmp_path, "employee_demographics", employees)
    salary_rows = (1, 1), (2, 1), (2, None), (4, 6), (4, 6), (4, 9)
    deliver(
        tmp_path, "employee_salary", make_records("employee_id dept_id", *salary_rows)
    )
    run_job = partial(jobs.hr_growing_payroll, spark, str(tmp_path), output=output)
    _fail_after_each_write(monkeypatch, run_job)
    expected_after_load = [(2, None, 3, 2), (3, 59, 0, 0), (4, None, 2, 3)]
    assert collect_summary(run_job()) == expected_after_load
    _deliver_salary_rows(tmp_path / "later", (1, "Ada", "Dorn"))
    for _ in range(2):
        staff_df = jobs.hr_payroll_delivery(
            spark, f"{tmp_path}/later", delivery=4, output=output
        )
    assert collect_summary(staff_df) == [(1, None, 4, 2), *expected_after_load]


def test_retiree_is_rehired_only_on_new_salary_row(spark, tmp_path, output):
    def run_job():
        staff_df = jobs.hr_hire_and_purge(spark, str(tmp_path), output=output)
        return collect_sorted_tuples(staff_df, "employee_id", "age")

    deliver(
        tmp_path,
        "employee_demographics",
        make_records("employee_id age", (1, 60), (2, 59)),
    )
    _deliver_salary_rows(tmp_path, (1, "Ada", "Dorn"), (3, "Bo", "Zell"))
    assert run_job() == run_job() == [(2, 59), (3, None)]
    _deliver_salary_rows(tmp_path, (1, "Ada", "Dorn"))
    assert run_job() == [(1, None), (2, 59), (3, None)]


def test_stream_reads_appends_and_fails_if_source_table_is_replaced(
    spark, tmp_path, output
):
    def load_and_hire():
        hr_database_load(spark, str(tmp_path), output=output, namespace="streamed")
        return jobs.hr_new_hire_stream(spark, output, output=output)

    deliver(tmp_path, "employee_demographics", [])
    _deliver_salary_rows(tmp_path, (1, "Ada", "Dorn"))
    assert collect_sorted_tuples(load_and_hire(), "employee_id") == [(1,)]
    salary_table = StoredTable(spark, output, "employee_salary")
    salary_table.append(make_input_df(spark, "employee_salary", [{"employee_id": 2}]))
    staff_df = jobs.hr_new_hire_stream(spark, output, output=output)
    assert collect_sorted_tuples(staff_df, "employee_id") == [(1,), (2,)]
    with pytest.raises(ValueError, match="was replaced"):
        load_and_hire()


def test_hires_and_purges_update_catalog_table(spark, tmp_path, output):
    def verify_and_collect_summary(staff_df):
        catalog_df = spark.table("office.employee_demographics")
        assert collect_sorted_tuples(catalog_df) == collect_sorted_tuples(
            staff_df.drop("is_new", "jobs")
        )
        return collect_sorted_tuples(staff_df, "employee_id", "is_new", "jobs")

    def run_lifecycle():
        return jobs.hr_database_lifecycle(
            spark, str(tmp_path), output=output, namespace="office"
        )

    employees = (1, 60, None), (2, 59, None), (3, 70, "too long to load")
    deliver(
        tmp_path,
        "employee_demographics",
        make_records("employee_id age gender", *employees),
    )
    _deliver_salary_rows(
        tmp_path, (1, "Ada", "Dorn"), *[(3, "Bo", "Zell")] * 2, (4, "x" * 51, "Orr")
    )
    expected_after_load = [(2, False, 0), (3, True, 2)]
    assert verify_and_collect_summary(run_lifecycle()) == expected_after_load
    assert (
        verify_and_collect_summary(
            jobs.hr_database_hire(spark, output, namespace="office")
        )
        == expected_after_load
    )
    spark.sql(
        "INSERT INTO office.employee_salary VALUES (5, 'Cy', 'Ames', NULL, NULL, NULL)"
    )
    assert verify_and_collect_summary(
        jobs.hr_database_hire(spark, output, namespace="office")
    )[2:] == [(5, True, 1)]
    remaining_df = hr_database_purge(
        spark, output, namespace="office", retirement_age=59
    )
    assert verify_and_collect_summary(remaining_df) == [(3, True, 2), (5, True, 1)]
    assert verify_and_collect_summary(run_lifecycle()) == expected_after_load
