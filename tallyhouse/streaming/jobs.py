"""Entry points for the streaming jobs.

Each call processes the files that have arrived since the last call with the same ``output``, at
most ``files_per_batch`` per micro-batch, and returns a snapshot of the stored table. With
``poll_seconds``, it polls for new files until the stream is stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from tallyhouse.plans.staff import database
from tallyhouse.plans.staff.database import (
    RETIREMENT_AGE,
    WORKING_TABLE,
    purge_retirees,
)
from tallyhouse.plans.staff.jobs import hr_database_load, hr_database_purge
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.streaming import body, layoffs, meals, staff, training
from tallyhouse.streaming.runner import StreamRun


def hr_new_hire_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Add an employee to demographics whenever a payroll row arrives with a new employee ID."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return staff.append_new_hires(run)


def hr_hire_and_purge(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    retirement_age: int = RETIREMENT_AGE,
    cycles: int = 2,
) -> DataFrame:
    """Alternate between adding new hires and purging retirees on one demographics table.

    Each cycle restarts the stream, so it processes only files that arrived during the previous one.
    """
    run = StreamRun(
        spark, source, resolve_output_folder(spark, output), files_per_batch
    )
    for _ in range(cycles):
        purge_retirees(staff.add_new_hires(run), retirement_age)
    return run.table(WORKING_TABLE).read().drop("is_new")


def hr_database_hire(spark: SparkSession, source: str, *, namespace: str) -> DataFrame:
    """Insert new hires from the incoming payroll into the database in directory ``source``."""
    staff.add_new_hires_to_database(spark, source, namespace)
    return database.staff_overview(spark, source, namespace)


def hr_database_lifecycle(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str = "personnel",
    retirement_age: int = RETIREMENT_AGE,
) -> DataFrame:
    """Load a fresh staff database, then add new hires and purge retirees in place.

    To repeat either step later, run ``hr_database_hire`` or ``hr_database_purge`` on ``output``.
    """
    output_dir = resolve_output_folder(spark, output)
    hr_database_load(spark, source, output=output_dir, namespace=namespace)
    staff.add_new_hires_to_database(spark, output_dir, namespace)
    return hr_database_purge(
        spark, output_dir, namespace=namespace, retirement_age=retirement_age
    )


def hr_growing_payroll(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    phases: Sequence[str] = ("dept_id = 1", "dept_id BETWEEN 2 AND 6"),
    retirement_age: int = RETIREMENT_AGE,
) -> DataFrame:
    """Load salaries into the payroll table in phases, adding hires and purging retirees after each.

    Each row is assigned to the first SQL predicate in ``phases`` that it matches, or otherwise to a
    final delivery. Rerunning resumes an interrupted load. Use ``hr_payroll_delivery`` to append
    more rows.
    """
    run = StreamRun(spark, source, resolve_output_folder(spark, output))
    payroll = staff.IncrementalPayroll(run, retirement_age)
    final_delivery = len(phases) + 1
    phase_cases = (
        when(expr(predicate), number)
        for number, predicate in enumerate(phases, start=1)
    )
    delivery = coalesce(*phase_cases, lit(final_delivery))
    for number in range(1, final_delivery + 1):
        payroll.receive(
            run.static("employee_salary").filter(delivery == number), number
        )
    return payroll.staff()


def hr_payroll_delivery(
    spark: SparkSession,
    source: str,
    *,
    delivery: int,
    output: str | None = None,
    retirement_age: int = RETIREMENT_AGE,
) -> DataFrame:
    """Append salaries to payroll once per ``delivery`` number, then add hires and purge retirees."""
    run = StreamRun(spark, source, resolve_output_folder(spark, output))
    payroll = staff.IncrementalPayroll(run, retirement_age)
    payroll.receive(run.static("employee_salary"), delivery)
    return payroll.staff()


def stream_layoffs_monthly(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update monthly layoff totals from deduplicated reports."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return layoffs.update_monthly_totals(run)


def stream_meal_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest deduplicated meal logs, partitioning valid rows by month and quarantining the rest."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    ingested_meals = meals.ingest(run)
    return ingested_meals.select(
        "meal_log_id", "user_id", "meal_date", "status", "calories"
    )


def stream_meals_to_dashboard(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest meal logs and update each user's dashboard metrics from the accepted rows."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return meals.ingest_to_dashboard(run)


def stream_daily_macros(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's daily nutrient totals, including all late-arriving meals."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return meals.update_daily_totals(run)


def stream_latest_body_metrics(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's latest weight, waist and body fat, regardless of arrival order."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return body.upsert_latest_measurements(run)


def stream_weekly_training(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's weekly sessions, sets and volume, regardless of arrival order."""
    run = StreamRun(
        spark,
        source,
        resolve_output_folder(spark, output),
        files_per_batch,
        poll_seconds,
    )
    return training.update_weekly_totals(run)
