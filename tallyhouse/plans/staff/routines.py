"""Salary queries exposed as SQL table functions."""

from pyspark.sql import DataFrame

from tallyhouse.plans.staff.pay import LARGE_SALARY_THRESHOLD

_JOBS_VIEW = "staff_paid_jobs"


def register_salary_routines(jobs: DataFrame) -> None:
    """Register two session-scoped table functions over ``jobs``.

    ``large_salaries()`` returns the jobs paying at least ``LARGE_SALARY_THRESHOLD``, and
    ``salaries_of(id)`` returns one employee's salaries.
    """
    jobs.createOrReplaceTempView(_JOBS_VIEW)
    routines = {
        "large_salaries()": f"SELECT * FROM {_JOBS_VIEW} WHERE salary >= {LARGE_SALARY_THRESHOLD}",
        "salaries_of(wanted_id BIGINT)": (
            f"SELECT employee_id, salary FROM {_JOBS_VIEW} WHERE employee_id = wanted_id"
        ),
    }
    for signature, body in routines.items():
        jobs.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
