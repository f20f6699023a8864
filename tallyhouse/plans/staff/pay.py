"""Pay analysis: raises, averages, ranks and running payroll.

Nearly all rows fall into two genders, so plain windows partitioned by gender are avoided to
prevent skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from tallyhouse.functions.text import fold_case_and_accents, like_normalized
from tallyhouse.operators.cleaning import group_by_normalized
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ordering import add_rank_columns, add_running_totals
from tallyhouse.plans.staff.departments import filter_known_departments
from tallyhouse.plans.staff.rosters import (
    HIGH_SALARY_THRESHOLD,
    YOUNGER_BIRTH_DATE_CUTOFF,
)

LARGE_SALARY_THRESHOLD = 50_000

# The rates are decimal literals, which keeps amounts exact to the cent. Neither raise applies to a
# salary equal to the threshold.
_RAISE = (
    f"salary * CASE WHEN salary < {LARGE_SALARY_THRESHOLD} THEN 0.05"
    f" WHEN salary > {LARGE_SALARY_THRESHOLD} THEN 0.07 END"
)
_BONUS = "salary * if(department_name = 'Finance', 0.10, NULL)"
_MEAN_OF_SUBTOTALS = "try_divide(sum(payroll), sum(salaries))"


def _salary_subtotals(jobs: DataFrame, group_column: str) -> DataFrame:
    return jobs.groupBy(group_column).agg(
        expr("sum(salary) AS payroll"),
        expr("count(salary) AS salaries"),
        expr("min(salary) AS lowest"),
        expr("max(salary) AS highest"),
    )


def _with_gender(
    jobs: DataFrame, employees: DataFrame, how: str = "inner"
) -> DataFrame:
    genders = employees.select(
        "employee_id",
        "gender",
        fold_case_and_accents("gender").alias("gender_key"),
        expr("true AS is_known"),
    )
    return lookup_join(jobs, genders, ["employee_id"], how, row_id=["salary"])


def raises_and_bonuses(jobs: DataFrame) -> DataFrame:
    """Calculate each job's post-raise salary and bonus, or null where no rule applies."""
    return filter_known_departments(jobs).selectExpr(
        "employee_id",
        "occupation",
        "department_name",
        "salary",
        f"CAST(salary + {_RAISE} AS decimal(14, 2)) AS new_salary",
        f"CAST({_BONUS} AS decimal(14, 2)) AS bonus",
    )


def payroll_impact(jobs: DataFrame) -> DataFrame:
    """Calculate the projected cost of raises and bonuses per department."""
    return (
        filter_known_departments(jobs)
        .groupBy("department_name")
        .agg(
            expr("count(*) AS jobs"),
            expr("coalesce(sum(salary), 0) AS payroll"),
            expr(f"CAST(coalesce(sum({_RAISE}), 0) AS decimal(24, 2)) AS raise_cost"),
            expr(f"CAST(coalesce(sum({_BONUS}), 0) AS decimal(24, 2)) AS bonus_cost"),
        )
        .selectExpr(
            "*",
            "CAST(payroll + raise_cost + bonus_cost AS decimal(24, 2)) AS new_payroll",
        )
    )


def young_high_earners(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the jobs of younger employees that pay more than ``LARGE_SALARY_THRESHOLD``."""
    younger = employees.filter(f"birth_date > DATE '{YOUNGER_BIRTH_DATE_CUTOFF}'")
    columns = ["employee_id", "gender", "birth_date"]
    high_earners = jobs.filter(f"salary > {LARGE_SALARY_THRESHOLD}")
    joined = lookup_join(
        high_earners,
        younger.select(columns),
        ["employee_id"],
        "inner",
        row_id=["salary"],
    )
    return joined.select(*columns, "salary")


def salary_by_gender(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute salary statistics per gender for jobs with a matching employee record."""
    return group_by_normalized(
        _salary_subtotals(_with_gender(jobs, employees), "gender"),
        ["gender"],
        expr(f"{_MEAN_OF_SUBTOTALS} AS avg_salary"),
        expr("max(highest) AS max_salary"),
        expr("min(lowest) AS min_salary"),
        expr("sum(salaries) AS salary_count"),
    )


def well_paid_managers(jobs: DataFrame) -> DataFrame:
    """Return the manager occupations whose average salary exceeds ``HIGH_SALARY_THRESHOLD``."""
    managers = jobs.filter(like_normalized("occupation", "%manager%"))
    return group_by_normalized(
        _salary_subtotals(managers, "occupation"),
        ["occupation"],
        expr(f"{_MEAN_OF_SUBTOTALS} AS avg_salary"),
    ).filter(f"avg_salary > {HIGH_SALARY_THRESHOLD}")


def compare_salary_to_averages(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each salary with the overall average and, for known employees, the gender average."""
    salaries = _with_gender(jobs, employees, "left")
    keys = ["is_known", "gender_key"]
    gender_avgs = (
        salaries.filter("is_known").groupBy(keys).agg(expr("avg(salary) AS gender_avg"))
    )
    overall_avg = jobs.agg(avg("salary")).scalar().alias("overall_avg")
    return lookup_join(
        salaries,
        materialize_if_large(gender_avgs),
        keys,
        match_nulls=True,
        row_id=["salary"],
    ).select("employee_id", "first_name", "salary", "gender", overall_avg, "gender_avg")


def salary_ranks(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the row number, rank and dense rank per gender, ordered by salary descending."""
    columns = ["employee_id", "gender", "salary"]
    salaries = _with_gender(jobs, employees).select(*columns, "gender_key")
    return add_rank_columns(
        salaries, "salary", ["employee_id"], ["gender_key"]
    ).selectExpr(
        *columns,
        "row_number AS row_num",
        "rank AS salary_rank",
        "dense_rank AS dense_salary_rank",
    )


def running_payroll(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute running payroll per gender in employee id order. An employee's jobs share a total."""
    employee_totals = jobs.groupBy("employee_id").agg(expr("sum(salary) AS salary"))
    running_totals = add_running_totals(
        _with_gender(employee_totals, employees),
        ["employee_id"],
        {"running_total": "salary"},
        ["gender_key"],
    ).select("employee_id", "gender", "running_total")
    return lookup_join(
        jobs, running_totals, ["employee_id"], "inner", row_id=["salary"]
    ).select("employee_id", "gender", "salary", "running_total")
