"""Entry points for the staff jobs. They read ``employee_demographics`` and ``employee_salary``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staff import database, pay, rosters
from tallyhouse.plans.staff.departments import department_table
from tallyhouse.plans.staff.routines import register_salary_routines
from tallyhouse.sources.namespaces import create_snapshot_view
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table


def _read_employees(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "employee_demographics")


def _read_salaries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "employee_salary")


def hr_database_load(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str = "staff",
) -> DataFrame:
    """Recreate the staff database from valid source rows, and count loaded and rejected rows."""
    tables = {
        "employee_demographics": _read_employees(spark, source),
        "employee_salary": _read_salaries(spark, source),
        "departments": department_table(spark),
    }
    return database.load_database(
        spark, tables, namespace, resolve_output_folder(spark, output)
    )


def hr_database_purge(
    spark: SparkSession,
    source: str,
    *,
    namespace: str,
    retirement_age: int = database.RETIREMENT_AGE,
) -> DataFrame:
    """Remove employees of retirement age from the database stored in the ``source`` folder."""
    database.purge_retirees(
        StoredTable(spark, source, database.EMPLOYEES), retirement_age
    )
    database.refresh_demographics_table(spark, source, namespace)
    return database.staff_overview(spark, source, namespace)


def hr_retiree_purge(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    retirement_age: int = database.RETIREMENT_AGE,
) -> DataFrame:
    """Remove employees of retirement age from the stored table ``working_demographics``.

    The first run initializes the table from the source and later runs reuse it, so the job is
    safe to rerun on any schedule.
    """
    table = database.get_working_demographics(
        spark, source, resolve_output_folder(spark, output)
    )
    database.purge_retirees(table, retirement_age)
    return table.read().drop("is_new")


def hr_employee_search(
    spark: SparkSession,
    source: str,
    *,
    first_name: str = "lenuva",
    name_pattern: str = "a___",
) -> DataFrame:
    """Search employees by first name, name pattern, gender and birth date in one pass."""
    predicates = rosters.standard_searches(first_name, name_pattern)
    return rosters.search(_read_employees(spark, source), predicates)


def hr_derived_fields(spark: SparkSession, source: str) -> DataFrame:
    """Derive each employee's age bracket and formatted name and birth date fields."""
    return rosters.display_fields(_read_employees(spark, source))


def hr_first_names(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct first names per gender, shortest first."""
    return rosters.first_names_by_gender(_read_employees(spark, source))


def hr_age_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Summarize ages per gender."""
    return rosters.age_by_gender(_read_employees(spark, source))


def hr_salary_roster(spark: SparkSession, source: str) -> DataFrame:
    """List every paid job, with employee demographics where available."""
    return rosters.job_roster(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_directory(spark: SparkSession, source: str) -> DataFrame:
    """List employees with their jobs and departments."""
    return rosters.directory(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_department_members(
    spark: SparkSession, source: str, *, dept_id: int = 1
) -> DataFrame:
    """List the employees with a job in the given department."""
    return rosters.department_members(
        _read_employees(spark, source), _read_salaries(spark, source), dept_id
    )


def hr_next_id_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Pair each employee with the employee whose id is one higher, for a gift exchange."""
    return rosters.gift_pairs(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_labelled_segments(spark: SparkSession, source: str) -> DataFrame:
    """List the names of older men, older women and highly paid employees, with segment labels."""
    return rosters.labelled_segments(
        _read_employees(spark, source), _read_salaries(spark, source)
    )


def hr_sorted_roster(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to all employees, ordered by gender and then by age descending."""
    return rosters.number_by_gender_and_age(_read_employees(spark, source))


def hr_third_oldest(
    spark: SparkSession, source: str, *, skip: int = 2, take: int = 1
) -> DataFrame:
    """Paginate employees by age descending, returning the third oldest by default."""
    return rosters.paginate_by_age(_read_employees(spark, source), skip, take)


def hr_raise_and_bonus(spark: SparkSession, source: str) -> DataFrame:
    """Calculate each job's post-raise salary and the Finance bonus."""
    return pay.raises_and_bonuses(_read_salaries(spark, source))


def hr_payroll_impact(spark: SparkSession, source: str) -> DataFrame:
    """Sum the cost of raises and bonuses per department."""
    return pay.payroll_impact(_read_salaries(spark, source))


def hr_young_high_earners(spark: SparkSession, source: str) -> DataFrame:
    """List the high-paying jobs held by younger employees."""
    return pay.young_high_earners(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_salary_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Summarize salaries per gender."""
    return pay.salary_by_gender(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_manager_pay(spark: SparkSession, source: str) -> DataFrame:
    """List the manager occupations with an average salary above 70,000."""
    return pay.well_paid_managers(_read_salaries(spark, source))


def hr_salary_against_averages(spark: SparkSession, source: str) -> DataFrame:
    """Compare each salary with the overall average and the average for the employee's gender."""
    return pay.compare_salary_to_averages(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_salary_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Compute each salary's row number, rank and dense rank within its gender."""
    return pay.salary_ranks(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_running_payroll(spark: SparkSession, source: str) -> DataFrame:
    """Compute the running payroll total per gender, ordered by employee id."""
    return pay.running_payroll(
        _read_salaries(spark, source), _read_employees(spark, source)
    )


def hr_large_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Call ``large_salaries()`` and save its result as the view ``large_salaries_snapshot``."""
    register_salary_routines(_read_salaries(spark, source))
    return create_snapshot_view(
        spark.sql("SELECT * FROM large_salaries()"), "large_salaries_snapshot"
    )


def hr_salary_lookup(
    spark: SparkSession, source: str, *, employee_id: int = 1
) -> DataFrame:
    """Call ``salaries_of(id)`` to look up one employee's salaries."""
    register_salary_routines(_read_salaries(spark, source))
    return spark.sql("SELECT * FROM salaries_of(:id)", args={"id": employee_id})
