"""Employee rosters: searches, directories, segments and sorted lists.

``employees`` has one row per employee. ``jobs`` has one row per paid job, so ``employee_id`` may
repeat. String comparisons ignore case and accents, but whitespace is significant.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collate, desc, expr, lit, octet_length

from tallyhouse.functions.text import equals_normalized, like_normalized
from tallyhouse.operators.cleaning import group_by_normalized
from tallyhouse.operators.joins import join_many_to_many, lookup_join
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.segments import label_matches
from tallyhouse.plans.staff.departments import filter_known_departments

# Employees are classified as younger if born after this date, and as older if above this age.
YOUNGER_BIRTH_DATE_CUTOFF = date(1985, 1, 1)
OLDER_AGE_THRESHOLD = 40
HIGH_SALARY_THRESHOLD = 70_000

_SORT_COLLATION = "UNICODE_CI_AI"


def standard_searches(first_name: str, name_pattern: str) -> dict[str, Column]:
    """Build the named employee search predicates. A null in a tested column never matches."""
    is_younger = col("birth_date") > lit(YOUNGER_BIRTH_DATE_CUTOFF.isoformat())
    return {
        "name_equals": equals_normalized("first_name", first_name),
        "not_female": ~equals_normalized("gender", "female"),
        "younger_male": is_younger & equals_normalized("gender", "male"),
        "name_pattern": like_normalized("first_name", name_pattern),
    }


def search(employees: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return one row per employee and matching search predicate."""
    return label_matches(employees, predicates, "search_name")


def display_fields(employees: DataFrame) -> DataFrame:
    """Derive age brackets and formatted name and birth date fields."""
    return employees.selectExpr(
        "employee_id",
        "(bigint(age) + 10) * 10 AS age_score",
        "CASE WHEN age <= 30 THEN 'Young' WHEN age <= 50 THEN 'old' WHEN age > 50 THEN 'death' END"
        " AS age_bracket",
        "octet_length(first_name) AS name_bytes",
        "upper(first_name) AS name_upper",
        "lower(first_name) AS name_lower",
        "ltrim(first_name) AS name_unpadded",
        "substring(first_name, 2, 3) AS name_slice",
        "replace(first_name, 'e', 'a') AS name_replaced",
        "lpad(month(birth_date), 2, '0') AS birth_month",
        "first_name || ' ' || last_name || 'and the birth date is' || birth_date AS description",
    )


def first_names_by_gender(employees: DataFrame) -> DataFrame:
    """Return distinct first names per gender with their count and byte length, shortest first."""
    raw_counts = employees.groupBy("gender", "first_name").count()
    names = group_by_normalized(
        raw_counts, ["gender", "first_name"], expr("sum(count) AS employees")
    )
    names_with_length = names.withColumn("name_bytes", octet_length("first_name"))
    return names_with_length.orderBy("name_bytes", "first_name", "gender")


def age_by_gender(employees: DataFrame) -> DataFrame:
    """Compute age statistics per gender, flagging averages above ``OLDER_AGE_THRESHOLD``."""
    subtotals = employees.groupBy("gender").agg(
        expr("sum(age) AS years"),
        expr("count(age) AS ages"),
        expr("min(age) AS youngest"),
        expr("max(age) AS oldest"),
    )
    return group_by_normalized(
        subtotals,
        ["gender"],
        expr("try_divide(sum(years), sum(ages)) AS avg_age"),
        expr("min(youngest) AS min_age"),
        expr("max(oldest) AS max_age"),
        expr("sum(ages) AS age_count"),
    ).selectExpr(
        "*",
        "double(max_age) AS avg_max_age",
        f"coalesce(avg_age > {OLDER_AGE_THRESHOLD}, false) AS over_40",
    )


def job_roster(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Return every job, with employee demographics where available."""
    demographics = employees.selectExpr(
        "employee_id",
        "true AS has_demographics",
        "first_name AS dem_first_name",
        "last_name AS dem_last_name",
        "age",
        "gender",
        "birth_date",
    )
    roster = lookup_join(jobs, demographics, ["employee_id"], row_id=jobs.columns)
    return roster.fillna({"has_demographics": False})


def directory(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Join employees to their jobs in known departments."""
    employee_columns = ["employee_id", "first_name", "last_name", "age"]
    job_columns = ["occupation", "salary", "department_name"]
    valid_jobs = filter_known_departments(jobs).select("employee_id", *job_columns)
    joined = lookup_join(
        valid_jobs,
        employees.select(employee_columns),
        ["employee_id"],
        "inner",
        row_id=job_columns,
    )
    return joined.select(*employee_columns, *job_columns)


def department_members(
    employees: DataFrame, jobs: DataFrame, dept_id: int
) -> DataFrame:
    """Return the employees with at least one job in the department."""
    member_ids = jobs.filter(col("dept_id") == dept_id).select("employee_id").distinct()
    return employees.join(member_ids, "employee_id", "left_semi")


def gift_pairs(jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Join rows from both tables to the jobs of ``employee_id + 1``, dropping unmatched rows."""

    def select_givers(df: DataFrame, table_name: str) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS giver_table",
            "employee_id AS giver_id",
            "first_name AS giver_first_name",
            "last_name AS giver_last_name",
            "try_add(employee_id, 1) AS receiver_id",
        )

    givers = select_givers(jobs, "salary").unionByName(
        select_givers(employees, "demographics")
    )
    receivers = jobs.selectExpr(
        "employee_id AS receiver_id",
        "first_name AS receiver_first_name",
        "last_name AS receiver_last_name",
    )
    pairs = join_many_to_many(givers, receivers, ["receiver_id"])
    return pairs.select(*givers.columns, "receiver_first_name", "receiver_last_name")


def labelled_segments(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return distinct names and labels of older men, older women and high earners, by name."""
    older_employees = label_matches(
        employees.filter(f"age > {OLDER_AGE_THRESHOLD}"),
        {
            "old_man": equals_normalized("gender", "male"),
            "old_lady": equals_normalized("gender", "female"),
        },
        "label",
    )
    high_earners = label_matches(
        jobs,
        {"Highly Paid Employees": expr(f"salary > {HIGH_SALARY_THRESHOLD}")},
        "label",
    )
    columns = ["first_name", "last_name", "label"]
    names = group_by_normalized(
        older_employees.select(columns).union(high_earners.select(columns)), columns
    )
    return names.orderBy(*(collate(column, _SORT_COLLATION) for column in columns))


def number_by_gender_and_age(employees: DataFrame) -> DataFrame:
    """Add a ``sort_position`` row number, ordered by gender and then by age descending."""
    sort_keys = [collate("gender", _SORT_COLLATION), desc("age"), "employee_id"]
    numbered = add_row_numbers(employees, sort_keys, "sort_position")
    return numbered.select("sort_position", *employees.columns)


def paginate_by_age(employees: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of employees, ordered by age descending."""
    return employees.orderBy(desc("age"), "employee_id").offset(offset).limit(limit)
