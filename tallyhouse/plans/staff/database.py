"""Load the staff database and maintain its demographics table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from tallyhouse.operators.constraints import (
    REJECT_REASON,
    Constraints,
    check_constraints,
)
from tallyhouse.sources.namespaces import (
    create_external_table,
    set_table_location,
    recreate_namespace,
)
from tallyhouse.sources.stored import StoredTable, publish_all
from tallyhouse.sources.tables import read_table

RETIREMENT_AGE = 60
EMPLOYEES = "employee_demographics"
HIRES = "new_hires"
WORKING_TABLE = "working_demographics"

CONSTRAINTS = {
    "employee_demographics": Constraints(
        max_lengths={"first_name": 50, "last_name": 50, "gender": 10},
        required=["employee_id"],
        unique="employee_id",
    ),
    "employee_salary": Constraints(
        max_lengths={"first_name": 50, "last_name": 50, "occupation": 50},
        required=["employee_id", "first_name", "last_name"],
    ),
    "departments": Constraints(
        max_lengths={"department_name": 50},
        required=["department_id", "department_name"],
    ),
}


def _filter_valid(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnull(REJECT_REASON)).drop(REJECT_REASON)


def _filter_rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnotnull(REJECT_REASON))


def load_database(
    spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, folder: str
) -> DataFrame:
    """Recreate the namespace from the valid rows and return row counts by table and outcome.

    Invalid rows are written to ``<table>_rejects`` in ``folder``. The namespace is only modified
    after all writes succeed.
    """
    builders = {HIRES: lambda: tables[EMPLOYEES].select("employee_id").limit(0)}
    for name, df in tables.items():
        checked_df = check_constraints(df, CONSTRAINTS[name])
        builders[name] = partial(_filter_valid, checked_df)
        builders[f"{name}_rejects"] = partial(_filter_rejected, checked_df)
    stored_tables = publish_all(spark, builders, folder)

    recreate_namespace(spark, namespace, f"{folder}/{namespace}.db")
    outcomes = []
    for name, df in tables.items():
        columns = CONSTRAINTS[name].column_definitions(df.schema)
        create_external_table(
            spark, namespace, name, columns, stored_tables[name].location()
        )
        id_exprs = [f"'{name}' AS table_name", f"bigint({df.columns[0]}) AS id"]
        outcomes += [
            spark.table(f"{namespace}.{name}").selectExpr(
                *id_exprs, "'loaded' AS outcome"
            ),
            stored_tables[f"{name}_rejects"]
            .read()
            .selectExpr(*id_exprs, f"{REJECT_REASON} AS outcome"),
        ]
    return (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("table_name", "outcome")
        .agg(expr("count(*) AS row_count"), expr("count(DISTINCT id) AS distinct_ids"))
    )


def refresh_demographics_table(
    spark: SparkSession, folder: str, namespace: str
) -> None:
    """Point the namespace's demographics table at the latest version after a hire or purge."""
    set_table_location(
        spark, namespace, EMPLOYEES, StoredTable(spark, folder, EMPLOYEES).location()
    )


def staff_overview(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """Return each employee with their job count and a flag for hires made since the load."""
    new_hires = (
        StoredTable(spark, folder, HIRES)
        .read()
        .distinct()
        .withColumn("is_new", lit(True))
    )
    jobs_by_employee = spark.table(f"{namespace}.employee_salary").groupBy(
        "employee_id"
    )
    return (
        spark.table(f"{namespace}.{EMPLOYEES}")
        .join(new_hires, "employee_id", "left")
        .join(jobs_by_employee.agg(expr("count(*) AS jobs")), "employee_id", "left")
        .fillna({"is_new": False, "jobs": 0})
    )


def get_working_demographics(
    spark: SparkSession, source: str, folder: str
) -> StoredTable:
    """Return the working table for hires and purges, initializing it from the source if missing.

    The additional ``is_new`` column flags employees added after initialization.
    """
    table = StoredTable(spark, folder, WORKING_TABLE)
    if not table.exists():
        employees = read_table(spark, source, "employee_demographics")
        table.replace(employees.selectExpr("*", "false AS is_new"))
    return table


def purge_retirees(table: StoredTable, retirement_age: int) -> None:
    """Write a new table version without retirees, if any exist. Rows with a null age are kept."""
    employees = table.read()
    is_retiree = col("age") >= retirement_age
    if not employees.filter(is_retiree).isEmpty():
        table.revise(employees.filter(isnull("age") | ~is_retiree))
