"""Static department reference data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, when

from tallyhouse.functions.constants import typed_literal

# Department ids are 1-based positions in this tuple.
DEPARTMENTS = ("Grounds", "Transit", "Permits", "Clinics", "Archives", "Finance")


def _department_name(id_column: str) -> Column:
    return element_at(typed_literal(DEPARTMENTS, "array<string>"), col(id_column))


def department_table(spark: SparkSession) -> DataFrame:
    """Build the lookup table of department ids and names."""
    ids = spark.range(1, len(DEPARTMENTS) + 1, numPartitions=1)
    departments = ids.selectExpr("int(id) AS department_id")
    return departments.withColumn("department_name", _department_name("department_id"))


def filter_known_departments(jobs: DataFrame) -> DataFrame:
    """Filter to jobs with a known ``dept_id`` and add ``department_name``."""
    is_known = expr(f"dept_id BETWEEN 1 AND {len(DEPARTMENTS)}")
    name = when(is_known, _department_name("dept_id"))
    return jobs.filter(is_known).withColumn("department_name", name)
