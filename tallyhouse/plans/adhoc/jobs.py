"""Entry point for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from tallyhouse.plans.staff.departments import department_table
from tallyhouse.sources.tables import read_table, list_tables

_CASE_INSENSITIVE_TABLES = (
    "layoffs",
    "employee_demographics",
    "employee_salary",
    "departments",
)


def _with_case_insensitive_collation(df: DataFrame) -> DataFrame:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: collate(name, "UTF8_LCASE") for name in string_cols})


def ad_hoc_sql(spark: SparkSession, source: str, *, query: str) -> DataFrame:
    """Register the source tables and ``departments`` as temporary views and run a Spark SQL query.

    String columns in the layoff and staff tables are case-insensitive. Unlike in the jobs, they are
    accent-sensitive, because Spark's accent-insensitive collations do not support ``LIKE``.
    """
    tables = {
        name: read_table(spark, source, name) for name in list_tables(spark, source)
    }
    tables["departments"] = department_table(spark)
    for name, df in tables.items():
        view = (
            _with_case_insensitive_collation(df)
            if name in _CASE_INSENSITIVE_TABLES
            else df
        )
        view.createOrReplaceTempView(name)
    return spark.sql(query)
