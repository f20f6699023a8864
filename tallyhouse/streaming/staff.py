"""Stream payroll inserts and add new employees to the demographics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StructType

from tallyhouse.operators.cleaning import keep_first
from tallyhouse.plans.staff import database
from tallyhouse.plans.staff.database import (
    EMPLOYEES,
    HIRES,
    WORKING_TABLE,
    get_working_demographics,
)
from tallyhouse.sources.growing import DELIVERY_COLUMN, IncrementalTable
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.streaming.deduplication import drop_recent_duplicates
from tallyhouse.streaming.runner import StreamRun

_EMPLOYEE_COLUMNS = ("employee_id", "first_name", "last_name")
_PAYROLL_SCHEMA = StructType(list(SCHEMAS["employee_salary"])).add(
    DELIVERY_COLUMN, IntegerType()
)
_PAYROLL_DEMOGRAPHICS_TABLE = "payroll_demographics"


def append_new_hires(run: StreamRun) -> DataFrame:
    """Append the source employees and the first row for each new ID to ``current_demographics``.

    The table is append-only, so other streams can read it. The state store tracks the IDs written.
    """
    inserts_df = drop_recent_duplicates(
        run.stream("employee_salary").select(*_EMPLOYEE_COLUMNS), "employee_id"
    )
    unmatched_df = inserts_df.join(run.static(EMPLOYEES), "employee_id", "left_anti")
    existing_df = run.stream(EMPLOYEES).selectExpr("*", "false AS is_new")
    new_hires_df = unmatched_df.selectExpr("*", "true AS is_new")
    staff_df = existing_df.unionByName(new_hires_df, allowMissingColumns=True)
    return run.append(staff_df.dropDuplicates(["employee_id"]), "current_demographics")


def find_new_hires(candidates_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Return one candidate row for each ``employee_id`` missing from ``employees_df``.

    ``employee_id`` must be the first column. Deduplication keeps the row that sorts first by the
    remaining columns.
    """
    deduplicated_df = keep_first(
        candidates_df, ["employee_id"], candidates_df.columns[1:]
    )
    # Semi-join first to avoid shuffling the whole employees table when the batch is small.
    existing_df = employees_df.join(deduplicated_df, "employee_id", "left_semi")
    return deduplicated_df.join(existing_df, "employee_id", "left_anti")


def _insert_new_hires(
    run: StreamRun, candidates_df: DataFrame, table_name: str
) -> StoredTable:
    """Insert new employees from a stream into a table that other jobs may delete from.

    Existing employees are looked up in the table itself, so the stream is stateless and replays are
    idempotent. A purged employee is reinserted by a new salary row, but never by an old one.
    """
    table = run.table(table_name)

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        table.append(find_new_hires(batch_df, table.read()), batch)

    run.drain(candidates_df, table_name, write_batch)
    return table


def add_new_hires(run: StreamRun) -> StoredTable:
    """Add new employees from incoming salary rows to the working demographics table."""
    get_working_demographics(run.spark, run.source, run.folder)
    inserts_df = run.stream("employee_salary").selectExpr(
        *_EMPLOYEE_COLUMNS, "true AS is_new"
    )
    return _insert_new_hires(run, inserts_df, WORKING_TABLE)


def add_new_hires_to_database(spark: SparkSession, folder: str, namespace: str) -> None:
    """Add new employees from incoming salary rows to a loaded database's demographics table.

    Their IDs are also recorded in its ``new_hires`` table. Each database load has its own checkpoint.
    """
    load_id = (
        StoredTable(spark, folder, "employee_salary").location().rpartition("=")[2]
    )
    run = StreamRun(spark, folder, folder, progress=f"_progress/load-{load_id}")
    employees_table = run.table(EMPLOYEES)

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        new_hires_df = find_new_hires(batch_df, employees_table.read())
        run.table(HIRES).append(new_hires_df.select("employee_id"))
        employees_table.append(new_hires_df, batch)

    run.drain(
        run.stream("employee_salary").select(*_EMPLOYEE_COLUMNS), EMPLOYEES, write_batch
    )
    database.refresh_demographics_table(spark, folder, namespace)


class IncrementalPayroll:
    """An initially empty ``payroll`` table and a demographics table updated from its inserts."""

    def __init__(self, run: StreamRun, retirement_age: int):
        self._run = run
        self._retirement_age = retirement_age
        self._payroll = IncrementalTable(
            run.spark, run.folder, "payroll", _PAYROLL_SCHEMA
        )
        self._staff = run.table(_PAYROLL_DEMOGRAPHICS_TABLE)
        if not self._staff.exists():
            self._staff.replace(run.static(EMPLOYEES).selectExpr("*", "0 AS added_in"))

    def receive(self, salaries_df: DataFrame, delivery_id: int) -> None:
        """Append a salary delivery unless already loaded, then insert new hires and purge retirees."""
        self._payroll.deliver(salaries_df, delivery_id)
        inserts_df = self._payroll.follow()
        candidates_df = inserts_df.selectExpr(
            _EMPLOYEE_COLUMNS[0],
            f"{DELIVERY_COLUMN} AS added_in",
            *_EMPLOYEE_COLUMNS[1:],
        )
        database.purge_retirees(
            _insert_new_hires(self._run, candidates_df, _PAYROLL_DEMOGRAPHICS_TABLE),
            self._retirement_age,
        )

    def staff(self) -> DataFrame:
        """Return employees with their job count and the delivery that added them (0 if none)."""
        job_counts_df = (
            self._payroll.read().groupBy("employee_id").agg(expr("count(*) AS jobs"))
        )
        return (
            self._staff.read()
            .join(job_counts_df, "employee_id", "left")
            .fillna({"jobs": 0})
        )
