"""Table size estimation and partition balancing."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 750_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a scan."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_sort_partitions(*tables: DataFrame) -> int | None:
    """Estimate the number of partitions needed to sort the largest table in memory.

    Triggers a count of every table. Adaptive query execution (AQE) sizes tasks by compressed bytes
    and never exceeds the session's shuffle partition count. Returns None if the tables are small
    enough to defer to AQE.
    """
    spark = tables[0].sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = math.ceil(max(df.count() for df in tables) / rows_per_task)
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies rows.

    The explicit count stops adaptive query execution from coalescing partitions based on their
    size before the fan-out.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
