"""Streaming aggregations of workout sessions and sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import week_start, year_month
from tallyhouse.plans.star.model import BY_MONTH
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.upserts import read_affected_partitions, upsert

_USER_WEEK_KEY = ("user_id", "week_start")


def _aggregate_session_totals(sessions_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Compute the running set count and volume for each received session with a non-null date.

    A stream-stream join would keep every set in state. Aggregating the union keeps one state row
    per session, where sets that arrive early accumulate until the user and week are known.
    """
    events_df = sessions_df.select(
        "session_id", "user_id", week_start("session_date").alias("week_start")
    ).unionByName(sets_df, allowMissingColumns=True)
    return (
        events_df.groupBy("session_id")
        .agg(
            expr("max(user_id) AS user_id"),
            expr("max(week_start) AS week_start"),
            expr("count(set_id) AS sets"),
            expr("sum(reps * load_kg) AS volume"),
        )
        .filter("week_start IS NOT NULL")
        .withColumn("year_month", year_month("week_start"))
    )


def _recompute_changed_weeks(
    session_table: StoredTable, changes_df: DataFrame
) -> DataFrame:
    """Recompute the totals for each user and week with a changed session."""
    return (
        read_affected_partitions(session_table, changes_df)
        .join(
            changes_df.select(*_USER_WEEK_KEY).distinct(),
            list(_USER_WEEK_KEY),
            "left_semi",
        )
        .groupBy("year_month", *_USER_WEEK_KEY)
        .agg(
            expr("count(*) AS sessions"),
            expr("sum(sets) AS total_sets"),
            expr("sum(volume) AS volume"),
        )
    )


def update_weekly_totals(run: StreamRun) -> DataFrame:
    """Upsert per-session totals into ``session_ledger`` and roll them up to ``weekly_training``."""
    session_table = run.table("session_ledger")
    weekly_table = run.table("weekly_training")

    def write_batch(changes_df: DataFrame, batch: Batch | None) -> None:
        with cached(changes_df):
            upsert(session_table, changes_df, ["session_id"], batch, BY_MONTH)
            upsert(
                weekly_table,
                _recompute_changed_weeks(session_table, changes_df),
                _USER_WEEK_KEY,
                batch,
                BY_MONTH,
            )

    sessions_df = run.stream("fact_workout_sessions")
    sets_df = run.stream("fact_workout_sets")
    run.drain(
        _aggregate_session_totals(sessions_df, sets_df), "weekly_training", write_batch
    )
    return weekly_table.read().drop("year_month")
