"""Streaming aggregation of body measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.aggregates import latest_value
from tallyhouse.plans.body.reports import MEASURES
from tallyhouse.streaming.runner import StreamRun


def upsert_latest_measurements(run: StreamRun) -> DataFrame:
    """Upsert each known user's latest measurements into ``latest_body_metrics``.

    Ties on the latest date are broken by taking the largest value.
    """
    aggregates = [
        latest_value(column, "metric_date").alias(f"latest_{measure}")
        for measure, column in MEASURES.items()
    ]
    latest_metrics = (
        run.stream("fact_body_metrics")
        .filter("metric_date IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("max(metric_date) AS latest_date"), *aggregates)
    )
    users = run.static("dim_users")

    def filter_known_users(updates: DataFrame) -> DataFrame:
        return updates.join(users.select("user_id"), "user_id")

    return run.upsert(
        latest_metrics, "latest_body_metrics", ["user_id"], finish=filter_known_users
    )
