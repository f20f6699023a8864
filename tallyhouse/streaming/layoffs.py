"""Streaming aggregation of raw layoff reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct, to_json, unhex

from tallyhouse.functions.dates import parse_month_day_year, year_month
from tallyhouse.operators.cleaning import normalized_keys
from tallyhouse.plans.layoffs.cleaning import NO_MEASURES
from tallyhouse.sources.stored import Batch
from tallyhouse.streaming.deduplication import deduplicate_stream
from tallyhouse.streaming.runner import StreamRun

_MONTHLY_LAYOFFS_TABLE = "monthly_layoffs"


def update_monthly_totals(run: StreamRun) -> DataFrame:
    """Update ``monthly_layoffs``, deduplicating reports on their normalized column values."""
    raw_reports = run.stream("layoffs")
    # Deduplicate on a SHA-256 digest so that state per report is independent of column length.
    dedup_keys = [
        key.alias(name)
        for name, key in normalized_keys(raw_reports, raw_reports.columns).items()
    ]
    reports = raw_reports.filter(f"NOT ({NO_MEASURES})").select(
        unhex(sha2(to_json(struct(*dedup_keys)), 256)).alias("digest"),
        year_month(parse_month_day_year("layoff_date")).alias("layoff_month"),
        "total_laid_off",
    )
    table = run.table(_MONTHLY_LAYOFFS_TABLE)

    def merge_monthly_totals(new_reports: DataFrame, batch: Batch | None) -> None:
        partial_totals = new_reports.selectExpr(
            "layoff_month", "1L AS reports", "total_laid_off"
        )
        if table.exists():
            partial_totals = partial_totals.unionByName(table.read())
        aggregates = (F.sum(name).alias(name) for name in ("reports", "total_laid_off"))
        table.replace(
            partial_totals.groupBy("layoff_month").agg(*aggregates), batch=batch
        )

    dated_reports = reports.filter("layoff_month IS NOT NULL")
    run.drain(
        deduplicate_stream(dated_reports, "digest"),
        _MONTHLY_LAYOFFS_TABLE,
        merge_monthly_totals,
    )
    return table.read()
