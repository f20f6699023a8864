"""Aggregations and rankings over cleaned layoff reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.numbers import parse_decimal
from tallyhouse.operators.cleaning import group_by_normalized
from tallyhouse.operators.ordering import rank_descending, filter_top_ranks
from tallyhouse.sources.scratch import checkpoint


def _sum_laid_off() -> Column:
    return expr("sum(total_laid_off) AS total_laid_off")


def rank_full_shutdowns(clean_df: DataFrame) -> DataFrame:
    """Rank reports of 100% layoffs by the company's funds raised."""
    shutdowns = checkpoint(
        clean_df.filter(parse_decimal(col("percentage_laid_off")) == 1)
    )
    return rank_descending(shutdowns, "funds_raised_millions", "funds_rank")


def summarize_extremes(clean_df: DataFrame) -> DataFrame:
    """Return the max layoff count, max percentage (numeric and lexicographic) and date range."""
    return clean_df.agg(
        expr("max(total_laid_off) AS max_laid_off"),
        F.max(parse_decimal(col("percentage_laid_off"))).alias("max_percentage"),
        expr("max(percentage_laid_off) AS max_percentage_text"),
        expr("min(layoff_date) AS first_date"),
        expr("max(layoff_date) AS last_date"),
    )


def rank_companies(df: DataFrame) -> DataFrame:
    """Rank companies by total layoffs. Also accepts the output of ``aggregate_by_company_year``."""
    totals = checkpoint(group_by_normalized(df, ["company"], _sum_laid_off()))
    return rank_descending(totals, "total_laid_off", "ranking")


def rank_industries_and_countries(clean_df: DataFrame) -> DataFrame:
    """Rank industries and countries separately by total layoffs."""
    labels = clean_df.unpivot(
        "total_laid_off", ["industry", "country"], "grouped_by", "label"
    )
    label_totals = labels.groupBy("grouped_by", "label").agg(_sum_laid_off())
    totals = checkpoint(
        group_by_normalized(label_totals, ["grouped_by", "label"], _sum_laid_off())
    )
    return rank_descending(totals, "total_laid_off", "ranking", ["grouped_by"])


def aggregate_by_company_year(clean_df: DataFrame) -> DataFrame:
    """Sum layoffs by company and year, checkpointed for ranking. Undated rows get a null year."""
    with_year_df = clean_df.withColumn("layoff_year", year("layoff_date"))
    return checkpoint(
        group_by_normalized(with_year_df, ["company", "layoff_year"], _sum_laid_off())
    )


def rank_company_years(yearly_totals: DataFrame) -> DataFrame:
    """Rank the output of ``aggregate_by_company_year`` across all years."""
    return rank_descending(yearly_totals, "total_laid_off", "ranking")


def top_companies_by_year(yearly_totals: DataFrame, max_rank: int) -> DataFrame:
    """Return each year's top companies from ``aggregate_by_company_year``, including ties."""
    dated_totals = yearly_totals.filter("layoff_year IS NOT NULL")
    top_companies = filter_top_ranks(
        dated_totals, "total_laid_off", "ranking", ["layoff_year"], max_rank
    )
    return top_companies.select("layoff_year", "company", "total_laid_off", "ranking")


def monthly_running_total(clean_df: DataFrame) -> DataFrame:
    """Return the layoff total and running total for each month that has a dated report."""
    monthly_totals = (
        clean_df.groupBy(year_month("layoff_date").alias("layoff_month"))
        .agg(_sum_laid_off())
        .filter("layoff_month IS NOT NULL")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_window = Window.orderBy("layoff_month")
    return monthly_totals.withColumn(
        "running_total", F.sum("total_laid_off").over(cumulative_window)
    )
