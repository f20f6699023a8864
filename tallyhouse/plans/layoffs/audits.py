"""Data quality audits of raw layoff reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.text import equals_normalized
from tallyhouse.operators.cleaning import group_by_normalized, normalized_keys
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.plans.layoffs.cleaning import (
    NO_INDUSTRY,
    NO_MEASURES,
    deduplicate,
    standardize,
)
from tallyhouse.sources.scratch import checkpoint

# Reports that match on these columns probably describe the same layoff.
EVENT_COLUMNS = (
    "company",
    "industry",
    "total_laid_off",
    "percentage_laid_off",
    "layoff_date",
)
LABEL_COLUMNS = ["industry", "country"]


def find_suspected_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find events with multiple reports and count the full-row duplicates for each."""
    distinct_reports = group_by_normalized(
        raw_df, raw_df.columns, expr("count(*) AS copies")
    )
    return group_by_normalized(
        distinct_reports,
        EVENT_COLUMNS,
        expr("sum(copies) AS row_count"),
        expr("sum(copies - 1) AS full_duplicates"),
    ).filter("row_count > 1")


def find_label_variants(raw_df: DataFrame) -> DataFrame:
    """List distinct industry and country labels, with byte lengths to expose hidden whitespace."""
    labels = raw_df.unpivot([], LABEL_COLUMNS, "column_name", "label")
    label_counts = labels.groupBy("column_name", "label").count()
    return group_by_normalized(
        label_counts, ["column_name", "label"], expr("sum(count) AS row_count")
    ).selectExpr(
        "column_name", "label", "octet_length(label) AS byte_length", "row_count"
    )


def find_incomplete_reports(raw_df: DataFrame) -> DataFrame:
    """Return reports missing an industry or both measures, with a flag for each condition."""
    flagged_df = raw_df.selectExpr(
        "*", f"{NO_INDUSTRY} AS no_industry", f"{NO_MEASURES} AS no_measures"
    )
    return flagged_df.filter("no_industry OR no_measures")


def find_industry_fill_candidates(raw_df: DataFrame) -> DataFrame:
    """Find candidate values for imputing missing industries within each company and location.

    Pair counts are computed from each side's row count to avoid a many-to-many join.
    """
    group_cols = ["company", "location"]
    reports = checkpoint(
        standardize(deduplicate(raw_df.dropna(subset=group_cols))).select(
            *group_cols, "industry"
        )
    )
    join_keys = normalized_keys(reports, group_cols)
    missing_counts = (
        reports.filter(NO_INDUSTRY)
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(expr("count(*) AS missing_rows"))
    )
    donors = reports.filter("industry IS NOT NULL").withColumnRenamed(
        "industry", "donor_industry"
    )
    return group_by_normalized(
        lookup_join(
            donors.withColumns(join_keys),
            materialize_if_large(missing_counts),
            list(join_keys),
            "inner",
        ),
        [*group_cols, "donor_industry"],
        expr("max(missing_rows) AS missing_rows"),
        expr("count(*) AS donor_rows"),
    ).selectExpr("*", "missing_rows * donor_rows AS pair_count")


def get_company_reports(raw_df: DataFrame, company: str) -> DataFrame:
    """Return a company's raw and deduplicated, standardized reports, tagged by ``row_state``."""
    company_raw_df = raw_df.filter(equals_normalized("company", company))
    # Duplicates share the same trimmed name, so it is safe to filter before deduplicating.
    standardized_df = standardize(
        deduplicate(raw_df.filter(equals_normalized("trim(company)", company)))
    )
    standardized_df = standardized_df.withColumn(
        "layoff_date", col("layoff_date").cast("string")
    )
    return company_raw_df.selectExpr("'raw' AS row_state", "*").unionByName(
        standardized_df.selectExpr("'standardised' AS row_state", "*")
    )
