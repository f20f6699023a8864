"""Transform raw layoff reports into a clean, typed table.

String comparisons in all layoff jobs are case- and accent-insensitive but whitespace-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, when

from tallyhouse.functions.dates import parse_month_day_year
from tallyhouse.functions.text import empty_to_null, like_normalized
from tallyhouse.operators.cleaning import fill_nulls_by_group, group_by_normalized

# The size of a layoff is unknown when both measures are null.
NO_MEASURES = "total_laid_off IS NULL AND percentage_laid_off IS NULL"
NO_INDUSTRY = "coalesce(industry, '') = ''"


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Deduplicate reports on all columns."""
    return group_by_normalized(raw_df, raw_df.columns)


def _standardized_industry() -> Column:
    return when(like_normalized("industry", "crypto%"), "Crypto").otherwise(
        col("industry")
    )


def standardize(reports: DataFrame) -> DataFrame:
    """Trim companies, unify the crypto and United States labels, and parse the date."""
    cleaned_country = expr("trim(replace(country, '.', ''))")
    is_united_states = like_normalized("ltrim(country)", "United State%")
    return reports.withColumns(
        {
            "company": trim("company"),
            "industry": _standardized_industry(),
            "country": when(is_united_states, cleaned_country).otherwise(
                col("country")
            ),
            "layoff_date": parse_month_day_year("layoff_date"),
        }
    )


def get_usable_reports(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as ``clean``, skipping industry imputation to avoid a join."""
    return standardize(deduplicate(raw_df.filter(f"NOT ({NO_MEASURES})")))


def clean(
    raw_df: DataFrame, keep_duplicates: bool = False, fill_by_location: bool = False
) -> DataFrame:
    """Deduplicate, standardize, impute missing industries and drop reports without measures.

    Deduplication compares raw values, so rows that only match after cleaning are all retained. A
    null or empty industry is filled with the minimum industry across the company's reports,
    including dropped ones. With ``fill_by_location``, only reports at the same location are used.
    """
    # Duplicates get the same fill value and filter result, so both steps can run in the scan
    # stage. This leaves deduplication as the only full-table shuffle.
    temp_cols = {
        "_company": trim("company"),
        "_industry": empty_to_null(_standardized_industry()),
    }
    group_cols = ["_company", "location"] if fill_by_location else ["_company"]
    reports = fill_nulls_by_group(
        raw_df.withColumns(temp_cols),
        "_industry",
        group_cols,
        merge_copies=not keep_duplicates,
    ).filter(f"NOT ({NO_MEASURES})")
    if not keep_duplicates:
        reports = group_by_normalized(
            reports, raw_df.columns, expr("min(_industry) AS _industry")
        )
    return (
        standardize(reports).withColumn("industry", col("_industry")).drop(*temp_cols)
    )
