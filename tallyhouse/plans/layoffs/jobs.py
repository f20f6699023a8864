"""Entry points for the layoff jobs. All jobs read the ``layoffs`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import number_duplicates
from tallyhouse.plans.layoffs import audits, cleaning, reports
from tallyhouse.sources.namespaces import create_table_like, recreate_namespace
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.sources.stored import StoredTable, publish, publish_all
from tallyhouse.sources.tables import CATALOG_PREFIX, read_table


def _read_raw_reports(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs")


def _read_usable_reports(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.get_usable_reports(_read_raw_reports(spark, source))


def layoffs_staging_copy(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str = "staging",
) -> DataFrame:
    """Write the raw reports to a staging table, numbering the rows in each duplicate group.

    Rows with ``copy_no`` > 1 are the duplicates that cleaning removes. The namespace is recreated
    with ``layoffs`` as its only table, which can be modified with SQL and read by the other jobs.
    """
    if source.lower() == f"{CATALOG_PREFIX}{namespace}".lower():
        raise ValueError("The working copy needs another namespace than the raw table")
    raw_df = _read_raw_reports(spark, source)
    output_dir = resolve_output_folder(spark, output)
    numbered_df = number_duplicates(raw_df, raw_df.columns, "copy_no")
    table = StoredTable(spark, output_dir, "layoffs_staging_copy")
    with table.new_version(numbered_df.schema) as location:
        recreate_namespace(spark, namespace, f"{output_dir}/{namespace}.db")
        staging_table_name = create_table_like(
            raw_df, namespace, "layoffs", location, "copy_no BIGINT"
        )
        numbered_df.write.insertInto(staging_table_name)
    return table.read()


def layoffs_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find raw reports that likely describe the same layoff, and count full-row duplicates."""
    return audits.find_suspected_duplicates(_read_raw_reports(spark, source))


def layoffs_label_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the raw industry and country labels with their byte lengths and row counts."""
    return audits.find_label_variants(_read_raw_reports(spark, source))


def layoffs_incomplete_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the raw reports that are missing an industry or both measures."""
    return audits.find_incomplete_reports(_read_raw_reports(spark, source))


def layoffs_industry_donors(spark: SparkSession, source: str) -> DataFrame:
    """Preview candidate values for imputing missing industries per company and location."""
    return audits.find_industry_fill_candidates(_read_raw_reports(spark, source))


def layoffs_company_lookup(
    spark: SparkSession, source: str, *, company: str = "velmoraq systems"
) -> DataFrame:
    """Look up a company's raw and standardized reports by name, ignoring case and accents."""
    return audits.get_company_reports(_read_raw_reports(spark, source), company)


def layoffs_clean(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    keep_duplicates: bool = False,
    fill_by_location: bool = False,
) -> DataFrame:
    """Clean the raw reports and publish them as ``layoffs_clean``."""
    clean_df = cleaning.clean(
        _read_raw_reports(spark, source), keep_duplicates, fill_by_location
    )
    return publish(clean_df, resolve_output_folder(spark, output), "layoffs_clean")


def layoffs_full_shutdowns(spark: SparkSession, source: str) -> DataFrame:
    """Rank reports of 100% layoffs by the company's funds raised."""
    return reports.rank_full_shutdowns(cleaning.clean(_read_raw_reports(spark, source)))


def layoffs_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum layoff count, maximum layoff percentage and date range of the reports."""
    return reports.summarize_extremes(_read_usable_reports(spark, source))


def layoffs_company_totals(spark: SparkSession, source: str) -> DataFrame:
    """Rank all companies by total employees laid off."""
    return reports.rank_companies(_read_usable_reports(spark, source))


def layoffs_industry_country_totals(spark: SparkSession, source: str) -> DataFrame:
    """Rank industries and countries by total employees laid off."""
    return reports.rank_industries_and_countries(
        cleaning.clean(_read_raw_reports(spark, source))
    )


def layoffs_company_year_totals(spark: SparkSession, source: str) -> DataFrame:
    """Rank company-year layoff totals across all companies and years."""
    return reports.rank_company_years(
        reports.aggregate_by_company_year(_read_usable_reports(spark, source))
    )


def layoffs_monthly_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly layoff totals with a running total."""
    return reports.monthly_running_total(_read_usable_reports(spark, source))


def layoffs_yearly_top_companies(
    spark: SparkSession, source: str, *, output: str | None = None, ranks: int = 5
) -> DataFrame:
    """Run the full layoff pipeline and return the companies with the most layoffs in each year.

    The reports are cleaned and published once. Each summary is computed from that table and
    published to the same output directory, under the name of its standalone job.
    """
    output_dir = resolve_output_folder(spark, output)
    clean_df = layoffs_clean(spark, source, output=output_dir)
    yearly_totals = reports.aggregate_by_company_year(clean_df)
    summary_builders = {
        "layoffs_full_shutdowns": lambda: reports.rank_full_shutdowns(clean_df),
        "layoffs_extremes": lambda: reports.summarize_extremes(clean_df),
        "layoffs_company_totals": lambda: reports.rank_companies(yearly_totals),
        "layoffs_industry_country_totals": lambda: reports.rank_industries_and_countries(
            clean_df
        ),
        "layoffs_company_year_totals": lambda: reports.rank_company_years(
            yearly_totals
        ),
        "layoffs_monthly_running_total": lambda: reports.monthly_running_total(
            clean_df
        ),
        "layoffs_yearly_top_companies": lambda: reports.top_companies_by_year(
            yearly_totals, ranks
        ),
    }
    top_companies = publish_all(spark, summary_builders, output_dir)[
        "layoffs_yearly_top_companies"
    ].read()
    return top_companies.orderBy("layoff_year", "ranking", "company")
