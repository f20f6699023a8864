"""Tests for layoff cleaning and analysis against hand-computed results."""

from datetime import date

import pytest

from tallyhouse.operators.cleaning import fill_nulls_by_group
from tallyhouse.plans.layoffs import cleaning, jobs
from tallyhouse.session import session_settings
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_reference_sql,
    make_input_df,
    make_records,
    read_stored_table,
    collect_sorted_tuples,
    write_source,
)

SUMMARIES = (
    "layoffs_clean",
    "layoffs_full_shutdowns",
    "layoffs_extremes",
    "layoffs_company_totals",
    "layoffs_industry_country_totals",
    "layoffs_company_year_totals",
    "layoffs_monthly_running_total",
    "layoffs_yearly_top_companies",
)


@pytest.fixture
def clean(spark):
    """Return a helper that cleans reports given as tuples. ``total_laid_off`` defaults to 1."""

    def clean_reports(columns, *rows, **options):
        reports = [
            {"total_laid_off": 1, **report} for report in make_records(columns, *rows)
        ]
        return collect_sorted_tuples(
            cleaning.clean(make_input_df(spark, "layoffs", reports), **options),
            *columns.split(),
        )

    return clean_reports


def test_deduplication_ignores_case_and_accents_but_not_whitespace(clean):
    reports = [("acmé", "seed"), ("Acme", "Séed"), ("ACME", "seed"), (" Acme", "seed")]
    assert clean("company stage", *reports) == [("ACME", "Séed"), ("Acme", "seed")]
    assert len(clean("company stage", *reports, keep_duplicates=True)) == 4


@pytest.mark.parametrize(("keep_duplicates", "copies"), [(False, 1), (True, 30)])
def test_fills_missing_industry_for_all_duplicates(
    as_if_large, clean, keep_duplicates, copies
):
    reports = [("Acme", "Retail"), *[("Acme", None)] * 30]
    filled = clean("company industry", *reports, keep_duplicates=keep_duplicates)
    assert filled == [("Acme", "Retail")] * (1 + copies)


def test_labels_and_dates_are_standardized(clean):
    assert clean(
        "industry country layoff_date",
        ("cryptocurrency", " United States. ", "3/6/2023"),
        ("Applied Crypto", "St. Kel.", "2/30/2023"),
    ) == [
        ("Applied Crypto", "St. Kel.", None),
        ("Crypto", "United States", date(2023, 3, 6)),
    ]


def test_fills_missing_industry_from_dropped_report(clean):
    assert clean(
        "company industry total_laid_off",
        ("Acme", "", 1),
        ("ACME ", "Travel", 2),
        ("acme", "Retail", None),
        (None, "Food", 3),
        (None, None, 4),
    ) == [
        (None, None, 4),
        (None, "Food", 3),
        ("ACME", "Travel", 2),
        ("Acme", "Retail", 1),
    ]


def test_fills_missing_industry_by_location(clean):
    reports = [
        ("Acme", "Brae", None),
        ("Acme", "Brae", "Travel"),
        ("Acme", "Oslin", "Retail"),
    ]
    filled = clean("company location industry", *reports, fill_by_location=True)
    assert [industry for _, _, industry in filled] == ["Travel", "Travel", "Retail"]


def test_analysis_writes_all_summaries_and_overwrites_on_rerun(
    spark, tmp_path, output, data_folder
):
    reports = make_records(
        "company total_laid_off layoff_date",
        *(("A", 9, "1/1/2024"), ("B", 5, "1/1/2024"), ("C", 5, "2/1/2024")),
        *(("D", 1, "1/1/2024"), ("E", 99, None)),
    )
    source = write_source(tmp_path, layoffs=reports)
    top_companies_df = jobs.layoffs_yearly_top_companies(
        spark, source, output=output, ranks=2
    )
    assert collect_sorted_tuples(top_companies_df) == [
        (2024, "A", 9, 1),
        (2024, "B", 5, 2),
        (2024, "C", 5, 2),
    ]

    source = str(data_folder / "sf0.001")
    jobs.layoffs_yearly_top_companies(spark, source, output=output)
    for name in SUMMARIES:
        assert_matches_reference_sql(
            read_stored_table(spark, output, name), name, source
        )


def test_reads_raw_reports_from_csv(spark, tmp_path):
    (tmp_path / "layoffs.csv").write_text(
        "company,location,industry,total_laid_off,percentage_laid_off,date,stage,country,funds\n"
        '" Acme, Inc.",Brae,,10,0.5,3/6/2023,Seed,United States.,NULL\n'
    )
    assert collect_sorted_tuples(jobs.layoffs_clean(spark, str(tmp_path))) == [
        (
            "Acme, Inc.",
            "Brae",
            None,
            10,
            "0.5",
            date(2023, 3, 6),
            "Seed",
            "United States",
            None,
        )
    ]


def test_company_lookup_ignores_case_and_accents_and_trims_only_standardized_rows(
    spark, tmp_path
):
    reports = [
        ("ACMÉ", "3/6/2023"),
        ("Acme", "3/6/2023"),
        ("acme ", "soon"),
        (None, None),
    ]
    source = write_source(
        tmp_path, layoffs=make_records("company layoff_date", *reports)
    )
    matches_df = jobs.layoffs_company_lookup(spark, source, company="acme")
    assert collect_sorted_tuples(matches_df, "row_state", "company", "layoff_date") == [
        ("raw", "ACMÉ", "3/6/2023"),
        ("raw", "Acme", "3/6/2023"),
        ("standardised", "ACMÉ", "2023-03-06"),
        ("standardised", "acme", None),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG])
@pytest.mark.parametrize(("merge_copies", "rows"), [(False, 6), (True, 2)])
def test_fill_nulls_by_group_with_and_without_broadcast(
    spark, settings, merge_copies, rows
):
    reports = make_records(
        "company industry", ("Acme", "Retail"), *[("Acme", None)] * 5
    )
    with session_settings(spark, settings):
        input_df = make_input_df(spark, "layoffs", reports)
        filled_df = fill_nulls_by_group(input_df, "industry", ["company"], merge_copies)
        assert collect_sorted_tuples(filled_df, "industry") == [("Retail",)] * rows
