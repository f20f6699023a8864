"""Tests for the staff database, SQL routines, rosters and pay against hand-computed results."""

from decimal import Decimal

import pytest

from tallyhouse.plans.staff import jobs, pay, rosters
from tests.support import (
    make_input_df,
    add_sequential_ids,
    make_records,
    read_stored_table,
    collect_sorted_tuples,
    write_source,
)

NAME = {"first_name": "Ada", "last_name": "Dorn"}


def _make_salary_rows(*salaries):
    return add_sequential_ids(
        "employee_id", [{**NAME, "salary": salary} for salary in salaries]
    )


def test_load_stores_rejected_rows_and_is_idempotent(spark, tmp_path, output):
    employees = make_records(
        "employee_id first_name gender",
        *((1, "é" * 50, None), (2, "x" * 51, "y" * 11), (3, None, "Nonbinary  ")),
        *((4, "Ada", None), (4, "Bo", None), (None, "Cy", None)),
    )
    salary_rows = [
        *_make_salary_rows(10),
        *_make_salary_rows(10),
        {"employee_id": 2, "first_name": "Ada"},
    ]
    source = write_source(
        tmp_path, employee_demographics=employees, employee_salary=salary_rows
    )
    for _ in range(2):
        outcomes_df = jobs.hr_database_load(
            spark, source, output=output, namespace="loaded"
        )
        assert collect_sorted_tuples(outcomes_df) == [
            ("departments", "loaded", 6, 6),
            ("employee_demographics", "duplicate_employee_id", 2, 1),
            ("employee_demographics", "first_name", 1, 1),
            ("employee_demographics", "gender", 1, 1),
            ("employee_demographics", "loaded", 1, 1),
            ("employee_demographics", "missing_employee_id", 1, 0),
            ("employee_salary", "loaded", 2, 1),
            ("employee_salary", "missing_last_name", 1, 1),
        ]
    assert collect_sorted_tuples(spark.table("loaded.departments"))[-1] == (
        6,
        "Finance",
    )
    assert ("gender", "varchar(10)") in collect_sorted_tuples(
        spark.sql("DESCRIBE loaded.employee_demographics"), "col_name", "data_type"
    )
    rejects_df = read_stored_table(spark, output, "employee_demographics_rejects")
    assert ("x" * 51, "first_name") in collect_sorted_tuples(
        rejects_df, "first_name", "reject_reason"
    )
    assert collect_sorted_tuples(jobs.hr_salary_lookup(spark, "catalog:loaded")) == [
        (1, 10),
        (1, 10),
    ]


def test_namespace_with_managed_tables_is_not_recreated(spark, tmp_path):
    spark.sql("CREATE NAMESPACE occupied")
    spark.range(1).write.saveAsTable("occupied.precious")
    with pytest.raises(ValueError, match="precious"):
        jobs.hr_database_load(spark, write_source(tmp_path), namespace="occupied")
    assert spark.table("occupied.precious").count() == 1


def test_retiree_purge_resumes_from_previous_output(spark, tmp_path, output):
    employees = add_sequential_ids(
        "employee_id", make_records("age", (59,), (60,), (None,), (64,))
    )
    source = write_source(tmp_path, employee_demographics=employees)
    for retirement_age in (60, 60, 65):
        remaining_df = jobs.hr_retiree_purge(
            spark, source, output=output, retirement_age=retirement_age
        )
        assert collect_sorted_tuples(remaining_df, "age") == [(None,), (59,)]


def test_snapshot_is_unaffected_by_source_changes(spark, tmp_path):
    source = write_source(
        tmp_path, employee_salary=_make_salary_rows(49_999, 50_000, None)
    )
    jobs.hr_large_salaries(spark, source)
    assert collect_sorted_tuples(spark.sql("SELECT salary FROM large_salaries()")) == [
        (50_000,)
    ]
    assert collect_sorted_tuples(spark.sql("SELECT * FROM salaries_of(3)")) == [
        (3, None)
    ]
    write_source(tmp_path, employee_salary=_make_salary_rows(90_000))
    assert collect_sorted_tuples(spark.table("large_salaries_snapshot"), "salary") == [
        (50_000,)
    ]


def test_salary_equal_to_threshold_gets_no_raise(spark):
    salary_rows = make_records(
        "salary dept_id", (49_999, 1), (50_000, 6), (50_001, 6), (10, 7), (10, None)
    )
    raises_df = pay.raises_and_bonuses(
        make_input_df(spark, "employee_salary", salary_rows)
    )
    assert collect_sorted_tuples(raises_df, "salary", "new_salary", "bonus") == [
        (49_999, Decimal("52498.95"), None),
        (50_000, None, Decimal("5000.00")),
        (50_001, Decimal("53501.07"), Decimal("5000.10")),
    ]


def test_segments_are_sorted_alphabetically(spark):
    names = make_records(
        "first_name last_name", ("Zed", "a"), ("ábe", "Z"), ("Abe", "b"), ("bo", "a")
    )
    salary_df = make_input_df(
        spark, "employee_salary", [{**name, "salary": 80_000} for name in names]
    )
    segments_df = rosters.labelled_segments(
        make_input_df(spark, "employee_demographics", []), salary_df
    )
    assert [row.first_name for row in segments_df.collect()] == [
        "Abe",
        "ábe",
        "bo",
        "Zed",
    ]


def test_gift_pairs_do_not_overflow_at_max_employee_id(spark):
    salary_rows = [{**NAME, "employee_id": 2**63 - offset} for offset in (1, 2, 4)]
    pairs_df = rosters.gift_pairs(
        make_input_df(spark, "employee_salary", salary_rows),
        make_input_df(spark, "employee_demographics", []),
    )
    assert collect_sorted_tuples(pairs_df, "giver_id", "receiver_id") == [
        (2**63 - 2, 2**63 - 1)
    ]
