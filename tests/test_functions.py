"""Edge case tests for column expressions."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, collate, collect_list, lit, sort_array

from tallyhouse.functions import dates, numbers, randomness, text
from tests.support import (
    assert_count_is_likely,
    date_from_offset,
    collect_sorted_tuples,
)


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression over a list of values."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


def test_fold_case_and_accents_matches_unicode_ci_ai_collation(spark):
    words = [
        *(
            "Cafe",
            "CAFÉ",
            "cafe\N{COMBINING ACUTE ACCENT}",
            "cafe ",
            " cafe",
            "Straße",
            "STRASSE",
        ),
        *(
            "Øre",
            "ore",
            "Łódź",
            "lodz",
            "İz",
            "iz",
            "ΟΔΟΣ",
            "οδός",
            "Ёж",
            "еж",
            "Việt",
            "viet",
        ),
        *("技研", "", None),
    ]
    df = spark.createDataFrame(list(enumerate(words)), "place int, word string")

    def collect_groups(key):
        return collect_sorted_tuples(
            df.groupBy(key).agg(sort_array(collect_list("place")).alias("g")), "g"
        )

    assert collect_groups(text.fold_case_and_accents("word")) == collect_groups(
        collate("word", "UNICODE_CI_AI")
    )


def test_like_normalized_ignores_case_and_accents(apply):
    names = ["Ábel", "aßİe", "Ann", "Anne\N{COMBINING ACUTE ACCENT}", "bann", None]
    matches = apply(lambda _: text.like_normalized("value", "A___"), names)
    assert matches == [True, True, False, False, False, None]


@pytest.mark.parametrize(
    "value", ["O'Hale", "a\\", "\\' OR true --", "${spark.app.name}", "5\\%"]
)
def test_equals_normalized_prevents_sql_injection(apply, value):
    assert apply(lambda _: text.equals_normalized("value", value), [value, "x"]) == [
        True,
        False,
    ]


def test_strip_white_space_handles_unicode_whitespace(apply):
    padded = ["\t a b\xa0\r\n", "\N{IDEOGRAPHIC SPACE}x", "\N{ZERO WIDTH SPACE}x", " "]
    assert apply(text.strip_white_space, padded) == [
        "a b",
        "x",
        "\N{ZERO WIDTH SPACE}x",
        "",
    ]


def test_parse_decimal_accepts_only_finite_decimals(apply):
    valid = {
        "1": 1.0,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2E3": 2000.0,
        "1e-2": 0.01,
    }
    invalid = [
        "",
        ".",
        "1,5",
        "25%",
        "12 g",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        None,
    ]
    parsed = apply(numbers.parse_decimal, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_clamp_preserves_null(apply):
    clamped = apply(
        lambda value: numbers.clamp(value, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    )
    assert clamped == [0.0, 0.5, 1.0, None]


def test_softmax_is_numerically_stable_for_large_scores(spark):
    probabilities = numbers.softmax(
        {"a": lit(1000.0), "b": lit(1000.0), "c": lit(-1000.0)}
    )
    assert tuple(spark.range(1).select(*probabilities.values()).first()) == (
        0.5,
        0.5,
        0.0,
    )


def test_format_signed_change(apply):
    changes = [0.04, 0.0, -0.04, 80.35 - 80.1, -1.25, 12345.0, None]
    labels = ["+0.0", "0.0", "0.0", "+0.3", "-1.3", "+12345.0", None]
    assert apply(numbers.format_signed_change, changes, "double") == labels


def test_parse_month_day_year(apply):
    invalid = [
        "2/30/2023",
        "13/1/2023",
        "3/6/23",
        "2023-03-06",
        " 3/6/2023",
        "1/1/0000",
        "",
        None,
    ]
    parsed = apply(dates.parse_month_day_year, ["3/6/2023", "03/06/2023", *invalid])
    assert parsed == [date(2023, 3, 6)] * 2 + [None] * len(invalid)


def test_report_weeks_start_on_sunday_but_calendar_weeks_on_monday(apply):
    saturday_and_sunday = [date_from_offset(3), date_from_offset(4)]
    assert apply(dates.week_start, saturday_and_sunday, "date") == [
        date_from_offset(-3),
        date_from_offset(4),
    ]
    assert apply(
        lambda d: dates.calendar_fields(d)["week"], saturday_and_sunday, "date"
    ) == [1, 1]


def test_samples_with_different_salts_are_independent(spark):
    probabilities = {"x": 0.2, "y": 0.8}
    samples = [
        randomness.sample_categorical(
            randomness.uniform(7, salt, ["id"]), probabilities
        )
        for salt in "ab"
    ]
    counts = Counter(collect_sorted_tuples(spark.range(20_000).select(*samples)))
    assert len(counts) == 4
    for (first, second), count in counts.items():
        assert_count_is_likely(
            count, [probabilities[first] * probabilities[second]] * 20_000
        )
