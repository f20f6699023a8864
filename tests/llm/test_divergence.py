"""Tests for the source divergence audit against dense SQL and arbitrary-precision references."""

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import divergence, jobs
from tallyhouse.operators.bloom import FILTER_BYTES_SETTING
from tallyhouse.plain_sql import load_statement
from tallyhouse.session import session_settings
from tests.llm.support import generate_text, table
from tests.support import assert_same_table, collect_sorted_tuples


def _make_documents_df(spark, rows):
    return table(spark, "lang string, source string, text string", rows)


def _assert_matches_dense_sql(audit_df, documents_df):
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("lang", "source", "text").toArrow()
        )
        expected = connection.sql(load_statement("source_divergence")).to_arrow_table()
    assert_same_table(audit_df.toArrow(), expected)


def _run_audit(documents_df):
    return divergence.audit_sources(divergence.count_terms(documents_df))


def test_job_matches_dense_sql(spark, sample):
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    _assert_matches_dense_sql(jobs.source_divergence(spark, sample), documents_df)


def test_duplicate_texts_are_tokenized_once_and_counted_per_occurrence(
    spark, monkeypatch
):
    captured_dfs = []
    original_map_partitions = divergence.map_partitions
    monkeypatch.setattr(
        divergence,
        "map_partitions",
        lambda df, *args: captured_dfs.append(df) or original_map_partitions(df, *args),
    )
    rows = [("en", "a", "Up up, down")] * 500 + [("en", "b", "Up up, down")] * 2
    rows += [("de", "a", "Up up, down")] * 2 + [("en", "b", "up9rare rare")]
    counts_df = divergence.count_terms(_make_documents_df(spark, rows)).counts
    assert collect_sorted_tuples(
        counts_df, "lang", "source", "term", "uses", "lang_uses", "lang_documents"
    ) == [
        ("en", "a", "down", 500, 502, 502),
        ("en", "a", "up", 1000, 1005, 503),
        ("en", "b", "down", 2, 502, 502),
        ("en", "b", "up", 5, 1005, 503),
    ]
    assert [df.count() for df in captured_dfs] == [3]


def test_bloom_filter_false_positives_are_counted_once(spark):
    text_expr = "if(id < 30000, 'twice ' || (id div 2), 'once ' || id) AS text"
    input_df = spark.range(32_000).selectExpr(
        "'en' AS lang", "string(id % 2) AS source", text_expr
    )
    with session_settings(spark, {FILTER_BYTES_SETTING: "4096"}):
        counts_df = divergence.count_terms(input_df).counts
    assert collect_sorted_tuples(
        counts_df, "term", "source", "uses", "lang_documents"
    ) == [
        (term, source, count, 2 * count)
        for term, count in (("once", 1000), ("twice", 15_000))
        for source in "01"
    ]


def test_batches_are_grouped_by_language_within_buffer_limit(monkeypatch):
    batch = pa.record_batch({"lang": ["en", "de", "en"], "text": ["x" * 100] * 3})
    monkeypatch.setattr(divergence, "_WAITING_BYTES", 3.5 * batch.nbytes)
    batch_languages = [
        group["lang"].to_pylist()
        for group in divergence._batch_by_language(iter([batch] * 5))
    ]
    assert batch_languages == [["en"] * 8, ["de"] * 5, ["en"] * 2]


def test_handles_edge_case_rows(spark, as_if_large):
    rows = [
        (None, None, "Éa éa ÉA 😀 ａ z"),
        ("", "", "Éa éa 😀 ａ z"),
        (None, "x", "Éa éa 😀 ａ z"),
    ]
    rows += [("", "y", "tied even")] * 3 + [
        ("", "silent", None),
        ("", "digits", "12 34"),
    ]
    rows += [("none", "a", "rare"), ("none", "b", ""), *[("alone", "a", "word")] * 3]
    rows += [("en", f"s{seed % 7}", generate_text(seed % 40, 30)) for seed in range(90)]
    input_df = _make_documents_df(
        spark, [*rows, ("en", "long", generate_text(0, 300_000))]
    )
    _assert_matches_dense_sql(_run_audit(input_df), input_df)


def test_text_shared_by_many_sources_is_counted_in_chunks(spark):
    text = " ".join(f"{generate_text(i, 1)}{chr(0x4E00 + i)}" for i in range(20_000))
    input_df = _make_documents_df(
        spark, [("en", str(source), text) for source in range(120)]
    )
    counts_df = divergence.count_terms(input_df).counts
    assert collect_sorted_tuples(
        counts_df.groupBy("uses", "lang_documents").count()
    ) == [(1, 120, 2_400_000)]


def test_divergence_is_exact_when_scaled_counts_overflow_int64(spark):
    counts_by_source = {
        "a": {"x": 7 * 10**15, "y": 0},
        "b": {"x": 1, "y": 3 * 10**14 + 1},
    }
    rows = [
        (
            "en",
            source,
            term,
            count,
            sum(source_counts[term] for source_counts in counts_by_source.values()),
        )
        for source in counts_by_source
        for term, count in counts_by_source[source].items()
        if count
    ]
    schema = "lang string, source string, term string, uses bigint, lang_uses bigint"
    counts_df = spark.createDataFrame(rows, schema)
    term_counts = divergence.TermCounts(
        counts_df.select("lang", "source").distinct(), counts_df
    )

    def compute_scaled_frequencies(source):
        source_counts = counts_by_source[source].values()
        return [
            1 + 10**9 * (count + 1) // (sum(source_counts) + 2)
            for count in source_counts
        ]

    pairs_df = divergence.audit_sources(term_counts).filter("part = 'pair'")
    assert collect_sorted_tuples(pairs_df, "source", "item", "value") == [
        (
            source,
            other,
            sum(
                (p - q) ** 2 // q
                for p, q in zip(
                    compute_scaled_frequencies(source),
                    compute_scaled_frequencies(other),
                )
            ),
        )
        for source, other in ("ab", "ba")
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, rows):
    assert _run_audit(_make_documents_df(spark, rows)).count() == 0
