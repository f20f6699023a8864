"""Tests for longest previous factors and substring deduplication against brute force."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffixes import longest_previous_factors
from tests.llm import brute_force
from tests.llm.support import index_by_id, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab\0", min_size=6, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    suffixes = [text[start : start + 6].encode() for start in range(len(text) - 5)]
    lengths, sources = longest_previous_factors(
        np.array(list(map(list, suffixes)), np.uint8)
    )
    for i, suffix in enumerate(suffixes):
        prefix_lengths = [
            len(commonprefix([suffix, previous])) for previous in suffixes[:i]
        ]
        assert lengths[i] == max(prefix_lengths, default=0)
        assert (
            sources[i] == -1
            if not lengths[i]
            else prefix_lengths[sources[i]] == max(prefix_lengths)
        )


@pytest.mark.parametrize(
    ("length", "keep_first", "part_runs"),
    [(12, True, 1000), (12, True, 4), (9, False, 4), (1, True, 99)],
)
def test_handles_frequent_passages_and_periodic_texts(
    spark, as_if_large, length, keep_first, part_runs
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randrange(200))) for _ in range(30)]
    texts += [
        f"{generate_text(seed, 3)} {generate_text(-1, 9)} {generate_text(-seed, 2)}"
        for seed in range(30)
    ]
    texts += [
        (pattern * 60)[: length + extra]
        for extra, pattern in enumerate(["v", "w", "xy", "123"])
    ]
    rows = list(zip(rng.sample(range(1000), 65), [*texts, "z" * 500]))
    input_df = make_documents_df(spark, rows)
    result_df = remove_repeats(
        input_df, length, keep_first=keep_first, part_runs=part_runs
    )
    assert index_by_id(
        result_df, "spans", "kept"
    ) == brute_force.remove_duplicate_spans(rows, length, keep_first)


def test_finds_repeats_in_long_text_and_respects_document_boundaries(spark):
    passage = generate_text(0, 100)
    rows = [
        (1, f"{passage} {generate_text(1, 100_000)} {passage}"),
        (2, "q" * 150),
        (3, "q" * 150),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows))
    assert index_by_id(
        result_df, "spans", "kept"
    ) == brute_force.remove_duplicate_spans(rows, 200, True)


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_case_rows(spark, keep_first):
    rows = [
        (1, None),
        (2, ""),
        (3, "ab"),
        (4, "wxyz"),
        (4, "wxyz"),
        (None, "mnop"),
        (5, "-mnop"),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), 4, keep_first=keep_first)
    assert collect_sorted_tuples(result_df, "doc_id", "n_bytes", "kept") == [
        (None, 4, b"mnop" * keep_first),
        *[(1, 0, b""), (2, 0, b""), (3, 2, b"ab")],
        *[(4, 4, b"wxyz" * keep_first)] * 2,
        (5, 5, b"-"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_job_removes_all_occurrences_of_repeated_substrings(
    spark, sample, sample_texts
):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in sample_texts}
    expected = {
        doc_id: (
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_spans(
            sample_texts, 200, False
        ).items()
    }
    result_df = jobs.repeated_substrings(spark, sample)
    assert index_by_id(result_df, "n_removed", "n_spans", "kept_sha256") == expected
