"""Test BPE tree concatenation and decoding against the ``tokenizers`` library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.support import index_by_id, make_documents_df, generate_text, table
from tests.support import sort_tuples, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t'!a1é技😀 \x85",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "\r\n",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301])
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(REPEATED_FRAGMENTS, max_size=60).map("".join), st.integers(1, 400))
@example("\n" * 4003 + "x", 1000)
@example("a" * 5001, 700)
@example(" " * 2000 + "x" + "!'s" * 300, 333)
def test_concatenated_leaves_match_full_text_encoding(
    vocabulary, tokenizer, text, leaf_chars
):
    leaves = [
        vocabulary.encode(leaf) for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    assert (
        bpe.concat_encodings(vocabulary, leaves).tolist() == tokenizer.encode(text).ids
    )


def test_round_trips_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(0, 900)),
        (3, "<|endoftext|>\0"),
        (4, generate_text(1, 900)),
    ]
    rows += [
        *[(4, generate_text(2, 900))] * 3,
        *[(5, "short")] * 2,
        (6, generate_text(3, 40_000)),
    ]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), vocabulary, leaf_chars=1000
    )
    assert collect_sorted_tuples(
        bpe.with_decoded_text(encoded_df, vocabulary)
    ) == sort_tuples(
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    )


def test_encodes_very_long_whitespace_run(vocabulary):
    assert len(vocabulary.encode(" " * 1_200_000 + "x")) == 1_200_000


def test_decoding_invalid_ids_matches_tokenizers_library(spark, vocabulary, tokenizer):
    invalid_ids = tokenizer.encode("a😀技").ids[:-1] + [99_999, 64]
    ids_df = table(
        spark,
        "n int, ids array<int>",
        [(0, invalid_ids), (1, None), (2, [None, -1, 64])],
    )
    decoded = index_by_id(bpe.with_decoded_text(ids_df, vocabulary), "text")
    assert decoded == {0: (tokenizer.decode(invalid_ids),), 1: ("",), 2: ("a",)}


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = bpe.encode_documents(make_documents_df(spark, []), vocabulary)
    assert bpe.with_decoded_text(encoded_df, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


def test_round_trip_job_matches_tokenizers_library(
    spark, sample, sample_texts, tokenizer
):
    def compute_expected_summary(text):
        ids = np.array(tokenizer.encode(text).ids, "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = index_by_id(
        jobs.token_round_trip(spark, sample), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == {
        doc_id: compute_expected_summary(text) for doc_id, text in sample_texts
    }
