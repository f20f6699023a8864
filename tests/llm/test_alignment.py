"""Test token alignment against a reference implementation built on both libraries' encodings."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, jobs, pieces, window_alignment
from tallyhouse.llm.vocabulary import TOKENIZER_DIR_ENV_VAR
from tallyhouse.llm.window_alignment import Lists, TokenByteTable, WindowAlignmentCache
from tests.llm.support import make_documents_df, generate_text
from tests.support import sort_tuples, read_source_rows, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\0aé技😀'.1\xa0",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "ﬁ",
]


@pytest.fixture(scope="module")
def tokenizers(vocabulary):
    return alignment.TokenizerPair(vocabulary, pieces.PieceVocabulary.read())


@pytest.fixture(scope="module")
def plain_groups(tokenizer):
    """Return a reference function that computes alignment groups as pairs of token ID lists."""
    bpe_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], pieces.DEFAULT_FILE)
    )

    @cache
    def get_piece_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        is_byte = sp_tokenizer.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        sp_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, sp_ids)) != f" {text}".encode():
            return []
        bpe_encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        bpe_ends, sp_ends = (
            {
                end: index
                for index, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (bpe_encoding.tokens, map(get_piece_bytes, sp_ids))
        )
        bpe_ids = bpe_encoding.ids
        return [
            (
                bpe_ids[bpe_ends[start] : bpe_ends[end]],
                sp_ids[sp_ends[start] : sp_ends[end]],
            )
            for start, end in pairwise(sorted(bpe_ends.keys() & sp_ends.keys()))
        ]

    return compute_groups


def _compute_expected_alignment(rows, plain_groups) -> list[tuple]:
    groups_per_doc = [plain_groups(text) for _, text in rows]
    links_per_doc = [
        [pair for a, b in groups for pair in product(a, b)] for groups in groups_per_doc
    ]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return sort_tuples(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc)
    )


def _aligned(spark, rows, tokenizers, **options) -> list[tuple]:
    aligned_df = alignment.align_documents(make_documents_df(spark, rows), tokenizers)
    link_support_df = alignment.with_link_support(aligned_df, **options)
    return collect_sorted_tuples(
        link_support_df.selectExpr("* EXCEPT (groups)", "groups")
    )


def test_alignment_job_matches_reference(spark, data_folder, plain_groups):
    source = str(data_folder / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(source, "documents")
    ]
    assert collect_sorted_tuples(jobs.token_alignment(spark, source)) == [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in _compute_expected_alignment(rows, plain_groups)
    ]


def test_aligns_mixed_whitespace_unicode_and_special_tokens(
    spark, tokenizers, plain_groups
):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25)))) for n in range(3000)
    ]
    assert _aligned(spark, rows, tokenizers) == _compute_expected_alignment(
        rows, plain_groups
    )


@pytest.mark.parametrize("max_common_pairs", [1, 2000])
def test_aligns_edge_case_rows_with_and_without_broadcast(
    spark, as_if_large, tokenizers, plain_groups, max_common_pairs
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (None, " "),
        (5, "tie tied"),
        (5, "tie tied"),
    ]
    rows += [
        (6, generate_text(6, 20_000)),
        (7, "=" * 3000),
        *((n, generate_text(n, 20)) for n in range(10, 60)),
    ]
    actual = _aligned(spark, rows, tokenizers, max_common_pairs=max_common_pairs)
    assert actual == _compute_expected_alignment(rows, plain_groups)
    assert actual[1:4] == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, tokenizers, plain_groups, rows):
    assert _aligned(spark, rows, tokenizers) == _compute_expected_alignment(
        rows, plain_groups
    )


def test_space_is_anchor_only_at_shared_token_boundary():
    byte_tables = TokenByteTable([b" a", b" ", b" b"]), TokenByteTable(
        [b" a", b"  ", b"b"]
    )
    encodings = [Lists.of([np.array([0, 1, 2, 0], np.int32)])] * 2
    windows = alignment.split_at_anchors(byte_tables, encodings)
    assert [side.offsets.tolist() for side in windows] == [[0, 1, 3, 4]] * 2


@pytest.mark.parametrize(("max_bytes", "expected"), [(10**6, [2, 1]), (0, [2, 3])])
def test_window_is_aligned_once_while_cache_has_capacity(
    tokenizers, monkeypatch, max_bytes, expected
):
    alignment_cache = WindowAlignmentCache(tokenizers.spellings, max_bytes)
    original_align_windows = window_alignment.align_windows
    window_counts = []

    def align_windows_spy(byte_tables, windows):
        window_counts.append(len(windows[0].offsets) - 1)
        return original_align_windows(byte_tables, windows)

    monkeypatch.setattr(window_alignment, "align_windows", align_windows_spy)
    for text in ("to be to be", "be quick to be"):
        encodings = tokenizers.encode(pa.array([text]))
        alignment_cache.look_up(
            alignment.split_at_anchors(tokenizers.spellings, encodings)
        )
    assert window_counts == expected


def test_million_token_group_does_not_materialize_cartesian_product():
    byte_tables = TokenByteTable([b" ", b"xx"]), TokenByteTable([b" x", b"xx", b"x"])
    a, b = np.ones((2, 1_000_001), np.int32)
    a[0], b[0], b[-1] = 0, 0, 2
    aligned = window_alignment.align_windows(
        byte_tables, [Lists.of([a]), Lists.of([b])]
    )
    (pair_counts,) = aligned["uses"].to_pylist()
    assert aligned["n_groups"].to_pylist() == [1] and (
        len(pair_counts),
        sum(pair_counts),
    ) == (6, 1_000_001**2)
