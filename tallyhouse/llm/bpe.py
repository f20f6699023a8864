"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is halved recursively, ignoring word boundaries, and its leaves are encoded in parallel.
Adjacent encodings are then merged up the tree: a window of tokens around the boundary is
re-encoded, and expanded until its ends match the existing tokens on both sides.

That match makes the result exact. Whether a text splits at a position depends only on a few nearby
characters, and a token sequence is the BPE encoding of its bytes if each adjacent pair is. Each of
these local conditions holds in the left side, the window or the right side, which overlap.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from tallyhouse.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    run_offsets,
)
from tallyhouse.llm.corpus import KEY_TYPE, factorize_keys, keyed_texts
from tallyhouse.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    prepare_workers,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.partitioning import repartition_for_explode

# Spans more bytes than a special token or the context of a split, even with one-byte tokens.
_MIN_MATCHING_TOKENS = 32
_ENCODE_BATCH_BYTES = 1 << 20
_LEAF_SCHEMA = f"key {KEY_TYPE}, tree bigint, leaf int"


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve the text until no leaf exceeds ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation."""
    ids = np.concatenate([left, right])
    tokens = vocabulary.tokens

    def splits_character(index: int) -> bool:
        return 0 < index < len(ids) and tokens[ids[index]][0] & 0xC0 == 0x80

    overlap = max(
        [_MIN_MATCHING_TOKENS, *(2 * len(text.encode()) for text in vocabulary.special)]
    )
    radius = 2 * overlap
    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        old = ids[start:end]
        new = vocabulary.encode(
            b"".join(tokens[token_id] for token_id in old.tolist()).decode()
        )
        left_matches = start == 0 or np.array_equal(new[:overlap], old[:overlap])
        if left_matches and (
            end == len(ids) or np.array_equal(new[-overlap:], old[-overlap:])
        ):
            return np.concatenate([ids[:start], new, ids[end:]])
        radius *= 2


def concat_encodings(
    vocabulary: Vocabulary, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively merge the encodings of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    halves = (
        concat_encodings(vocabulary, half)
        for half in (leaves[:middle], leaves[middle:])
    )
    return merge_encodings(vocabulary, *halves)


def _to_id_list_array(encodings: Sequence[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(encodings), lengths_to_offsets([len(ids) for ids in encodings])
    )


def _split_leaves(leaf_chars: int, texts: pa.RecordBatch) -> Columns:
    leaves = [
        (row, leaf_index, leaf)
        for row, text in enumerate(texts["text"].to_pylist())
        for leaf_index, leaf in enumerate(split_into_leaves(text, leaf_chars))
    ]
    rows, leaf_indices, leaf_texts = map(list, zip(*leaves))
    return texts["key"].take(rows), texts["tree"].take(rows), leaf_indices, leaf_texts


def _encode_leaves(vocabulary: Broadcast, leaves: pa.RecordBatch) -> Columns:
    encodings = [vocabulary.value.encode(text) for text in leaves["text"].to_pylist()]
    return *leaves.drop_columns("text").columns, _to_id_list_array(encodings)


def _merge_leaves(
    vocabulary: Broadcast, leaves: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    encodings = leaves["ids"].to_numpy(zero_copy_only=False)
    leaf_indices = leaves["leaf"].to_numpy()
    rows, merged = [], []
    for start, end in pairwise(
        np.union1d(offsets, run_offsets(factorize_keys(leaves["key"])))
    ):
        n_copies = np.count_nonzero(leaf_indices[start:end] == 0)
        rows += [start] * n_copies
        merged += [
            concat_encodings(vocabulary.value, encodings[start:end:n_copies])
        ] * n_copies
    yield leaves["key"].take(rows), _to_id_list_array(merged)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, *, leaf_chars: int = 16_384
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each full text, matching the ``tokenizers`` library.

    A text of up to ``leaf_chars`` bytes is one leaf and is never shuffled. A null or empty text
    has no ids. Duplicate rows are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character")
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    encode = partial(_encode_leaves, vocab_bc)
    schema = f"key {KEY_TYPE}, ids array<int>"
    texts = keyed_texts(documents)
    is_long = octet_length("text") > leaf_chars

    long_texts = texts.filter(is_long).withColumn("tree", xxhash64("key"))
    leaves = map_batches(
        long_texts, partial(_split_leaves, leaf_chars), f"{_LEAF_SCHEMA}, text string"
    )
    leaves = repartition_for_explode(leaves, "tree", "leaf")
    leaves = map_texts(
        leaves, encode, f"{_LEAF_SCHEMA}, ids array<int>", _ENCODE_BATCH_BYTES
    )
    merged = map_groups(
        leaves, ["tree"], partial(_merge_leaves, vocab_bc), schema, ["key", "leaf"]
    )
    encoded = map_texts(
        texts.filter(~is_long), encode, schema, _ENCODE_BATCH_BYTES
    ).union(merged)
    return encoded.selectExpr("key.id AS doc_id", "ids")


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` with the decoded ``ids``, including special tokens.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown ids are skipped, and a null list decodes to
    an empty string.
    """
    prepare_workers(encoded.sparkSession)
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown = np.flatnonzero((ids < 0) | (ids >= len(vocab_bc.value.tokens)))
        offsets = list_offsets(id_lists)
        text_bytes = vocab_bc.value.spell(
            np.delete(ids, unknown), offsets - unknown.searchsorted(offsets)
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    return encoded.withColumn("text", decode("ids"))
