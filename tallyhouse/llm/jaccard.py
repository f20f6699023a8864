"""Join documents by the Jaccard similarity of their word shingles.

Banded MinHash signatures group candidates into buckets. A first pass over the buckets reads only
signatures and prunes pairs by their posterior probability. Texts are then shuffled only to buckets
where they are still in a candidate pair, and those pairs are verified exactly. Each pair is
assigned to its first matching band, so it is pruned, verified and counted only once.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode, substring, xxhash64

from tallyhouse.llm import linking
from tallyhouse.llm.arrays import (
    binary_rows,
    flat_bytes,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.corpus import KEY_TYPE, keyed_rows, keyed_texts
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.tasks import Columns, map_groups, map_texts, materialize
from tallyhouse.llm.words import WHITE_SPACE, split_words
from tallyhouse.operators.bloom import BloomFilter

_BUCKET_COLUMNS = ("band", "bucket")
_SIGNATURE_SCHEMA = f"key {KEY_TYPE}, digest binary, shingles bigint, signature binary"
_MEMBER_FIELDS = {
    "key": KEY_TYPE,
    "copies": "bigint",
    "signature": "binary",
    "band": "int",
    "bucket": "bigint",
    **dict.fromkeys(("block", *linking.TILE_COLUMNS), "int"),
}
_SIGNATURE_BATCH_BYTES = 2 << 20
_BLOCK_SHINGLES = 1 << 19
_MAX_PAIRS_PER_BATCH = 1 << 16


def _compute_signatures(similarity: SimilarityConfig, texts: pa.RecordBatch) -> Columns:
    shingles, offsets = similarity.shingle_hashes(
        split_words(texts["text"], WHITE_SPACE)
    )
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16] if end > start else None
        for start, end in pairwise(offsets)
    ]
    signatures = binary_rows(similarity.signatures(shingles, offsets))
    return texts["key"], digests, np.diff(offsets), signatures


def _candidate_pairs(
    similarity: SimilarityConfig, members: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs that are assigned to each tile and pass pruning, ordered by left row."""
    signatures = flat_bytes(members["signature"])[0].reshape(len(members), -1)
    codes = similarity.band_codes(signatures)
    band, block, low, high = (
        members[name].to_numpy() for name in ("band", "block", *linking.TILE_COLUMNS)
    )
    row_indices = np.arange(len(members))
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - row_indices - 1
    for chunk in batch_slices(pair_counts, _MAX_PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(row_indices[chunk] + 1, pair_counts[chunk])
        in_tile = (low[left] == high[left]) | (block[left] != block[right])
        left, right = left[in_tile], right[in_tile]
        in_band = (codes.take(left, 0) == codes.take(right, 0)).argmax(axis=1) == band[
            left
        ]
        yield similarity.prune(signatures, left[in_band], right[in_band])


def _filter_candidate_members(
    similarity: SimilarityConfig, members: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    is_candidate = np.zeros(len(members), bool)
    for left, right in _candidate_pairs(similarity, members, offsets):
        is_candidate[left] = is_candidate[right] = True
    yield members.filter(is_candidate).columns


class _ShingleSets:
    """Shingle sets for a batch of texts. Shingles are dictionary-encoded rather than hashed."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array):
        words = split_words(texts, WHITE_SPACE)
        starts, ends, counts = similarity.shingle_spans(words)
        shingles = np.empty((len(starts), similarity.shingle_words), np.int32)
        for position in range(similarity.shingle_words):
            codes = words.codes.take(starts + position, mode="clip")
            shingles[:, position] = np.where(starts + position < ends, codes, -1)
        encoded = binary_rows(shingles).dictionary_encode()
        entries = np.sort(parent_indices(counts) << 32 | encoded.indices.to_numpy())
        entries = entries[run_offsets(entries)[:-1]]
        self._numbers = entries.astype(np.int32)
        self._sizes = np.bincount(entries >> 32, minlength=len(texts))
        self._offsets = lengths_to_offsets(self._sizes)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def jaccard(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between one text and each text in ``other_indices``."""
        shingle_ids = self._numbers[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        sizes = self._sizes[other_indices]
        self._marks[shingle_ids] = True
        is_shared = self._marks[
            self._numbers[concat_ranges(self._offsets[other_indices], sizes)]
        ]
        self._marks[shingle_ids] = False
        intersection_sizes = list_sums(is_shared, lengths_to_offsets(sizes))
        return intersection_sizes / (len(shingle_ids) + sizes - intersection_sizes)


def _verify_candidates(
    similarity: SimilarityConfig, members: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    texts = members["text"].dictionary_encode()
    text_indices = texts.indices.to_numpy()
    shingle_sets = _ShingleSets(similarity, texts.dictionary)
    accumulator = linking.LinkAccumulator(members)
    for left, right in _candidate_pairs(similarity, members, offsets):
        jaccard = np.empty(len(left))
        for start, end in pairwise(run_offsets(left)):
            jaccard[start:end] = shingle_sets.jaccard(
                text_indices[left[start]], text_indices[right[start:end]]
            )
        is_match = jaccard >= similarity.threshold
        accumulator.add(left[is_match], right[is_match])
    yield accumulator.summary()


def _bucket_members(
    items: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return one row per item and assigned tile, for buckets that contain more than one item."""
    width = similarity.band_values
    bands = [
        substring("signature", 1 + band * width, width)
        for band in range(similarity.bands)
    ]
    banded = items.select(
        "key",
        "shingles",
        posexplode(array(*map(xxhash64, bands))).alias(*_BUCKET_COLUMNS),
    )
    block_count_sql = (
        f"greatest(count(*) / {block_rows}, sum(shingles) / {_BLOCK_SHINGLES})"
    )
    buckets = banded.groupBy(*_BUCKET_COLUMNS).agg(
        expr("count(*) AS rows"),
        expr(f"least(count(*), ceil({block_count_sql})) AS blocks"),
    )
    candidate_buckets = materialize(buckets.filter("rows > 1"))
    return linking.assign_tiles(
        items, banded, candidate_buckets, _BUCKET_COLUMNS
    ).select(*_MEMBER_FIELDS)


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    def map_tiles(members: DataFrame, func, schema: str) -> DataFrame:
        tile_keys = [*_BUCKET_COLUMNS, *linking.TILE_COLUMNS]
        return map_groups(
            members, tile_keys, partial(func, similarity), schema, order=["key"]
        )

    texts = keyed_texts(documents)
    signatures = materialize(
        map_texts(
            texts,
            partial(_compute_signatures, similarity),
            _SIGNATURE_SCHEMA,
            _SIGNATURE_BATCH_BYTES,
        )
    )
    unique_items = materialize(
        linking.merge_copies(signatures, "shingles", "signature")
    )
    members = _bucket_members(unique_items, similarity, block_rows)
    member_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MEMBER_FIELDS.items()
    )
    candidates = materialize(
        map_tiles(members, _filter_candidate_members, member_schema)
    )
    candidate_texts = (
        BloomFilter(candidates, ["key"]).passed(texts).dropDuplicates(["key"])
    )
    with_texts = candidates.join(candidate_texts.hint("merge"), "key")
    return linking.assign_clusters(
        signatures,
        unique_items,
        map_tiles(with_texts, _verify_candidates, linking.LINK_SUMMARY_SCHEMA),
    )


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = 256,
) -> DataFrame:
    """Link near-duplicate documents and cluster them into connected components.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``n_links`` (the number of other similar rows, including exact duplicates) and ``kept`` (whether
    it is the first in its cluster).

    Words are split on whitespace, with A to Z lower-cased. Full texts are compared, and all pairs
    in a bucket are considered regardless of its size, in blocks of about ``block_rows``. A text
    shorter than a shingle forms a single shingle. A text that is null or has no words has no links.
    The threshold is inclusive. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input produces an empty result.
    """
    return _cluster_documents(documents, similarity, block_rows).selectExpr(
        "key.id AS doc_id", "root.id AS class_id", "n_links", "key = root AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = 256,
) -> DataFrame:
    """Keep one copy of the first document in each ``jaccard_join`` cluster, with all columns."""
    root_keys = materialize(
        _cluster_documents(documents, similarity, block_rows)
        .filter("key = root")
        .select("key")
    )
    representatives = keyed_rows(documents).join(root_keys, "key", "left_semi")
    return representatives.dropDuplicates(["key"]).select("row.*")
