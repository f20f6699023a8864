"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document into *segments* of a few megabytes of text. This bounds the
size of posting lists even for common terms, and searches intersect lists within each segment.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from tallyhouse.llm.corpus import KEY_TYPE, keyed_texts
from tallyhouse.llm.tasks import Columns, map_partitions, prepare_workers, materialize
from tallyhouse.llm.words import NON_ALPHANUMERIC, split_words

# Sentinel term whose postings are the segment's document offsets. Real words are never empty.
_DOCUMENT_TERM = ""
_INDEX_SCHEMA = f"segment bigint, term string, frequency int, postings binary, keys array<{KEY_TYPE}>"
_MAX_CANDIDATES_PER_BATCH = 1 << 20


def tokenize_words(text: Column) -> Column:
    """Tokenize a text column using the same rules as the index."""
    lowered = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for segment, texts in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        words = split_words(texts["text"], NON_ALPHANUMERIC)
        num_terms = len(words.distinct)
        frequencies = np.bincount(words.codes, minlength=num_terms)
        entries = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        postings = binary_array(entries.astype("<i4"), lengths_to_offsets(frequencies))
        keys = list_array(texts["key"], np.array([0, len(texts)]))
        doc_offsets = words.offsets.astype("<i4").tobytes()
        yield [segment], [_DOCUMENT_TERM], [len(texts)], [doc_offsets], keys
        null_keys = pa.nulls(num_terms, keys.type)
        yield np.full(
            num_terms, segment
        ), words.distinct, frequencies, postings, null_keys


def build_index(documents: DataFrame) -> DataFrame:
    """Index every word of every document. Persist the result and search the stored table.

    Each row has a ``segment``, a ``term``, its ``frequency`` in the segment, and ``postings``: its
    word positions in the segment as little-endian 32-bit integers. An extra row per segment lists
    the document ``keys``. Null text has no words, and duplicate rows are indexed separately.
    """
    return map_partitions(keyed_texts(documents), _index_segments, _INDEX_SCHEMA)


def _decode_positions(postings: pa.Array) -> np.ndarray:
    return flat_bytes(postings)[0].view("<i4")


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``key`` and ``n_words`` for every indexed row."""

    def decode_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                doc_offsets = _decode_positions(batch["postings"][row : row + 1])
                yield batch["keys"][row].values, np.diff(doc_offsets)

    doc_lists = index.where(col("term") == _DOCUMENT_TERM).select("keys", "postings")
    return map_partitions(doc_lists, decode_lengths, f"key {KEY_TYPE}, n_words bigint")


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term, position) pairs."""

    def __init__(self, posting_lists: pa.RecordBatch):
        self.frequencies = posting_lists["frequency"].to_numpy()
        self._offsets = lengths_to_offsets(self.frequencies)
        entries = parent_indices(self.frequencies) << 32 | _decode_positions(
            posting_lists["postings"]
        )
        self._entries = np.concatenate([entries, [1 << 62, -(1 << 62)]])

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given terms."""
        return (
            self._entries[concat_ranges(self._offsets[terms], self.frequencies[terms])]
            & 0xFFFFFFFF
        )

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's next (1) or previous (-1) position, or an out-of-range value if none."""
        term_prefix = terms.astype(np.int64) << 32
        insertion_idx = np.searchsorted(
            self._entries[:-1], term_prefix + positions + (direction > 0)
        )
        return self._entries[insertion_idx - (direction < 0)] - term_prefix


def _match_phrases(
    postings: _Postings,
    terms: np.ndarray,
    offsets: np.ndarray,
    rarest_idx: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return (phrase, start, end) matches for phrases whose rarest terms are ``terms[rarest_idx]``."""

    def extend_matches(
        word_idx: np.ndarray, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, ...]:
        """Extend candidates to one end of the phrase; return (match mask, position, phrase index)."""
        phrase_idx = np.searchsorted(offsets, word_idx, "right") - 1
        steps = (
            offsets[phrase_idx + 1] - 1 - word_idx
            if direction > 0
            else word_idx - offsets[phrase_idx]
        )
        cursors = positions.copy()
        is_match = np.ones(len(word_idx), bool)
        active = np.arange(len(word_idx))
        for step in range(1, steps.max(initial=0) + 1):
            active = active[is_match[active] & (steps[active] >= step)]
            next_terms = terms[word_idx[active] + direction * step]
            cursors[active] = postings.nearest(next_terms, cursors[active], direction)
            is_match[active] = (
                np.abs(cursors[active] - positions[active]) <= step + slop
            )
        return is_match, cursors, phrase_idx

    # Scan from the rarest term to the end, back to the start, then forward to get a minimal match.
    word_idx = np.repeat(rarest_idx, postings.frequencies[terms[rarest_idx]])
    is_match, last, phrase_idx = extend_matches(
        word_idx, postings.of(terms[rarest_idx]), 1
    )
    is_match, first, phrase_idx = extend_matches(
        offsets[phrase_idx[is_match] + 1] - 1, last[is_match], -1
    )
    first = first[is_match]
    _, last, phrase_idx = extend_matches(offsets[phrase_idx[is_match]], first, 1)
    return np.unique(np.column_stack([phrase_idx, first, last + 1]), axis=0)


def _search_segment(
    posting_lists: pa.Table, phrases: pa.Table, slop: int, result_schema: pa.Schema
) -> pa.Table:
    if not phrases.num_rows:
        return result_schema.empty_table()
    (posting_lists,), (phrases,) = (
        table.combine_chunks().to_batches() for table in (posting_lists, phrases)
    )
    is_document_list = pc.equal(posting_lists["term"], _DOCUMENT_TERM)
    documents, posting_lists = posting_lists.filter(
        is_document_list
    ), posting_lists.filter(pc.invert(is_document_list))
    postings = _Postings(posting_lists)

    offsets = list_offsets(phrases["words"])
    terms = (
        pc.index_in(phrases["words"].flatten(), posting_lists["term"])
        .fill_null(-1)
        .to_numpy()
    )
    frequencies = np.where(terms < 0, 0, postings.frequencies[terms])
    rarest_idx = np.lexsort([frequencies, parent_indices(np.diff(offsets))])[
        offsets[:-1]
    ]
    rarest_idx = rarest_idx[frequencies[rarest_idx] > 0]
    matches = [
        _match_phrases(postings, terms, offsets, rarest_idx[chunk], slop)
        for chunk in batch_slices(frequencies[rarest_idx], _MAX_CANDIDATES_PER_BATCH)
    ]
    phrase_idx, start, end = np.concatenate([np.empty((0, 3), np.int64), *matches]).T

    doc_offsets = _decode_positions(documents["postings"])
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    columns = [
        documents["keys"].flatten().take(doc_idx),
        phrases["phrase_id"].take(phrase_idx),
        start - doc_offsets[doc_idx],
        end - doc_offsets[doc_idx],
    ]
    return pa.table(columns, schema=result_schema).filter(
        end <= doc_offsets[doc_idx + 1]
    )


def search_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, *, block_phrases: int = 200_000
) -> DataFrame:
    """Find every in-order occurrence of each phrase's ``words`` within a single document.

    Up to ``slop`` other words may appear between them; matches that contain a shorter match are
    excluded. Returns the document ``key``, the ``phrase_id``, and the word positions ``start`` and
    ``end``. Phrase ids need not be unique, and empty phrases match nothing.

    Phrases are routed only to segments containing their rarest term, in blocks of about
    ``block_phrases``. Within a segment, the shortest posting list generates candidates and the
    remaining lists filter them.
    """
    prepare_workers(index.sparkSession)
    phrases = phrases.where("size(words) > 0").select("phrase_id", "words")
    num_blocks = phrases.count() // block_phrases + 1
    phrases = materialize(
        phrases.distinct().withColumn("block", pmod(F.hash("words"), lit(num_blocks)))
    )
    phrase_terms = phrases.select("*", explode(array_distinct("words")).alias("term"))
    terms = explode(array_append("words", _DOCUMENT_TERM)).alias("term")
    required_terms = phrases.select("block", terms)
    posting_lists = index.join(materialize(required_terms.distinct()), "term")

    occurrences = materialize(
        posting_lists.select("block", "term", "segment", "frequency")
    )
    term_totals = occurrences.groupBy("block", "term").agg(
        F.sum("frequency").alias("total")
    )
    routed_phrases = (
        phrase_terms.join(materialize(term_totals), ["block", "term"], "left")
        .groupBy("block", "phrase_id", "words")
        .agg(expr("min(struct(coalesce(total, 0), term)).term AS term"))
        .join(occurrences, ["block", "term"])
    )
    group_keys = ("segment", "block")
    schema = f"key {KEY_TYPE}, phrase_id {dict(phrases.dtypes)['phrase_id']}, start int, end int"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        posting_lists.select(*group_keys, "term", "frequency", "postings", "keys")
        .groupBy(*group_keys)
        .cogroup(
            routed_phrases.select(*group_keys, "phrase_id", "words").groupBy(
                *group_keys
            )
        )
        .applyInArrow(
            lambda postings, queries: _search_segment(
                postings, queries, slop, arrow_schema
            ),
            schema,
        )
    )
