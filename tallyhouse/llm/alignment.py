"""Aligning two tokenizations of a corpus, for transferring a model to another vocabulary.

Both tokenizers encode each text in full. An *anchor* is a byte offset at which both encodings start
a token with a leading space. Anchors split a text into roughly word-sized windows. These recur
throughout the corpus, so each task aligns a window once and caches the result by its token ids.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from tallyhouse.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    run_offsets,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.pieces import PieceVocabulary
from tallyhouse.llm.tasks import Columns, map_partitions, materialize
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.window_alignment import (
    Lists,
    TokenByteTable,
    WindowAlignmentCache,
    intersect_offsets,
)

_ALIGNMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    groups string, links array<struct<a: int, b: int, uses: bigint>>"""
_PAIR_COLUMNS = ["a", "b"]
_ALIGN_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer ``a``, and a SentencePiece tokenizer ``b`` that prepends a space."""

    a: Vocabulary
    b: PieceVocabulary

    @cached_property
    def spellings(self) -> tuple[TokenByteTable, TokenByteTable]:
        """The id-to-bytes lookup table for each tokenizer."""
        return TokenByteTable(self.a.tokens), TokenByteTable(self.b.tokens)

    def encode(self, texts: pa.Array) -> list[Lists]:
        """Encode each space-prefixed text with both tokenizers; no ids unless both round-trip."""
        strings = texts.to_pylist()
        encodings = (
            Lists.of([self.a.encode_plain(f" {text}") for text in strings]),
            Lists.of([self.b.encode(text) for text in strings]),
        )
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ").cast(
            pa.binary()
        )
        matches = (
            pc.equal(table.spell(enc), prefixed)
            for table, enc in zip(self.spellings, encodings)
        )
        is_exact = pc.and_(*matches).to_numpy(zero_copy_only=False)
        return [
            Lists(
                ids[is_exact.repeat(np.diff(offsets))],
                lengths_to_offsets(np.diff(offsets) * is_exact),
            )
            for ids, offsets in encodings
        ]

    def __reduce__(self):
        return TokenizerPair, (self.a, self.b)


def split_at_anchors(
    byte_tables: Sequence[TokenByteTable], encodings: Sequence[Lists]
) -> list[Lists]:
    """Split both encodings into windows. Every text has a leading space, so starts at an anchor."""
    candidates, offsets = [], []
    for table, enc in zip(byte_tables, encodings):
        candidates.append(
            np.flatnonzero(np.append(table.starts_with_space[enc.ids], True))
        )
        offsets.append(table.edges(enc.ids)[candidates[-1]])
    anchors = intersect_offsets(*offsets)
    return [
        Lists(enc.ids, starts[shared])
        for enc, starts, shared in zip(encodings, candidates, anchors)
    ]


def _links_by_text(
    alignments: pa.RecordBatch, windows: Lists
) -> tuple[np.ndarray, pa.Array]:
    """Aggregate window ``alignments`` into a link count and linked id pairs for each text."""
    (rows, offsets), counts = windows.tally()
    pairs = alignments["pairs"].take(rows)
    uses = alignments["uses"].take(rows)
    sizes = np.diff(list_offsets(pairs))
    encoded_pairs = pairs.flatten().dictionary_encode()
    keys = (
        parent_indices(np.diff(offsets)).repeat(sizes) << 32
        | encoded_pairs.indices.to_numpy()
    )
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    keys = keys[order[runs[:-1]]]
    cum_uses = lengths_to_offsets(
        (uses.flatten().to_numpy() * counts.repeat(sizes))[order]
    )[runs]
    pairs = encoded_pairs.dictionary.to_numpy()[keys & 0xFFFFFFFF]
    fields = (pairs >> 32).astype(np.int32), pairs.astype(np.int32), np.diff(cum_uses)
    offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
    links = list_array(
        pa.StructArray.from_arrays(fields, [*_PAIR_COLUMNS, "uses"]), offsets
    )
    return np.diff(cum_uses[offsets]), links


def _align_texts(
    tokenizers: TokenizerPair, cache: WindowAlignmentCache, texts: pa.RecordBatch
) -> Columns:
    encodings = tokenizers.encode(texts["text"])
    windows = split_at_anchors(tokenizers.spellings, encodings)
    offsets = np.searchsorted(windows[0].offsets, encodings[0].offsets)
    alignments, rows = cache.look_up(windows)
    n_tokens = (np.diff(enc.offsets) for enc in encodings)
    n_groups = np.diff(
        lengths_to_offsets(alignments["n_groups"].to_numpy()[rows])[offsets]
    )
    groups = pc.binary_join(list_array(alignments["groups"].take(rows), offsets), ";")
    n_links, links = _links_by_text(alignments, Lists(rows, offsets))
    return texts["doc_id"], *n_tokens, n_groups, n_links, groups, links


def _align_batches(
    tokenizers: Broadcast, memo_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    cache = WindowAlignmentCache(tokenizers.value.spellings, memo_bytes)
    for batch in batches:
        for chunk in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _ALIGN_BATCH_BYTES
        ):
            yield _align_texts(tokenizers.value, cache, batch[chunk])


def align_documents(
    documents: DataFrame, tokenizers: TokenizerPair, *, memo_bytes: int = 16 << 20
) -> DataFrame:
    """Align both encodings of each full text by grouping tokens at their shared boundaries.

    Returns for every row ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; the ``groups``
    as text, in which ``1,2|3;4|5,6`` pairs A's ids 1 and 2 with B's 3, then A's 4 with B's 5 and 6;
    and ``links``, each id pair (``a``, ``b``) that shares a group, with its count in ``uses``.

    Special-token strings are treated as plain text. A text that is null or empty, or that either
    tokenizer cannot round-trip, has no tokens: zero counts, an empty string and no links. Duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input produces empty
    output. ``memo_bytes`` limits each task's cache size and does not affect the results.
    """
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(tokenizers)
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_partitions(
        texts, partial(_align_batches, tokenizers_bc, memo_bytes), _ALIGNMENT_SCHEMA
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` whose ``links`` contain each id pair (``a``, ``b``).

    ``is_best`` flags the most frequent pairs for each ``a``, including ties. Duplicate rows are
    counted separately.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy(_PAIR_COLUMNS)
        .agg(count("*").alias("documents"))
    )
    # Each window partition is bounded by B's vocabulary size.
    max_count = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("is_best", col("documents") == max_count)


def with_link_support(
    aligned: DataFrame, *, max_common_pairs: int = 1 << 19
) -> DataFrame:
    """Replace each row's ``links`` with corpus-wide support metrics based on ``pair_counts``.

    ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the
    document count of every link's pair. Both are 0 without links, and overwrite existing columns
    of the same name.

    Pairs above ``1 / max_common_pairs`` of the total count are broadcast, which caps their number
    at ``max_common_pairs``. Only the remaining pairs, which cannot be hot keys, use a shuffle join.
    """
    other_columns = expr("struct(* EXCEPT (links)) AS own")
    rows = materialize(
        aligned.select(
            monotonically_increasing_id().alias("row"), other_columns, "links"
        )
    )
    counts = materialize(pair_counts(rows))
    (total_count,) = counts.selectExpr("coalesce(sum(documents), 0)").first()
    common = broadcast(
        counts.filter(col("documents") > total_count // max_common_pairs)
    )
    links = rows.select("row", inline("links"))
    rare = links.join(common, _PAIR_COLUMNS, "left_anti").join(
        counts.hint("shuffle_hash"), _PAIR_COLUMNS
    )
    support = (
        links.join(common, _PAIR_COLUMNS)
        .unionByName(rare)
        .groupBy("row")
        .agg(
            expr("sum(if(is_best, uses, 0)) AS n_best"),
            expr("sum(uses * documents) AS count_sum"),
        )
    )
    output_struct = col("own")
    for name in ("n_best", "count_sum"):
        output_struct = output_struct.withField(name, coalesce(name, lit(0)))
    return (
        rows.join(support, "row", "left")
        .select(output_struct.alias("own"))
        .select("own.*")
    )
