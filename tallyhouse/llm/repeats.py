"""Substring deduplication using a partitioned suffix array and longest previous factors (LPF).

A *window* is a suffix truncated to the minimum repeat length. Its *anchor* is its minimizer: the
smallest hash among its substrings of half that length. Equal windows have equal anchors. Adjacent
windows usually do too, and are shuffled together as one *run*. Runs with a unique anchor cannot
contain a duplicate, so their content is never shuffled. The rest are partitioned by anchor. Each
partition builds a suffix array, whose LPF array identifies exactly which windows have an earlier
occurrence, and where.

A hot anchor is salted across several partitions. The first occurrences within each of them are
compared in another pass, keyed by a hash of their full content, until no anchor needs salting.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    inline,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    binary_array,
    binary_rows,
    flat_bytes,
    list_array,
    list_offsets,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.corpus import KEY_TYPE, factorize_keys, keyed_texts
from tallyhouse.llm.suffixes import longest_previous_factors
from tallyhouse.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    materialize,
)
from tallyhouse.llm.words import SpanHasher
from tallyhouse.operators.bloom import bloom_filter_join
from tallyhouse.operators.joins import count_keys, find_hot_keys, lookup_join

# A window's status within a partition. Only windows of a salted anchor remain undecided.
_LATER_COPY, _FIRST_COPY, _UNDECIDED = range(3)

_RUNS_SCHEMA = (
    f"key {KEY_TYPE}, runs array<struct<anchor: bigint, start: int, end: int>>"
)
_RUN_CONTENT_SCHEMA = (
    f"key {KEY_TYPE}, start int, anchor bigint, parts bigint, content binary"
)
_FINDINGS_SCHEMA = f"key {KEY_TYPE}, start int, end int, finding int, content binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
_CACHE_BLOCK_BYTES = 1 << 15
_MAX_WINDOWS_PER_BATCH = 1 << 12
_SLICE_BATCH_BYTES = 1 << 18


def _compute_anchor_runs(
    data: np.ndarray, text_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run in a block of bytes."""
    covered, max_step = (length + 1) // 2, 1
    anchors = hashes = SpanHasher(data)(slice(-covered), slice(covered, None)).view(
        np.int64
    )
    while covered < length:
        step = min(max_step, length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
        max_step = max_step + step
    # In periodic text a recurring anchor would form one long run. Cap the run length, and also split
    # where the anchor first leaves the window, so an anchor with a duplicate always has a second run.
    boundaries = run_offsets(anchors)
    num_chunks = -(-np.diff(boundaries) // length)
    starts = np.union1d(
        np.repeat(boundaries[:-1], num_chunks) + length * concat_ranges(0, num_chunks),
        text_starts,
    )
    exits = np.append(
        np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, len(anchors)
    )
    starts = np.union1d(
        starts, exits.take(np.searchsorted(exits, starts, "right"), mode="clip")
    )
    starts = starts[starts < len(anchors)]
    return starts, anchors[starts]


def _find_runs(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        block_runs = []
        for block_start in range(0, len(data) - length + 1, _CACHE_BLOCK_BYTES):
            block = data[block_start : block_start + _CACHE_BLOCK_BYTES + length - 1]
            low, high = np.searchsorted(
                offsets, [block_start, block_start + len(block)]
            )
            starts, anchors = _compute_anchor_runs(
                block, offsets[low:high] - block_start, length
            )
            block_runs.append((block_start + starts, anchors))
        if not block_runs:
            continue
        starts, anchors = map(np.concatenate, zip(*block_runs))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:] + length - 1, len(data)), offsets[text_idx + 1]
        )
        has_window = ends - starts >= length
        bounds = [
            (position - offsets[text_idx])[has_window].astype(np.int32)
            for position in (starts, ends)
        ]
        runs = pa.StructArray.from_arrays(
            [anchors[has_window], *bounds], ["anchor", "start", "end"]
        )
        yield batch["key"], list_array(
            runs, np.searchsorted(text_idx[has_window], np.arange(len(offsets)))
        )


def _classify_windows(
    suffixes: np.ndarray, doc_codes: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's status and the indices of windows with no earlier occurrence."""
    length = suffixes.shape[1]
    match_lengths, sources = longest_previous_factors(suffixes, length)
    matched = np.flatnonzero(match_lengths >= length)
    sources = sources[matched]
    # Duplicate rows match each other, but neither counts as the later occurrence.
    is_duplicate_row = (doc_codes[matched] == doc_codes[sources]) & (
        starts[matched] <= starts[sources]
    )
    status = np.full(len(suffixes), _UNDECIDED)
    status[sources] = _FIRST_COPY
    status[matched[~is_duplicate_row]] = _LATER_COPY
    return status, np.flatnonzero(match_lengths < length)


def _compare_windows(
    length: int, runs: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield classified spans for runs grouped by partition and in corpus order within each."""
    data, content_offsets = flat_bytes(runs["content"])
    windows = sliding_window_view(data, length)
    counts = np.diff(content_offsets) - length + 1
    run_starts = runs["start"].to_numpy()
    doc_codes = factorize_keys(runs["key"])
    is_salted = runs["parts"].to_numpy() > 1
    # Partitions of different anchors have no window in common and can share a suffix array. Two
    # partitions of the same anchor cannot, because their combined runs are not in corpus order.
    sizes = np.where(
        is_salted[offsets[:-1]],
        _MAX_WINDOWS_PER_BATCH,
        np.diff(lengths_to_offsets(counts)[offsets]),
    )
    spans = []
    for partitions in batch_slices(sizes, _MAX_WINDOWS_PER_BATCH):
        run_slice = slice(offsets[partitions.start], offsets[partitions.stop])
        run_idx = run_slice.start + parent_indices(counts[run_slice])
        window_idx = concat_ranges(0, counts[run_slice])
        starts = run_starts[run_idx] + window_idx
        suffixes = windows[content_offsets[run_idx] + window_idx]
        status, first_idx = _classify_windows(suffixes, doc_codes[run_idx], starts)
        span_offsets = run_offsets(run_idx, status)
        is_decided = status[span_offsets[:-1]] != _UNDECIDED
        low = span_offsets[:-1][is_decided]
        high = span_offsets[1:][is_decided] - 1
        spans.append((run_idx[low], starts[low], starts[high] + length, status[low]))
        if is_salted[run_slice.start]:
            locations = (
                runs["key"].take(run_idx[first_idx]),
                starts[first_idx],
                starts[first_idx] + length,
            )
            yield *locations, np.full(len(first_idx), _UNDECIDED), binary_rows(
                suffixes[first_idx]
            )
    run_idx, *span_columns = map(np.concatenate, zip(*spans))
    yield runs["key"].take(run_idx), *span_columns, pa.nulls(len(run_idx), pa.binary())


def _with_repeated_anchors(runs: DataFrame, part_runs: int) -> DataFrame:
    """Keep runs with a non-unique anchor and add ``parts``, the anchor's number of salt buckets."""
    counts = materialize(count_keys(runs, ["anchor"]).filter("rows > 1"))
    salt_counts = counts.select("anchor", ceil(col("rows") / part_runs).alias("parts"))
    hot_keys = find_hot_keys(counts, ["anchor"])
    return lookup_join(
        runs, salt_counts, ["anchor"], "inner", row_id=["key", "start"], hot=hot_keys
    )


def _extract_run_content(batch: pa.RecordBatch) -> Columns:
    data, offsets = flat_bytes(batch["text"])
    text_idx = parent_indices(np.diff(list_offsets(batch["runs"])))
    anchor, start, end, parts = batch["runs"].flatten().flatten()
    sizes = end.to_numpy() - start.to_numpy()
    content = binary_array(
        data[concat_ranges(offsets[text_idx] + start.to_numpy(), sizes)],
        lengths_to_offsets(sizes),
    )
    return batch["key"].take(text_idx), start, anchor, parts, content


def _candidate_runs(texts: DataFrame, length: int, part_runs: int) -> DataFrame:
    runs = materialize(map_partitions(texts, partial(_find_runs, length), _RUNS_SCHEMA))
    candidates = _with_repeated_anchors(runs.select("key", inline("runs")), part_runs)
    run_struct = struct("anchor", "start", "end", "parts")
    runs_by_key = materialize(
        candidates.groupBy("key").agg(collect_set(run_struct).alias("runs"))
    )
    with_runs = bloom_filter_join(texts, runs_by_key, ["key"], may_broadcast=False)
    return map_texts(
        with_runs, _extract_run_content, _RUN_CONTENT_SCHEMA, _SLICE_BATCH_BYTES
    )


def _find_repeats(texts: DataFrame, length: int, part_runs: int) -> DataFrame:
    runs = _candidate_runs(texts, length, part_runs)
    pass_results = []
    while True:
        salted = runs.withColumn("part", pmod(xxhash64("key", "start"), "parts"))
        compare = partial(_compare_windows, length)
        findings = materialize(
            map_groups(
                salted, ["anchor", "part"], compare, _FINDINGS_SCHEMA, ["key", "start"]
            )
        )
        pass_results.append(findings)
        undecided = findings.filter(col("finding") == _UNDECIDED)
        if undecided.isEmpty():
            return reduce(DataFrame.union, pass_results)
        windows = undecided.select(
            "key", "start", "content", xxhash64("content").alias("anchor")
        )
        runs = _with_repeated_anchors(windows, part_runs)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flat_bytes(batch["text"])
    text_idx = parent_indices(np.diff(list_offsets(batch["spans"])))
    # Pack the text index into the high bits so that spans of different texts never merge.
    packed_bounds = [
        text_idx << 32 | bound.to_numpy()
        for bound in batch["spans"].flatten().flatten()
    ]
    starts, ends = merge_spans(*packed_bounds)
    text_idx, starts, ends = (
        starts >> 32,
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    spans = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )

    boundaries = (np.column_stack([starts, ends]) + offsets[text_idx, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cleaned = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return batch["key"].field("id"), np.diff(offsets), spans, cleaned


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    *,
    keep_first: bool = True,
    part_runs: int = 1024,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at an earlier position.

    Documents are ordered by id. If ``keep_first`` is false, the first occurrence is removed too.
    Occurrences may be in the same document and may overlap, but never cross document boundaries;
    they are detected on the original input. An anchor with more than ``part_runs`` runs is salted,
    which does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``spans`` (the merged byte ranges
    removed) and ``kept`` (the remaining bytes, possibly cut mid-character). Null text is treated as
    empty, and text shorter than ``length`` is unchanged. Duplicate rows match each other, but none
    counts as earlier, so they get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if length < 1 or part_runs < 2:
        raise ValueError(
            "The length must be at least 1, and a part must hold at least 2 runs"
        )
    texts = keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    statuses_to_remove = [_LATER_COPY] if keep_first else [_LATER_COPY, _FIRST_COPY]
    spans = materialize(
        _find_repeats(texts, length, part_runs)
        .filter(col("finding").isin(statuses_to_remove))
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    with_spans = bloom_filter_join(texts, spans, ["key"], "left", may_broadcast=False)
    return map_texts(with_spans, _remove_spans, _CLEANED_SCHEMA, _SLICE_BATCH_BYTES)
