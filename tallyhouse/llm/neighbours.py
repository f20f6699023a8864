"""Euclidean k-nearest-neighbour search using distributed multi-probe LSH.

The buckets of all hash tables are partitioned into *cells* of roughly one block of vectors. Each
query is shuffled once to every cell it probes, where exact distances to the vectors in the probed
buckets are computed. The per-cell top-k results are then merged. A cell skewed by a hot bucket is
split into member (indexed vector) blocks and query blocks; each *tile* pairs one block of each.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    percentile,
    row_number,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.stable_hashing import MultiProbeLSH, tune_lsh
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    map_groups,
    map_partitions,
    materialize,
)
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.operators.partitioning import repartition_for_explode

_VALID_VECTOR_SQL = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_CELL_PROBES_TYPE = "array<struct<cell: bigint, buckets: array<bigint>>>"
_NEIGHBOUR_SCHEMA = (
    "query bigint, query_id bigint, row bigint, vec_id bigint, score double"
)
_TILE_COLUMNS = ("cell", "width", "member_block", "query_block")
_MAX_VALUES_PER_BATCH = 1 << 17
# Set the radius slightly above the k-th neighbour distance of nearly all sampled queries.
_COVERED_QUERIES, _RADIUS_MARGIN = 0.98, 1.02
_TUNING_QUERIES, _SAMPLED_PER_QUERY = 16, 16


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _group_by_dimension(rows: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    dims = np.diff(list_offsets(rows["vector"]))
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of equal-dimension vectors, sized to allow ``values_per_row`` values per row."""
    for batch in batches:
        for rows in _group_by_dimension(batch).values():
            for chunk in batch_slices(
                np.full(len(rows), values_per_row), _MAX_VALUES_PER_BATCH
            ):
                yield rows[chunk]


def _sample_points(rows: DataFrame, size: int) -> dict[int, np.ndarray]:
    sample = bounded_sample(rows, size, "vec_id", "vector").select("vector").toArrow()
    batches = sample.combine_chunks().to_batches()
    return {
        dim: _to_matrix(rows["vector"])
        for batch in batches
        for dim, rows in _group_by_dimension(batch).items()
    }


def _smallest_distances(
    query_samples: dict[int, np.ndarray], count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    smallest = {
        dim: np.empty((len(points), 0)) for dim, points in query_samples.items()
    }
    for rows in _batch_by_dimension(batches, sum(map(len, query_samples.values()))):
        points = _to_matrix(rows["vector"])
        if (dim := points.shape[1]) in query_samples:
            centre = np.median(query_samples[dim], axis=0)
            left = query_samples[dim] - centre
            right = points - centre
            sq_dists = (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=1)
                - 2 * left @ right.T
            )
            smallest[dim] = np.sort(np.hstack([smallest[dim], sq_dists]))[:, :count]
    for dim, sq_dists in smallest.items():
        query_idx = np.arange(len(sq_dists)).repeat(sq_dists.shape[1])
        yield np.full(len(query_idx), dim), query_idx, np.sqrt(sq_dists.ravel().clip(0))


def _estimate_neighbour_radius(
    vectors: DataFrame, query_samples: dict[int, np.ndarray], count: int
) -> float:
    """Estimate the radius that covers a sampled query's own vector and ``count`` neighbours."""
    distance_fn = partial(_smallest_distances, query_samples, count + 1)
    distance_window = Window.partitionBy("width", "pilot").orderBy("distance")
    radii = (
        map_partitions(
            vectors.select("vector"),
            distance_fn,
            "width long, pilot long, distance double",
        )
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= count + 1)
        .groupBy("width", "pilot")
        .agg(F.max("distance").alias("reach"))
    )
    return _RADIUS_MARGIN * radii.agg(percentile("reach", _COVERED_QUERIES)).first()[0]


def _group_buckets_by_cell(
    buckets: np.ndarray, offsets: np.ndarray, cells: int
) -> pa.Array:
    """Group each row's buckets by cell, returning a ``_CELL_PROBES_TYPE`` column."""
    row_idx = parent_indices(np.diff(offsets))
    cell_ids = buckets % cells
    order = np.lexsort([cell_ids, row_idx])
    runs = run_offsets(row_idx, cell_ids[order])
    fields = cell_ids[order[runs[:-1]]], list_array(buckets[order], runs)
    cell_probes = pa.StructArray.from_arrays(fields, ["cell", "buckets"])
    return list_array(cell_probes, np.searchsorted(runs, offsets))


def _assign_buckets(
    lsh: MultiProbeLSH, cells: int, is_query: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    values_per_table = lsh.depth if is_query else 1 + lsh.functions
    for rows in _batch_by_dimension(batches, lsh.tables * values_per_table):
        points = _to_matrix(rows["vector"])
        if is_query:
            buckets = lsh.probes(points)
        else:
            buckets = lsh.buckets(points).ravel(), np.arange(len(rows) + 1) * lsh.tables
        yield *rows.columns, np.full(len(rows), is_query), _group_buckets_by_cell(
            *buckets, cells
        )


def _distances(left: np.ndarray, right: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance for each row pair. Equal rows give bit-identical results."""
    sq_dists = []
    for left_idx, right_idx in np.array_split(
        pairs, pairs.size * left.shape[1] // _MAX_VALUES_PER_BATCH + 1, 1
    ):
        diffs = left.take(left_idx, 0)
        diffs -= right.take(right_idx, 0)
        sq_dists.append(np.square(diffs, out=diffs).sum(axis=1))
    return np.sqrt(np.concatenate(sq_dists))


def _search_tile(
    count: int, members: pa.RecordBatch, queries: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each query's top-k from its probed buckets. ``members`` must be in tie-break order."""
    member_buckets, query_buckets = (
        batch["buckets"].flatten().to_numpy() for batch in (members, queries)
    )
    bucket_order = np.argsort(member_buckets)
    starts = np.searchsorted(member_buckets, query_buckets, sorter=bucket_order)
    sizes = (
        np.searchsorted(member_buckets, query_buckets, "right", bucket_order) - starts
    )
    probe_offsets = list_offsets(queries["buckets"])
    candidate_counts = np.diff(lengths_to_offsets(sizes)[probe_offsets])
    bucket_members = parent_indices(np.diff(list_offsets(members["buckets"])))[
        bucket_order
    ]
    query_row_ids = queries["row"].to_numpy()
    member_row_ids = members["row"].to_numpy()
    points = _to_matrix(queries["vector"]), _to_matrix(members["vector"])
    for chunk in batch_slices(candidate_counts, _MAX_VALUES_PER_BATCH):
        probe_slice = slice(probe_offsets[chunk.start], probe_offsets[chunk.stop])
        member_idx = bucket_members[
            concat_ranges(starts[probe_slice], sizes[probe_slice])
        ]
        packed_pairs = np.sort(
            (chunk.start + parent_indices(candidate_counts[chunk])) << 32 | member_idx
        )
        pairs = np.array(divmod(packed_pairs[run_offsets(packed_pairs)[:-1]], 1 << 32))
        query_idx, member_idx = pairs = pairs[
            :, query_row_ids[pairs[0]] != member_row_ids[pairs[1]]
        ]
        scores = _distances(*points, pairs)
        top_k = np.lexsort([scores, query_idx])[
            concat_ranges(0, np.diff(run_offsets(query_idx))) < count
        ]
        id_batches = queries.select(["row", "vec_id"]), members.select(
            ["row", "vec_id"]
        )
        query_ids = id_batches[0].take(query_idx[top_k])
        neighbour_ids = id_batches[1].take(member_idx[top_k])
        yield *query_ids.columns, *neighbour_ids.columns, scores[top_k]


def _search_tiles(
    count: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        query_start = end - rows["is_query"][start:end].true_count
        if start < query_start < end:
            yield from _search_tile(
                count, rows[start:query_start], rows[query_start:end]
            )


def _deal_into_tiles(visits: DataFrame, block_rows: int) -> DataFrame:
    """Salt skewed cells: hash each row to a block on its side and replicate it across the other's."""
    skewed_cells = materialize(
        visits.groupBy("cell")
        .agg(
            expr("count(*) AS rows"),
            expr(
                f"greatest(1, count_if(NOT is_query) div {block_rows}) AS member_blocks"
            ),
            expr(f"greatest(1, count_if(is_query) div {block_rows}) AS query_blocks"),
        )
        .filter("member_blocks > 1 OR query_blocks > 1")
    )
    tiles = lookup_join(
        visits,
        skewed_cells,
        ["cell"],
        row_id=["row"],
        hot=find_hot_keys(skewed_cells, ["cell"]),
    )
    for side, side_predicate in (("member", "NOT is_query"), ("query", "is_query")):
        num_blocks = f"coalesce({side}_blocks, 1)"
        block_ids = f"if({side_predicate}, array(pmod(xxhash64(row), {num_blocks})), sequence(0L, {num_blocks} - 1))"
        tiles = tiles.withColumn(f"{side}_block", explode(expr(block_ids)))
    return tiles.drop("rows", "member_blocks", "query_blocks").withColumn(
        "width", F.size("vector")
    )


def _probe_buckets(
    members: DataFrame,
    queries: DataFrame,
    lsh: MultiProbeLSH,
    count: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top-k across all hash tables, as ``_NEIGHBOUR_SCHEMA`` plus ``rank``."""
    num_cells = math.ceil(members.count() * lsh.tables / block_rows) or 1
    schema = f"{members.schema.toNullable().toDDL()}, is_query boolean, visits {_CELL_PROBES_TYPE}"

    def with_buckets(rows: DataFrame, is_query: bool) -> DataFrame:
        return map_partitions(
            rows, partial(_assign_buckets, lsh, num_cells, is_query), schema
        )

    bucketed = materialize(
        with_buckets(members, False).union(
            with_buckets(repartition_for_explode(queries, "row"), True)
        )
    )
    tiles = _deal_into_tiles(
        bucketed.select("*", inline("visits")).drop("visits"), block_rows
    )
    sort_columns = ["is_query", "vec_id", "row"]
    candidates = map_groups(
        tiles,
        _TILE_COLUMNS,
        partial(_search_tiles, count),
        _NEIGHBOUR_SCHEMA,
        sort_columns,
    )
    # Spark applies the per-query rank limit within each task before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("query").orderBy("score", "vec_id", "row")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= count).distinct()


def search(
    embeddings: DataFrame,
    is_query: Column,
    count: int = 10,
    *,
    recall: float = 0.97,
    tables: int = 4,
    max_depth: int = 4096,
    sample_size: int = 128,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find the ``count`` nearest other rows (or all, if fewer) for each row matching ``is_query``.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the
    exact double-precision distance as ``score``. Ties are broken by ascending id, nulls first.

    Every row is indexed. The hash tables are tuned on the neighbours of at most ``sample_size``
    queries and on sixteen times as many other vectors. Each true neighbour is found with
    probability at least ``recall``: a query whose candidates are too distant to guarantee this
    falls back to a blockwise brute-force scan. Buckets are never truncated.

    Vectors that are null, empty, zero or have a null or non-finite component are excluded, and
    vectors of different dimensions are never compared. Duplicate rows are separate queries and
    neighbours of each other. Other columns are ignored. The result is empty if there are no queries.
    """
    if not 0 < recall < 1 or min(count, tables, max_depth, sample_size, block_rows) < 1:
        raise ValueError("Sizes must be positive, and the recall between 0 and 1")
    input_columns = col("vec_id").cast("bigint"), col("embedding").alias("vector")
    rows = embeddings.select(*input_columns, is_query.alias("is_query")).filter(
        _VALID_VECTOR_SQL
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    queries = rows.filter("is_query").drop("is_query")
    # Duplicate vectors tie for every query, so only the lowest count + 1 ids need to be indexed.
    dedup_window = Window.partitionBy("digest", "vector").orderBy("vec_id", "row")
    members = materialize(
        rows.withColumn("digest", xxhash64("vector"))
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") <= count + 1)
        .select(queries.columns)
    )

    lsh = exhaustive_lsh = MultiProbeLSH(math.inf, recall, tables=1, functions=0)
    if query_samples := _sample_points(queries, sample_size):
        tuning_queries = max(query_samples.values(), key=len)
        member_samples = _sample_points(members, _SAMPLED_PER_QUERY * sample_size)
        initial_lsh = MultiProbeLSH(
            _estimate_neighbour_radius(members, query_samples, count),
            recall,
            tables,
            0,
            seed=seed,
        )
        sample = tuning_queries[:_TUNING_QUERIES], member_samples.get(
            tuning_queries.shape[1], tuning_queries
        )
        lsh = tune_lsh(initial_lsh, *sample, members.count(), max_depth)
    neighbours = materialize(_probe_buckets(members, queries, lsh, count, block_rows))

    is_resolved = (col("rank") == count) & (col("score") <= lsh.radius)
    resolved = neighbours.filter(is_resolved).select("query")
    unresolved = materialize(
        queries.join(resolved.toDF("row"), "row", "left_anti").select(queries.columns)
    )
    if not unresolved.isEmpty():
        exact_neighbours = _probe_buckets(
            members, unresolved, exhaustive_lsh, count, block_rows
        )
        neighbours = neighbours.join(resolved, "query", "left_semi").unionByName(
            exact_neighbours
        )
    return neighbours.select("query_id", "rank", "vec_id", "score")
