"""Find near-duplicate vectors with spherical k-means cells and blocked cosine similarity per cell.

A cell is a pair of centroids: a coarse one for a vector's direction and a second for its residual.
Two small codebooks therefore define millions of cells, so cells stay small as the table grows and
cell assignment needs no join.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, expr

from tallyhouse.llm import linking
from tallyhouse.llm.arrays import (
    list_array,
    list_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from tallyhouse.llm.corpus import row_key
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    map_groups,
    prepare_workers,
    materialize,
)
from tallyhouse.operators.joins import count_keys

_CELL_COLUMNS = ("label", "width", "cell")
_KMEANS_ITERATIONS = 8
_MEMBERS_PER_CELL = 256
_SAMPLES_PER_CENTROID = 32
_MAX_PRODUCTS_PER_BATCH = 1 << 20
_VALID_VECTOR_SQL = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows. Shorter ones are zero-padded and longer ones wrap around."""
    lengths = np.diff(list_offsets(vectors))
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths != width).any():
        flat_indices = (
            parent_indices(lengths) * width + concat_ranges(0, lengths) % width
        )
        values = np.bincount(flat_indices, values, len(vectors) * width)
    return values.reshape(-1, width)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, scaling first to avoid overflow. Zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _nearest_cells(
    points: np.ndarray, codebooks: Sequence[np.ndarray], probes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each point's nearest cells and the corresponding residuals, in batches."""
    products_per_point = probes * max(
        size for centroids in codebooks for size in centroids.shape
    )
    for chunk in batch_slices(
        np.full(len(points), products_per_point), _MAX_PRODUCTS_PER_BATCH
    ):
        residuals = points[chunk, None].astype(np.float32)
        row = np.arange(len(residuals))[:, None]
        cells = np.zeros_like(row)
        beam_scores = np.zeros_like(row, np.float32)
        for centroids in codebooks:
            projections = np.tensordot(residuals, centroids, (2, 1))
            scores = (
                beam_scores[:, :, None] + projections * np.abs(projections)
            ).reshape(len(residuals), -1)
            top_k = np.argpartition(-scores, min(probes, scores.shape[1]) - 1)[
                :, :probes
            ]
            parent, child = divmod(top_k, len(centroids))
            residuals = (
                residuals[row, parent]
                - projections[row, parent, child, None] * centroids[child]
            )
            cells = cells[row, parent] * len(centroids) + child
            beam_scores = scores[row, top_k]
        yield cells, residuals


def spherical_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit centroids to unit vectors, which must already be in random order.

    A centroid with no assigned points is left unchanged.
    """
    centroids = points[:n_centroids].astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.vstack(
            [cells for cells, _ in _nearest_cells(points, [centroids], 1)]
        )[:, 0]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        is_used = sums.any(axis=1)
        centroids[is_used] = _l2_normalize(sums[is_used])
    return centroids


def _fit_codebooks(
    items: DataFrame, n_cells: int, sample_size: int
) -> list[np.ndarray]:
    n_centroids = min(math.isqrt(n_cells), sample_size // _SAMPLES_PER_CENTROID) or 1
    sample = bounded_sample(
        items, min(sample_size, _SAMPLES_PER_CENTROID * n_centroids), "digest"
    )
    vectors = sample.select("vector").toArrow()["vector"].combine_chunks()
    if not len(vectors):
        return [np.ones((1, 1), np.float32)]
    points = _l2_normalize(
        _to_matrix(vectors, int(np.median(np.diff(list_offsets(vectors)))))
    )
    coarse_centroids = spherical_kmeans(points, n_centroids)
    residuals = np.vstack(
        [
            residuals[:, 0]
            for _, residuals in _nearest_cells(points, [coarse_centroids], 1)
        ]
    )
    return [
        coarse_centroids,
        spherical_kmeans(_l2_normalize(residuals[::-1]), n_centroids),
    ]


def _with_cells(
    items: DataFrame, codebooks: Sequence[np.ndarray], probes: int
) -> DataFrame:
    prepare_workers(items.sparkSession)
    codebooks_bc = items.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = _l2_normalize(_to_matrix(vectors, codebooks_bc.value[0].shape[1]))
        nearest = np.vstack(
            [cells for cells, _ in _nearest_cells(points, codebooks_bc.value, probes)]
        )
        return list_array(
            np.sort(nearest).ravel(), np.arange(len(vectors) + 1) * nearest.shape[1]
        )

    return items.withColumn("cells", assign_cells("vector"))


def _compare_tiles(
    threshold: float, members: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    cell, width, block, low, high = (
        members[name].to_numpy()
        for name in ("cell", "width", "block", *linking.TILE_COLUMNS)
    )
    cells = members["cells"].flatten().to_numpy().reshape(len(members), -1)
    vectors = members["vector"]
    accumulator = linking.LinkAccumulator(members)
    for start, end in pairwise(offsets):
        points = _l2_normalize(_to_matrix(vectors[start:end], width[start]))
        left, right = np.add(
            np.nonzero(np.triu(points @ points.T >= threshold, 1)), start
        )
        in_tile = (low[start] == high[start]) | (block[left] != block[right])
        left, right = left[in_tile], right[in_tile]
        # Count a pair that shares several cells only in the first of them.
        for probe_cells in cells.T if len(left) else ():
            left_cell = probe_cells[left, None]
            in_tile = ((left_cell >= cell[start]) | (cells[right] != left_cell)).all(
                axis=1
            )
            left, right = left[in_tile], right[in_tile]
        accumulator.add(left, right)
    yield accumulator.summary()


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    probes: int = 12,
    cells: int | None = None,
    sample_size: int = 131_072,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate vectors and mark one per cluster to keep.

    Vectors are linked if they share a ``label`` and their cosine similarity is at least
    ``threshold``. Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns. Returns
    one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the
    connected component) and ``kept``.

    Centroids are fitted on at most ``sample_size`` vectors, which also bounds their number. Unless
    ``cells`` is given, the cell count targets about 256 members per cell. Each vector is assigned
    to its ``probes`` nearest cells, and all pairs in a cell are compared regardless of its size, in
    blocks of about ``block_rows``. Similarities are exact in double precision, so there are no
    false positives. A link is missed only if its vectors share no cell, which ``cells=1`` prevents.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different lengths are never linked. Duplicate rows link to each
    other and get the same result. Null ids sort first. Empty input produces an empty result.
    """
    if probes < 1 or block_rows < 1 or sample_size < 1 or threshold > 1:
        raise ValueError("Sizes must be positive and the threshold at most 1")
    df = embeddings.select(
        row_key("vec_id", "label", "embedding").alias("key"),
        col("label").cast("string").alias("label"),
        col("embedding").alias("vector"),
    )
    digest_sql = "struct(xxhash64(label, vector) AS high, xxhash64(size(vector), vector, label) AS low)"
    df = df.withColumn("digest", expr(f"if({_VALID_VECTOR_SQL}, {digest_sql}, NULL)"))
    unique_items = materialize(linking.merge_copies(df, "label", "vector"))
    codebooks = _fit_codebooks(
        unique_items,
        cells or unique_items.count() * probes // _MEMBERS_PER_CELL,
        sample_size,
    )
    items_with_cells = materialize(_with_cells(unique_items, codebooks, probes))
    members = items_with_cells.selectExpr(
        "key", "label", "size(vector) AS width", "explode(cells) AS cell"
    )
    cell_counts = count_keys(members, _CELL_COLUMNS).filter("rows > 1")
    cell_counts = materialize(
        cell_counts.withColumn("blocks", ceil(col("rows") / block_rows))
    )
    summaries = map_groups(
        linking.assign_tiles(
            items_with_cells.drop("digest", "label"),
            members,
            cell_counts,
            _CELL_COLUMNS,
        ),
        [*_CELL_COLUMNS, *linking.TILE_COLUMNS],
        partial(_compare_tiles, threshold),
        linking.LINK_SUMMARY_SCHEMA,
        order=["key"],
    )
    return linking.assign_clusters(df, unique_items, summaries).selectExpr(
        "key.id AS vec_id",
        "n_links",
        "root.id AS component_id",
        "key.id <=> root.id AS kept",
    )
