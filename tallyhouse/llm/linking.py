"""Cluster linked items within candidate groups without materializing the pairwise links.

Identical rows are deduplicated into one *item*. Each group is split into blocks of bounded size and
compared in *tiles* of one or two blocks. A tile emits only each item's link count and its smallest
connected item, so a group of near duplicates produces rows per item rather than per pair.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    least,
    pmod,
    xxhash64,
)

from tallyhouse.llm.corpus import KEY_TYPE
from tallyhouse.llm.tasks import Columns, materialize
from tallyhouse.operators.joins import find_hot_keys, lookup_join

TILE_COLUMNS = ("low_block", "high_block")
LINK_SUMMARY_SCHEMA = f"key {KEY_TYPE}, links bigint, root {KEY_TYPE}"


def merge_copies(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return the minimum ``key``, row count (``copies``) and content per non-null ``digest``."""
    return (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in content_cols),
        )
    )


def assign_tiles(
    items: DataFrame, memberships: DataFrame, groups: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Assign each item a ``block`` per group and replicate it to every tile with that block.

    ``memberships`` maps item keys to groups. ``groups`` holds each group's ``rows`` and ``blocks``
    counts. Items in the same block should be compared in that block's diagonal tile, and all other
    pairs in the tile for their two blocks.
    """
    join_options = {
        "row_id": ["key"],
        "hot": find_hot_keys(groups, on),
        "may_broadcast": False,
    }
    with_block_counts = lookup_join(
        memberships.select("key", *on),
        groups.select(*on, "blocks"),
        on,
        "inner",
        **join_options,
    )
    return (
        with_block_counts.join(items.hint("merge"), "key")
        .withColumn("block", pmod(xxhash64("key"), "blocks").cast("int"))
        .withColumn("other", expr("explode(sequence(0, int(blocks) - 1))"))
        .withColumns(
            dict(
                zip(TILE_COLUMNS, (least("block", "other"), greatest("block", "other")))
            )
        )
        .drop("blocks", "other")
    )


class LinkAccumulator:
    """Tracks link counts and union-find roots for a batch of items sorted by key within tiles."""

    def __init__(self, items: pa.RecordBatch):
        self._keys = items["key"]
        self._copies = items["copies"].to_numpy()
        self._links = np.zeros(len(items), np.int64)
        self._roots = np.arange(len(items))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link for each pair of row indices in ``left`` and ``right``."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def summary(self) -> Columns:
        """Return a ``LINK_SUMMARY_SCHEMA`` row for each item with at least one link."""
        linked = np.flatnonzero(self._links)
        return (
            self._keys.take(linked),
            self._links[linked],
            self._keys.take(self._roots[linked]),
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, key, true, root, false) AS (node, is_child)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _with_min_root(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``, the minimum root of the node in ``node_col``, or null if it has none."""
    min_roots = edges.groupBy(col("key").alias(node_col)).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_roots, [node_col], row_id=["key", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each key to its component's minimum node, given edges from ``key`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in few
    iterations even on long chains and never collect a component into a single task.
    """
    edges = materialize(edges.filter("key != root").select("key", "root").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_root(edges, "root").selectExpr(
            "key", "coalesce(least, root) AS root"
        )
        small_star = _with_min_root(materialize(large_star), "key").selectExpr(
            "if(root = least, key, root) AS key", "least AS root"
        )
        edges = materialize(small_star.distinct())
    return edges


def assign_clusters(df: DataFrame, items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links`` and ``root`` (the cluster's minimum key) for each row of ``df``.

    ``items`` comes from ``merge_copies(df)``, and ``summaries`` must count each link
    between items in exactly one tile. Exact duplicates are linked to each other. A row with a null
    digest forms a singleton cluster.
    """
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("key").agg(F.sum("links").alias("links"))
    linked_items = materialize(
        items.join(
            link_counts.join(connected_components(summaries), "key", "left"),
            "key",
            "left",
        )
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, key) AS root",
        )
        .filter("n_links > 0")
    )
    hot_keys = find_hot_keys(items, ["digest"], "copies")
    assignments = lookup_join(
        df.select("key", "digest"),
        linked_items,
        ["digest"],
        row_id=["key"],
        hot=hot_keys,
    )
    return assignments.selectExpr(
        "key", "coalesce(n_links, 0) AS n_links", "coalesce(root, key) AS root"
    )
