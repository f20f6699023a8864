"""Exact top-k items per user by dot product, without materializing the full cross join."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

ROWS_PER_BLOCK = 2_000


def top_k_matches(
    users_df: DataFrame,
    items_df: DataFrame,
    excluded_df: DataFrame,
    count: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``count`` items not in ``excluded_df``, with ``score`` and ``ranking``.

    ``users_df`` has columns ``user`` and ``vector``, ``items_df`` has ``item`` and ``vector``, and
    ``excluded_df`` has ``user`` and ``item``. Ties are broken by the lower item id.

    Both sides are hashed into blocks. Each task multiplies one user block by one item block and
    emits only its top ``count`` items per user, so memory is bounded regardless of input size.
    """
    num_user_blocks = max(1, math.ceil(users_df.count() / rows_per_block))
    num_item_blocks = max(1, math.ceil(items_df.count() / rows_per_block))
    item_block_expr = f"int(pmod(xxhash64(item), {num_item_blocks})) AS item_block"
    excluded_by_block_df = (
        excluded_df.selectExpr("user", "item", item_block_expr)
        .groupBy("user", "item_block")
        .agg(expr("collect_set(item) AS skipped"))
    )
    user_tiles_df = (
        users_df.selectExpr(
            "*", f"explode(sequence(0, {num_item_blocks - 1})) AS item_block"
        )
        .join(excluded_by_block_df, ["user", "item_block"], "left")
        .selectExpr("*", f"int(pmod(xxhash64(user), {num_user_blocks})) AS user_block")
    )
    item_tiles_df = items_df.repartition("item").selectExpr(
        "*",
        item_block_expr,
        f"explode(sequence(0, {num_user_blocks - 1})) AS user_block",
    )

    def find_tile_top_k(
        users_pdf: pd.DataFrame, items_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if users_pdf.empty or items_pdf.empty:
            return pd.DataFrame()
        items_pdf = items_pdf.sort_values("item")
        item_ids = pd.Index(items_pdf["item"])
        scores = np.stack(users_pdf["vector"]) @ np.stack(items_pdf["vector"]).T
        excluded_pairs = users_pdf["skipped"].dropna().explode()
        col_indices = item_ids.get_indexer(excluded_pairs.astype("int64"))
        scores[
            excluded_pairs.index[col_indices >= 0], col_indices[col_indices >= 0]
        ] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        matches_pdf = pd.DataFrame(
            {
                "user": users_pdf["user"].to_numpy().repeat(top_indices.shape[1]),
                "item": item_ids[top_indices.ravel()],
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )
        return matches_pdf[matches_pdf["score"] > -np.inf]

    tile_keys = ["user_block", "item_block"]
    rank_window = Window.partitionBy("user").orderBy(desc("score"), "item")
    return (
        user_tiles_df.groupBy(tile_keys)
        .cogroup(item_tiles_df.groupBy(tile_keys))
        .applyInPandas(find_tile_top_k, "user bigint, item bigint, score double")
        .withColumn("ranking", row_number().over(rank_window))
        .where(col("ranking") <= count)
    )
