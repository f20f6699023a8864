"""Upsert a batch of changed rows into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tallyhouse.operators.bloom import bloom_filter_join
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import Batch, StorageLayout, StoredTable


def read_affected_partitions(table: StoredTable, changes_df: DataFrame) -> DataFrame:
    """Read the partitions affected by ``changes_df``, or the whole table if it is unpartitioned."""
    if (partition_column := table.layout().partition_by) is None:
        return table.read()
    return table.read().filter(
        col(partition_column).isin(
            changes_df.agg(collect_set(partition_column)).first()[0]
        )
    )


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    batch: Batch | None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Upsert rows by key, rewriting only the affected partitions.

    A key must not move between partitions, and key and partition values must be non-null. Each batch
    is applied only once. If it is too large to broadcast, a Bloom filter keeps unchanged rows out of
    the shuffle.
    """
    if not table.exists():
        table.replace(changes_df, layout, batch)
    elif not table.has_batch(batch):
        with cached(changes_df):
            if changes_df.count():
                existing_df = read_affected_partitions(table, changes_df)
                changed_keys_df = changes_df.select(*key_columns)
                merged_df = changes_df.unionByName(
                    bloom_filter_join(
                        existing_df, changed_keys_df, key_columns, "left_anti"
                    )
                )
                table.replace(merged_df, layout, batch, keep_other_partitions=True)
