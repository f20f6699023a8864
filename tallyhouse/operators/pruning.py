"""A semi-join with predicate pushdown for data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.sources.scratch import stage

MAX_LISTED_IDS = 10_000


class IdFilter:
    """Filter to rows whose integer ``column`` appears in ``ids_df``, which is evaluated eagerly.

    Up to ``MAX_LISTED_IDS`` IDs are inlined as an ``IN`` predicate. This lets the scan prune buckets
    and skip row groups using their statistics, dictionary or Bloom filter. Larger ID sets would
    prune almost nothing, so they are semi-joined and only their min/max range is pushed down. If
    the IDs are too large to broadcast, a Bloom filter pre-filters the rows before the shuffle. All
    strategies return the same result.
    """

    def __init__(self, ids_df: DataFrame, column: str):
        self._column = column
        self._ids = stage(ids_df.select(column))
        collected_ids = [row[0] for row in self._ids.take(MAX_LISTED_IDS + 1)]
        self._is_listed = len(collected_ids) <= MAX_LISTED_IDS
        if self._is_listed:
            id_literals = ", ".join(
                f"{value:d}L" for value in collected_ids if value is not None
            )
            self._condition = expr(f"`{column}` IN ({id_literals or 'NULL'})")
        else:
            bounds = self._ids.agg(F.min(column), F.max(column)).first()
            self._condition = col(column).between(*bounds)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows with a matching ID. Null IDs never match."""
        filtered_df = df.filter(self._condition)
        if self._is_listed:
            return filtered_df
        if not fits_broadcast(self._ids):
            filtered_df = BloomFilter(self._ids, [self._column]).passed(filtered_df)
        matched_df = lookup_join(
            filtered_df, self._ids, [self._column], "left_semi", row_id=df.columns[:1]
        )
        return matched_df.select(df.columns)
