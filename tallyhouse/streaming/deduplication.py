"""Stream deduplication that handles heavily skewed keys."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame


def drop_recent_duplicates(stream: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key their task already saw in the current or previous Arrow batch.

    This needs no shuffle. A hot key appears in every batch, so each task emits it only once. Spark's
    map-side combine applies only to aggregations, which require a watermark in append mode.
    """

    def deduplicate_batches(batches):
        previous_keys = None
        for batch in batches:
            keys = batch[key].unique()
            new_keys = (
                keys
                if previous_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, previous_keys)))
            )
            yield batch.take(pc.index_in(new_keys, batch[key]))
            previous_keys = keys

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. State stores only the keys."""
    return drop_recent_duplicates(stream, key).dropDuplicates([key])
