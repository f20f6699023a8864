"""Bloom filters that exclude rows with no possible match from a join's shuffle.

Each key sets four bits in one 64-bit word (Putze et al., 2007). Words are stored in blocks, one
block per row, so a filter is built with two aggregations and probed with one broadcast join.

``spark.tallyhouse.bloomFilterBytes`` caps the filter size regardless of the number of keys. At one
byte per key, the false positive rate is about 3%. With far more keys than bytes it approaches 100%,
which removes the benefit but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import IntegralType

from tallyhouse.operators.joins import fits_broadcast

FILTER_BYTES_SETTING = "spark.tallyhouse.bloomFilterBytes"
# Broadcast memory grows by doubling. This size stays within 8 MB including row headers.
_DEFAULT_FILTER_BYTES = 7 << 20
_BLOCK_WORDS = 512

# Disjoint bit ranges of the key's hash select its word, bits and block.
_WORD = f"int(_hash & {_BLOCK_WORDS - 1})"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (9, 15, 21, 27)
)
_BLOCK = "pmod(shiftright(_hash, 33), {blocks})"


class BloomFilter:
    """A Bloom filter over the ``on`` keys of ``build_df``, which must be deterministic.

    Keys are compared bytewise, and null is treated as a regular key. Integer keys may differ in
    width; all other keys must have the same type on the build and probe sides.
    """

    def __init__(self, build_df: DataFrame, on: Sequence[str]):
        size_bytes = int(
            build_df.sparkSession.conf.get(
                FILTER_BYTES_SETTING, str(_DEFAULT_FILTER_BYTES)
            )
        )
        self._on = list(on)
        self._types = _key_types(build_df, on)
        self._block = expr(
            _BLOCK.format(blocks=max(1, size_bytes // (8 * _BLOCK_WORDS)))
        )
        dense_words_expr = f"""transform(sequence(0, {_BLOCK_WORDS - 1}),
            word -> coalesce(try_element_at(used, word), 0L)) AS _words"""
        self.blocks = (
            self._hashed(build_df)
            .groupBy(self._block.alias("_block"), expr(f"{_WORD} AS word"))
            .agg(expr(f"bit_or({_BITS}) AS bits"))
            .groupBy("_block")
            .agg(expr("map_from_entries(collect_list((word, bits))) AS used"))
            .selectExpr("_block", dense_words_expr)
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus false positives, without a shuffle."""
        return self._tested(df).filter("_passes").drop("_passes")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows whose key is definitely not in the filter."""
        return self._tested(df).filter("NOT _passes").drop("_passes")

    def _hashed(self, df: DataFrame) -> DataFrame:
        if (types := _key_types(df, self._on)) != self._types:
            raise ValueError(f"A filter of {self._types} cannot test keys of {types}")
        keys = (col(name).cast(dtype) for name, dtype in zip(self._on, types))
        return df.withColumn("_hash", xxhash64(*keys))

    def _tested(self, df: DataFrame) -> DataFrame:
        return (
            self._hashed(df)
            .join(broadcast(self.blocks), self._block == col("_block"), "left")
            .withColumn("_passes", expr(f"(({_BITS}) & ~_words[{_WORD}]) <=> 0L"))
            .drop("_hash", *self.blocks.columns)
        )


def _key_types(df: DataFrame, on: Sequence[str]) -> list[str]:
    types = (df.schema[name].dataType for name in on)
    return [
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in types
    ]


def bloom_filter_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join when few ``left`` rows have a match, shuffling only those that pass a Bloom filter.

    ``how`` is 'inner', 'left_semi', 'left' or 'left_anti'; the last two scan ``left`` twice.
    ``right`` is also scanned twice, and there must be no hot keys. Null keys never match. With
    ``may_broadcast=False``, small inputs use the same plan as large ones.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(f"A sparse join cannot keep unmatched partners: how={how!r}")
    if may_broadcast and fits_broadcast(right):
        return left.join(broadcast(right), list(on), how)
    bloom = BloomFilter(right, on)
    joined_df = bloom.passed(left).join(right.hint("merge"), list(on), how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(bloom.ruled_out(left), allowMissingColumns=True)
    return joined_df
