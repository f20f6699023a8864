"""Shared helpers for reading, keying and filtering document tables.

Operators require the columns ``doc_id`` and ``text``; other columns may have any name. Null text is
treated as empty. Results are joined back to rows on ``key``, which combines the id with a 128-bit
content hash, so ids may be null or duplicated, even across the whole corpus. Keys sort by id,
nulls first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from tallyhouse.llm.arrays import binary_rows
from tallyhouse.sources.folders import escape_glob

KEY_TYPE = "struct<id: bigint, high: bigint, low: bigint>"


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``NAME.parquet`` from ``source_dir``."""
    return spark.read.parquet(escape_glob(f"{source_dir.rstrip('/')}/{name}.parquet"))


def row_key(id_column: str, *content: Column | str) -> Column:
    """Build a join key from the id column and a hash of the content.

    Its type exactly matches that of a stored key, so a join between them can reuse a shuffle.
    """
    # The leading literal salts the second hash.
    hashes = xxhash64(*content), xxhash64(lit(1), *content)
    return struct(id_column, *hashes).cast(KEY_TYPE)


def factorize_keys(keys: pa.Array) -> np.ndarray:
    """Encode a batch of keys as integer codes, one code per distinct key."""
    field_codes = [
        field.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for field in keys.flatten()
    ]
    encoded_keys = binary_rows(np.column_stack(field_codes)).dictionary_encode()
    return encoded_keys.indices.to_numpy().astype(np.int64)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a document's join key from its ``doc_id`` and ``text``."""
    return row_key("doc_id", text_or_empty())


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Return ``key`` and a non-null ``text`` for every row."""
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key`` with all columns nested in the struct ``row`` to avoid name collisions."""
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose key is in ``excluded``, preserving all columns."""
    return (
        keyed_rows(documents)
        .join(excluded.select("key"), "key", "left_anti")
        .select("row.*")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
