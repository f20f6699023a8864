"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "digest",
        "count",
        "score",
        "spans",
        "ids",
        "parts",
        "gone",
        "kept",
        "term",
    ),
    *("vector", "words", "n_links", "start", "removed_lines", "draw", "cell", "a.b"),
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    }
    return df.coalesce(2).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from (doc_id, text) rows using ``table``."""
    return table(spark, "doc_id bigint, text string", rows)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a string of random words determined by ``seed``."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result
