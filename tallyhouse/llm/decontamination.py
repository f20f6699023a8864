"""Detect and remove documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
)

from tallyhouse.llm.corpus import text_or_empty, exclude_documents
from tallyhouse.llm.phrase_index import (
    build_index,
    document_lengths,
    search_phrases,
    tokenize_words,
)
from tallyhouse.llm.tasks import materialize

# Count the words covered by the spans, scanning in start order so that overlaps count only once.
_COVERED_WORDS_SQL = """aggregate(
    sort_array(collect_set(struct(start, end))),
    named_struct('words', 0L, 'reach', 0),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
        'reach', greatest(span.end, seen.reach))).words"""


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each sliding window of ``window`` words as a phrase with its benchmark item's id.

    An item shorter than ``window`` produces one window, and an item without words produces none.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    words = tokenize_words(text_or_empty()).alias("all")
    items = benchmark.select(col("item_id").alias("phrase_id"), words)
    starts = explode(sequence(lit(1), greatest(size("all") - window + 1, lit(1))))
    return (
        items.filter("size(all) > 0")
        .withColumn("start", starts)
        .select("phrase_id", F.slice("all", col("start"), window).alias("words"))
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of words
    covered by any window match) and ``item_ids`` (the sorted, distinct ids of the matching items).
    ``slop`` is the number of extra words allowed inside a match.

    Null texts have no words. An item with a null id produces hits but is not listed. Duplicate
    items count once, and duplicate documents are each returned. Other columns are ignored. An empty
    benchmark produces no hits, and an empty ``documents`` table produces an empty result.
    """
    index = materialize(build_index(documents))
    hits = (
        search_phrases(index, benchmark_windows(benchmark, window), slop)
        .groupBy("key")
        .agg(
            expr(f"{_COVERED_WORDS_SQL} AS n_hit"),
            collect_set("phrase_id").alias("items"),
        )
    )
    return (
        document_lengths(index)
        .join(hits, "key", "left")
        .selectExpr(
            "key.id AS doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "sort_array(coalesce(items, array())) AS item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents in which ``contamination`` finds a hit, preserving all columns."""
    index = materialize(build_index(documents))
    matches = search_phrases(index, benchmark_windows(benchmark, window), slop)
    return exclude_documents(documents, materialize(matches.select("key").distinct()))
