"""Deduplicate runs of lines with content-defined chunking, using only native Spark expressions.

A rolling hash over the last few line hashes selects chunk boundaries, so a passage is split the
same way wherever it appears. A chunk spans from one boundary to the next, inclusive. Chunks with
equal fingerprints are compared byte by byte, and only the first occurrence is kept.

The chunks at either end of a duplicate passage also contain other lines, and a short passage may
not contain a full chunk. A second, line-level pass therefore runs on the remaining chunks only.

Blank lines are never boundaries and do not count towards a run's length, but must match within a
run. The set of duplicates grows with the corpus, so it is never broadcast and the query plan is
the same at any scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import keyed_rows, keyed_texts
from tallyhouse.llm.tasks import materialize
from tallyhouse.operators.joins import count_keys, find_hot_keys, lookup_join

_POSITION_COLUMNS = ["key", "first_line"]
_ROLLING_LINES = 2


def _rolling_hash_sql(index: str) -> str:
    """Build SQL for the buzhash at an index into ``filled``: XOR of line hashes rotated by lag."""

    def rotated_hash_sql(lag: int) -> str:
        line_hash = f"coalesce(get(hashes, get(filled, {index} - {lag})), 0L)"
        return f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {64 - lag}))"

    return " ^ ".join(map(rotated_hash_sql, range(_ROLLING_LINES)))


def _span_fields_sql(first: str, last: str) -> str:
    """Build SQL for a span's bounds and fingerprint, given inclusive indices into ``filled``."""
    hashes_sql = (
        f"transform(sequence(filled[{first}], filled[{last}]), line -> hashes[line])"
    )
    return f"""filled[{first}] AS first_line, filled[{last}] AS last_line,
        xxhash64({hashes_sql}) AS fingerprint"""


def line_chunks(documents: DataFrame, mean_lines: int = 4) -> DataFrame:
    """Return one row per chunk with ``key``, ``first_line``, ``last_line`` and ``fingerprint``.

    ``steps`` holds the last three fields for each pair of adjacent non-blank lines in the chunk.
    Lines are split on line feeds and numbered from 0. On average, one in ``mean_lines`` non-blank
    lines is a boundary. The first and last are always boundaries.
    """
    if mean_lines < 1:
        raise ValueError("Boundaries must lie at least one line apart")
    non_blank_sql = (
        r"filter(sequence(0, size(parts) - 1), line -> parts[line] RLIKE r'\S')"
    )
    boundaries_sql = f"""filter(transform(filled, (line, place) -> place), place ->
        place IN (0, size(filled) - 1) OR pmod({_rolling_hash_sql("place")}, {mean_lines:d}) = 0)"""
    line_pairs_sql = f"transform(sequence(cut, cuts[i + 1] - 1), at -> struct({_span_fields_sql('at', 'at + 1')}))"
    chunks_sql = f"""inline(transform(slice(cuts, 1, greatest(size(cuts) - 1, 0)),
        (cut, i) -> struct({_span_fields_sql("cut", "cuts[i + 1]")}, {line_pairs_sql} AS steps)))"""
    return (
        keyed_texts(documents)
        .withColumn("parts", split("text", "\n"))
        .withColumn("hashes", transform("parts", lambda line: xxhash64(line)))
        .withColumn("filled", expr(non_blank_sql))
        .withColumn("cuts", expr(boundaries_sql))
        .select("key", expr(chunks_sql))
    )


def with_span_content(spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``content`` to chunks or line pairs. Each text is shuffled once, not once per span."""
    spans_by_key = spans.groupBy("key").agg(
        expr("collect_set(struct(first_line, last_line, fingerprint)) AS wanted")
    )
    lines_sql = (
        "transform(sequence(span.first_line, span.last_line), line -> parts[line])"
    )
    span_content_sql = f"""inline(transform(wanted, span -> struct(span.first_line,
        span.last_line, span.fingerprint, array_join({lines_sql}, '\n') AS content)))"""
    return (
        keyed_texts(documents)
        .join(spans_by_key.hint("merge"), "key")
        .withColumn("parts", split("text", "\n"))
        .select("key", expr(span_content_sql))
    )


def find_duplicate_spans(spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Find the materialized spans that duplicate an earlier span.

    Returns ``key``, ``first_line`` and ``gone`` (the line numbers to remove). Fingerprints only
    identify candidates, which are then verified byte by byte. Of three consecutive identical
    lines, the first two form the first occurrence and are kept.
    """
    counts = materialize(count_keys(spans, ["fingerprint"]).filter("rows > 1"))
    join_options = {
        "row_id": _POSITION_COLUMNS,
        "hot": find_hot_keys(counts, ["fingerprint"]),
        "may_broadcast": False,
    }
    candidate_spans = lookup_join(
        spans, counts, ["fingerprint"], "left_semi", **join_options
    )
    candidates = materialize(with_span_content(candidate_spans, documents))
    first_occurrences = candidates.groupBy(
        "fingerprint", col("content").alias("original")
    ).agg(F.min(struct(*_POSITION_COLUMNS)).alias("first_place"))
    overlap_sql = (
        "int(key = first_place.key AND first_line = first_place.first_line + 1)"
    )
    return materialize(
        lookup_join(
            candidates, first_occurrences, ["fingerprint"], "inner", **join_options
        )
        .filter(
            (col("content") == col("original"))
            & (struct(*_POSITION_COLUMNS) > col("first_place"))
        )
        .selectExpr(
            *_POSITION_COLUMNS,
            f"sequence(first_line + {overlap_sql}, last_line) AS gone",
        )
    )


def remove_repeated_lines(
    documents: DataFrame, mean_lines: int = 4, *, whole_chunks_only: bool = False
) -> DataFrame:
    """Deduplicate runs of two or more non-blank lines, keeping the first by id and then position.

    ``whole_chunks_only`` skips the line-level pass, which saves a shuffle of the texts but leaves
    the ends of duplicate passages in place. A single duplicate line is always kept.

    Returns all rows and columns, with ``text`` deduplicated and ``removed_lines`` added or
    replaced. Null text stays null, and texts are searched in full regardless of length. A later
    duplicate of an entire text keeps only its leading and trailing blank lines. Duplicate rows tie
    in the ordering, so they all get the same result. Empty input returns no rows.
    """
    chunks = materialize(line_chunks(documents, mean_lines))
    duplicates = find_duplicate_spans(chunks.drop("steps"), documents)
    if not whole_chunks_only:
        remaining_chunks = chunks.join(
            duplicates.hint("merge"), _POSITION_COLUMNS, "left_anti"
        )
        line_pairs = materialize(remaining_chunks.select("key", inline("steps")))
        duplicates = duplicates.union(find_duplicate_spans(line_pairs, documents))
    lines_to_remove = array_distinct(flatten(collect_set("gone"))).alias("gone")
    retained_lines_sql = "transform(array_except(sequence(0, size(parts) - 1), gone), line -> parts[line])"
    updated_row = (
        col("row")
        .withField(
            "text",
            expr(f"if(gone IS NULL, row.text, array_join({retained_lines_sql}, '\n'))"),
        )
        .withField("removed_lines", expr("bigint(coalesce(array_size(gone), 0))"))
    )
    return (
        keyed_rows(documents)
        .join(
            duplicates.groupBy("key").agg(lines_to_remove).hint("merge"), "key", "left"
        )
        .withColumn("parts", when(col("gone").isNotNull(), split("row.text", "\n")))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
