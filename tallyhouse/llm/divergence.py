"""Measure term distribution divergence between a language's sources and find distinctive terms.

Identical texts within a language are deduplicated into one row with a copy count per source. Each
text is tokenized once and its terms are weighted by those counts. A text without duplicates needs
no merging and is tokenized by the task that reads it.

Smoothing gives every term absent from a source the same small share. The distance between two
sources is therefore a closed-form baseline, corrected for the terms present in one source and again
for those present in both, so absent terms never need rows. Shares are fixed-point integers scaled
by one billion, so all sums are exact.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    first,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    sha2,
    unhex,
)

from tallyhouse.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tasks import Columns, map_partitions, materialize
from tallyhouse.llm.words import split_words
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.joins import find_hot_keys, join_many_to_many, lookup_join

_GROUP = ["lang", "source"]
_TERM = ["lang", "term"]
_TEXT = ["lang", "digest"]
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_PARTIAL_COUNTS_SCHEMA = """lang string, term string, documents bigint,
    sources array<string>, uses array<bigint>"""
_FIXED_POINT_SCALE = 1_000_000_000
_SPLITTING_BYTES = 8 << 20
_WAITING_BYTES = 32 << 20
_MAX_CELLS_PER_BATCH = 1 << 21


class TermCounts(NamedTuple):
    """The ``groups`` (``lang``, ``source``) of a corpus and their term ``counts``.

    ``counts`` has the columns ``lang``, ``source``, ``term``, ``uses`` (term frequency in the
    source), and ``lang_uses`` and ``lang_documents`` (term and document frequency in the language).
    """

    groups: DataFrame
    counts: DataFrame


def _weighted_counts(texts: pa.RecordBatch) -> Iterator[Columns]:
    """Count terms in the distinct texts of one language, weighting each text by its ``copies``.

    Yields columns matching ``_PARTIAL_COUNTS_SCHEMA``.
    """
    words = split_words(texts["text"], _NON_LETTERS)
    cells = np.sort(parent_indices(words.lengths) << 32 | words.codes)
    cell_offsets = run_offsets(cells)
    cells = cells[cell_offsets[:-1]]
    term_freqs = np.diff(cell_offsets)
    text_offsets = np.searchsorted(cells >> 32, np.arange(len(texts) + 1))
    term_ids = cells & 0xFFFFFFFF

    text_indices = parent_indices(np.diff(list_offsets(texts["copies"])))
    sources, weights = texts["copies"].flatten().flatten()
    sources = sources.dictionary_encode()
    sizes = np.diff(text_offsets)[text_indices]
    for chunk in batch_slices(sizes, _MAX_CELLS_PER_BATCH):
        cell_indices = concat_ranges(text_offsets[text_indices[chunk]], sizes[chunk])
        keys = term_ids[cell_indices] << 32 | sources.indices.to_numpy()[chunk].repeat(
            sizes[chunk]
        )
        order = np.argsort(keys)
        copies = weights.to_numpy()[chunk].repeat(sizes[chunk])[order]
        source_offsets = run_offsets(keys[order])
        keys = keys[order[source_offsets[:-1]]]
        term_offsets = run_offsets(keys >> 32)
        yield (
            pa.repeat(texts["lang"][0], len(term_offsets) - 1),
            words.distinct.take(keys[term_offsets[:-1]] >> 32),
            np.diff(lengths_to_offsets(copies)[source_offsets[term_offsets]]),
            list_array(sources.dictionary.take(keys & 0xFFFFFFFF), term_offsets),
            list_array(
                np.diff(
                    lengths_to_offsets(copies * term_freqs[cell_indices[order]])[
                        source_offsets
                    ]
                ),
                term_offsets,
            ),
        )


def _batch_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into single-language batches, flushing the largest when the buffer is full."""
    buffers = defaultdict(list)
    buffer_bytes = Counter()
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            buffers[lang].append(batch.filter(pc.equal(batch["lang"], lang)))
            buffer_bytes[lang] += buffers[lang][-1].nbytes
        while buffer_bytes.total() > _WAITING_BYTES:
            largest_lang = max(buffer_bytes, key=buffer_bytes.get)
            del buffer_bytes[largest_lang]
            yield pa.concat_batches(buffers.pop(largest_lang))
    yield from map(pa.concat_batches, buffers.values())


def _count_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts in _batch_by_language(batches):
        for chunk in batch_slices(
            pc.binary_length(texts["text"]).to_numpy(), _SPLITTING_BYTES
        ):
            yield from _weighted_counts(texts[chunk])


def _distinct_texts(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate ``text`` within each ``lang``, recording its count per source in ``copies``."""
    duplicates = materialize(
        copy_counts.groupBy(_TEXT)
        .agg(
            expr("collect_list((source, count)) AS copies"), expr("sum(count) AS rows")
        )
        .filter("rows > 1")
    )
    bloom = BloomFilter(duplicates, _TEXT)
    # Partial aggregation merges duplicates before the shuffle, so any number of copies is safe.
    first_values = (first(name).alias(name) for name in ("source", "text"))
    deduplicated = bloom.passed(df).groupBy(_TEXT).agg(*first_values)
    single_copy_sql = "array(named_struct('source', source, 'count', 1L))"
    return (
        deduplicated.join(duplicates.hint("merge"), _TEXT, "left")
        .unionByName(bloom.ruled_out(df), allowMissingColumns=True)
        .selectExpr("lang", "text", f"coalesce(copies, {single_copy_sql}) AS copies")
    )


def count_terms(documents: DataFrame, min_documents: int = 3) -> TermCounts:
    """Count terms per language and source.

    Only terms that occur in at least ``min_documents`` documents of the language are kept.

    Terms are runs of ASCII letters and non-ASCII characters from the full ``text``, with A to Z
    lower-cased. A null ``text``, ``lang`` or ``source`` is treated as an empty string. Duplicate
    texts and rows count each time they occur. Other columns are ignored.
    """
    group_cols = (make_valid_utf8(text_or_empty(name)).alias(name) for name in _GROUP)
    df = documents.select(*group_cols, text_or_empty().alias("text"))
    df = df.withColumn("digest", unhex(sha2("text", 256)))
    copy_counts = materialize(df.groupBy(*_TEXT, "source").count())
    partial_counts = map_partitions(
        _distinct_texts(df, copy_counts), _count_term_batches, _PARTIAL_COUNTS_SCHEMA
    )
    # Each batch emits one row per term with all its sources, and each window partition has only
    # one row per source.
    term_window = Window.partitionBy(_TERM)
    counts = (
        partial_counts.repartition(*_TERM)
        .select("*", posexplode("sources").alias("place", "source"))
        .groupBy(*_TERM, "source")
        .agg(
            expr("sum(uses[place]) AS uses"),
            expr("sum(if(place = 0, documents, 0)) AS documents"),
        )
        .withColumn("lang_uses", F.sum("uses").over(term_window))
        .withColumn("lang_documents", F.sum("documents").over(term_window))
        .filter(col("lang_documents") >= min_documents)
    )
    return TermCounts(
        copy_counts.select(_GROUP).distinct(), materialize(counts.drop("documents"))
    )


def _smoothed_share_sql(uses: str, smoothed_total: str) -> str:
    """Build SQL for a term's add-one smoothed share, rounded up. The product can exceed 64 bits."""
    return f"1 + cast({uses} + 1 AS decimal(19)) * {_FIXED_POINT_SCALE} div greatest({smoothed_total}, 1)"


def _chi_square_term_sql(p: str, q: str) -> str:
    """Build SQL for a term's contribution to the chi-square distance of shares ``p`` from ``q``."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _totals(terms: TermCounts) -> DataFrame:
    """Compute each group's number of ``terms``, smoothed totals and absent-term share ``p0``.

    ``vocabulary`` is the number of distinct terms in the group's language.
    """
    language_totals = (
        terms.counts.select(*_TERM, "lang_uses")
        .distinct()
        .groupBy("lang")
        .agg(expr("count(*) AS vocabulary"), expr("sum(lang_uses + 1) AS lang_total"))
    )
    group_totals = terms.counts.groupBy(_GROUP).agg(
        expr("count(*) AS terms"), expr("sum(uses) AS total")
    )
    return materialize(
        lookup_join(
            terms.groups.join(group_totals, _GROUP, "left"),
            materialize(language_totals),
            ["lang"],
        )
        .fillna(0)
        .withColumn("total", expr("total + vocabulary"))
        .withColumn("p0", expr(_smoothed_share_sql("0", "total")))
    )


def _pair_distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each source's distance (``value``) from every other (``item``) in its language."""
    # Group terms by share, since equal shares contribute equally against a source that lacks them.
    share_counts = shares.groupBy(*_GROUP, "p", "p0").agg(expr("count(*) AS terms"))
    share_counts = share_counts.withColumn("vocabulary", lit(0)).unionByName(
        totals.selectExpr(*_GROUP, "p0 AS p", "p0", "0 AS terms", "vocabulary")
    )
    other_sources = totals.selectExpr("lang", "source AS other", "p0 AS q0")
    both_absent_sql = _chi_square_term_sql("p0", "q0")
    disjoint_distance_sql = f"""stack(2,
        source, other, vocabulary * {both_absent_sql} + terms * ({_chi_square_term_sql("p", "q0")} - {both_absent_sql}),
        other, source, terms * ({_chi_square_term_sql("q0", "p")} - {_chi_square_term_sql("q0", "p0")})) AS (source, item, value)"""
    source_pairs = join_many_to_many(share_counts, other_sources, ["lang"]).filter(
        "source != other"
    )

    correction_sql = f"""{_chi_square_term_sql("own.p", "other.p")} - {_chi_square_term_sql("own.p", "other.p0")}
        + {_chi_square_term_sql("own.p0", "other.p0")} - {_chi_square_term_sql("own.p0", "other.p")} AS value"""
    overlap_corrections = (
        shares.repartition(*_TERM)
        .groupBy(_TERM)
        .agg(expr("collect_list((source, p, p0)) AS holders"))
        .withColumn("own", explode("holders"))
        .withColumn("other", explode("holders"))
        .filter("own.source != other.source")
        .selectExpr("lang", "own.source", "other.source AS item", correction_sql)
    )
    contributions = source_pairs.selectExpr("lang", disjoint_distance_sql).unionByName(
        overlap_corrections
    )
    return contributions.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP).orderBy(desc("value"), "item")
    rank = row_number().over(rank_window).alias("rank")
    return df.select(*_GROUP, lit(part).alias("part"), "item", "value", rank)


def audit_sources(terms: TermCounts, top_terms: int = 200) -> DataFrame:
    """For each source, rank the other sources and its overrepresented terms by divergence.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    With add-one smoothed shares p for the source and q for the reference, a term contributes
    (p - q)^2 / q, rounded down. In part 'pair' the items are all other sources of the language, and
    the value is the sum over the language's terms, or 0 if it has none. In part 'term' the items
    are the first ``top_terms`` terms that occur in the source and have a larger share there than in
    the language as a whole.

    ``rank`` starts at 1 per source and part, ordered by descending value with ties broken by the
    item's byte order. A source without terms still gets its 'pair' rows. Empty input produces an
    empty result.
    """
    totals = _totals(terms)
    hot_keys = find_hot_keys(totals, _GROUP, "terms")
    shares = lookup_join(
        terms.counts, totals, _GROUP, "inner", row_id=["term"], hot=hot_keys
    ).withColumns(
        {
            "p": expr(_smoothed_share_sql("uses", "total")),
            "q": expr(_smoothed_share_sql("lang_uses", "lang_total")),
        }
    )
    divergence_sql = f"{_chi_square_term_sql('p', 'q')} AS value"
    ranked_terms = _rank_values(
        shares.filter("p > q").selectExpr(*_GROUP, "term AS item", divergence_sql),
        "term",
    )
    ranked_pairs = _rank_values(_pair_distances(shares, totals), "pair")
    return ranked_pairs.union(ranked_terms.filter(col("rank") <= top_terms))
