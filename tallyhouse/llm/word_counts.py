"""Exact corpus word counts and the add-one smoothed unigram baseline derived from them.

Frequent words are looked up map-side in the scoring task and only rare words are joined, so the
join handles a small fraction of all words. Hot words that are too long for the lookup are salted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    log10,
    octet_length,
)

from tallyhouse.llm.arrays import list_array, list_sums, parent_indices, run_offsets
from tallyhouse.llm.tasks import Columns, map_batches, materialize
from tallyhouse.llm.words import WHITE_SPACE, Words, split_words
from tallyhouse.operators.joins import find_hot_keys, lookup_join

PARTIAL_BASELINE_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double,
    rare array<struct<word: string, uses: int>>"""

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# A word is frequent if it fits the byte limit and exceeds 1 / _MAX_FREQUENT_WORDS of all tokens.
_MAX_FREQUENT_WORDS = 1 << 20
_MAX_FREQUENT_BYTES = 24


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count``, with the total token count and vocabulary size."""

    table: DataFrame
    tokens: int
    distinct: int

    def frequent(self) -> pa.Table:
        """Collect the frequent words and their counts into an Arrow table of bounded size."""
        is_frequent = col("count") > self.tokens / _MAX_FREQUENT_WORDS
        is_short = octet_length("word") <= _MAX_FREQUENT_BYTES
        return self.table.filter(is_frequent & is_short).toArrow().combine_chunks()


def _count_batch_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], WHITE_SPACE)
    counts = np.append(np.bincount(words.codes), len(batch))
    return pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]), counts


def count_words(texts_df: DataFrame) -> WordCounts:
    """Count the words in every non-null ``text``, plus one ``END_TOKEN`` per text."""
    partial_counts_df = map_batches(
        texts_df.select("text"), _count_batch_words, "word string, count bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts_df.agg(F.sum("count"), count("*")).first()
    return WordCounts(counts_df, total_tokens or 0, vocab_size)


def partial_baseline(frequent_words: pa.Table, words: Words) -> Columns:
    """Return each text's frequent-token sums and rare tokens, as ``PARTIAL_BASELINE_SCHEMA``."""
    tokens = pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    offsets = words.offsets + np.arange(len(words.offsets))
    counts = (
        frequent_words["count"]
        .take(pc.index_in(tokens, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[codes]

    packed_codes = np.sort(
        parent_indices(np.diff(offsets))[is_rare] << 32 | codes[is_rare]
    )
    run_bounds = run_offsets(packed_codes)
    packed_codes = packed_codes[run_bounds[:-1]]
    rare_words = pa.StructArray.from_arrays(
        [tokens.take(packed_codes & 0xFFFFFFFF), np.diff(run_bounds).astype(np.int32)],
        ["word", "uses"],
    )
    return (
        np.diff(offsets),
        list_sums(~is_rare, offsets),
        list_sums(np.log10(counts + 1)[codes], offsets),
        list_array(
            rare_words, np.searchsorted(packed_codes >> 32, np.arange(len(offsets)))
        ),
    )


def with_baseline(partial_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Finalize the baseline for materialized ``PARTIAL_BASELINE_SCHEMA`` rows keyed by ``row``.

    The result has ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability
    ``base_score``.
    """
    long_words_df = counts.table.filter(octet_length("word") > _MAX_FREQUENT_BYTES)
    hot_keys_df = find_hot_keys(long_words_df, ["word"], "count")
    rare_words_df = partial_df.select("row", inline("rare"))
    rare_totals_df = (
        lookup_join(
            rare_words_df,
            counts.table,
            ["word"],
            "inner",
            row_id=["row"],
            hot=hot_keys_df,
            may_broadcast=False,
        )
        .groupBy("row")
        .agg(
            expr("sum(uses) AS rare_known"),
            expr("sum(uses * log10(count + 1)) AS rare_logs"),
        )
    )
    log_count_sum = col("log_counts") + coalesce("rare_logs", lit(0))
    log_denominator = log10(lit(counts.tokens + counts.distinct + 1))
    baseline_columns = {
        "n_known": col("n_known") + coalesce("rare_known", lit(0)),
        "train_tokens": lit(counts.tokens).cast("bigint"),
        "base_score": log_count_sum - col("n_tokens") * log_denominator,
    }
    joined_df = partial_df.join(rare_totals_df, "row", "left").withColumns(
        baseline_columns
    )
    return joined_df.drop("row", "log_counts", "rare", "rare_known", "rare_logs")
