"""Convert raw documents to token ids for training: ``python corpus_pipeline.py SOURCE OUTPUT``.

Every stage takes a session, the previous stage's output, and the source directory, which also
contains ``labels`` and ``benchmark``. All but the last return the columns of ``documents`` and drop
any others. Null and empty texts pass through and produce no ids, other nulls are preserved, texts
are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm import bpe, decontamination, jaccard, line_chunks, toxicity
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.tasks import materialize
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.session import build_session
from tallyhouse.sources.stored import publish

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.5 or more.

    Duplicate rows are all kept or all dropped.
    """
    docs = docs.select(COLUMNS)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, source_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus, and drop documents left blank by it.

    Documents are ordered by id. Duplicate rows tie, so they get the same result.
    """
    has_removed_lines = col("removed_lines") > 0
    return (
        line_chunks.remove_repeated_lines(docs.select(COLUMNS))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates: the document with the smallest id."""
    return jaccard.drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item.

    Duplicate rows are all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, source_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(COLUMNS), benchmark)


def tokenize_documents(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``.

    Duplicate rows are preserved.
    """
    vocabulary = Vocabulary.read()
    encoded = bpe.encode_documents(docs, vocabulary)
    with_token_counts = encoded.withColumn("n_tokens", size("ids").cast("bigint"))
    return bpe.with_decoded_text(with_token_counts, vocabulary)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and store its result as the table ``training_tokens``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder in which to store the table")
    args = parser.parse_args(argv)
    publish(run(build_session(), args.source), args.output, "training_tokens")


if __name__ == "__main__":
    main()
