"""Corpus jobs, each of which applies one operator to a full table in a source directory.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text). When an
operator's output is as large as the corpus, its job reports digests so that runs can be compared.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallyhouse.llm import (
    alignment,
    bpe,
    decontamination,
    divergence,
    embeddings,
    jaccard,
    language_model,
    line_chunks,
    main_text,
    neighbours,
    personal_data,
    repeats,
    toxicity,
)
from tallyhouse.llm.attention import NetworkConfig
from tallyhouse.llm.corpus import in_fold, read_corpus_table
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.personal_patterns import BASE_KINDS
from tallyhouse.llm.pieces import PieceVocabulary
from tallyhouse.llm.vocabulary import Vocabulary


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def language_model_scores(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str | None = None,
    width: int = NetworkConfig.width,
    window: int = NetworkConfig.window,
    stride: int = NetworkConfig.stride,
    embedded: int = NetworkConfig.embedded,
    branches: int = NetworkConfig.branches,
    shared: int = NetworkConfig.shared,
) -> DataFrame:
    """Compute each document's log10 probability with a model trained on 6/7 of the corpus.

    See ``attention.NetworkConfig`` for the model size parameters.
    """
    documents = read_corpus_table(spark, source, "documents")
    held_out = in_fold(2, 7)
    training_documents = documents.filter(~held_out)
    config = NetworkConfig(width, window, stride, embedded, branches, shared)
    model = language_model.train_language_model(
        training_documents, Vocabulary.read(tokenizer), config
    )
    scores = language_model.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 1/5 of the corpus from training."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, source, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, source, "pages")
    texts = main_text.extract_main_text(pages, main_text.train_token_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each text the runs of lines that already occur earlier in the corpus."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_lines(documents)


def embedding_duplicates(
    spark: SparkSession, source: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate vectors within each label and mark one per cluster to keep."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return embeddings.near_duplicate_vectors(vectors, threshold)


def repeated_substrings(
    spark: SparkSession, source: str, *, length: int = 200, keep_first: bool = False
) -> DataFrame:
    """Measure how much of each document is covered by byte strings repeated in the corpus."""
    documents = read_corpus_table(spark, source, "documents")
    return repeats.remove_repeats(documents, length, keep_first=keep_first).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, source: str, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report each document's benchmark overlap as a matched word count and a digest of item ids."""
    tables = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.contamination(*tables, window=window, slop=slop).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans as a ``kind:start:end`` list, with counts by kind."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")

    documents = read_corpus_table(spark, source, "documents")
    base_spans = F.filter("spans", lambda span: span.is_base)
    model = personal_data.train_tagger(documents)
    return personal_data.find_personal_data(documents, model).select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""

    @arrow_udf("string")
    def ids_sha256(token_id_lists: pa.Array) -> pa.Array:
        encodings = token_id_lists.to_numpy(zero_copy_only=False)
        digests = [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encodings]
        return pa.array(digests, pa.string())

    vocabulary = Vocabulary.read(tokenizer)
    encoded = bpe.encode_documents(
        read_corpus_table(spark, source, "documents"), vocabulary
    )
    return bpe.with_decoded_text(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def near_duplicate_classes(
    spark: SparkSession, source: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    documents = read_corpus_table(spark, source, "documents")
    return jaccard.jaccard_join(documents, SimilarityConfig(threshold))


def nearest_neighbours(
    spark: SparkSession, source: str, *, count: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the nearest other vectors for each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return neighbours.search(vectors, col("vec_id") % query_every == 0, count)


def source_divergence(
    spark: SparkSession, source: str, *, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Report each source's distance from others in its language, and its overrepresented terms."""
    documents = read_corpus_table(spark, source, "documents")
    return divergence.audit_sources(
        divergence.count_terms(documents, min_documents), top_terms
    )


def token_alignment(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how common the alignments are."""
    tokenizers = alignment.TokenizerPair(
        Vocabulary.read(tokenizer), PieceVocabulary.read(pieces)
    )
    aligned = alignment.align_documents(
        read_corpus_table(spark, source, "documents"), tokenizers
    )
    digest = when(col("n_groups") > 0, _sha256("groups")).otherwise("")
    with_digest = aligned.withColumn("groups_sha256", digest).drop("groups")
    with_support = alignment.with_link_support(with_digest)
    return with_support.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")
