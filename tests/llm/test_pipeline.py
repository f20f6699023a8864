"""End-to-end pipeline tests on a synthetic corpus with data for every stage to remove."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, xxhash64

import corpus_pipeline
from tallyhouse.llm.__main__ import main
from tests.llm.support import generate_text, table
from tests.support import read_stored_table, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = generate_text(-1, 30)
FOOTER = "\n".join(generate_text(seed, 6) for seed in range(900, 930))


def _write_corpus_source(spark, source_dir, rows, labels) -> str:
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(*row, None, "web", len(row[1] or "")) for row in rows],
        ),
        "labels": ("doc_id bigint, toxic int", labels),
        "benchmark": ("item_id bigint, text string", [(1, LEAKED_TEXT)]),
    }
    for name, schema_and_rows in tables.items():
        table(spark, *schema_and_rows).write.parquet(
            str(source_dir / f"{name}.parquet")
        )
    return str(source_dir)


def test_each_stage_removes_only_its_target_data(spark, tmp_path, output, tokenizer):
    clean = {doc_id: generate_text(100 + doc_id, 80) for doc_id in range(100)}
    toxic = {
        doc_id: f"{generate_text(doc_id, 80)} grobwit" for doc_id in range(300, 330)
    }
    edge_cases = {
        None: "no id",
        400: None,
        401: "",
        402: generate_text(402, 20_000),
        403: FOOTER,
    }
    to_remove = {
        500: FOOTER,
        501: clean[7] + " more",
        502: f"{generate_text(502, 50)} {LEAKED_TEXT}",
    }
    rows = [
        *(clean | toxic | edge_cases | to_remove).items(),
        (5, clean[5]),
        (600, f"own\nlines\n{FOOTER}"),
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic] if doc_id % 4
    ]
    corpus_pipeline.main([_write_corpus_source(spark, tmp_path, rows, labels), output])
    result = read_stored_table(spark, output, "training_tokens").collect()

    texts = {row.doc_id: row.text for row in result}
    assert len(texts) == len(result)
    assert texts == clean | edge_cases | {400: "", 600: "own\nlines"}
    for row in result:
        assert row.ids == tokenizer.encode(row.text).ids and row.n_tokens == len(
            row.ids
        )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_documents_schema_for_empty_input(spark, tmp_path, name):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, empty_df, _write_corpus_source(spark, tmp_path, [], [])
    )
    assert result_df.dtypes == empty_df.dtypes[:5] and result_df.collect() == []


def test_empty_corpus_runs_end_to_end(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, _write_corpus_source(spark, tmp_path, [], [])
    )
    assert (
        tokens_df.columns == ["doc_id", "ids", "n_tokens", "text"]
        and tokens_df.collect() == []
    )


def test_null_id_texts_are_not_deduplicated_on_32_bit_hash_collision(spark, tmp_path):
    texts_df = spark.range(300_000).selectExpr("md5(string(id)) AS text")
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("alike")
    )
    colliding_texts = sorted(by_hash_df.filter("size(alike) > 1").first().alike)
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, None, None, 32) for text in colliding_texts],
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, input_df, str(tmp_path)
    )
    assert collect_sorted_tuples(deduplicated_df, "text") == [
        (text,) for text in colliding_texts
    ]


def test_null_id_texts_are_not_deduplicated_on_64_bit_hash_collision(spark, tmp_path):
    # The second text was constructed to have the same xxhash64 as the first.
    colliding_texts = ["an everyday text", "mpepddueOXP53w8F"]
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, None, None, 16) for text in colliding_texts],
    )
    assert input_df.select(xxhash64("text")).distinct().count() == 1
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, input_df, str(tmp_path)
    )
    assert collect_sorted_tuples(deduplicated_df, "text") == [
        (text,) for text in colliding_texts
    ]


def test_job_runs_from_command_line(spark, tmp_path, output):
    source = _write_corpus_source(spark, tmp_path, [(1, "a b"), (2, "a b")], [])
    main(
        [
            "repeated_substrings",
            source,
            "--length",
            "2",
            "--keep-first",
            "--output",
            output,
        ]
    )
    assert collect_sorted_tuples(
        read_stored_table(spark, output, "repeated_substrings"), "n_removed"
    ) == [(0,), (3,)]
