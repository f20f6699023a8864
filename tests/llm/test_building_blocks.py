"""Test word splitting, hashing, grouped tasks, sampling and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays, linking, tasks
from tallyhouse.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, SpanHasher, split_words
from tallyhouse.session import session_settings
from tests.llm import brute_force
from tests.support import collect_sorted_tuples

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.text("aZ9 \t\n\v\x00\x1f_É 😀"), min_size=2))
def test_split_words_matches_regex_reference(texts):
    reference_tokenizers = {
        WHITE_SPACE: brute_force.tokenize_on_whitespace,
        NON_ALPHANUMERIC: brute_force.tokenize_alphanumeric,
    }
    for separators, tokenize in reference_tokenizers.items():
        words = split_words(pa.array(texts)[1:], separators)
        actual = arrays.list_array(words.distinct.take(words.codes), words.offsets)
        assert actual.to_pylist() == [tokenize(text) for text in texts[1:]]


def test_span_hashes_match_iff_contents_match():
    data = b"abcab\0\0abcabba"
    starts, ends = np.triu_indices(len(data) + 1)
    hashes = SpanHasher(np.frombuffer(data, np.uint8))(starts, ends)
    contents = [data[start:end] for start, end in zip(starts, ends)]
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


def test_merges_nested_and_adjacent_spans():
    starts, ends = arrays.merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid UTF-8 byte (0xFF) is synthetic test data.
    df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    result_df = tasks.map_batches(
        df, lambda batch: [batch["text"].to_pylist()], "text string"
    )
    assert collect_sorted_tuples(result_df) == [("a\N{REPLACEMENT CHARACTER}b",)]


def test_groups_are_not_split_across_arrow_batches(spark):
    df = spark.range(500).selectExpr("int(sqrt(id)) AS team")

    def compute_group_sizes(batch, offsets):
        yield batch["team"].take(offsets[:-1]), np.diff(offsets)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_tuples(
            tasks.map_groups(
                df, ["team"], compute_group_sizes, "team int, count bigint"
            )
        )
    assert actual == collect_sorted_tuples(df.groupBy("team").count())


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        tasks.bounded_sample(
            spark.range(5000, numPartitions=num_partitions), 100, "id"
        ).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
    assert tasks.bounded_sample(spark.range(30), 100, "id").count() == 30


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, as_if_large
):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "key int, root int"
    )
    roots = [
        (node, root)
        for node, (_, root) in brute_force.find_connected_components(
            nodes, edges
        ).items()
    ]
    expected = sorted((node, root) for node, root in roots if node != root)
    assert collect_sorted_tuples(linking.connected_components(edges_df)) == expected
