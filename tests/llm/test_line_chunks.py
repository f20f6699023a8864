"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import jobs, line_chunks
from tests.llm.support import index_by_id, make_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples


def _generate_lines(start_seed: int, count: int) -> str:
    return "\n".join(
        generate_text(seed, 4) for seed in range(start_seed, start_seed + count)
    )


def _collect_chunks_by_doc(documents_df) -> dict[int, list[str]]:
    chunks = defaultdict(list)
    chunks_df = line_chunks.with_span_content(
        line_chunks.line_chunks(documents_df), documents_df
    )
    for doc_id, _, chunk in collect_sorted_tuples(
        chunks_df, "key.id", "first_line", "content"
    ):
        chunks[doc_id].append(chunk)
    return chunks


def _deduplicate_brute_force(texts) -> dict[int, tuple[str]]:
    """Remove every previously seen span of two non-blank lines by brute force."""
    first_occurrences, deduplicated = {}, {}
    for doc_id, text in sorted(texts):
        lines, removed_indices = text.split("\n"), set()
        for start, end in pairwise(i for i, line in enumerate(lines) if line.strip()):
            first_seen = first_occurrences.setdefault(
                tuple(lines[start : end + 1]), (doc_id, start)
            )
            if first_seen != (doc_id, start):
                removed_indices.update(
                    range(start + (first_seen == (doc_id, start - 1)), end + 1)
                )
        deduplicated[doc_id] = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices),
        )
    return deduplicated


def test_variable_length_chunks_cover_text_and_are_shift_resistant(spark):
    passage = _generate_lines(0, 300)
    texts = [
        passage,
        *(f"{_generate_lines(1000 * shift, shift)}\n{passage}" for shift in (1, 2, 3)),
    ]
    input_df = make_documents_df(spark, enumerate(texts))
    chunks = _collect_chunks_by_doc(input_df)
    assert len(chunks[0]) > 60 and len({chunk.count("\n") for chunk in chunks[0]}) > 6
    for doc_id, text in enumerate(texts):
        first, *rest = chunks[doc_id]
        assert "\n".join([first, *(chunk.partition("\n")[2] for chunk in rest)]) == text
        assert set(chunks[0][1:]) <= set(chunks[doc_id])
    deduplicated_df = line_chunks.remove_repeated_lines(
        input_df, whole_chunks_only=True
    )
    original, *shifted = collect_sorted_tuples(
        deduplicated_df, "doc_id", "removed_lines"
    )
    assert original == (0, 0) and all(280 < removed <= 300 for _, removed in shifted)


def test_short_duplicate_passages_are_fully_removed_regardless_of_context(spark):
    texts, expected = {}, {}
    for case, size in enumerate([2, 3, 4, 5, 6] * 10):
        passage = _generate_lines(100 * case, size)
        for copy in range(3):
            doc_id = 3 * case + copy
            prefix, suffix = (
                _generate_lines(100 * case + 10 * copy + offset, 1 + copy)
                for offset in (10, 15)
            )
            texts[doc_id] = f"{prefix}\n{passage}\n{suffix}"
            expected[doc_id] = (
                (f"{prefix}\n{suffix}", size) if copy else (texts[doc_id], 0)
            )
    result_df = line_chunks.remove_repeated_lines(
        make_documents_df(spark, texts.items())
    )
    assert index_by_id(result_df, "text", "removed_lines") == expected


def test_handles_blank_lines_and_overlapping_duplicates(spark):
    cases = [
        ("a\n\n\n\n\nb", "a\n\n\n\n\nb", 0),
        ("a\n\n\n\n\nb", "", 6),
        ("c\n\n\n\nd", "c\n\n\n\nd", 0),
        ("x\nx\nx\nx\nx", "x\nx", 3),
        ("p\nq\np\nq\np\nq", "p\nq", 4),
        ("p\nq\nown\nx\nx", "own", 4),
        ("e\np\nf", "e\np\nf", 0),
        *((f"{name}() {{\n}}\n\n{name}",) * 2 + (0,) for name in "gh"),
        *(
            (f"{title}\n\nSummary\n\n{title}!",) * 2 + (0,)
            for title in ("One tale", "Another")
        ),
    ]
    input_df = make_documents_df(spark, enumerate(case[0] for case in cases))
    actual = index_by_id(
        line_chunks.remove_repeated_lines(input_df), "text", "removed_lines"
    )
    assert actual == dict(enumerate(case[1:] for case in cases))


def test_job_keeps_first_occurrence_of_each_chunk_without_python_udfs(
    spark, sample, sample_texts
):
    result_df = jobs.deduplicated_lines(spark, sample)
    assert index_by_id(result_df, "text") == _deduplicate_brute_force(sample_texts)
    assert not result_df.where("removed_lines > 0").isEmpty()
    for df in (result_df, line_chunks.line_chunks(result_df)):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def test_hash_collisions_are_resolved_by_comparing_content(
    spark, as_if_large, monkeypatch
):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_xxhash64(*cols) % 3)
    texts = [(doc_id, _generate_lines(3 * doc_id % 20, 12)) for doc_id in range(30)]
    input_df = make_documents_df(spark, texts)
    expected = _deduplicate_brute_force(texts)
    assert index_by_id(line_chunks.remove_repeated_lines(input_df), "text") == expected


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = _generate_lines(0, 30_000)
    unchanged = [
        (None, "x\ny"),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "\n \n"),
    ]
    unchanged += [
        (6, "\n \n"),
        (7, "a\r\nb\n"),
        (7, "a\r\nb\n"),
        (7, "c\nd"),
        (8, long_text),
    ]
    input_df = make_documents_df(
        spark, [*unchanged, (9, long_text), (10, "x\ny"), (10, "x\ny")]
    )
    result_df = line_chunks.remove_repeated_lines(input_df)
    assert result_df.columns == input_df.columns
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines", "key"
    ) == [
        *((*row, 0, "extra") for row in unchanged),
        (9, "", 30_000, "extra"),
        *[(10, "", 2, "extra")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert line_chunks.remove_repeated_lines(make_documents_df(spark, [])).count() == 0
