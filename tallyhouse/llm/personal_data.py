"""PII detection and masking with regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are passed to the CRF as observed labels. The CRF labels the remaining tokens from
their shape, their neighbours and their other mentions in the document, so a name introduced once
is detected wherever it recurs, as is a number repeated in a different format.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import lengths_to_offsets, batch_slices, run_offsets
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.personal_patterns import BASE_KINDS, KINDS, Span, pattern_spans
from tallyhouse.llm.skip_chain import UNOBSERVED, Graph, SkipChain
from tallyhouse.llm.tasks import Columns, bounded_sample, map_texts
from tallyhouse.llm.words import SpanHasher, mix_hashes, terminated_bytes, true_runs

_LABELS = (None, *KINDS)
_RESULT_SCHEMA = """doc_id bigint, masked string,
    spans array<struct<kind: string, start: int, end: int, is_base: boolean>>"""
_TAG_BATCH_BYTES = 1 << 17
_TRAIN_BATCH_BYTES = 1 << 15

# Character class bit flags. A token's shape combines its bytes' classes with an initial-capital flag.
_LOWER, _UPPER, _DIGIT, _AT, _DOT, _JOINER, _STARTS_UPPER = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_CHAR_CLASS_MEMBERS = {
    _LOWER: [*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)],
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _AT: b"@",
    _DOT: b".",
    _JOINER: b"_%+-",
}
_CHAR_CLASS_TABLE = bytes(
    sum(bit for bit, members in _CHAR_CLASS_MEMBERS.items() if code in members)
    for code in range(256)
)
_NOT_ALPHANUMERIC = bytes(
    code for code in range(256) if not _CHAR_CLASS_TABLE[code] & _ALPHANUMERIC
)
_SHAPES = 2 * _STARTS_UPPER
_FEATURE_BITS = 17

# Names whose capitalized form is more often a date or the first word of a sentence.
_AMBIGUOUS_NAMES = (
    "March April May June August Will Can Do He So Long Best Good Young Mark Page"
)


class _Tokens:
    """A tokenized batch of texts. Tokens are alphanumeric runs linked by single joiner characters."""

    def __init__(self, texts: pa.Array):
        data, text_starts = terminated_bytes(texts)
        classes = np.frombuffer(bytearray(data).translate(_CHAR_CLASS_TABLE), np.uint8)
        # In UTF-8, C3 80 to C3 9E are accented capitals, and E2 80 prefixes dashes and quotes.
        classes[:-1][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] = _UPPER
        punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        classes[punct_starts[:, None] + np.arange(3)] = 0
        is_alnum = classes & _ALPHANUMERIC > 0
        in_token = is_alnum.copy()
        in_token[1:-1] |= (classes[1:-1] > 0) & is_alnum[:-2] & is_alnum[2:]
        starts, ends = true_runs(in_token)

        self.sizes = ends - starts
        self.shapes = np.bitwise_or.reduceat(classes * in_token, starts)
        self.shapes[classes[starts] == _UPPER] |= _STARTS_UPPER
        self.before = data[starts - 1]
        self.after = data[ends]
        self.text = np.searchsorted(text_starts, starts, "right") - 1
        self.chained = (
            np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), starts)) == 0
        )

        # Normalize before hashing so that tokens match regardless of case and joiner characters.
        normalized = np.frombuffer(
            data.tobytes().lower().translate(None, _NOT_ALPHANUMERIC), np.uint8
        )
        is_retained = is_alnum.copy()
        is_retained[punct_starts[:, None] + np.arange(3)] = True
        normalized_offsets = lengths_to_offsets(is_retained)
        self.spelling = SpanHasher(normalized)(
            normalized_offsets[starts], normalized_offsets[ends]
        )

        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        self.starts = char_offsets[starts]
        self.ends = char_offsets[ends]
        self.text_starts = char_offsets[text_starts]

    def labels(self, spans: Sequence[Sequence[Span]], default: int) -> np.ndarray:
        """Label each token from the spans that overlap it. PII spans override non-PII spans."""
        labels = np.full(len(self.starts), default)
        for text_start, text_spans in zip(self.text_starts, spans):
            for start, end, kind in sorted(
                text_spans, key=lambda span: span.kind is not None
            ):
                first = np.searchsorted(self.ends, text_start + start, "right")
                labels[first : np.searchsorted(self.starts, text_start + end)] = (
                    _LABELS.index(kind)
                )
        return labels

    def features(self) -> np.ndarray:
        """Return one row of weight indices per feature template, with the spelling template last."""
        shape = self.shapes.astype(np.uint64)
        form = shape << 8 | np.minimum(self.sizes, 24).astype(np.uint64)
        prev_spelling, next_form = np.zeros((2, len(shape)), np.uint64)
        prev_spelling[1:] = self.spelling[:-1] * self.chained
        next_form[:-1] = form[1:] * self.chained
        delimiters = (shape << 8 | self.before) << 8 | self.after
        templates = (
            form,
            delimiters,
            form << 16 | next_form,
            prev_spelling + shape,
            self.spelling + shape,
        )
        hashed = [
            _SHAPES + (mix_hashes(template << 3 | template_id) >> (64 - _FEATURE_BITS))
            for template_id, template in enumerate(templates)
        ]
        return np.array([shape, *hashed], np.intp)

    def graph(self, observed: np.ndarray) -> Graph:
        """Build the CRF graph. Skip edges link matching tokens that are capitalized or have digits.

        Each group's hub is its first mention observed as PII, falling back to its first mention.
        """
        has_digits = (self.shapes & _DIGIT > 0) & (self.sizes >= 6)
        candidates = np.flatnonzero(
            has_digits | (self.shapes & _STARTS_UPPER > 0) & (self.sizes > 1)
        )
        entity_keys = self.spelling[candidates] + self.text[candidates].astype(
            np.uint64
        )
        order = np.lexsort([observed[candidates] <= 0, entity_keys])
        candidates = candidates[order]
        offsets = run_offsets(entity_keys[order])
        hubs = np.repeat(candidates[offsets[:-1]], np.diff(offsets))
        is_edge = candidates != hubs
        return Graph(
            self.features(), self.chained, candidates[is_edge], hubs[is_edge], observed
        )

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge adjacent tokens with the same PII label into spans, returning one list per text."""
        is_boundary = ~self.chained | (self.starts[1:] - self.ends[:-1] > 1)
        offsets = run_offsets(
            labels, np.append(0, np.cumsum(is_boundary))[: len(labels)]
        )
        is_pii = labels[offsets[:-1]] > 0
        spans = [[] for _ in self.text_starts[1:]]
        for first, last in zip(offsets[:-1][is_pii], offsets[1:][is_pii] - 1):
            text_start = self.text_starts[self.text[first]]
            bounds = int(self.starts[first] - text_start), int(
                self.ends[last] - text_start
            )
            spans[self.text[first]].append(Span(*bounds, _LABELS[labels[first]]))
        return spans


def prior_model() -> SkipChain:
    """Return the untrained CRF, which assumes PII is rare and repeated mentions share a label.

    For an ambiguous name, another mention labelled as a person only brings the odds to about even.
    """
    unary = np.zeros((_SHAPES + (1 << _FEATURE_BITS), len(_LABELS)), np.float32)
    unary[:_SHAPES, 1:] = -8
    *_, spelling_features = _Tokens(pa.array([_AMBIGUOUS_NAMES])).features()
    unary[spelling_features, _LABELS.index("person")] = -10
    label_mismatch = 1 - np.eye(len(_LABELS), dtype=np.float32)
    return SkipChain(unary, -0.5 * label_mismatch, -18 * label_mismatch)


def _build_training_examples(
    texts: pa.Array, spans: list[list[Span]] | None
) -> list[tuple[Graph, np.ndarray]]:
    """Build two examples: one unobserved, to learn entity features, and one with hubs observed."""
    tokens = _Tokens(texts)
    targets = tokens.labels(spans or map(pattern_spans, texts.to_pylist()), 0)
    graph = tokens.graph(targets)
    if spans is None:
        targets[graph.mentions] = targets[graph.hubs]
    unobserved = np.full(len(targets), UNOBSERVED)
    hubs_observed = unobserved.copy()
    hubs_observed[graph.hubs] = targets[graph.hubs]
    return [
        (replace(graph, observed=observed), targets)
        for observed in (unobserved, hubs_observed)
    ]


def train_tagger(
    documents: DataFrame,
    *,
    annotations: str | None = None,
    max_documents: int = 600,
    passes: int = 4,
) -> SkipChain:
    """Train the CRF on a hash-based sample of up to ``max_documents`` full texts.

    ``annotations`` names a column of spans (``start``, ``end``, ``kind``). If omitted, labels come
    from pattern matches and their other mentions. Empty input returns ``prior_model()``.
    """
    span_columns = [col(annotations).alias("spans")] if annotations else []
    texts = documents.select(text_or_empty().alias("text"), "doc_id", *span_columns)
    sample = bounded_sample(texts, max_documents, "doc_id", "text").toArrow()
    examples = []
    for chunk in batch_slices(
        [len(text) for text in sample["text"].to_pylist()], _TRAIN_BATCH_BYTES
    ):
        spans = None
        if annotations:
            spans = [
                [
                    Span(*(span[field] for field in Span._fields))
                    for span in text_spans or []
                ]
                for text_spans in sample["spans"][chunk].to_pylist()
            ]
        examples += _build_training_examples(
            sample["text"][chunk].combine_chunks(), spans
        )
    return prior_model().fitted(examples, passes)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _tag_batch(model: Broadcast, confidence: float, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    pattern_matches = [pattern_spans(text) for text in texts]
    tokens = _Tokens(batch["text"])
    observed = tokens.labels(pattern_matches, UNOBSERVED)
    beliefs = model.value.beliefs(tokens.graph(observed))
    kind_idx, token_idx = np.nonzero(
        (beliefs[1:] >= confidence) & (observed == UNOBSERVED)
    )
    labels = np.zeros(len(observed), int)
    labels[token_idx] = kind_idx + 1

    masked_texts, span_records = [], []
    for text, matched_spans, inferred_spans in zip(
        texts, pattern_matches, tokens.spans(labels)
    ):
        base_spans = {span for span in matched_spans if span.kind in BASE_KINDS}
        spans = [span for span in matched_spans if span.kind] + inferred_spans
        spans.sort(key=lambda span: (span.start, KINDS.index(span.kind)))
        masked_texts.append(_mask_spans(text, spans))
        span_records.append(
            [(span.kind, span.start, span.end, span in base_spans) for span in spans]
        )
    return batch["doc_id"], masked_texts, span_records


def find_personal_data(
    documents: DataFrame, model: SkipChain, confidence: float = 0.9
) -> DataFrame:
    """Detect and mask PII in the full text of each document.

    Returns ``doc_id``, the ``masked`` text and ``spans`` for every row. Spans have a ``kind`` and
    code point offsets ``start`` and ``end``, and are ordered by start and kind. ``is_base`` flags
    e-mail addresses, IP addresses, card and phone numbers matched by format. The CRF only adds
    spans, where its belief is at least ``confidence``. Overlapping spans are all listed, but
    masked as one.

    Null text is treated as empty and has no spans. Duplicate rows are preserved and other columns
    are ignored. Empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_texts(
        texts,
        partial(_tag_batch, broadcast_model, confidence),
        _RESULT_SCHEMA,
        _TAG_BATCH_BYTES,
    )
