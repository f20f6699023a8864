"""Brute-force reference implementations of the corpus operators.

Documents are passed as lists of (doc_id, text).
"""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words: list[str], ngram_size: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - ngram_size + 1, 1)) if words else []
    return {tuple(words[start : start + ngram_size]) for start in starts}


def compute_baseline_scores(training_documents, documents) -> dict:
    """Return doc_id -> (token count, known token count, training token count, log10 probability)."""
    counts = Counter(
        token
        for _, text in training_documents
        for token in [*tokenize_on_whitespace(text), None]
    )
    total = counts.total()
    result = {}
    for doc_id, text in documents:
        frequencies = [counts[token] for token in [*tokenize_on_whitespace(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        result[doc_id] = (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            total,
            score,
        )
    return result


def remove_duplicate_spans(documents, min_length: int, keep_first: bool) -> dict:
    """Remove repeated byte spans and return doc_id -> (removed spans, remaining bytes)."""
    texts = {doc_id: (text or "").encode() for doc_id, text in documents}
    removal_masks = {doc_id: bytearray(len(data)) for doc_id, data in texts.items()}
    first_positions = {}
    for doc_id, data in sorted(texts.items()):
        for start in range(len(data) - min_length + 1):
            position = doc_id, start
            first_position = first_positions.setdefault(
                data[start : start + min_length], position
            )
            if first_position != position:
                for span_doc_id, offset in (
                    [position] if keep_first else [position, first_position]
                ):
                    removal_masks[span_doc_id][offset : offset + min_length] = (
                        b"x" * min_length
                    )
    return {
        doc_id: (
            [match.span() for match in re.finditer(b"x+", mask)],
            bytes(
                byte for byte, is_removed in zip(texts[doc_id], mask) if not is_removed
            ),
        )
        for doc_id, mask in removal_masks.items()
    }


def measure_contamination(documents, benchmark, ngram_size: int) -> dict:
    """Return doc_id -> (word count, matched word count, sorted IDs of matched benchmark items)."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in windows(tokenize_alphanumeric(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in documents:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return result


def find_connected_components(ids, edges) -> dict:
    """Return node ID -> (degree, smallest ID in its connected component)."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(ids):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in ids}


def cluster_by_jaccard(documents, threshold: float = 0.8) -> dict:
    shingle_sets = {
        doc_id: windows(tokenize_on_whitespace(text), 5) for doc_id, text in documents
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), count in intersection_sizes.items()
        if count / (len(shingle_sets[left]) + len(shingle_sets[right]) - count)
        >= threshold
    ]
    return find_connected_components(shingle_sets, edges)


def cluster_by_cosine(rows, threshold: float = 0.93) -> dict:
    """Cluster (vec_id, vector, label) rows by cosine similarity per label. Assumes valid vectors."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels == labels[:, None]), 1
    )
    return find_connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + index % 2)) for index, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (PII type, start, end) for each pattern-based PII match, sorted by start offset."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for pii_type, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 12 <= len(digits) <= 19
                    and _passes_luhn(digits)
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])
