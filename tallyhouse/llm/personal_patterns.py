"""Regex patterns that detect PII by its format or by preceding context cues."""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# BASE_KINDS are detected by format alone. KINDS lists all kinds in tie-break order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "person", "secret")

# _EMAIL and _IP consume the whole leading run even when the rest fails, which keeps matching linear
# in time. A match only counts if the capture group matched too.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9]((?:[ -]?[0-9])+)")
_PHONE = re.compile(r"\+([0-9][ ().0-9-]+[0-9])")

# Titles and phrases that precede a name, and config keys that hold a credential.
_NAME_CUES = "Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|[Mm]y name is"
_SECRET_CUES = "token|secret|password|passwd|api[_-]?key"
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_PERSON = re.compile(
    rf"(?<!\w)(?:{_NAME_CUES})\.? ({_NAME}(?:[ -]{_NAME}){{0,2}})(?!\w)"
)
_FULL_NAME = re.compile(rf"(?<!\w)({_NAME}) (?=({_NAME})(?!\w))")
_SECRET = re.compile(
    rf"""(?i)(?:{_SECRET_CUES})["']? ?[=:] ?["']?([a-z0-9][\w+/-]{{7,}})"""
)

# A line without any of these cannot match, so most lines skip the full patterns.
_PREFILTER = re.compile(r"[0-9@=:]|M[rsxml]|Dr|Prof|Herr|Frau|Sr|name is")


class Span(NamedTuple):
    """A code point range ``[start, end)``. A ``kind`` of ``None`` marks known non-PII."""

    start: int
    end: int
    kind: str | None


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(match: str) -> bool:
    digits = _digits(match)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Each rule is (kind, pattern, allowed digit counts or None, validator).
_PATTERN_RULES = (
    ("email", _EMAIL, None, bool),
    ("ip", _IP, None, _is_ip),
    ("card", _CARD, range(12, 20), _passes_luhn),
    ("phone", _PHONE, range(9, 16), bool),
)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER.search(text, end):
        end = text.find("\n", match.start()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _find_names_matching_emails(text: str, spans: list[Span]) -> Iterator[Span]:
    """Yield two-word names that appear, in either order, in an e-mail local part in the same text."""
    local_parts = (
        text[start:end].partition("@")[0]
        for start, end, kind in spans
        if kind == "email"
    )
    word_lists = (
        re.findall("[a-z]+", local_part.lower()) for local_part in local_parts
    )
    name_pairs = {frozenset(pair) for words in word_lists for pair in pairwise(words)}
    for match in _FULL_NAME.finditer(text) if name_pairs else ():
        if frozenset(map(str.lower, match.groups())) in name_pairs:
            yield Span(match.start(), match.end(2), "person")


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost, non-overlapping matches. Different kinds may overlap.

    Matches with the wrong digit count are dropped. Those that fail validation (IP octets up to 255,
    Luhn checksum) are returned as non-PII spans. Substrings are not retried in either case.
    """
    spans = []
    for line_bounds in _find_candidate_lines(text):
        for kind, pattern, digit_counts, is_valid in _PATTERN_RULES:
            spans += [
                Span(*match.span(), kind if is_valid(match[0]) else None)
                for match in pattern.finditer(text, *line_bounds)
                if match.lastindex
                and (digit_counts is None or len(_digits(match[0])) in digit_counts)
            ]
        for kind, pattern in (("person", _PERSON), ("secret", _SECRET)):
            spans += [
                Span(*match.span(1), kind)
                for match in pattern.finditer(text, *line_bounds)
            ]
    return list(dict.fromkeys([*spans, *_find_names_matching_emails(text, spans)]))
