"""Comparing, trimming and relabelling text."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, expr, lit, nullif, rlike, when

from tallyhouse.functions.constants import sql_string_literal

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
# Latin, Greek and Cyrillic letters, then their extended forms.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def _base_letter(letter: str) -> str:
    """Strip a letter's accents, including strokes that do not decompose, as in 'ø'."""
    latin_match = re.match(
        r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(letter, "")
    )
    if latin_match:
        return latin_match.group(1).lower()
    return unicodedata.normalize("NFD", letter.casefold()).rstrip(_COMBINING_ACCENTS)


@cache
def _build_accent_translation() -> tuple[str, str]:
    letters = [
        chr(code) for block in _ACCENTED_BLOCKS for code in block if chr(code).islower()
    ]
    base_by_letter = {
        letter: base
        for letter in letters
        if len(base := _base_letter(letter)) == 1 and base != letter
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())


def _fold_sql(text: str, keep_length: bool = False) -> str:
    """Build the SQL for ``fold_case_and_accents``. ``keep_length`` maps code points one-to-one."""
    accented, unaccented = _build_accent_translation()
    if keep_length:
        # U+0130 is the only letter that expands to multiple code points when lowercased.
        lower = f"lower(replace({text}, 'İ', 'I'))"
    else:
        # Characters without a counterpart in ``unaccented`` are deleted.
        lower = f"replace(lower({text}), 'ß', 'ss')"
        accented = accented + _COMBINING_ACCENTS
    is_ascii = f"octet_length({text}) = length({text})"
    return f"if({is_ascii}, lower({text}), translate({lower}, '{accented}', '{unaccented}'))"


def fold_case_and_accents(text: str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    ``text`` is a column name or SQL expression. Whitespace is significant. The key is a plain
    string, so unlike a collated column it uses fast binary hashing and sorting, works with ``LIKE``
    and can be used as a streaming state key.
    """
    return expr(_fold_sql(text))


def equals_normalized(text: str, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case and accents."""
    return expr(f"{_fold_sql(text)} = {_fold_sql(sql_string_literal(value))}")


def like_normalized(text: str, pattern: str) -> Column:
    """Check whether the text matches a SQL ``LIKE`` pattern, ignoring case and accents."""
    keep_length = "_" in pattern
    operands = (
        _fold_sql(operand, keep_length)
        for operand in (text, sql_string_literal(pattern))
    )
    return expr(" LIKE ".join(operands))


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip_white_space(text))


def label_by_stem(text: Column | str, stems: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label, in mapping order, with a stem that occurs in the text, or null."""
    patterns = {
        label: "|".join(map(re.escape, words)) for label, words in stems.items()
    }
    return coalesce(
        *(when(rlike(text, lit(pattern)), label) for label, pattern in patterns.items())
    )
