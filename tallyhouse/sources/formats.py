"""Reader and writer options for the two table formats, Parquet and CSV.

The CSV dialect is UTF-8 with a header, comma delimiters and quotes escaped by doubling. Null is an
empty field and the empty string is ``""``, so tables round-trip without loss.
"""

from pyspark.sql.types import StringType, StructType

PARQUET = "parquet"
CSV = "csv"

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark always reads an empty field as null, and by default a quoted empty string too. A null marker
# that does not occur in real text (two Unicode noncharacters) keeps the two distinct.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"
# Cap the file size because each stored CSV file with string columns is read by a single task.
_CSV_ROWS_PER_FILE = "2000000"


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for the given format."""
    return (
        {**_CSV_DIALECT, "maxRecordsPerFile": _CSV_ROWS_PER_FILE}
        if file_format == CSV
        else {}
    )


def read_options(
    file_format: str, schema: StructType, line_breaks: bool
) -> dict[str, str]:
    """Return the reader options for the given format. Invalid headers, rows or values fail fast.

    A CSV file whose string fields may contain ``line_breaks`` cannot be split across tasks.
    """
    if file_format != CSV:
        return {}
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return {
        **_CSV_DIALECT,
        "multiLine": str(line_breaks and has_string_columns).lower(),
        # The parser must read every field to detect a record split by a line break.
        "columnPruning": "false",
        "nullValue": _UNUSED_NULL_MARKER,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
