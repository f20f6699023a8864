"""Literal expressions. Small lists and mappings are inlined in the query plan to avoid a join."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Braces are escaped to prevent variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def typed_literal(value: Mapping | Sequence, data_type: str) -> Column:
    """Convert a list or string-keyed mapping to a single literal of the given SQL type."""
    return expr(
        f"from_json({sql_string_literal(json.dumps(value))}, {sql_string_literal(data_type)})"
    )


def look_up(
    key: Column | str, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up a string key by exact match. Missing and null keys return null."""
    return try_element_at(typed_literal(mapping, f"map<string,{value_type}>"), key)
