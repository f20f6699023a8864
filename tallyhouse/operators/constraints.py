"""Validate rows against table constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join, materialize_if_large

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Constraints:
    """Maximum string lengths in characters, non-nullable columns, and an optional unique key."""

    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: Sequence[str] = ()
    unique: str | None = None

    def column_definitions(self, schema: StructType) -> str:
        """Return the column DDL for ``CREATE TABLE``, with length-limited strings as ``VARCHAR``."""
        types = {column.name: column.dataType.simpleString() for column in schema}
        types.update(
            {name: f"varchar({limit})" for name, limit in self.max_lengths.items()}
        )
        return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add ``reject_reason`` with the first constraint each row violates, or null if it is valid.

    In order of precedence, the reason is the name of a column that is too long,
    ``missing_<column>`` or ``duplicate_<column>``. Rows are unordered, so all rows that share a
    unique key are rejected.
    """
    violations = {
        name: f"length(`{name}`) > {limit}"
        for name, limit in constraints.max_lengths.items()
    }
    violations.update(
        {f"missing_{name}": f"`{name}` IS NULL" for name in constraints.required}
    )
    if constraints.unique:
        counts_df = df.groupBy(constraints.unique).agg(expr("count(*) AS _copies"))
        df = lookup_join(
            df,
            materialize_if_large(counts_df.filter("_copies > 1")),
            [constraints.unique],
        )
        violations[f"duplicate_{constraints.unique}"] = "_copies > 1"
    reasons = [
        when(expr(condition), reason) for reason, condition in violations.items()
    ]
    first_reason = coalesce(*reasons, lit(None).cast("string"))
    return df.withColumn(REJECT_REASON, first_reason).drop("_copies")
