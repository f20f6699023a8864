"""Join fact tables to the user dimension and filter star schema tables by user."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import filter_by_values, lookup_join
from tallyhouse.operators.pruning import IdFilter
from tallyhouse.sources.buckets import by_halves, is_bucketed
from tallyhouse.sources.tables import read_table, read_tables


def read_facts_and_users(
    spark: SparkSession, source: str, fact_table: str, how: str
) -> list[DataFrame]:
    """Return ``[facts, users]``, or ``[joined]`` via a bucketed join if the source is bucketed."""
    table_names = (fact_table, "dim_users")
    join_keys = ["user_id"]
    if not is_bucketed(spark, source, fact_table):
        return read_tables(spark, source, *table_names)

    def join_bucketed(facts: DataFrame, users: DataFrame) -> DataFrame:
        return facts.join(users.hint("merge"), join_keys, how)

    def join_skewed(facts: DataFrame, users: DataFrame) -> DataFrame:
        return lookup_join(facts, users, join_keys, how, row_id=facts.columns[:1])

    return [by_halves(spark, source, table_names, join_bucketed, join_skewed)]


@dataclass(frozen=True)
class StarSchema:
    """A source's fitness tables, filtered to users matching both ``user_ids`` and ``user_names``.

    A filter set to ``None`` matches all users. Names match exactly and select every user with
    that name.
    """

    spark: SparkSession
    source: str
    user_ids: Sequence[int] | None = None
    user_names: Sequence[str] | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table filtered to the selected users. Reference tables are not filtered."""
        return self.narrow(read_table(self.spark, self.source, name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Call ``table`` for each name."""
        return [self.table(name) for name in names]

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the selected users by ``user_id``, falling back to ``session_id``."""
        if "user_id" in df.columns:
            df = filter_by_values(df, "user_id", self.user_ids)
            return df if self.user_names is None else self._named_users.narrow(df)
        is_unfiltered = self.user_ids is None and self.user_names is None
        if "session_id" in df.columns and not is_unfiltered:
            return self._sessions.narrow(df)
        return df

    @cached_property
    def _named_users(self) -> IdFilter:
        users = read_table(self.spark, self.source, "dim_users")
        return IdFilter(
            filter_by_values(users, "user_name", self.user_names), "user_id"
        )

    @cached_property
    def _sessions(self) -> IdFilter:
        return IdFilter(self.table("fact_workout_sessions"), "session_id")
