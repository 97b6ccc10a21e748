"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# This many narrow rows produce a hash table of about 10 MB.
_BROADCAST_ROW_LIMIT = 100_000
# Size of a Spark row with a single bigint column.
_BYTES_PER_ID = 16


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``dimension`` using null-safe equality.

    Spark broadcasts the dimension if its estimated size is under the session's threshold, and
    otherwise splits a hot key across tasks. This skew handling requires the join to have its own
    shuffles, which a plain equi-join loses when an adjacent aggregation groups by the same keys.
    Null-safe join keys hash differently from grouping keys, so this join keeps its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def hint_shuffle_if_large(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` unless ``row_count`` is known to be small.

    Spark decides whether to broadcast from the compressed size of the source files, ignoring rows
    added by an explode. A DataFrame that grows with the input can be 50x that size as a hash table.
    """
    return (
        rows
        if row_count is not None and row_count <= _BROADCAST_ROW_LIMIT
        else rows.hint("merge")
    )


def can_broadcast_ids(spark: SparkSession, id_count: int) -> bool:
    """Check whether ``id_count`` ids fit the broadcast row limit and the session's threshold."""
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    return id_count <= _BROADCAST_ROW_LIMIT and id_count * _BYTES_PER_ID <= threshold


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
