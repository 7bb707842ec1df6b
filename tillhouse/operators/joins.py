"""Skew-tolerant joins and unions.

No function here forces a broadcast. Spark broadcasts a side if its measured size is small enough,
and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.logic import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregate(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a summary that was aggregated by the join key.

    Spark's skew join optimisation requires both sides to come directly from a shuffle, but the
    summary would be joined in its aggregation stage. Rebalancing it, as the smaller side, adds
    the required shuffle.
    """
    return df.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(size_bytes) <= threshold


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use after an explode, which Spark's size estimate ignores."""
    return df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of the join key columns."""
    aliases = {name: f"other_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming rows not already stored. Nulls compare equal, as do NaNs.

    Aggregating the union of both inputs takes a single shuffle, and partial aggregation
    deduplicates each side before it. An anti join would send all stored duplicates of a row to
    one task.
    """
    columns = incoming.columns
    combined = incoming.withColumn("is_stored", lit(False)).unionByName(
        stored.select(*columns, lit(True).alias("is_stored"))
    )
    deduplicated = combined.groupBy(*columns).agg(F.max("is_stored").alias("is_stored"))
    return deduplicated.filter(~col("is_stored")).drop("is_stored")
