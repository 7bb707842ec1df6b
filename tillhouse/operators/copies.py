"""Skew-tolerant row replication and duplicate numbering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from tillhouse.operators.joins import is_broadcastable
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

COPIES_PER_SLICE = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, slice_size: int = COPIES_PER_SLICE
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, numbering the copies from 1 in ``copy_no``.

    Counts above ``slice_size`` are split into slices and repartitioned across tasks to avoid skew.
    """
    n_copies = col(count_col)
    first_copy = col("first_copy")
    one = lit(1).cast("bigint")
    unsliced = df.filter(n_copies.between(1, slice_size)).withColumn("first_copy", one)
    sliced = (
        df.filter(n_copies > slice_size)
        .withColumn("first_copy", explode(sequence(one, n_copies, lit(slice_size))))
        .repartition(get_shuffle_partitions(df.sparkSession), "first_copy", *df.columns)
    )
    copy_no = explode(
        sequence(first_copy, least(first_copy + slice_size - 1, n_copies))
    )
    return unsliced.unionByName(sliced).select(*df.columns, copy_no.alias("copy_no"))


def _number_all_duplicates(df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    return repeat_rows(row_counts, "n_copies").drop("n_copies")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, numbering identical rows from 1 so that every row is unique.

    Row hashes are counted first. If the duplicate hashes are small enough to broadcast, only the
    matching rows are shuffled in full and all others get 1. The result is the same either way.
    """
    hashed = df.withColumn("row_hash", xxhash64(*df.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    if not is_broadcastable(duplicate_hashes):
        return _number_all_duplicates(df)
    unique_rows = hashed.join(duplicate_hashes, "row_hash", "left_anti").drop(
        "row_hash"
    )
    candidates = hashed.join(duplicate_hashes, "row_hash", "left_semi").drop("row_hash")
    return unique_rows.withColumn("copy_no", lit(1).cast("bigint")).union(
        _number_all_duplicates(candidates)
    )
