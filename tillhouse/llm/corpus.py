"""Input conventions and helpers shared by all corpus operators.

A corpus is a table with an integer ``doc_id`` and a ``text``. All operators follow these rules:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row whose text sorts first (nulls last).
  Remaining ties are broken by the other columns.
- Null text is treated as empty. Text is never truncated.
- Other columns are never read or overwritten, regardless of name, unless documented by an operator.
- An empty corpus produces an empty result.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
)

from tillhouse.functions.draws import HashSampler
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import table_path


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(dataset, "documents"))


def read_labels(spark: SparkSession, dataset: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` for the labelled subset of the documents."""
    return spark.read.parquet(table_path(dataset, "labels"))


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Text is only shuffled if there are duplicate ids."""
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    order_by = [col("row.text").asc_nulls_last(), to_json("row")]
    return first_per_group(packed_df, ["doc_id"], order_by).select("row.*")


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and its ``text`` as non-null bytes."""
    return dedup_by_doc_id(docs).select(
        col("doc_id").cast("bigint").alias("doc_id"), encode_utf8().alias("text")
    )


def filter_documents(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``ids_df``, preserving all columns."""
    packed_df = dedup_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    return packed_df.join(ids_df.select("doc_id"), "doc_id", "left_semi").select(
        "row.*"
    )


def prefilter_bottom_k(df: DataFrame, hash_key: Column, limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the smallest 64-bit ``hash_key``, plus up to about as many more.

    Spark's built-in limit sends that many rows from every task to a single task. This instead
    counts rows per log2 bucket of the hash and keeps only the buckets needed to reach the limit.
    """
    bucket = ceil(log2(shiftright(hash_key, 12) + 2**51 + 1))
    histogram = sorted(df.groupBy(bucket).count().collect())
    cutoff_idx = bisect_left([*accumulate(n_rows for _, n_rows in histogram)], limit)
    return (
        df.filter(bucket <= histogram[cutoff_idx][0])
        if cutoff_idx < len(histogram)
        else df
    )


def sample_labels(
    labels: DataFrame, docs: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash, returning ``doc_id`` and ``is_good``.

    A document is good if its minimum ``quality`` across all its labels is above zero. Null labels
    and labels for documents missing from the corpus are ignored.
    """
    doc_labels_df = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.min("quality") > 0).alias("is_good")
    )
    matched_df = materialize(
        doc_labels_df.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hash_key = HashSampler(seed, "doc_id").bits("label")
    return (
        prefilter_bottom_k(matched_df, hash_key, limit)
        .orderBy(hash_key, "doc_id")
        .limit(limit)
    )


def hash_uniform(seed: int, salt: str, key_col: str = "doc_id") -> Column:
    """Return a uniform value in (0, 1), determined only by the seed, salt and key column."""
    return (
        shiftrightunsigned(HashSampler(seed, key_col).bits(salt), 12) + 0.5
    ) / 2.0**52
