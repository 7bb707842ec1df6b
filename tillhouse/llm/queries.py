"""Queries that run the corpus operators on a dataset's ``documents`` with production parameters."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.corpus import read_documents, read_labels, select_text_bytes
from tillhouse.llm.importance import resample_by_importance
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.mixing import Mixture, fit_mixture, keyword_topic
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.records import read_records, write_records
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tokens import BYTES_PER_BATCH, Vocabulary, ids_to_uint32
from tillhouse.sources.scratch import materialize, new_scratch_path

# Large sources and languages are downweighted most; topic proportions stay nearly unchanged.
MIXTURE_POWERS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.6


def balanced_mixture(docs: DataFrame) -> Mixture:
    """Run `fit_mixture` with the production parameters."""
    return fit_mixture(
        docs, MIXTURE_POWERS, MIXTURE_TOKEN_SHARE, {"topic": keyword_topic()}
    )


def load_training_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used for sequence packing."""
    return Vocabulary.load(spark, "byte_bpe_50k.json", end_id=0)


def token_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    store_dir = new_scratch_path(spark, "records")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", end_id=2)
    write_records(read_documents(spark, dataset), vocabulary, store_dir)
    return read_records(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document statistics."""
    n_removed = expr("aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)")
    return remove_repeated_passages(
        read_documents(spark, dataset), min_bytes=400
    ).select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, dataset), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Return per-document line deduplication statistics. Lines are kept in their first document."""
    return dedup_lines(read_documents(spark, dataset), min_chars=10).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    vocabulary = load_training_vocabulary(spark)
    # Materialize first, so that no task needs one Python worker to pack and another to checksum.
    chunks = materialize(
        pack_documents(read_documents(spark, dataset), vocabulary, capacity=2048)
    )
    id_bytes = vocabulary.id_bytes

    def with_checksums(batch: pa.RecordBatch) -> Columns:
        checksums = [
            zlib.crc32(ids_to_uint32(ids, id_bytes)) for ids in batch["ids"].to_pylist()
        ]
        return [
            checksums if name == "ids" else batch[name] for name in batch.column_names
        ]

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    )
    return map_slices(chunks, "ids", with_checksums, schema, BYTES_PER_BATCH)


def rule_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    evaluated = judge_by_rules(
        read_documents(spark, dataset), read_labels(spark, dataset)
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def source_mixture(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced mixture."""
    return balanced_mixture(read_documents(spark, dataset)).decisions()


def stratified_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each document a position in one of 24 equal-count shards, stratified by source."""
    docs = read_documents(spark, dataset)
    doc_stats = select_text_bytes(docs).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = doc_stats.join(assign_shards(docs, n_shards=24), "doc_id")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def importance_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting good documents."""
    return resample_by_importance(
        read_documents(spark, dataset), read_labels(spark, dataset)
    )
