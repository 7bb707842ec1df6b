"""Stratified sharding of a corpus by proportional interleaving.

The documents of each stratum are shuffled with a seed and spaced evenly between 0 and 1. After
sorting by that fraction, any contiguous range represents every stratum proportionally. The sorted
rows are then split into equal-count shards, so the proportions also hold throughout each shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64

from tillhouse.functions.draws import HashSampler
from tillhouse.llm.corpus import dedup_by_doc_id, hash_uniform
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ranking import number_rows, compute_running_totals


def assign_shards(
    docs: DataFrame, n_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Return each document's ``doc_id``, zero-based ``shard`` and ``slot`` (contiguous from 0).

    Shard sizes differ by at most one document. Null is treated as its own stratum, and the text is
    ignored. See `corpus` for how other irregular rows are handled. Both rankings are
    range-partitioned, so even a very large stratum is spread over many tasks.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    doc_id = col("doc_id").cast("bigint")
    sort_keys = dedup_by_doc_id(docs).select(
        doc_id.alias("doc_id"),
        xxhash64(stratum_col, isnull(stratum_col)).alias("stratum"),
        HashSampler(seed, doc_id).bits("shuffle").alias("draw"),
    )
    shuffled = number_rows(sort_keys, ["stratum", "draw", "doc_id"])
    strata = shuffled.groupBy("stratum").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    # Give each stratum a random offset; otherwise all small strata would land in the middle shard.
    rank = col("place") - col("first") + hash_uniform(seed, "phase", "stratum")
    positions = join_aggregate(shuffled, strata, "stratum").select(
        "doc_id", (rank / col("n")).alias("at")
    )

    interleaved, totals = compute_running_totals(
        positions, ["at", "doc_id"], {"place": lit(1)}
    )
    n_docs = max(totals["place"], 1)
    return interleaved.withColumn(
        "shard", expr(f"(place - 1) * {n_shards} div {n_docs}")
    ).select(
        "doc_id",
        col("shard").cast("int").alias("shard"),
        expr(f"place - 1 - (shard * {n_docs} + {n_shards - 1}) div {n_shards}").alias(
            "slot"
        ),
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write documents to a new directory, with one Parquet file per ``shard=N`` sorted by slot.

    Any existing ``shard`` and ``slot`` columns are replaced by those from `assign_shards`.
    """
    assignments = assign_shards(docs, n_shards, stratum_col, seed)
    sharded = dedup_by_doc_id(docs).drop("shard", "slot").join(assignments, "doc_id")
    sorted_docs = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
