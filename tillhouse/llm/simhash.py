"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.corpus import filter_documents, select_text_bytes
from tillhouse.llm.hamming import build_fingerprint_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and its `simhash` as ``fingerprint``."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], [
            simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]

    return map_slices(
        select_text_bytes(docs),
        "text",
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Null, empty and blank
    texts share fingerprint zero and are linked like any other. See `corpus` for how other irregular
    rows are handled. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(build_fingerprint_edges(deduped, max_distance))
    members = materialize(
        deduped.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    min_doc_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = join_aggregate(members, min_doc_ids, "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document in each of the `near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_documents(docs, groups.filter("doc_id = component_id"))
