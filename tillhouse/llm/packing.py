"""Bin packing of documents into fixed-length training sequences with minimal splitting.

Chunks are assigned with the sum-of-squares heuristic (Csirik et al., 2006). It counts the open
sequences by remaining capacity and places each chunk to minimize the sum of the squared counts.
This keeps many gap sizes available, so most later chunks find an exact fit.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    unflatten_bytes,
    flatten_bytes,
    map_slices,
    ranges,
    find_run_starts,
)
from tillhouse.llm.corpus import select_text_bytes
from tillhouse.llm.tokens import BYTES_PER_BATCH, Vocabulary

CHUNKS_PER_GROUP = 1 << 14
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_INFEASIBLE_COST = np.iinfo(np.int32).max


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, open_eagerly: bool = True
) -> np.ndarray:
    """Pack chunks in input order and return the zero-based sequence id of each.

    Ties prefer the tightest fit, with a new sequence ranked last. If ``open_eagerly`` is false, a
    new sequence is opened only when a chunk does not fit in any existing one.
    """
    gap_counts = np.zeros(capacity, np.int32)
    sequences_by_gap = defaultdict(list)
    sequence_ids, n_sequences = [], 0
    for length in lengths.tolist():
        gap = capacity
        if length < capacity:
            # Change in the sum of squares from placing the chunk in a gap of each size.
            cost_deltas = 2 * (gap_counts[:-length] - gap_counts[length:] + 1)
            cost_deltas[0] -= 1
            cost_deltas[gap_counts[length:] == 0] = _INFEASIBLE_COST
            best = int(cost_deltas.argmin())
            if cost_deltas[best] <= (
                2 * gap_counts[-length] + 1 if open_eagerly else _INFEASIBLE_COST - 1
            ):
                gap = best + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids.append(sequence_id)
    return np.array(sequence_ids, np.int64)


def pack_chunks(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the sequence id of each chunk, given ``lengths`` in descending order.

    The heuristic reserves space for future chunks, so a second pass repacks the partially filled
    sequences, opening new ones only when necessary.
    """
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    is_open = np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
    sequence_ids[is_open] = len(lengths) + pack_sum_of_squares(
        lengths[is_open], capacity, False
    )
    return np.unique(sequence_ids, return_inverse=True)[1]


def _tokenize_into_chunks(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(vocabulary.encode(batch["text"]))
        n_tokens = np.diff(offsets) // vocabulary.id_bytes
        n_chunks = -(-n_tokens // capacity)
        chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
        stops = (n_tokens - (n_chunks - 1) * capacity).repeat(
            n_chunks
        ) + chunk_idx * capacity
        lengths = np.minimum(stops, capacity)
        ids = unflatten_bytes(
            data, np.append(0, np.cumsum(lengths)) * vocabulary.id_bytes
        )
        return (
            batch["doc_id"].to_numpy().repeat(n_chunks),
            chunk_idx,
            stops - lengths,
            lengths,
            ids,
        )

    return map_slices(texts, "text", tokenize_batch, _CHUNK_SCHEMA, BYTES_PER_BATCH)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full.
    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, ``ids`` (in the vocabulary's id width), ``sequence_id`` and
    ``offset`` (contiguous from 0). A null or empty text yields one chunk containing only the EOS
    token. See `corpus` for how other irregular rows are handled.

    Chunks are hash-partitioned by ``doc_id`` and ``piece`` into groups of up to roughly
    ``pieces_per_group``, which are packed in parallel. Each group therefore has the corpus's length
    distribution, no source or set of duplicates causes skew, and the result is the same on any
    cluster.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    texts = select_text_bytes(docs)
    max_chunks = (
        texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()[0] or 0
    )
    group = pmod(xxhash64("doc_id", "piece"), lit(max_chunks // pieces_per_group + 1))

    def pack_group(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        doc_ids, chunk_idx, lengths = (
            chunks[c].to_numpy() for c in ("doc_id", "piece", "length")
        )
        order = np.lexsort((chunk_idx, doc_ids, -lengths))
        sequence_ids = pack_chunks(lengths[order], capacity)
        order = order[np.argsort(sequence_ids, kind="stable")]
        sequence_ids = np.sort(sequence_ids)
        offsets = np.cumsum(lengths[order]) - lengths[order]
        run_starts = find_run_starts(sequence_ids)
        packed = chunks.drop_columns("group").take(order)
        packed = packed.append_column(
            "sequence_id", [(key[0].as_py() << 32) + sequence_ids]
        )
        return packed.append_column(
            "offset", [offsets - offsets[run_starts][sequence_ids]]
        )

    groups = (
        _tokenize_into_chunks(texts, vocabulary, capacity)
        .withColumn("group", group)
        .groupBy("group")
    )
    return groups.applyInArrow(
        pack_group, f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into ``doc_ids``, ``lengths`` and ``ids`` per sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
