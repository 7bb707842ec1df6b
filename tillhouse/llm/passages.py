"""Exact substring deduplication of a corpus using suffix arrays.

The corpus is too large for a single suffix array. Equal substrings have equal `anchors`, so
segments are partitioned by anchor and each task indexes them in small blocks (see `bwt`). Before
any text is shuffled, segments whose anchor occurs once are filtered out, and identical segments
are collapsed into one row with a count. A skewed anchor whose distinct segments still exceed the
size limit, such as one at the boundary of a very common passage, is searched recursively with
longer anchors. The longest anchor is the whole substring, so the recursion terminates, and no
repeat is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, lit, octet_length, struct
from xxhash import xxh3_128_digest

from tillhouse.llm.anchors import split_into_segments
from tillhouse.llm.batches import (
    Columns,
    flatten_bytes,
    map_batches,
    map_slices,
    rebatch_by_group,
)
from tillhouse.llm.bwt import mark_repeat_starts
from tillhouse.llm.corpus import select_text_bytes
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

BLOCK_BYTES = 1 << 17
MAX_ANCHOR_BYTES = 3 << 19


def _may_overlap_itself(segment: bytes, length: int) -> bool:
    """Check whether two windows of the segment may be equal, which needs their overlap to recur."""
    n_windows = len(segment) - length + 1
    return segment.find(segment[n_windows - 1 : length], n_windows) >= 0


def _extract_segments(sources: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the position, anchor and 128-bit content digest of each segment in ``sources``."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, stops, anchors = split_into_segments(data, offsets, length, slack)
        content = data.tobytes()
        texts = [content[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        return (
            batch["source"].take(rows),
            batch["n_copies"].take(rows),
            starts - offsets[rows],
            stops - starts,
            anchors,
            list(map(xxh3_128_digest, texts)),
            [_may_overlap_itself(text, length) for text in texts],
        )

    schema = (
        f"source {sources.schema['source'].dataType.simpleString()}, n_copies bigint, start int, "
        "size int, anchor bigint, digest binary, may_overlap boolean"
    )
    return map_slices(
        sources.filter(octet_length("text") >= length), "text", segment_batch, schema
    )


def _attach_text(segments: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each segment's ``digest``, ``anchor``, ``n_copies`` and ``text``.

    Segments are grouped by source before the join, so each source text is transferred only once.
    """
    fields = ["digest", "anchor", "n_copies"]
    segments_by_source = segments.groupBy("source").agg(
        collect_list(struct(*fields, "start", "size")).alias("pieces")
    )

    def extract_text(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        flattened = batch["pieces"].flatten()
        view = memoryview(data)
        starts = offsets[:-1].repeat(batch["pieces"].value_lengths()) + flattened.field(
            "start"
        )
        stops = starts + flattened.field("size")
        texts = [view[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
        return *map(flattened.field, fields), texts

    joined = sources.join(segments_by_source, "source").select("text", "pieces")
    schema = "digest binary, anchor bigint, n_copies bigint, text binary"
    return map_slices(joined, "text", extract_text, schema)


def _search_blocks(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated byte ranges (``start``, ``stop``), with the segment digest as ``source``."""

    def get_text_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in rebatch_by_group(batches, "anchor", get_text_sizes, BLOCK_BYTES):
            data, offsets = flatten_bytes(block["text"])
            segment_idx = np.arange(len(block), dtype=np.int32).repeat(np.diff(offsets))
            in_bounds = (
                np.arange(length, len(data) + length) <= offsets[segment_idx + 1]
            )
            is_repeat = mark_repeat_starts(
                data, block["n_copies"].to_numpy()[segment_idx] * in_bounds, length
            )
            continues_run = (
                is_repeat[:-1] & is_repeat[1:] & (segment_idx[:-1] == segment_idx[1:])
            )
            run_starts = np.flatnonzero(is_repeat & ~np.append(False, continues_run))
            run_ends = np.flatnonzero(is_repeat & ~np.append(continues_run, False))
            rows = segment_idx[run_starts]
            yield block["digest"].take(rows), run_starts - offsets[
                rows
            ], run_ends + length - offsets[rows]

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor, search_partition, "source binary, start int, stop int"
    )


def _find_repeated_ranges(
    sources: DataFrame, length: int, slack: int, max_bytes: int
) -> DataFrame:
    """Return byte ranges (``source``, ``start``, ``stop``) covering all repeated substrings.

    Each row of ``sources`` has a ``text`` that represents ``n_copies`` occurrences in the corpus.
    """
    segments = materialize(_extract_segments(sources, length, slack))
    may_repeat = (F.sum("n_copies") > 1) | bool_or("may_overlap")
    candidate_anchors = (
        segments.groupBy("anchor")
        .agg(may_repeat.alias("may_repeat"))
        .filter("may_repeat")
    )
    candidates = materialize(
        join_aggregate(segments, candidate_anchors.select("anchor"), "anchor")
    )
    deduped = candidates.groupBy("anchor", "digest", "size").agg(
        F.sum("n_copies").alias("n_copies"),
        F.min(struct("source", "start")).alias("first"),
    )
    # With zero slack, an anchor's distinct segments are runs of one byte: at most `length` exist.
    is_skewed = (F.sum("size") > max_bytes) & lit(slack > 0)
    anchor_skew = deduped.groupBy("anchor").agg(is_skewed.alias("is_crowded"))
    deduped = materialize(
        join_aggregate(deduped, anchor_skew, "anchor")
        .select("*", "first.*")
        .drop("first")
    )

    segment_ranges = _search_blocks(
        _attach_text(deduped.filter("NOT is_crowded"), sources), length
    )
    skewed = deduped.filter("is_crowded")
    if skewed.count():
        skewed_sources = materialize(
            _attach_text(skewed, sources).repartition("digest")
        )
        skewed_sources = skewed_sources.select(
            col("digest").alias("source"), "n_copies", "text"
        )
        segment_ranges = segment_ranges.union(
            _find_repeated_ranges(skewed_sources, length, slack // 4, max_bytes)
        )

    occurrences = candidates.join(
        segment_ranges.toDF("digest", "from_byte", "to_byte"), "digest"
    )
    return occurrences.selectExpr(
        "source", "start + from_byte AS start", "start + to_byte AS stop"
    )


def _remove_ranges(batch: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent ranges into spans and remove them from each text."""
    texts = batch["text"].to_pylist()
    all_spans = [[] for _ in range(len(batch))]
    for row in pc.indices_nonzero(batch["ranges"].is_valid()).to_pylist():
        starts, stops = (
            field.to_numpy() for field in batch["ranges"][row].values.flatten()
        )
        starts, stops = np.sort(starts), np.sort(stops)
        is_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, is_gap)].tolist()
        stops = stops[np.append(is_gap, True)].tolist()
        all_spans[row] = list(zip(starts, stops))
        texts[row] = b"".join(
            texts[row][a:b] for a, b in zip([0, *stops], [*starts, None])
        )
    return batch["source"], all_spans, texts


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Returns each document's ``doc_id``, the merged removed ``spans``
    (``start``, ``stop``) as UTF-8 byte offsets, and the ``kept`` bytes, which may be cut inside a
    multibyte character. Nothing is removed from null, empty or short texts, and a duplicate row
    does not count as a second occurrence (see `corpus`).

    ``max_anchor_bytes`` limits how much data is indexed at once. It does not change the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    sources = select_text_bytes(docs).selectExpr(
        "doc_id AS source", "1L AS n_copies", "text"
    )
    ranges = _find_repeated_ranges(
        sources, min_bytes, min_bytes * 3 // 4, max_anchor_bytes
    )
    ranges = ranges.groupBy("source").agg(
        collect_list(struct("start", "stop")).alias("ranges")
    )
    return map_slices(
        sources.join(ranges, "source", "left").select("source", "text", "ranges"),
        "text",
        _remove_ranges,
        "doc_id bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary",
    )
