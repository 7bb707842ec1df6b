"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within a radius if and only if some value, called a variant, is within half
the radius of both. Each fingerprint therefore emits all its variants, and matching variants are
grouped together.

The shuffle key is the variant's XOR fold: the XOR of its fixed-width bit blocks. Folding is linear,
so all variants of a fingerprint that share a fold are shuffled as a single row and expanded
afterwards. At radius 4 that is 79 rows instead of 2,081. Every bit contributes to the fold, so even
a dense cluster of fingerprints is distributed over many buckets.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, shiftrightunsigned

from tillhouse.llm.batches import (
    Columns,
    map_batches,
    ranges,
    find_run_starts,
    rebatch_by_group,
)
from tillhouse.session import get_shuffle_partitions

MIN_FOLD_BITS = 12
VARIANTS_PER_BUCKET = 1 << 20
VARIANTS_PER_BATCH = 1 << 16
MAX_CACHED_EDGES = 1 << 19


def _build_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``ceil(radius / 2)`` bits set."""
    bits = [1 << i for i in range(64)]
    bit_counts = range((radius + 1) // 2 + 1)
    return np.array(
        [sum(combo) for n in bit_counts for combo in combinations(bits, n)], np.uint64
    )


def _xor_fold_column(value: Column, width: int) -> Column:
    parts = (shiftrightunsigned(value, offset) for offset in range(0, 64, width))
    return reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
        2**width - 1
    )


def _xor_fold_array(values: np.ndarray, width: int) -> np.ndarray:
    parts = [values >> np.uint64(offset) for offset in range(0, 64, width)]
    return np.bitwise_xor.reduce(parts) & np.uint64(2**width - 1)


def _build_hub_edges(
    fingerprints: np.ndarray, masks: np.ndarray, radius: int
) -> Columns:
    """Link fingerprints that share a variant to a hub: the smallest one within the radius of all.

    A pair can share several variants. To avoid duplicate edges, it is only emitted at the variant
    where the hub flips the lower half of the differing bits. If that variant has a smaller hub,
    both fingerprints are within its radius and are connected through it by induction.
    """
    variants = fingerprints ^ masks
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    match_idx = order[np.append(False, is_duplicate) | np.append(is_duplicate, False)]
    exceeds_half_radius = np.bitwise_count(masks[match_idx]) > radius // 2
    match_idx = match_idx[
        np.lexsort((fingerprints[match_idx], exceeds_half_radius, variants[match_idx]))
    ]

    group_starts = find_run_starts(variants[match_idx])
    hub_idx = match_idx[group_starts].repeat(
        np.diff(group_starts, append=len(match_idx))
    )
    a = fingerprints[hub_idx]
    b = fingerprints[match_idx]
    mask_a = masks[hub_idx]
    mask_b = masks[match_idx]
    distance = np.bitwise_count(a ^ b)
    is_canonical = (np.bitwise_count(mask_a) == distance // 2) & (
        mask_a < mask_b & -mask_b
    )
    is_edge = is_canonical & (a < b) & (distance <= radius)
    return a[is_edge].view(np.int64), b[is_edge].view(np.int64)


class _UnionFind(dict):
    """Bounded per-task union-find that maps recently linked fingerprints to their parents."""

    def _root(self, node: int) -> int:
        while (parent := self.get(node, node)) != node:
            self[node] = node = self.get(parent, parent)
        return node

    def connect(self, a: int, b: int) -> bool:
        """Merge the components of ``a`` and ``b``, returning whether they were separate.

        Clearing the cache is safe: it only allows redundant edges to be emitted.
        """
        if len(self) > MAX_CACHED_EDGES:
            self.clear()
        a, b = self._root(a), self._root(b)
        self[b] = a
        return a != b


def build_fingerprint_edges(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within ``radius``.

    All fingerprints within the radius of each other end up connected, but not every pair in a dense
    cluster is listed. The bucket count scales with the input to keep bucket size bounded.
    """
    masks = _build_flip_masks(radius)
    width = max(
        MIN_FOLD_BITS,
        (distinct_df.count() * len(masks) // VARIANTS_PER_BUCKET).bit_length(),
    )
    masks = masks[np.argsort(_xor_fold_array(masks, width))]
    folds, offsets, counts = np.unique(
        _xor_fold_array(masks, width), True, return_counts=True
    )

    def count_variants(batch: pa.RecordBatch) -> np.ndarray:
        return counts[batch["shift_no"].to_numpy()]

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        union_find = _UnionFind()
        for batch in rebatch_by_group(
            batches, "bucket", count_variants, VARIANTS_PER_BATCH
        ):
            sizes = count_variants(batch)
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64).repeat(sizes)
            a, b = _build_hub_edges(
                fingerprints, masks[ranges(offsets[batch["shift_no"]], sizes)], radius
            )
            is_needed = np.fromiter(
                map(union_find.connect, a.tolist(), b.tolist()), bool
            )
            yield a[is_needed], b[is_needed]

    exploded_folds = posexplode(lit(folds.astype(np.int64))).alias("shift_no", "shift")
    bucket = (
        _xor_fold_column(col("fingerprint"), width)
        .bitwiseXOR(col("shift"))
        .alias("bucket")
    )
    bucketed_df = distinct_df.select("fingerprint", exploded_folds).select(
        bucket, "fingerprint", "shift_no"
    )
    # Rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    partitioned_df = bucketed_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "bucket"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bucket"),
        generate_edges,
        "a bigint, b bigint",
    )
