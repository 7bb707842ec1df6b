"""A pair of distributed Bloom filters that track hashes seen once and hashes seen twice.

Each hash sets one bit in each 16-bit lane of a single 64-bit word. A bit is set in the seen-twice
filter when two hashes set it in the seen-once filter, so duplicate detection has no false negatives
and a false positive rate of about 1%. The filters are sized to the input and built per shard by
merging the partial filters from each task. Only the seen-twice words that can match a hash are
retained, so the stored size scales with the number of duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.llm.batches import Columns, unflatten_bytes, map_batches, find_run_starts
from tillhouse.sources.scratch import materialize

HASHES_PER_WORD = 4
WORDS_PER_SHARD = 1 << 14
PROBE_SCHEMA = "word bigint, mask bigint"

_HASH_QUARTERS = np.arange(4, dtype=np.uint64)[:, None]
_PARTIAL_FILTER_DTYPE = np.dtype([("word", "<u2"), ("once", "<i8"), ("twice", "<i8")])


def compute_probes(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the filter ``word`` index and bit ``mask`` for each unsigned 64-bit hash."""
    bits = 16 * _HASH_QUARTERS + (hashes >> 4 * _HASH_QUARTERS & 15)
    masks = np.bitwise_or.reduce(np.uint64(1) << bits)
    return ((hashes >> 16) % n_words).astype(np.int64), masks.view(np.int64)


def _build_partial_filters(hashes: np.ndarray, n_words: int) -> Columns:
    """Build both filters for a batch of hashes and serialize their nonzero words by shard."""
    words, masks = compute_probes(hashes, n_words)
    words, slots = np.unique(words, return_inverse=True)
    seen_once, seen_twice = np.zeros((2, len(words)), np.int64)
    for lane_mask in (np.uint64(0xFFFF) << 16 * _HASH_QUARTERS[:, 0]).view(np.int64):
        bits = masks & lane_mask
        order = np.lexsort((bits, slots))
        duplicates = order[1:][
            (np.diff(slots[order]) == 0) & (np.diff(bits[order]) == 0)
        ]
        np.bitwise_or.at(seen_twice, slots[duplicates], bits[duplicates])
    np.bitwise_or.at(seen_once, slots, masks)

    packed = np.rec.fromarrays(
        [words % WORDS_PER_SHARD, seen_once, seen_twice], _PARTIAL_FILTER_DTYPE
    )
    shard_starts = find_run_starts(words // WORDS_PER_SHARD)
    offsets = np.append(shard_starts, len(words)) * _PARTIAL_FILTER_DTYPE.itemsize
    return words[shard_starts] // WORDS_PER_SHARD, unflatten_bytes(
        np.frombuffer(packed, np.uint8), offsets
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, WORDS_PER_SHARD), np.int64)
    for batch in batches:
        for packed in batch["fragment"].to_pylist():
            partial_filter = np.frombuffer(packed, _PARTIAL_FILTER_DTYPE)
            words = partial_filter["word"]
            seen_twice[words] |= (
                partial_filter["twice"] | seen_once[words] & partial_filter["once"]
            )
            seen_once[words] |= partial_filter["once"]
    matchable_words = np.flatnonzero(
        seen_twice.view(np.uint16).reshape(-1, 4).all(axis=1)
    )
    words = key[0].as_py() * WORDS_PER_SHARD + matchable_words
    yield pa.record_batch({"filter_word": words, "bits": seen_twice[matchable_words]})


@dataclass(frozen=True)
class SeenTwice:
    """The seen-twice Bloom filter: its word count and a DataFrame of words that can match a hash."""

    n_words: int
    words: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        hash_func: Callable[[pa.RecordBatch], np.ndarray],
        n_hashes: int,
    ) -> "SeenTwice":
        """Build a filter sized for ``n_hashes`` hashes by applying ``hash_func`` to each batch."""
        n_words = n_hashes // HASHES_PER_WORD + 1
        partial_filters_df = map_batches(
            df,
            lambda batches: (
                _build_partial_filters(hash_func(batch), n_words) for batch in batches
            ),
            "shard bigint, fragment binary",
        )
        schema = "filter_word bigint, bits bigint"
        shards_df = partial_filters_df.groupBy("shard").applyInArrow(
            _merge_shard, schema
        )
        return cls(n_words, materialize(shards_df))

    def passing(self, probes_df: DataFrame, broadcast: bool) -> DataFrame:
        """Keep rows whose `compute_probes` values match. Check the filter's size before broadcasting."""
        words_df = F.broadcast(self.words) if broadcast else self.words
        is_in_filter = expr("word = filter_word AND mask & bits = mask")
        return probes_df.join(words_df, is_in_filter, "left_semi")
