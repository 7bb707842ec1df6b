"""Select documents similar to those labelled good, using importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: a target model on
the documents labelled good, and a raw model on the whole corpus. A document's importance weight is
its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log

from tillhouse.llm.anchors import mix
from tillhouse.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_bytes,
    map_batches,
    map_slices,
    ranges,
    find_run_starts,
    slice_batches,
)
from tillhouse.llm.corpus import sample_labels, select_text_bytes, hash_uniform
from tillhouse.operators.ranking import number_rows
from tillhouse.sources.scratch import materialize

MAX_LABELS = 100_000
BUCKET_BITS = 18
SMOOTHING = 5.0
# Weights are normalised to this many n-grams per document to avoid length bias.
NOMINAL_NGRAMS = 256
# Fraction of negative examples the threshold may misclassify in exchange for a wider margin.
EXEMPT_FRACTION = 0.01

_SPACE, _PUNCTUATION, _WORD = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_REPEAT_MARKER = np.uint64(1)


def _hash_tokens(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash the bytes between consecutive boundaries, working in slices to limit memory use."""
    hashes = np.empty(len(boundaries) - 1, np.uint64)
    for start, end in pairwise(
        [*find_run_starts(boundaries[:-1] // SLICE_BYTES), len(hashes)]
    ):
        sizes = np.diff(boundaries[start : end + 1])
        indexed_bytes = (
            ranges(np.ones_like(sizes), sizes) << 8
            | data[boundaries[start] : boundaries[end]]
        )
        hashes[start:end] = np.add.reduceat(
            mix(indexed_bytes.view(np.uint64)), np.cumsum(sizes) - sizes
        )
    return hashes


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram in ``texts``.

    Tokens are runs of punctuation or of other non-whitespace characters. When a token pair repeats
    the previous pair, its second token is replaced with a marker so all repetition hashes alike.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    tokens = _hash_tokens(data, boundaries)[is_token]
    row_idx = np.arange(len(texts)).repeat(
        np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    )

    is_repeat = (row_idx[2:] == row_idx[:-2]) & (tokens[2:] == tokens[:-2])
    tokens[3:][is_repeat[1:] & is_repeat[:-1]] = _REPEAT_MARKER
    is_same_row = row_idx[1:] == row_idx[:-1]
    ngrams = np.concatenate([tokens, (mix(tokens[:-1]) + tokens[1:])[is_same_row]])
    buckets = (mix(ngrams) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    return np.concatenate([row_idx, row_idx[1:][is_same_row]]), buckets


def _count_ngrams(texts_df: DataFrame) -> np.ndarray:
    """Count n-grams per bucket, returning two fixed-length rows: raw counts and target counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 << BUCKET_BITS, np.int64)
        for batch in slice_batches(batches, "text"):
            row_idx, buckets = hashed_ngrams(batch["text"])
            np.add.at(counts, buckets << 1 | np.asarray(batch["is_target"])[row_idx], 1)
        target_counts = counts[1::2]
        raw_counts = counts[::2] + counts[1::2]
        buckets = np.flatnonzero(raw_counts)
        yield buckets, raw_counts[buckets], target_counts[buckets]

    partial_counts_df = map_batches(
        texts_df, count_partition, "bucket int, n_raw bigint, n_target bigint"
    )
    totals = partial_counts_df.groupBy("bucket").sum("n_raw", "n_target").toArrow()
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, buckets] = sums
    return counts


def _score_documents(texts_df: DataFrame, counts: np.ndarray) -> DataFrame:
    """Compute each document's ``log_ratio``: the mean target-to-raw log ratio per n-gram.

    Scoring is leave-one-out: a document's own n-grams are subtracted from both models. Labelled
    documents therefore score like unseen ones and can all be used to calibrate the selection.
    Smoothing shrinks the ratio of rare n-grams towards 1.
    """
    broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(counts)
    target_share = counts[1].sum() / max(counts[0].sum(), 1)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        raw_counts, target_counts = broadcast_counts.value
        row_idx, buckets = hashed_ngrams(batch["text"])
        keys, term_freqs = np.unique(
            row_idx << BUCKET_BITS | buckets, return_counts=True
        )
        row_idx = keys >> BUCKET_BITS
        buckets = keys & (1 << BUCKET_BITS) - 1
        observed = (
            target_counts[buckets]
            - term_freqs * np.asarray(batch["is_target"])[row_idx]
        )
        expected = (raw_counts[buckets] - term_freqs) * target_share
        log_ratios = np.log((observed + SMOOTHING) / (expected + SMOOTHING))
        n_ngrams = np.maximum(np.bincount(row_idx, term_freqs, len(batch)), 1)
        means = np.bincount(row_idx, term_freqs * log_ratios, len(batch)) / n_ngrams
        return batch["doc_id"], batch["is_good"], means

    return map_slices(
        texts_df,
        "text",
        score_batch,
        "doc_id bigint, is_good boolean, log_ratio double",
    )


def find_best_threshold(scores: np.ndarray, is_good: np.ndarray) -> float:
    """Return the midpoint of the widest score gap among splits with near-minimal error.

    The minimum-error threshold tends to lie close to the good examples and would reject slightly
    atypical good documents. Returns ``-inf``, which filters nothing, if either class is missing or
    no split reduces the error.
    """
    if is_good.all() or not is_good.any():
        return -np.inf
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    errors = np.cumsum(np.bincount(inverse, np.where(is_good, 1, -1)))[:-1]
    if not (errors < 0).any():
        return -np.inf
    is_near_best = errors <= errors.min() + EXEMPT_FRACTION * np.count_nonzero(~is_good)
    idx = np.argmax(np.diff(unique_scores) * is_near_best)
    return float(unique_scores[idx : idx + 2].mean())


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample ``k`` rows without replacement according to ``log_weight`` and flag them as ``kept``.

    Noise is derived from a hash of ``doc_id``. Ranking is range-partitioned to support large ``k``.
    """
    noise = -log(-log(hash_uniform(seed, "gumbel")))
    keyed_df = weighted_df.withColumn("gumbel_key", col("log_weight") + noise)
    ranked_df = number_rows(keyed_df, [desc("gumbel_key"), "doc_id"])
    return ranked_df.withColumn("kept", col("place") <= k).drop("place")


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``doc_id``, ``log_ratio``, ``log_weight``, ``gumbel_key`` and ``kept`` per document.

    The raw model uses all documents; the target model uses the good ones from a sample of at most
    ``max_labels`` labelled documents. ``k`` defaults to the number of documents scoring above
    `find_best_threshold`, or all documents if the labels are missing either class. A text with no
    tokens has a ratio of 1, and ties go to the smallest ``doc_id``. See `corpus` for other edge
    cases in documents and labels.
    """
    texts_df = select_text_bytes(docs)
    sample_df = materialize(sample_labels(labels, texts_df, max_labels, seed))
    texts_df = texts_df.join(broadcast(sample_df), "doc_id", "left")
    texts_df = texts_df.withColumn("is_target", coalesce("is_good", lit(False)))
    scored_df = materialize(_score_documents(texts_df, _count_ngrams(texts_df)))
    if k is None:
        examples = scored_df.select("log_ratio", "is_good").dropna().toArrow()
        threshold = find_best_threshold(
            *(column.to_numpy() for column in examples.columns)
        )
        k = scored_df.filter(col("log_ratio") > threshold).count()
    log_weight = (col("log_ratio") * NOMINAL_NGRAMS).alias("log_weight")
    return gumbel_top_k(scored_df.select("doc_id", "log_ratio", log_weight), k, seed)
