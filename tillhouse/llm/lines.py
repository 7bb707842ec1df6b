"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

A line's key is the line stripped of leading and trailing ASCII whitespace, with A-Z lower-cased.
Most keys are unique and are ruled out by `bloom` filters over the key hashes. Only the duplicate
candidates are shuffled, to compare their full keys and find the first document containing each.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.bloom import PROBE_SCHEMA, SeenTwice, compute_probes
from tillhouse.llm.corpus import dedup_by_doc_id, encode_utf8
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

MAX_BROADCAST_WORDS = 1 << 21


def _group_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each line key of at least ``min_chars`` code points to its line numbers."""
    lines_by_key = defaultdict(list)
    for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            lines_by_key[key].append(line_no)
    return lines_by_key


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)


def _extract_line_keys(texts_df: DataFrame, min_chars: int, n_words: int) -> DataFrame:
    """Return one row per document and line key, with its line numbers and Bloom filter probe.

    If ``texts_df`` has a ``first_lines`` column, only keys first seen on those lines are returned.
    """

    def extract_keys(batch: pa.RecordBatch) -> Columns:
        doc_lines = [
            _group_lines_by_key(text, min_chars) for text in batch["text"].to_pylist()
        ]
        if "first_lines" in batch.column_names:
            doc_lines = [
                {
                    key: line_nos
                    for key, line_nos in lines.items()
                    if line_nos[0] in first_lines
                }
                for lines, first_lines in zip(
                    doc_lines, map(set, batch["first_lines"].to_pylist())
                )
            ]
        doc_ids = batch["doc_id"].to_numpy().repeat(list(map(len, doc_lines)))
        keys = [key for lines in doc_lines for key in lines]
        line_nos = [line_nos for lines in doc_lines for line_nos in lines.values()]
        return doc_ids, keys, line_nos, *compute_probes(_hash_keys(keys), n_words)

    schema = f"doc_id bigint, key binary, line_nos array<int>, {PROBE_SCHEMA}"
    return map_slices(texts_df, "text", extract_keys, schema)


def _find_duplicate_candidates(
    texts_df: DataFrame, min_chars: int, max_broadcast_words: int
) -> DataFrame:
    """Return the `_extract_line_keys` rows whose key hash may occur in multiple documents."""

    def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
        doc_lines = (
            _group_lines_by_key(text.as_py(), min_chars) for text in batch["text"]
        )
        return _hash_keys(key for lines in doc_lines for key in lines)

    text = col("text").cast("string")
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    bloom_filter = SeenTwice.build(
        texts_df, hash_batch, texts_df.agg(F.sum(n_lines)).first()[0] or 0
    )
    keys_df = _extract_line_keys(texts_df, min_chars, bloom_filter.n_words)
    if bloom_filter.words.count() <= max_broadcast_words:
        return bloom_filter.passing(keys_df, broadcast=True)

    # The filter is too large to broadcast, so shuffle-join only the probes, without the keys.
    probes_df = keys_df.select(
        "doc_id", col("line_nos")[0].alias("first_line"), "word", "mask"
    )
    matches_by_doc = bloom_filter.passing(probes_df, broadcast=False).groupBy("doc_id")
    candidates_df = matches_by_doc.agg(collect_list("first_line").alias("first_lines"))
    return _extract_line_keys(
        texts_df.join(candidates_df, "doc_id"), min_chars, bloom_filter.n_words
    )


def _drop_lines(docs: DataFrame, min_chars: int, max_broadcast_words: int) -> DataFrame:
    """Return each document's original ``row``, ``kept`` text, ``n_lines`` and ``dropped_lines``."""
    docs = dedup_by_doc_id(docs)
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    candidates_df = _find_duplicate_candidates(
        docs.select(doc_id, encode_utf8().alias("text")), min_chars, max_broadcast_words
    )
    candidates_df = materialize(candidates_df.select("doc_id", "key", "line_nos"))
    id_ranges_df = candidates_df.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates_df = join_aggregate(
        candidates_df, id_ranges_df.filter("first_id < last_id"), "key"
    ).filter("doc_id > first_id")
    dropped_df = duplicates_df.groupBy("doc_id").agg(
        flatten(collect_list("line_nos")).alias("line_nos")
    )

    joined_df = docs.select(doc_id, struct("*").alias("row")).join(
        dropped_df, "doc_id", "left"
    )
    lines_df = joined_df.select(
        "doc_id",
        "row",
        split(coalesce(col("row.text").cast("string"), lit("")), "\n").alias("lines"),
        sort_array(coalesce("line_nos", array())).alias("dropped_lines"),
    )
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped_lines")
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return lines_df.withColumns(
        {"kept": deduped_text, "n_lines": size("lines").cast("bigint")}
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Deduplicate lines across documents, keeping each key only in its smallest ``doc_id``.

    Only keys of at least ``min_chars`` code points are deduplicated. Returns each document's
    ``doc_id``, remaining ``text``, original ``n_lines`` and zero-based ``dropped_lines``. The first
    document keeps every occurrence of a key. Null or empty text counts as one empty line, a text
    with all lines removed becomes empty, and duplicate rows count as one document (see `corpus`).

    The Bloom filter is broadcast if it has at most ``max_broadcast_words`` 16-byte words, and is
    shuffle-joined otherwise. Neither the join strategy nor false positives affect the result.
    """
    deduped_df = _drop_lines(docs, min_chars, max_broadcast_words)
    return deduped_df.select(
        "doc_id", col("kept").alias("text"), "n_lines", "dropped_lines"
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Apply `dedup_lines`, keeping all documents and columns and updating ``n_chars`` if present.

    Documents with no dropped lines are returned unchanged, including those with null text.
    """
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept").cast(docs.schema["n_chars"].dataType)
        )
    row = (
        when(size("dropped_lines") > 0, updated_row).otherwise(col("row")).alias("row")
    )
    return _drop_lines(docs, min_chars, MAX_BROADCAST_WORDS).select(row).select("row.*")
