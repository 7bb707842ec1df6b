"""Test content-defined chunking against a byte-by-byte reference, and containment after edits."""

import statistics

import pyarrow as pa
import pytest
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    assign_doc_ids,
    prose,
)
from tillhouse.llm.chunks import (
    ChunkingConfig,
    containment,
    fingerprint_columns,
    fingerprint_documents,
)


def reference_chunks(data, config=ChunkingConfig()):
    start = rolling_hash = 0
    for stop, byte in enumerate(data, 1):
        rolling_hash = (
            2 * rolling_hash + (xxh3_64_intdigest(bytes([byte])) >> 48)
        ) % 2**16
        divisor = (
            2 * config.normal if stop - start <= config.normal else config.normal // 2
        )
        is_boundary = stop - start >= config.least and rolling_hash < 2**16 // divisor
        if is_boundary or stop - start == config.greatest or stop == len(data):
            yield data[start:stop]
            start, rolling_hash = stop, 0


def reference_fingerprint(text, config=ChunkingConfig()):
    chunks = reference_chunks((text or "").encode(), config)
    return b"".join(
        sorted({xxh3_64_digest(c)[:6] + len(c).to_bytes(2) for c in chunks})
    )


def test_document_fingerprints_match_reference(spark):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(3), prose(50, 60_000)]
    )
    rows = index_by_doc_id(fingerprint_documents(make_corpus(spark, texts)))
    assert {doc_id: row.fingerprint for doc_id, row in rows.items()} == {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }


def test_custom_config_yields_chunks_near_target_size():
    config = ChunkingConfig(64, 256, 1024)
    text = prose(1, 20_000)
    assert config.fingerprints(pa.array([text.encode()])) == [
        reference_fingerprint(text, config)
    ]
    lengths = list(map(len, reference_chunks(text.encode(), config)))
    assert 230 < statistics.mean(lengths) < 380 and statistics.stdev(lengths) < 200
    with pytest.raises(ValueError):
        ChunkingConfig(least=8)


def test_containment_is_shift_resistant_and_tracks_overlap(spark):
    text, other = prose(1, 3000), prose(2, 3000)
    cases = [
        (text, text, 1, 1),
        (text, "x" + text, 0.97, 1),
        (text, other[:5000] + text + other[5000:], 0.96, 1),
        (text, text[: len(text) * 2 // 3] + other, 0.63, 0.67),
        (text + other, text, 0.45, 0.55),
        (text, other, 0, 0.01),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    df = spark.createDataFrame(cases, "a string, b string, low string, high string")
    fingerprints_df = fingerprint_columns(df, {"a": "own", "b": "other"})
    for low, high, score in fingerprints_df.select(
        "low", "high", containment("own", "other")
    ).collect():
        assert float(low) <= score <= float(high)
