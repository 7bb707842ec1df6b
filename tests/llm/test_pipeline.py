"""Test each pipeline stage on synthetic data, and the columns the production queries derive."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    junk,
    make_labels,
    prose,
    add_edge_case_rows,
)
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize

FOOTER = "the same footer on many pages"
ONE_LINE = prose(1000, 2000).replace("\n", " ")
CLEAN_DOCS = {n: f"{prose(n)}\n{FOOTER}" for n in range(120)} | {120: ONE_LINE}
JUNK_DOCS = {n: junk(n) for n in range(200, 240)}
DUPLICATE_DOCS = {300: ONE_LINE + " more", 301: CLEAN_DOCS[5], 302: CLEAN_DOCS[6]}


@pytest.fixture
def labels_folder(spark, tmp_path):
    labels = {n: int(n in CLEAN_DOCS) for n in [*CLEAN_DOCS, *JUNK_DOCS] if n % 3}
    make_labels(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_data_and_preserves_schema(spark, labels_folder, encode):
    docs_df = add_edge_case_rows(
        make_corpus(spark, CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | {299: None})
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, labels_folder))
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(
            {doc_id: row.text for doc_id, row in index_by_doc_id(docs_df).items()}
        )

    filtered, line_deduped, doc_deduped, sampled = stage_outputs
    assert filtered == CLEAN_DOCS | DUPLICATE_DOCS | {299: None}
    assert line_deduped.keys() == filtered.keys() and line_deduped[7] == prose(7)
    assert [
        doc_id for doc_id, text in line_deduped.items() if FOOTER in (text or "")
    ] == [0]
    # One exact duplicate ends up empty; the other retains a line too short to be deduplicated.
    assert line_deduped[302] == "" and 0 < len(line_deduped[301]) < 10
    assert doc_deduped.keys() == {*CLEAN_DOCS, 299, 301}
    assert sampled.items() < doc_deduped.items() and len(sampled) > len(doc_deduped) / 3

    chunks = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, labels_folder).collect()
    )
    expected = [
        token for doc_id in sorted(sampled) for token in encode(sampled[doc_id])
    ]
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u2").tolist()
        == expected
    )


def test_empty_corpus_produces_empty_output(spark, labels_folder):
    make_corpus(spark, {}).write.parquet(f"{labels_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, labels_folder).collect() == []


def test_queries_report_correct_checksums_and_sizes(spark, tmp_path, encode):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, ONE_LINE]))
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for chunk in queries.packed_sequences(spark, str(tmp_path)).collect():
        token_ids = encode(texts[chunk.doc_id])[
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
    rows = index_by_doc_id(queries.stratified_shards(spark, str(tmp_path)))
    assert len({row.shard for row in rows.values()}) == len(texts)
    for doc_id, text in texts.items():
        data = (text or "").encode()
        shard = rows[doc_id].shard
        assert rows[doc_id] == (
            doc_id,
            len(data) + 8,
            zlib.crc32(data),
            "rows",
            shard,
            0,
            None,
        )


def test_very_long_document_is_not_truncated(spark, labels_folder):
    lines = [f"{prose(n % 50, 5)} {n}".replace("\n", " ") for n in range(100_000)]
    docs_df = make_corpus(spark, {1000: lines[0], 1001: "\n".join(lines)})
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, labels_folder))
    assert index_by_doc_id(docs_df)[1001].text == "\n".join(lines[1:])
