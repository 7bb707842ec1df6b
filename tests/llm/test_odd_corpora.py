"""Test that all operators handle null IDs, duplicate rows, extra columns and empty tables."""

import uuid

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    junk,
    make_labels,
    prose,
    add_edge_case_rows,
)
from tillhouse.llm.chunks import fingerprint_documents
from tillhouse.llm.importance import resample_by_importance
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.mixing import mix_to_targets
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.records import read_records, write_records
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.session import run_concurrently

OPERATOR_NAMES = "records passages simhash lines chunks packing rules mixing sharding importance".split()


@pytest.fixture(params=OPERATOR_NAMES)
def operator(request, spark, vocabulary, tmp_path):
    def round_trip_records(docs):
        path = str(tmp_path / uuid.uuid4().hex)
        write_records(docs, vocabulary, path)
        return read_records(spark, path)

    labels = make_labels(spark, {0: 1, 1: 1, 2: 0, 3: 0, 4: None}).withColumn(
        "text", lit(1)
    )
    return {
        "records": round_trip_records,
        "passages": remove_repeated_passages,
        "simhash": near_duplicate_groups,
        "lines": dedup_lines,
        "chunks": fingerprint_documents,
        "packing": lambda docs: pack_documents(docs, vocabulary),
        "rules": lambda docs: judge_by_rules(docs, labels),
        "mixing": lambda docs: mix_to_targets(docs, {"source": 0.5}, 0.5),
        "sharding": lambda docs: assign_shards(docs, 24),
        "importance": lambda docs: resample_by_importance(docs, labels),
    }[request.param]


def test_operator_handles_edge_case_corpora(spark, operator):
    docs = make_corpus(
        spark, dict(enumerate([prose(0), prose(0), junk(0), junk(4), *EDGE_CASE_TEXTS]))
    )
    corpora = [
        docs,
        add_edge_case_rows(docs),
        make_corpus(spark, {}),
        make_corpus(spark, {11: None, 23: None}),
    ]
    baseline, edge_case, empty, nulls = run_concurrently(
        spark, lambda df: operator(df).collect(), corpora
    )
    assert {row.doc_id for row in baseline} == set(range(4 + len(EDGE_CASE_TEXTS)))
    assert sorted(edge_case) == sorted(baseline)
    assert empty == []
    assert sorted(row.doc_id for row in nulls) == [11, 23]
