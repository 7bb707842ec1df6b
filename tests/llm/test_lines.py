"""Test line deduplication against examples and reference SQL, and check Bloom filter accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    assign_doc_ids,
    prose,
    run_sql,
)
from tillhouse.llm.bloom import SeenTwice, compute_probes
from tillhouse.llm.lines import MAX_BROADCAST_WORDS, dedup_lines, remove_repeated_lines
from tillhouse.llm.queries import repeated_lines
from tillhouse.llm.sql import REPEATED_LINES_SQL


@pytest.mark.parametrize("max_broadcast_words", [MAX_BROADCAST_WORDS, 0])
def test_keeps_duplicate_lines_only_in_first_document(spark, max_broadcast_words):
    texts = {
        5: "Read our terms\nown line of five\nread our TERMS\nééééééééé\nÉCOLE école",
        7: " \tREAD OUR TERMS\r\nééééééééé\n0123456789\nécole école\nread our terms\n",
        8: "0123456789",
        9: "twice in here\ntwice in here\n read our terms",
        10: None,
    }
    rows = index_by_doc_id(
        dedup_lines(make_corpus(spark, texts), 10, max_broadcast_words)
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows.items()} == {
        5: (texts[5], 5, []),
        7: ("ééééééééé\n0123456789\nécole école\n", 6, [0, 4]),
        8: ("", 1, [0]),
        9: (texts[9], 3, []),
        10: ("", 1, []),
    }


def test_preserves_other_columns_and_updates_n_chars(spark):
    texts = {1: "the same footer", 2: "né\nthe same footer", 3: None}
    assert sorted(
        map(tuple, remove_repeated_lines(make_corpus(spark, texts)).collect())
    ) == [
        (1, "the same footer", "en", "books", 15),
        (2, "né", "de", None, 2),
        (3, None, None, "web", 0),
    ]


def test_query_matches_sql(spark, dataset, tmp_path):
    with_footer = [f"{prose(seed % 50)}\n  The Common Footer" for seed in range(80)]
    many_lines = "\n".join(f"line number {n}" for n in range(60_000))
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *with_footer,
            many_lines,
            many_lines[100_000:],
        ]
    )
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for sf_dir in (dataset, str(tmp_path)):
        rows = map(tuple, repeated_lines(spark, sf_dir).collect())
        assert sorted(rows) == sorted(run_sql(REPEATED_LINES_SQL, sf_dir))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    samples = np.random.default_rng(0).integers(-(2**63), 2**63, 205_000)
    unique = samples[:200_000]
    repeated = samples[200_000:]
    hashes = np.concatenate(
        [repeated[:2500].repeat(2), repeated[2500:], unique, repeated[2500:]]
    )
    df = spark.createDataFrame(pa.table({"hash": hashes}))
    seen_twice = SeenTwice.build(
        df, lambda batch: batch[0].to_numpy().view("u8"), len(hashes)
    )

    def count_matches(values):
        words, masks = compute_probes(values.view("u8"), seen_twice.n_words)
        probes_df = spark.createDataFrame(pa.table({"word": words, "mask": masks}))
        return seen_twice.passing(probes_df, broadcast=True).count()

    assert count_matches(repeated) == len(repeated)
    assert count_matches(unique) < len(unique) / 100
