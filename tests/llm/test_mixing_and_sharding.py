"""Test raking (iterative proportional fitting) against a reference fit, and sharding invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import index_by_doc_id, add_edge_case_rows
from tillhouse.llm.mixing import fit_mixture, keyword_topic, mix_to_targets, word_count
from tillhouse.llm.sharding import assign_shards, write_shards


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Build a corpus with correlated source, language, topic and document length."""
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "news", None], [10, 3, 3, 2])[0]
        lang = rng.choices(["en", "de"], [8 if source == "web" else 1, 1])[0]
        topic = rng.choices(["art", "law"], [3 if lang == "de" else 1, 2])[0]
        text = "w " * rng.randrange(60 if source == "books" else 30)
        rows.append((doc_id, text, source, lang, topic))
    path = str(tmp_path_factory.mktemp("skewed") / "documents")
    schema = "doc_id bigint, text string, source string, lang string, topic string"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def sum_tokens_by(rows, dimension, weight_fn):
    totals = defaultdict(float)
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return totals


def test_mixture_matches_all_target_marginals(skewed):
    sources = {"web": 4, "books": 3, "news": 2, None: 1}
    targets = {"source": sources, "lang": 0.5, "topic": {"art": 0.5, "law": 0.5}}
    rows = mix_to_targets(skewed, targets, token_share=0.6).collect()
    budget = 0.6 * sum(row.n_tokens for row in rows)
    lang_weights = {
        lang: n**0.5 for lang, n in sum_tokens_by(rows, "lang", lambda row: 1).items()
    }
    assert len(rows) == 6000 and max(row.probability for row in rows) == 1
    for dimension, shares in {**targets, "lang": lang_weights}.items():
        expected = {
            level: budget * share / sum(shares.values())
            for level, share in shares.items()
        }
        assert sum_tokens_by(
            rows, dimension, lambda row: row.probability
        ) == pytest.approx(expected, 1e-3)
        assert sum_tokens_by(rows, dimension, lambda row: row.kept) == pytest.approx(
            expected, 0.1
        )


def test_distributed_and_single_task_raking_match_reference(skewed):
    targets = {"source": 0.0, "lang": 0.0}
    rows = index_by_doc_id(mix_to_targets(skewed, targets, 0.2, max_sweeps=2))
    assert rows == index_by_doc_id(
        mix_to_targets(skewed, targets, 0.2, max_sweeps=2, max_cells_in_a_task=0)
    )

    budget = 0.2 * sum(row.n_tokens for row in rows.values())
    weights = dict.fromkeys(rows, 0.2)
    for dimension in [*targets] * 2:
        totals = sum_tokens_by(
            rows.values(), dimension, lambda row: weights[row.doc_id]
        )
        for doc_id, row in rows.items():
            weights[doc_id] *= budget / len(totals) / totals[row[dimension]]
    assert {doc_id: row.probability for doc_id, row in rows.items()} == pytest.approx(
        weights
    )


def test_keeps_underrepresented_levels_and_drops_unlisted_levels(skewed):
    mixed_df = mix_to_targets(skewed, {"source": {"news": 1, "web": 1}}, 0.5)
    probabilities = {row.source: row.probability for row in mixed_df.collect()}
    assert probabilities["news"] == 1 and 0 < probabilities["web"] < 1
    assert probabilities["books"] == probabilities[None] == 0


def test_kept_documents_match_sampling_decisions(skewed):
    docs = add_edge_case_rows(skewed)
    mixture = fit_mixture(docs, {"source": 0.5, "lang": 0.0}, 0.4, max_sweeps=2)
    sampled_df = mixture.kept_documents()
    texts = dict(skewed.select("doc_id", "text").collect())
    assert sampled_df.dtypes == docs.dtypes
    expected = {
        doc_id: texts[doc_id]
        for doc_id in index_by_doc_id(mixture.decisions().filter("kept"))
    }
    assert (
        expected
        and {doc_id: row.text for doc_id, row in index_by_doc_id(sampled_df).items()}
        == expected
    )


def test_sampling_does_not_shuffle_documents(skewed):
    sampled_df = fit_mixture(skewed, {"source": 0.5}, 0.4).kept_documents()
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "Exchange hashpartitioning" not in plan


def test_word_count_and_keyword_topic(spark):
    texts = [
        (None,),
        (" \n",),
        ("MIT License\tapplies",),
        ("write to a@b",),
        ("just words",),
    ]
    df = spark.createDataFrame(texts, "text string").select(
        word_count(), keyword_topic()
    )
    assert list(map(tuple, df.collect())) == [
        (0, "general"),
        (0, "general"),
        (3, "legal"),
        (3, "contact"),
        (2, "general"),
    ]


def test_shards_are_stratified_and_balanced(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = dict(skewed.select("doc_id", "source").collect())
    assignments = index_by_doc_id(assign_shards(skewed, 23))
    assert assignments.keys() == sources.keys()
    for shard in range(23):
        rows = sorted(
            (row for row in assignments.values() if row.shard == shard),
            key=lambda r: r.slot,
        )
        assert [row.slot for row in rows] in (list(range(260)), list(range(261)))
        for prefix in (rows, rows[:60]):
            counts = Counter(sources[row.doc_id] for row in prefix)
            for source, n in Counter(sources.values()).items():
                assert abs(counts[source] - n * len(prefix) / 6000) < 2
    assert assignments == index_by_doc_id(assign_shards(skewed.repartition(5), 23))
    assert assignments != index_by_doc_id(assign_shards(skewed, 23, seed=1))


def test_small_strata_are_distributed_across_all_shards(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, id, -1) AS source"
    )
    shard_counts = (
        assign_shards(docs, 4)
        .filter("doc_id < 2000")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [row["count"] for row in shard_counts] == pytest.approx([500] * 4, abs=50)


def test_shards_are_written_in_slot_order(skewed, tmp_path):
    write_shards(skewed.withColumn("slot", lit("old")), str(tmp_path / "shards"), 4)
    for shard in range(4):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["slot"].to_pylist() == list(range(1500))
