"""Test text statistics against a reference, and both quality classifiers on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    junk,
    make_labels,
    assign_doc_ids,
    prose,
)
from tillhouse.functions.draws import HashSampler
from tillhouse.llm.corpus import (
    read_documents,
    read_labels,
    sample_labels,
    prefilter_bottom_k,
)
from tillhouse.llm.decision_list import Condition, first_matching_rule, learn_rules
from tillhouse.llm.importance import (
    SMOOTHING,
    find_best_threshold,
    gumbel_top_k,
    hashed_ngrams,
    resample_by_importance,
)
from tillhouse.llm.quality_rules import judge_by_rules

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeat_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            bool(WORD_PATTERN.search(x)) and x in lines[:i] for i, x in enumerate(lines)
        ),
        "n_repeat_words": len(repeat_indices),
        "base_failed": len(words) < 50 or 100 * len(repeat_indices) > 50 * len(words),
    }


def test_statistics_and_base_rules_without_labels(spark):
    words = [f"w{n}" for n in range(50)]
    boundary_cases = [words[:49], words, words + ["a"] * 50, words + ["a"] * 51]
    other_texts = ["x\n \n \nx\nx \nX\nx\n\n", prose(1, 9000), *map(junk, range(4))]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), *other_texts]
    )
    rows = index_by_doc_id(
        judge_by_rules(make_corpus(spark, texts), make_labels(spark, {}))
    )
    for doc_id, text in texts.items():
        expected = reference_statistics(text or "")
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert rows[doc_id].kept is not expected["base_failed"]


@pytest.mark.parametrize("limit", [0, 1, 700, 20_000, 50_000])
def test_label_sample_is_bottom_k_by_hash_with_bounded_prefilter(spark, limit):
    labels_df = spark.range(40_000).selectExpr("id AS doc_id", "id % 3 AS quality")
    docs_df = labels_df.filter("doc_id % 2 = 0")
    hash_col = HashSampler(5, "doc_id").bits("label")
    expected = [
        doc_id
        for _, doc_id in sorted(docs_df.select(hash_col, "doc_id").collect())[:limit]
    ]
    assert [
        row.doc_id for row in sample_labels(labels_df, docs_df, limit, seed=5).collect()
    ] == expected
    assert prefilter_bottom_k(docs_df, hash_col, limit).count() <= 2.2 * limit + 10


def test_rules_recover_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples():
        features = dict(zip("abcd", rng.random((4, 4000))))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.3) | (
            features["c"] > 0.9
        )

    features, labels = generate_examples()
    rules = learn_rules(features, labels ^ (rng.random(4000) < 0.03))
    features, labels = generate_examples()
    predictions = np.any(
        [np.all([c.holds(features) for c in rule], axis=0) for rule in rules], axis=0
    )
    assert (predictions == labels).mean() > 0.99
    assert sum(map(len, rules)) <= 10


def test_learns_no_rules_from_single_class_or_constant_feature():
    assert learn_rules({"a": np.arange(9.0)}, np.ones(9, bool)) == []
    assert learn_rules({"a": np.arange(9.0)}, np.zeros(9, bool)) == []
    assert learn_rules({"a": np.ones(10)}, np.arange(10) < 5) == []


def test_returns_description_of_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1), Condition("id", False, 2)),
        (Condition("id", True, 0.5),),
    ]
    result_df = spark.range(4).select(first_matching_rule(rules, {"id": col("id")}))
    expected = [None, "id > 0.5", "id > 1 AND id <= 2", "id > 0.5"]
    assert [row[0] for row in result_df.collect()] == expected


def test_ngrams_do_not_cross_document_boundaries():
    rows, buckets = hashed_ngrams(
        pa.array([b"red fox.", b"", b" \n", b"fox", b"red\tfox ."])
    )
    first, empty, blank, single, spaced = (
        sorted(buckets[rows == row]) for row in range(5)
    )
    assert len(set(first)) == 5 and first == spaced and empty == blank == []
    assert len(single) == 1 and single[0] in first


def test_importance_weights_are_leave_one_out_likelihood_ratios(spark):
    texts = {n: (junk if n % 5 == 0 else prose)(n, 40) for n in range(20)} | {20: None}
    labels = {n: int(n % 5 > 0) for n in range(10)} | {11: None, 999: 1}
    rows = index_by_doc_id(
        resample_by_importance(
            make_corpus(spark, texts), make_labels(spark, labels), k=7
        )
    )
    assert sum(row.kept for row in rows.values()) == 7

    ngram_bags = {
        n: Counter(hashed_ngrams(pa.array([(t or "").encode()]))[1])
        for n, t in texts.items()
    }
    raw_counts = sum(ngram_bags.values(), Counter())
    target_counts = sum(
        (bag for n, bag in ngram_bags.items() if labels.get(n)), Counter()
    )
    scale = target_counts.total() / raw_counts.total()
    for n, bag in ngram_bags.items():
        raw_loo, target_loo = raw_counts - bag, (
            target_counts - bag if labels.get(n) else target_counts
        )
        ratios = [
            (target_loo[b] + SMOOTHING) / (raw_loo[b] * scale + SMOOTHING)
            for b in bag.elements()
        ]
        assert rows[n].log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / max(len(ratios), 1)
        )


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 3 * (id % 2)) AS log_weight"
    )
    sampled = gumbel_top_k(weighted_df, 1000, seed=3).filter("kept").collect()
    assert len(sampled) == 1000
    assert sum(row.doc_id % 2 for row in sampled) == pytest.approx(800, abs=45)


def test_threshold_minimizes_errors_with_widest_margin():
    scores = np.array([-3.0, -2.9, -2.0, 0.0, 0.1])
    assert find_best_threshold(scores, np.array([False, True, False, True, True])) == -1
    assert (
        find_best_threshold(scores, np.ones(5, bool))
        == find_best_threshold(scores, np.zeros(5, bool))
        == -math.inf
    )
    assert find_best_threshold(np.zeros(2), np.array([True, False])) == -math.inf


def test_threshold_is_robust_to_single_outlier():
    scores = np.array([-2.0] * 200 + [-0.1] + [0.0] * 200)
    assert find_best_threshold(scores, scores == 0) == -1.05


@pytest.mark.parametrize("judge", [judge_by_rules, resample_by_importance])
def test_filters_unlabelled_junk_and_keeps_clean_documents(spark, judge):
    is_clean = {n: n % 5 > 0 for n in range(400)}
    docs_df = make_corpus(
        spark, {n: (prose if clean else junk)(n) for n, clean in is_clean.items()}
    )
    labels_df = make_labels(spark, {n: int(is_clean[n]) for n in range(300)})
    rows = index_by_doc_id(judge(docs_df, labels_df, max_labels=200))
    assert {n: rows[n].kept for n in range(300, 400)} == {
        n: is_clean[n] for n in range(300, 400)
    }


@pytest.mark.parametrize("judge", [judge_by_rules, resample_by_importance])
def test_accuracy_on_held_out_labels(spark, large_dataset, judge):
    labels_df = read_labels(spark, large_dataset)
    predictions_df = judge(
        read_documents(spark, large_dataset), labels_df.filter("doc_id % 3 > 0")
    )
    if "base_failed" in predictions_df.columns:
        predictions_df = predictions_df.filter("NOT base_failed")
    held_out = predictions_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).groupBy("quality")
    retention_rates = dict(held_out.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.03
