"""Test SimHash grouping against reference fingerprints and a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    assign_doc_ids,
    prose,
)
from tillhouse.llm import hamming
from tillhouse.llm.queries import simhash_groups


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def collect_edges(spark, fingerprints, radius):
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = hamming.build_fingerprint_edges(
        spark.createDataFrame(signed_rows, "fingerprint bigint"), radius
    )
    return [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]


@pytest.mark.parametrize(
    "radius, fold_bits", [(0, 12), (1, 12), (3, 12), (4, 12), (4, 25)]
)
def test_edges_yield_same_components_as_all_pairs(
    spark, radius, fold_bits, monkeypatch
):
    monkeypatch.setattr(hamming, "MIN_FOLD_BITS", fold_bits)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        bits = rng.sample(
            rng.choice([range(64), range(57, 64)]), rng.randint(1, radius + 2)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = set(fingerprints)

    edges = collect_edges(spark, fingerprints, radius)
    near_pairs = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert len(set(edges)) == len(edges) and set(edges) <= set(near_pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    centre = random.Random(1).getrandbits(64)
    fingerprints = [centre ^ (1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_edges(spark, fingerprints, 4)
    assert set(reference_connected_components(fingerprints, edges).values()) == {
        min(fingerprints)
    }
    assert len(edges) < 50 * len(fingerprints)


def test_groups_near_duplicate_documents(spark, tmp_path):
    originals = [prose(seed, 400) for seed in range(12)]
    edited = [
        text + " tail" * n + f" end{n}" for text in originals for n in range(1, 6)
    ]
    long_text = prose(77, 70_000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *originals,
            *edited,
            "one two\tTHREE",
            originals[0],
            long_text,
        ]
    )
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    assert index_by_doc_id(simhash_groups(spark, str(tmp_path))) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", min_doc_id)
        for doc_id, min_doc_id in reference_connected_components(
            texts, near_pairs
        ).items()
    }
