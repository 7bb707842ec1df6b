"""Test repeated passage removal and the suffix array index against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    assign_doc_ids,
    prose,
)
from tillhouse.llm import anchors
from tillhouse.llm.bwt import (
    build_bounded_lcp_array,
    burrows_wheeler,
    build_suffix_array,
)
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.queries import repeated_passages

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


@settings(max_examples=200, deadline=None)
@given(
    small_alphabet_bytes, st.integers(1, 5), small_alphabet_bytes, st.integers(1, 60)
)
def test_suffix_and_bounded_lcp_arrays_match_brute_force(
    pattern, n_repeats, tail, threshold
):
    text = pattern * n_repeats + tail
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(text[i:] for i in range(len(text) + 1))
    assert [text[i:] for i in suffix_array] == suffixes
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    lcp_array = build_bounded_lcp_array(burrows_wheeler(data, suffix_array), threshold)
    assert lcp_array.tolist() == [min(n, threshold) for n in prefix_lengths]


@pytest.mark.parametrize("length, slack", [(1, 0), (5, 3), (12, 0), (40, 30)])
def test_segments_cover_each_window_once_with_consistent_anchors(
    length, slack, monkeypatch
):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 100)
    texts = [
        text.encode() for text in (prose(1), "x" * length, "ab" * 200, "so " + prose(1))
    ]
    joined = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    positions, anchor_by_window = [], {}
    segments = anchors.split_into_segments(
        np.frombuffer(joined, np.uint8), offsets, length, slack
    )
    for text_idx, start, stop, anchor in zip(*segments):
        assert stop - start < 2 * length
        for i in range(start, stop - length + 1):
            positions.append((text_idx, i - offsets[text_idx]))
            assert anchor_by_window.setdefault(joined[i : i + length], anchor) == anchor
    assert positions == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - length + 1)
    ]


def brute_force_dedup(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained
    return results


def removed(spark, texts, *args):
    rows = index_by_doc_id(remove_repeated_passages(make_corpus(spark, texts), *args))
    return {
        doc_id: (list(map(tuple, row.spans)), row.kept) for doc_id, row in rows.items()
    }


def test_removes_repeated_passages_of_at_least_400_bytes(spark, tmp_path):
    passage = prose(100, 200)
    exact = "".join(map(str, range(1000, 1100)))
    short = prose(101)[:300]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                prose(seed, 30) + passage[seed * 9 :] + prose(-seed, 30)
                for seed in range(1, 12)
            ),
            *[prose(50)] * 3,
            prose(51, 300),
            prose(51, 300).replace(". ", "! ", 1),
            prose(52) + " and again " + prose(52),
            f"<{exact}>",
            f"[{exact}]",
            f"({exact[::-1][:399]})",
            f"|{exact[::-1][:399]}|",
            *[short] * 4,
            prose(53, 60_000) + passage,
        ]
    )
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = index_by_doc_id(repeated_passages(spark, str(tmp_path)))
    for doc_id, (spans, retained) in brute_force_dedup(texts, 400).items():
        n_bytes = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(retained).hexdigest()
        assert tuple(rows[doc_id]) == (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            digest,
        )


@pytest.mark.parametrize("length", [1, 9])
def test_deduplicates_short_strings_over_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = assign_doc_ids(
        ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(40)]
    )
    texts[0] = "q"
    assert removed(spark, texts, length) == brute_force_dedup(texts, length)


def test_skewed_anchors_are_reprocessed_without_missing_duplicates(spark):
    shared_text = prose(7, 12)
    texts = assign_doc_ids(
        [prose(seed, 4) + shared_text + prose(seed + 500, 4) for seed in range(150)]
    )
    texts |= {n: "z" * n for n in range(18, 60)}
    assert removed(spark, texts, 20, 100) == brute_force_dedup(texts, 20)


def test_removes_self_overlapping_repeats(spark):
    rng = random.Random(0)
    patterns = [
        rng.randbytes(n).hex()[:n]
        for n in (1, 7, 7, 7, 40, 150, 299, 301, 399, 400) * 6
    ]
    runs = [
        (pattern * 900)[: 399 + len(pattern) + rng.choice([0, 1, 2, 90])]
        for pattern in patterns
    ]
    texts = {
        n: prose(n, n % 3 * 40) + run + prose(n + 99, n % 2)
        for n, run in enumerate(runs)
    }
    assert removed(spark, texts, 400) == brute_force_dedup(texts, 400)


def test_full_dataset_matches_brute_force(spark, dataset):
    texts = dict(read_documents(spark, dataset).select("doc_id", "text").collect())
    assert removed(spark, texts, 400) == brute_force_dedup(texts, 400)
