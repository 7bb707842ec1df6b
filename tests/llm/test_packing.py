"""Test sequence packing against a brute-force search, and check that pieces round-trip exactly."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_doc_ids, prose
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_chunks,
    pack_sum_of_squares,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 9), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(sequence_id, length):
        new_gaps = [
            gap - length * (i == sequence_id) for i, gap in enumerate([*gaps, 9])
        ]
        return sum(n * n for gap, n in Counter(new_gaps).items() if 0 < gap < 9)

    gaps = []
    for length, chosen in zip(
        lengths, pack_sum_of_squares(np.array(lengths), 9).tolist(), strict=True
    ):
        candidates = [i for i, gap in enumerate([*gaps, 9]) if gap >= length]
        assert chosen in candidates
        assert placement_cost(chosen, length) == min(
            placement_cost(i, length) for i in candidates
        )
        gaps += [9] * (chosen == len(gaps))
        gaps[chosen] -= length


def test_sequence_count_is_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 5000).astype(int) % 2048 + 1
    sequence_ids = pack_chunks(np.sort(lengths)[::-1], 2048)
    assert sequence_ids.max() + 1 <= 1.002 * lengths.sum() / 2048 + 1
    assert pack_chunks(np.full(3000, 300), 2048).max() + 1 == 500


def test_pieces_reconstruct_documents_and_fill_sequences(spark, vocabulary, encode):
    rng = random.Random(0)
    boundary_texts = [" a" * n for n in (62, 63, 64, 127, 128)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *(prose(n, rng.randrange(40)) for n in range(300)),
        ]
    )
    packed_df = pack_documents(
        make_corpus(spark, texts), vocabulary, capacity=64, pieces_per_group=200
    )
    pieces = sorted(packed_df.collect())

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u2").tolist()
        assert (
            piece.start == len(by_document[piece.doc_id])
            and piece.length == len(ids) > 0
        )
        assert piece.piece == -(-piece.start // 64) and (
            piece.length == 64 or piece.piece == 0
        )
        by_document[piece.doc_id] += ids
    assert by_document == {doc_id: encode(text) for doc_id, text in texts.items()}

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(by_sequence[piece.sequence_id]) <= 64 - piece.length
        by_sequence[piece.sequence_id] += np.frombuffer(piece.ids, "<u2").tolist()
    assert len(by_sequence) <= 1.05 * sum(piece.length for piece in pieces) / 64
    assembled = assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    assert {
        sequence_id: np.frombuffer(ids, "<u2").tolist()
        for sequence_id, ids in assembled
    } == by_sequence
    assert pieces == sorted(
        pack_documents(make_corpus(spark, texts, 7), vocabulary, 64, 200).collect()
    )
