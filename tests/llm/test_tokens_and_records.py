"""Test token IDs against full-text tokenization, and record files against a reference parser."""

import os
import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    assign_doc_ids,
    prose,
)
from tillhouse.llm import tokens
from tillhouse.llm.records import fetch_records, read_index, read_records, write_records
from tillhouse.llm.tokens import Vocabulary

EDGE_CASE_CHARS = "aSÉ×'1.< \ń 語"


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def assert_same_ids(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        expected = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        assert (
            np.frombuffer(ids, f"<u{vocabulary.id_bytes}").tolist() == expected
        ), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    vocabulary = Vocabulary.load(spark, name, end_id=2)
    tokenizer = load_reference_tokenizer(name)
    assert_same_ids(
        vocabulary, tokenizer, list(map("".join, product(EDGE_CASE_CHARS, repeat=4)))
    )
    assert_same_ids(
        vocabulary, tokenizer, [f"x{c}y {c} {c}{c}z" for c in map(chr, range(0x250))]
    )
    assert_same_ids(vocabulary, tokenizer, [*EDGE_CASE_TEXTS[1:], prose(1, 3000)])

    @settings(max_examples=100, deadline=None)
    @given(
        st.lists(
            st.text(
                st.sampled_from(EDGE_CASE_CHARS + "tl\t\r")
                | st.characters(codec="utf-8")
            )
        )
    )
    def check_generated_texts(texts):
        assert_same_ids(vocabulary, tokenizer, texts)

    check_generated_texts()


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 200)
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    for seed in range(5):
        assert_same_ids(vocabulary, tokenizer, [prose(seed), "", prose(seed + 1)])


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    vocabulary = Vocabulary.load(
        spark, "byte_bpe_50k.json", 50256, special_as_text=True
    )
    assert_same_ids(vocabulary, tokenizer, EDGE_CASE_TEXTS[1:])


def test_supports_custom_pre_tokenizer_and_32_bit_ids(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    vocabulary = Vocabulary.load(
        spark, "prefixed.json", end_id=70_000, folder=str(tmp_path)
    )
    assert vocabulary.id_bytes == 4
    assert_same_ids(vocabulary, tokenizer, [*EDGE_CASE_TEXTS[1:], prose(2)])


def parse_record_file(content):
    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32

    while content:
        length, checksum = struct.unpack_from("<QI", content)
        payload = content[12 : 12 + length]
        assert checksum == compute_masked_crc(content[:8])
        assert struct.unpack_from("<I", content, 12 + length) == (
            compute_masked_crc(payload),
        )
        yield np.frombuffer(payload, "<u2").tolist()
        content = content[16 + length :]


def test_records_round_trip_in_id_order(spark, vocabulary, encode, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0), prose(99, 50_000)]
    )
    store_path = tmp_path / "a störe [1] 100%"
    write_records(make_corpus(spark, texts), vocabulary, str(store_path))

    expected = {doc_id: encode(texts[doc_id]) for doc_id in sorted(texts)}
    part_files = sorted((store_path / "records").iterdir())
    assert len(part_files) > 1
    assert [
        ids for part in part_files for ids in parse_record_file(part.read_bytes())
    ] == [*expected.values()]

    offsets = accumulate(map(len, expected.values()), initial=0)
    ordered = read_records(spark, str(store_path)).collect()
    assert list(map(tuple, ordered)) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(expected.items(), offsets)
    ]
    shuffled = read_records(spark, str(store_path), shuffle_seed=1).collect()
    assert shuffled != ordered and sorted(shuffled) == ordered
    assert shuffled == read_records(spark, str(store_path), shuffle_seed=1).collect()
    with pytest.raises(FileExistsError):
        write_records(make_corpus(spark, texts), vocabulary, str(store_path))


def test_corruption_is_detected_and_other_records_remain_readable(
    spark, vocabulary, tmp_path
):
    store_path = str(tmp_path / "store")
    write_records(
        make_corpus(spark, {1: prose(1), 2: prose(2)}), vocabulary, store_path
    )
    first_part = min((tmp_path / "store" / "records").iterdir())
    original = first_part.read_bytes()
    # Deliberately corrupt the length field, its checksum and the token IDs, one at a time.
    for offset in (0, 9, 20):
        first_part.write_bytes(
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )
        with pytest.raises(PythonException, match="CorruptRecord"):
            fetch_records(read_index(spark, store_path), store_path).collect()
    assert list(
        index_by_doc_id(
            fetch_records(
                read_index(spark, store_path).filter("doc_id = 2"), store_path
            )
        )
    ) == [2]
