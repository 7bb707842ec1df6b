"""Tokenize documents using a tokenizer file from the ``tokenizers`` library.

The library spends most of its time tracking offsets, and repeats the BPE merges for every
occurrence of a word. For pipelines known to split at word boundaries, this module pre-splits the
texts and tokenizes each distinct word once. The token ids match those of encoding the whole text.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import unflatten_bytes, flatten_bytes

BYTES_PER_BATCH = 4 << 20
REMEMBERED_BYTES = 6 << 20

# The (normalizer, pre-tokenizer) pairs for which `_mark_word_boundaries` is valid: plain byte-level
# BPE, and BPE on lowercased words with whitespace removed.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_WORD_PIPELINES = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

# A run of Latin-1 letters in UTF-8. Both pipelines treat it as one word, normalized per character.
_LATIN_WORD_PATTERN = r"^ ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Byte-level models map printable bytes to themselves, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id.

    Ids are serialized as little-endian unsigned integers of ``id_bytes`` bytes (two if all fit).
    """

    definition: Broadcast
    end_id: int
    id_bytes: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        end_id: int,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file: it is broadcast, and its size is independent of the corpus.
        With ``special_as_text``, special tokens in the input are encoded as ordinary text.
        """
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        definition = spark.sparkContext.broadcast(tokenizer.to_str())
        return cls(definition, end_id, id_bytes, special_as_text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text, with ``end_id`` appended."""
        encoder = _get_encoder(
            self.definition.value, self.id_bytes, self.special_as_text
        )
        data, offsets = encoder.encode(texts)
        end_positions = offsets[1:] // self.id_bytes
        ids = np.insert(data.view(f"<u{self.id_bytes}"), end_positions, self.end_id)
        return unflatten_bytes(
            ids.view(np.uint8), offsets + np.arange(len(offsets)) * self.id_bytes
        )


def ids_to_uint32(ids: bytes, id_bytes: int) -> bytes:
    """Convert token ids of any width to little-endian unsigned 32-bit integers."""
    return np.frombuffer(ids, f"<u{id_bytes}").astype("<u4").tobytes()


def _mark_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in UTF-8 texts that no token can span.

    The mask has an entry for each byte and one for the end. Boundaries fall between a letter and a
    non-letter ASCII character, before a space that follows a printable character, and on both sides
    of the last whitespace character before a letter, except that a space stays with its word.
    """
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter_start = is_ascii_letter | np.append(is_accented, False)[: len(data)]
    is_letter_start[offsets[offsets < len(data)]] = False
    is_letter_end = is_ascii_letter | np.append(False, is_accented)[: len(data)]
    is_space = data == 0x20
    is_break = data - 0x09 < 5
    is_printable = data - 0x21 < 94

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter_end[:-1] & (data[1:] < 0x80) & ~is_ascii_letter[1:]
    is_boundary[1:-1] |= is_printable[:-1] & is_space[1:]
    is_boundary[1:-1] |= is_break[:-1] & is_letter_start[1:]
    is_boundary[:-2] |= (is_space | is_break)[:-1] & is_letter_start[1:]
    return is_boundary


class _Encoder:
    """Encodes texts word by word, with a size-bounded LRU cache of token ids per word."""

    def __init__(self, definition: str, id_bytes: int, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._words = self._ids = pa.array([], pa.large_binary())

        config = json.loads(definition)
        added_tokens = [
            t for t in config["added_tokens"] if not (special_as_text and t["special"])
        ]
        self._added_token = "|".join(
            re.escape(token["content"]) for token in added_tokens
        )
        self._by_words = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _WORD_PIPELINES and all(
            not (token["normalized"] or re.match(_LATIN_WORD_PATTERN, token["content"]))
            for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat byte buffer of token ids and the offsets that delimit each text."""
        if not self._by_words:
            return flatten_bytes(self._by_tokenizer(texts))
        data, offsets = flatten_bytes(texts)
        is_boundary = _mark_word_boundaries(data, offsets)
        if self._added_token:
            added_token_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added_token)
            )
            for row in added_token_rows.to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._look_up(unflatten_bytes(data, word_offsets))
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return and cache each word's token ids, evicting the least recently used words first."""
        words = words.dictionary_encode()
        positions = pc.index_in(self._words, words.dictionary)
        is_hit = positions.is_valid()
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words.dictionary)), hits)
        is_latin = pc.match_substring_regex(
            words.dictionary.take(misses), _LATIN_WORD_PATTERN
        )
        latin_misses = misses[np.asarray(is_latin)]
        other_misses = misses[~np.asarray(is_latin)]

        order = np.concatenate([hits, latin_misses, other_misses])
        ids = pa.concat_arrays(
            [
                self._ids.filter(is_hit),
                self._by_model(words.dictionary.take(latin_misses)),
                self._by_tokenizer(words.dictionary.take(other_misses)),
                self._ids.filter(pc.invert(is_hit)),
            ]
        )
        recent_words = [
            words.dictionary.take(order),
            self._words.filter(pc.invert(is_hit)),
        ]
        recent_words = pa.concat_arrays(recent_words)
        n_cached = np.searchsorted(flatten_bytes(recent_words)[1], REMEMBERED_BYTES) - 1
        self._words, self._ids = recent_words[:n_cached], ids[:n_cached]
        return ids.take(np.argsort(order)[words.indices.to_numpy()])

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode Latin-1 words directly with the model, mapping them to its alphabet in bulk."""
        if not len(words):
            return words
        text = b"\n".join(words.to_numpy(zero_copy_only=False)).decode()
        if self._tokenizer.normalizer:
            text = text.lower().replace(" ", "")
        text, _ = codecs.charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)
        mapped_words = text.split(_BYTE_ALPHABET[ord("\n")])
        tokenize = self._tokenizer.model.tokenize
        return self._pack(
            [token.id for token in tokenize(word)] for word in mapped_words
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return self._pack(encode(text).ids for text in decoded)

    def _pack(self, encodings: Iterable[list[int]]) -> pa.Array:
        ids, offsets = array("I"), [0]
        for encoding in encodings:
            ids.fromlist(encoding)
            offsets.append(len(ids))
        data = np.asarray(ids).astype(self._id_type).view(np.uint8)
        return unflatten_bytes(data, np.array(offsets) * self._id_type.itemsize)


_get_encoder = lru_cache(maxsize=1)(_Encoder)
