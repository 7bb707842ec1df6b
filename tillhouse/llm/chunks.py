"""Text fingerprints based on content-defined chunking, robust to insertions and deletions.

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): the boundary condition is
stricter before the normal size and looser after it. A fingerprint is the sorted set of a text's
chunks, each encoded as eight big-endian bytes: a 48-bit digest followed by a 16-bit length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import Columns, flatten_bytes, map_slices
from tillhouse.llm.corpus import select_text_bytes, encode_utf8

WINDOW_BYTES = 16
_LENGTH_MASK = 0xFFFF
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = 2 * hash + gear[byte]`` at each byte."""
    hashes = _GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, normal and maximum chunk sizes in bytes. A text's last chunk may be smaller."""

    least: int = 16
    normal: int = 64
    greatest: int = 256

    def __post_init__(self):
        if (
            not WINDOW_BYTES
            <= self.least
            <= self.normal
            <= self.greatest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from {WINDOW_BYTES} to {_LENGTH_MASK}"
            )

    def _chunks(
        self, strict: bytes, loose: bytes, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield one text's chunk ranges, given per-byte strict and loose boundary flags."""
        min_size = self.least
        normal_size = self.normal
        max_size = self.greatest
        while start < end:
            stop = (
                strict.find(1, start + min_size - 1, start + normal_size) + 1
                or loose.find(1, start + normal_size, start + max_size) + 1
                or start + max_size
            )
            yield start, stop if stop < end else end
            start = stop

    def fingerprints(self, texts: pa.Array) -> list[bytes]:
        """Fingerprint each text. Boundaries only depend on hash windows fully inside that text."""
        data, offsets = flatten_bytes(texts)
        hashes = gear_hashes(data)
        content = data.tobytes()
        strict = (hashes < 2**15 // self.normal).tobytes()
        loose = (hashes < 2**17 // self.normal).tobytes()
        fingerprints = []
        for text_start, text_end in pairwise(offsets.tolist()):
            chunks = {
                xxh3_64_intdigest(content[start:stop]) & ~_LENGTH_MASK | stop - start
                for start, stop in self._chunks(strict, loose, text_start, text_end)
            }
            fingerprints.append(np.array(sorted(chunks), ">u8").tobytes())
        return fingerprints


def fingerprint_columns(
    df: DataFrame,
    column_map: Mapping[str, str],
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Replace text columns with binary fingerprint columns, named according to ``column_map``.

    Identical texts have identical fingerprints; null or empty text has an empty fingerprint. All
    rows and other columns are preserved, except columns whose name matches a fingerprint column.
    """
    other_cols = df.drop(*column_map, *column_map.values()).columns
    encoded_df = df.select(
        *(col(f"`{name.replace('`', '``')}`") for name in other_cols),
        *(
            encode_utf8(text_col).alias(output_col)
            for text_col, output_col in column_map.items()
        ),
    )
    n_other = len(other_cols)

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:n_other], *map(
            chunking.fingerprints, batch.columns[n_other:]
        )

    return map_slices(
        encoded_df,
        encoded_df.columns[n_other],
        fingerprint_batch,
        encoded_df.schema.toDDL(),
    )


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint``. See `corpus` for edge cases."""
    return fingerprint_columns(
        select_text_bytes(docs), {"text": "fingerprint"}, chunking
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the length-weighted fraction of distinct chunks in ``fingerprint`` also in ``other``.

    An empty text is only contained in another empty text. Null is treated as empty.
    """

    def compute_containment(left: bytes | None, right: bytes | None) -> float:
        if not (left and right):
            return float(not left and not right)
        left = np.frombuffer(left, ">u8")
        right = np.frombuffer(right, ">u8")
        is_shared = right.take(np.searchsorted(right, left), mode="clip") == left
        lengths = left & _LENGTH_MASK
        return lengths[is_shared].sum() / lengths.sum()

    @arrow_udf("double")
    def containment_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_containment, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return containment_udf(fingerprint, other)
