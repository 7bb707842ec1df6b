"""Storage of token ids as length-delimited binary records, with an offset index for random access.

A store is a directory. ``records/part-NNNNNN.rec`` files hold one record per document, in ascending
``doc_id`` order within and across the files. All numbers are little-endian:

    uint64 length | uint32 length checksum | ``length`` bytes of token ids | uint32 payload checksum

Checksums are masked (rotated and offset) CRC-32s, so CRCs embedded in the data cannot cancel them
out. ``index/`` is a Parquet table of ``doc_id``, ``file_no``, ``offset`` (the record's byte
offset), ``start`` (the token count of all preceding documents), ``n_tokens`` and ``id_bytes``. The
index is written last, so its presence marks the store as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from tillhouse.functions.draws import HashSampler
from tillhouse.llm.batches import Columns, map_batches, slice_batches, rebatch_by_group
from tillhouse.llm.corpus import select_text_bytes
from tillhouse.llm.tokens import BYTES_PER_BATCH, Vocabulary, ids_to_uint32
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_FRAME_BYTES = _HEADER_BYTES + _CHECKSUM.size
_MASK_OFFSET = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record's length or payload does not match its checksum."""


def masked_checksum(content: bytes) -> bytes:
    """Return the CRC-32 of ``content``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    """Encode ``payload`` as a record with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_payload(file: pa.NativeFile, path: str, offset: int, size: int) -> bytes:
    record = file.read_at(size + _FRAME_BYTES, offset)
    payload = record[_HEADER_BYTES : _HEADER_BYTES + size]
    if record != frame(payload):
        raise CorruptRecord(f"the record at byte {offset} of {path} is damaged")
    return payload


def _records_url(spark: SparkSession, store_dir: str) -> str:
    return files.FileSystem(spark, store_dir).url(files.join(store_dir, "records"))


def _open_folder(url: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URL, which leaves non-ASCII unescaped."""
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe="%/:@"))


def _file_name(file_no: int) -> str:
    return f"part-{file_no:06d}.rec"


def _write_files(sorted_docs: DataFrame, vocabulary: Vocabulary, url: str) -> DataFrame:
    """Write each partition as one file and return the location of each record.

    Each task attempt writes to a unique temporary file and renames it on completion. All attempts
    for a partition write the same bytes, so retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, records_dir = _open_folder(url)
        fs.create_dir(records_dir)
        file_no = TaskContext.get().partitionId()
        temp_path = f"{records_dir}/.{uuid.uuid4().hex}"
        tokens_written = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in slice_batches(
                chain([first_batch], batches), "text", BYTES_PER_BATCH
            ):
                records = list(map(frame, vocabulary.encode(batch["text"]).to_pylist()))
                sizes = np.fromiter(map(len, records), np.int64)
                n_tokens = (sizes - _FRAME_BYTES) // vocabulary.id_bytes
                offsets = file.tell() + np.cumsum(sizes) - sizes
                starts = tokens_written + np.cumsum(n_tokens) - n_tokens
                tokens_written += n_tokens.sum()
                file.write(b"".join(records))
                yield batch["doc_id"], [file_no] * len(batch), offsets, starts, n_tokens
        fs.move(temp_path, f"{records_dir}/{_file_name(file_no)}")

    schema = "doc_id bigint, file_no int, offset bigint, start bigint, n_tokens bigint"
    return materialize(map_batches(sorted_docs, write_partition, schema))


def write_records(docs: DataFrame, vocabulary: Vocabulary, store_dir: str) -> None:
    """Tokenize all documents and write their ids to a new directory shared by the executors.

    Every document ends with the vocabulary's EOS token; a null or empty text has only that token.
    See `corpus` for how other irregular rows are handled. An empty corpus produces a store with an
    empty index.
    """
    spark = docs.sparkSession
    if files.FileSystem(spark, store_dir).exists(store_dir):
        raise FileExistsError(f"{store_dir} already exists")
    sorted_docs = (
        select_text_bytes(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    entries = _write_files(sorted_docs, vocabulary, _records_url(spark, store_dir))

    tokens_per_file = dict(entries.groupBy("file_no").sum("n_tokens").collect())
    counts = (
        tokens_per_file.get(file_no, 0)
        for file_no in range(max(tokens_per_file, default=0))
    )
    file_starts = ",".join(map(str, accumulate(counts, initial=0)))
    file_start = split(lit(file_starts), ",").cast("array<bigint>")[col("file_no")]
    index = entries.withColumns(
        {"start": file_start + col("start"), "id_bytes": lit(vocabulary.id_bytes)}
    )
    index.write.parquet(files.join(store_dir, "index"))


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the index of a record store."""
    return spark.read.parquet(files.escape_glob(files.join(store_dir, "index")))


def fetch_records(entries: DataFrame, store_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for index entries, preserving order.

    Token ids are returned as little-endian unsigned 32-bit integers. Both checksums of every record
    are verified, and a mismatch fails the read with `CorruptRecord`.
    """
    url = _records_url(entries.sparkSession, store_dir)

    def get_payload_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return batch["n_tokens"].to_numpy() * batch["id_bytes"].to_numpy()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, records_dir = _open_folder(url)
        for batch in rebatch_by_group(
            batches, "doc_id", get_payload_sizes, BYTES_PER_BATCH
        ):
            index_cols = (
                batch[name].to_pylist() for name in ("file_no", "offset", "id_bytes")
            )
            requests = sorted(
                zip(*index_cols, get_payload_sizes(batch).tolist(), range(len(batch)))
            )
            ids = [b""] * len(batch)
            for file_no, file_requests in groupby(requests, lambda request: request[0]):
                path = f"{records_dir}/{_file_name(file_no)}"
                with fs.open_input_file(path) as file:
                    for _, offset, id_bytes, size, row in file_requests:
                        ids[row] = ids_to_uint32(
                            _read_payload(file, path, offset, size), id_bytes
                        )
            yield batch["doc_id"], batch["start"], batch["n_tokens"], ids

    entries = entries.select(
        "doc_id", "file_no", "offset", "start", "n_tokens", "id_bytes"
    )
    return map_batches(
        entries,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_records(
    spark: SparkSession, store_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records with `fetch_records`, ordered by ``doc_id`` or shuffled by ``shuffle_seed``.

    Only the index is shuffled; each task then seeks to its own records.
    """
    shuffle_keys = (
        []
        if shuffle_seed is None
        else [HashSampler(shuffle_seed, "doc_id").bits("read")]
    )
    index = read_index(spark, store_dir).repartitionByRange(
        get_shuffle_partitions(spark), *shuffle_keys, "doc_id"
    )
    return fetch_records(index.sortWithinPartitions(*shuffle_keys, "doc_id"), store_dir)
