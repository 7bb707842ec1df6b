"""Process DataFrame partitions with NumPy in size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.sources import files
from tillhouse.sources.scratch import get_checkpoint_dir

SLICE_BYTES = 1 << 18
_ARCHIVE_NAME = "tillhouse-code.zip"
_SHIP_PACKAGE_LOCK = Lock()

Columns = Sequence[pa.Array | np.ndarray | list]


def _iter_modules(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, code in _iter_modules(resources.files("tillhouse"), "tillhouse"):
                archive.writestr(name, code)
        path = files.join(
            get_checkpoint_dir(spark), f"code-{uuid.uuid4().hex}", _ARCHIVE_NAME
        )
        fs = files.FileSystem(spark, path)
        fs.write_bytes(path, buffer.getvalue())
        sc.addPyFile(fs.url(path))


def map_slices(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice from `slice_batches`. It must return columns in ``schema`` order."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, payload_col, target_bytes)),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], payload_col: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``target_bytes`` of ``payload_col``, plus one whole value."""
    for batch in batches:
        sizes = pc.binary_length(batch[payload_col]).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to roughly ``target_size`` without splitting any group.

    ``size_func`` returns the size of each row. The caller must ensure that group sizes are bounded.
    """
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        sizes = size_func(combined).astype(np.int64)
        group_starts = find_run_starts(combined[key].to_numpy())
        starts = group_starts[
            find_run_starts((np.cumsum(sizes) - sizes)[group_starts] // target_size)
        ]
        for start, stop in pairwise(starts):
            yield combined.slice(start, stop - start)
        remainder = [combined.slice(start) for start in starts[-1:]]
    yield from remainder


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
