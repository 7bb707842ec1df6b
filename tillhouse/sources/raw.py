"""Read and write raw point-of-sale batches, stored as JSON Lines in the landing directory.

Spark ignores names that begin with ``_`` or ``.``. These readers include such hidden paths.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    url_decode,
    when,
)

from tillhouse.functions.batch_names import (
    format_batch_name,
    parse_batch_time,
    is_batch,
)
from tillhouse.operators.parsing import parse_sales
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize, new_scratch_path

_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def _object_path() -> Column:
    """Return a row's source object URL: the directory of a ``part-`` file, or the file itself."""
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    # Slice by bytes to avoid recounting the path's characters for every row.
    parent = path.cast("binary").substr(
        lit(1), octet_length(path) - octet_length(name) - 1
    )
    return when(name.startswith("part-"), parent.cast("string")).otherwise(path)


def _object_key(spark: SparkSession, landing: str) -> Column:
    """Return a row's source object key, relative to the landing directory."""
    root = files.FileSystem(spark, landing).url(landing)
    key = substr(_object_path().cast("binary"), lit(len(root.encode()) + 2)).cast(
        "string"
    )
    decoded = url_decode(replace(key, lit("+"), lit("%2B")))
    return when(key.contains("%"), decoded).otherwise(key).alias("object_key")


def _select_keyed_lines(df: DataFrame, landing: str) -> DataFrame:
    return df.select(
        _object_key(df.sparkSession, landing), col("value").alias("line_text")
    )


def _filter_batch_files(df: DataFrame) -> DataFrame:
    """Filter to batch files by path only, so Spark prunes other files before opening them."""
    return df.filter(is_batch(_object_path()))


def _list_hidden_keys(spark: SparkSession, landing: str) -> tuple[list[str], list[str]]:
    """Return the keys of hidden directories and of hidden files as two lists."""
    fs = files.FileSystem(spark, landing)
    keys = fs.hidden_below(landing)
    hidden_files = [key for key in keys if fs.is_file(files.join(landing, key))]
    return sorted({*keys} - {*hidden_files}), hidden_files


def _build_glob_patterns(landing: str, keys: Sequence[str]) -> list[str]:
    return [files.escape_glob(files.join(landing, key)) for key in keys]


def list_objects(spark: SparkSession, landing: str) -> DataFrame:
    """Recursively list objects (object_key, size_bytes, modified_at) without opening any files."""
    fs = files.FileSystem(spark, landing)
    if not fs.exists(landing):
        raise FileNotFoundError(f"there is no landing folder {landing}")
    hidden_dirs, hidden_files = _list_hidden_keys(spark, landing)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listing_df = reader.load(_build_glob_patterns(landing, ["", *hidden_dirs]))
    listing_df = listing_df.select(
        _object_key(spark, landing), "length", "modificationTime"
    )
    if hidden_files:
        paths = {key: files.join(landing, key) for key in hidden_files}
        rows = [
            (key, fs.size(path), fs.modified_at(path)) for key, path in paths.items()
        ]
        listing_df = listing_df.union(spark.createDataFrame(rows, listing_df.schema))
    return listing_df.groupBy("object_key").agg(
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").alias("modified_at"),
    )


def _filter_batch_objects(objects_df: DataFrame) -> DataFrame:
    key = col("object_key")
    return objects_df.filter(is_batch(key)).withColumn(
        "batch_ts", parse_batch_time(key)
    )


def list_batches(spark: SparkSession, landing: str) -> DataFrame:
    """List batch objects, with ``batch_ts`` parsed from their names."""
    return _filter_batch_objects(list_objects(spark, landing))


def get_latest_batch_key(
    spark: SparkSession, landing: str, objects_df: DataFrame | None = None
) -> str:
    """Return the batch key with the latest timestamp in its name, breaking ties by smallest key.

    Pass an existing `list_objects` result as ``objects_df`` to avoid listing the directory again.
    """
    batches_df = _filter_batch_objects(
        list_objects(spark, landing) if objects_df is None else objects_df
    )
    latest_batch = batches_df.orderBy(desc("batch_ts"), "object_key").first()
    if latest_batch is None:
        raise FileNotFoundError(
            f"no batch named sales_YYYYMMDD_HHMMSS.json under {landing}"
        )
    return latest_batch.object_key


def _read_text(spark: SparkSession, landing: str, keys: Sequence[str]) -> DataFrame:
    return spark.read.options(**_LINE_OPTIONS).text(_build_glob_patterns(landing, keys))


def read_lines(
    spark: SparkSession, landing: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Read lines (object_key, line_text) from the given objects, or from all by default.

    Spark cannot read a file whose own name is hidden, so such files, which are never batches,
    are read from copies in the shared scratch directory.
    """
    fs = files.FileSystem(spark, landing)
    keys = ["", *fs.hidden_below(landing)] if keys is None else keys
    hidden_keys = filter(files.is_hidden, keys)
    hidden_files = [key for key in hidden_keys if fs.is_file(files.join(landing, key))]
    lines_df = _select_keyed_lines(
        _read_text(spark, landing, sorted({*keys} - {*hidden_files})), landing
    )
    if not hidden_files:
        return lines_df
    scratch_dir = new_scratch_path(spark, "landed")
    for key in hidden_files:
        fs.copy(files.join(landing, key), files.join(scratch_dir, key, "part-0"))
    return lines_df.union(
        _select_keyed_lines(_read_text(spark, scratch_dir, hidden_files), scratch_dir)
    )


def read_numbered_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read all lines with a unique ``line_id``, materializing the result to keep the IDs stable."""
    lines_df = read_lines(spark, landing)
    return materialize(lines_df.withColumn("line_id", monotonically_increasing_id()))


def read_sales(
    spark: SparkSession, landing: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse each line of the given objects (default: all) into object_key and typed raw fields."""
    return parse_sales(read_lines(spark, landing, keys), keep=["object_key"])


def read_latest_batch(spark: SparkSession, landing: str) -> DataFrame:
    """Read the latest batch with `read_sales`."""
    return read_sales(spark, landing, [get_latest_batch_key(spark, landing)])


def read_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Read all batches with the same schema as `read_sales`, without opening non-batch files."""
    hidden_dirs, _ = _list_hidden_keys(spark, landing)
    df = _read_text(spark, landing, ["", *hidden_dirs])
    return parse_sales(
        _select_keyed_lines(_filter_batch_files(df), landing), keep=["object_key"]
    )


def stream_batches(spark: SparkSession, landing: str, max_files: int) -> DataFrame:
    """Stream the same rows as `read_batches`, reading up to ``max_files`` files per micro-batch.

    Only hidden directories that exist at startup are monitored; restart to pick up new ones.
    """
    pattern, (hidden_dirs, _) = files.escape_glob(landing), _list_hidden_keys(
        spark, landing
    )
    if hidden_dirs:
        # Hadoop removes one level of escaping during brace expansion.
        escaped = (
            re.sub(r"([\\{},])", r"\\\1", files.escape_glob(key)) for key in hidden_dirs
        )
        pattern = pattern.rstrip("/") + "{,/" + ",/".join(escaped) + "}"
    options = {
        **_LINE_OPTIONS,
        **files.FILE_STREAM_OPTIONS,
        "maxFilesPerTrigger": max_files,
    }
    df = spark.readStream.options(**options).text(pattern)
    return parse_sales(
        _select_keyed_lines(_filter_batch_files(df), landing), keep=["object_key"]
    )


def write_batch(lines_df: DataFrame, landing: str, created_at: datetime) -> str:
    """Write ``line_text`` as a new batch and return its key.

    Part files are staged in a hidden directory so readers never see a partially written batch.
    """
    fs = files.FileSystem(lines_df.sparkSession, landing)
    key = format_batch_name(created_at)
    target = files.join(landing, key)
    if fs.exists(target):
        raise FileExistsError(f"{target} has landed already")
    with fs.work_folder(landing) as staging_path:
        lines_df.select("line_text").write.text(staging_path)
        fs.move(staging_path, target)
    return key
