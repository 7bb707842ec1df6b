"""A partitioned Parquet table with writes that are safe to interrupt and retry.

Reads and writes access only the affected partitions. A table supports one writer at a time,
except that appends may run concurrently.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import join_null_safe, find_new_rows
from tillhouse.session import cached
from tillhouse.sources import files

# Partition column values as they appear in directory names: numbers, dates or plain strings.
Partition = tuple[str, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_REWRITE_FILE = "_pending_rewrite.json"
_RETIRED_DIR = "_retired"


class PartitionedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        self._files = files.FileSystem(spark, path)

    def partitions(self) -> list[Partition]:
        """List existing partitions from their directory names, without listing data files."""
        dirs = self._files.glob(
            self.path, "/".join(f"{name}=*" for name in self.partition_by)
        )
        return [
            tuple(segment.split("=")[1] for segment in name.split("/")) for name in dirs
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(*self.partition_by).distinct()
        return [
            tuple(_NULL_PARTITION if value is None else str(value) for value in row)
            for row in partitions_df.collect()
        ]

    def data_files(self, partition: Partition) -> list[str]:
        """List the names of a partition's data files."""
        return self._files.glob(self._folder(partition), "[!_.]*")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Missing directories count as empty."""
        dirs = [self.path] if partitions is None else map(self._folder, partitions)
        existing_paths = [
            files.escape_glob(path) for path in dirs if self._files.exists(path)
        ]
        if not existing_paths:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    @contextmanager
    def appending(self) -> Iterator[Self]:
        """Yield an empty staging table with the same layout, and append its contents on success."""
        self.finish_rewrite()
        with self._files.adding_to(
            self.path, depth=len(self.partition_by)
        ) as staging_path:
            staging_table = copy(self)
            staging_table.path = staging_path
            yield staging_table

    def append(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Append rows. Disable ``regroup`` to avoid a shuffle if they are all in one partition."""
        with self.appending() as staging_table:
            self._writer(df, regroup).parquet(staging_table.path)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, failing if the path already exists."""
        self._writer(df).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._overwrite(self.path, df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.finish_rewrite()
        self._overwrite(self.path, df, "dynamic")

    def rewrite(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        """Replace the contents of ``partitions`` with ``df``, which may be derived from them.

        Rows are staged before any partition is replaced. After an interruption, `finish_rewrite`
        recovers from the staged data; call it before deriving anything from the table.
        """
        existing_partitions = sorted(set(partitions) & set(self.partitions()))
        if not existing_partitions:
            self.overwrite_partitions(df)
            return
        with self._files.work_folder(self.path) as staging_path:
            df.select(*self.schema.names).write.parquet(staging_path)
            manifest = json.dumps(
                {
                    "saved": self._files.qualified(staging_path),
                    "partitions": existing_partitions,
                }
            )
            self._files.write_text(
                files.join(self.path, _PENDING_REWRITE_FILE), manifest
            )
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit any pending or interrupted `rewrite`."""
        manifest_path = files.join(self.path, _PENDING_REWRITE_FILE)
        if not (manifest_json := self._files.read_text(manifest_path)):
            return
        manifest = json.loads(manifest_json)
        df = self.spark.read.schema(self.schema).parquet(
            files.escape_glob(manifest["saved"])
        )
        self._overwrite(self.path, df, "dynamic")
        for partition in set(map(tuple, manifest["partitions"])) - set(
            self.partitions_of(df)
        ):
            self._retire(partition, df.limit(0))
        self._files.write_text(manifest_path, "")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        self.finish_rewrite()
        with cached(updates_df.select(*self.schema.names)) as updates_df:
            if partitions := self.partitions_of(updates_df):
                self.rewrite(partitions, merge_fn(self.read(partitions), updates_df))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows, matching on ``keys`` with null-safe equality."""

        def merge_fn(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return join_null_safe(
                old_df, new_df.select(*keys), keys, "left_anti"
            ).unionByName(new_df)

        self.merge(updates_df, merge_fn)

    def insert_missing(self, df: DataFrame) -> None:
        """Append the distinct rows that are not already in the table."""
        with cached(df.select(*self.schema.names)) as df:
            if partitions := self.partitions_of(df):
                self.append(find_new_rows(df, self.read(partitions)))

    def _folder(self, partition: Partition) -> str:
        partition_spec = zip(self.partition_by, partition, strict=True)
        return files.join(
            self.path, *(f"{name}={value}" for name, value in partition_spec)
        )

    def _retire(self, partition: Partition, empty_df: DataFrame) -> None:
        """Truncate a partition and move its directory to a path hidden from partition discovery."""
        self._overwrite(self._folder(partition), empty_df, "static")
        self._files.move(
            self._folder(partition),
            files.join(self.path, _RETIRED_DIR, uuid.uuid4().hex),
        )

    def _overwrite(self, path: str, df: DataFrame, mode: str) -> None:
        self._writer(df).option("partitionOverwriteMode", mode).parquet(
            path, mode="overwrite"
        )

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        """Build a writer. Rebalancing writes one file per small partition and splits large ones."""
        df = df.select(*self.schema.names)
        if regroup:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(*self.partition_by)
