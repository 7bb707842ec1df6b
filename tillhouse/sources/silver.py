"""The silver layer: cleaned sales stored as Parquet, partitioned by ingestion date."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import INGESTION_DAY_COLUMNS, SILVER_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.partitioned import Partition, PartitionedTable


class EmptySilverError(FileNotFoundError):
    """Raised when the silver table has no partitions with data files."""


def partition_for_day(ingestion_date: date) -> Partition:
    """Return the partition for an ingestion date."""
    return str(ingestion_date.year), str(ingestion_date.month), str(ingestion_date.day)


def day_of(partition: Partition) -> date:
    """Return a partition's ingestion date."""
    return date(*map(int, partition))


class Silver(PartitionedTable):
    """The silver sales table.

    ``object_key`` identifies a row's source batch, and is null if unknown. ``recovered_line`` is
    the quarantine line ID for a sale recovered from quarantine.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SILVER_SCHEMA}, object_key string, recovered_line bigint"
        super().__init__(spark, path, schema, INGESTION_DAY_COLUMNS)

    def note_batch(self, object_key: str) -> None:
        """Record a batch in the ingestion ledger. Call this before appending any of its rows."""
        self._files.write_text(self._ledger_entry(object_key), object_key)

    def may_hold(self, object_key: str) -> bool:
        """Return whether the batch is in the ledger. If not, it is new and no scan is needed."""
        return self._files.exists(self._ledger_entry(object_key))

    def _ledger_entry(self, object_key: str) -> str:
        return files.join(
            self.path, "_batches", sha256(object_key.encode()).hexdigest()
        )

    def newest_partition(self) -> Partition:
        """Return the latest partition with data files, ordered by date rather than as strings."""
        for partition in sorted(self.partitions(), key=day_of, reverse=True):
            if self.data_files(partition):
                return partition
        raise EmptySilverError(f"no ingestion day under {self.path}")

    def read_all(self) -> DataFrame:
        """Read all partitions. Unlike `read`, raise if there is no data, e.g. for a wrong path."""
        self.newest_partition()
        return self.read()

    def read_newest_day(self) -> DataFrame:
        """Read the latest partition using the schema of its files, without partition columns.

        Files in older partitions are not listed.
        """
        return self.spark.read.parquet(
            files.escape_glob(self._folder(self.newest_partition()))
        )
