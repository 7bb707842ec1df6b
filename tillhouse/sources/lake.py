"""Data lake directory layout and run status notifications."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import as_utc
from tillhouse.sources import files
from tillhouse.sources.warehouse import Warehouse

NOTIFICATION_SCHEMA = (
    "run_name string, outcome string, detail string, noted_at timestamp"
)


def run_name(run_type: str, timestamp: datetime) -> str:
    """Build a filename-safe run name that sorts chronologically within a run type."""
    return f"{run_type}-{as_utc(timestamp):%Y%m%dT%H%M%S.%fZ}"


class Lake:
    """Directory layout of a data lake under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.storage = files.FileSystem(spark, root)
        self.landing = files.join(root, "raw")
        self.silver = files.join(root, "silver")
        self.gold = files.join(root, "gold")
        self.raw_schema = files.join(root, "raw_schema")
        self.runs = files.join(root, "runs")
        self.notices = files.join(root, "notices")
        self._warehouses = files.join(root, "warehouse")

    def warehouse(self, database: str) -> Warehouse:
        """Return the database's warehouse, located in the lake unless already in the catalog."""
        return Warehouse(self._spark, database, files.join(self._warehouses, database))

    @contextmanager
    def noticed(self, name: str) -> Iterator[None]:
        """Record the block's success or failure, overwriting any notification for the same run."""
        try:
            yield
        except Exception as error:
            self._write_notice(name, "failure", f"{type(error).__name__}: {error}")
            raise
        self._write_notice(name, "success", None)

    def read_notices(self) -> DataFrame:
        """Return one row per run, with the outcome of its latest attempt."""
        return self._spark.read.schema(NOTIFICATION_SCHEMA).json(
            files.escape_glob(self.notices)
        )

    def _write_notice(self, name: str, outcome: str, detail: str | None) -> None:
        timestamp = datetime.now(UTC).isoformat(timespec="milliseconds")
        notification = {
            "run_name": name,
            "outcome": outcome,
            "detail": detail,
            "noted_at": timestamp,
        }
        self.storage.write_text(
            files.join(self.notices, f"{name}.json"), json.dumps(notification)
        )
