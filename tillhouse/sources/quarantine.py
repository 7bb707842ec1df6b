"""Quarantine for raw lines rejected during cleaning, stored as Parquet partitioned by reason."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.partitioned import PartitionedTable

_SCHEMA = "line_id bigint, object_key string, reason string, line_text string"


class Quarantine(PartitionedTable):
    """A quarantine table. Released lines are archived in a hidden subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, ["reason"])
        self.released = PartitionedTable(
            spark, files.join(path, "_released"), _SCHEMA, ["reason"]
        )

    def release(self, lines_df: DataFrame) -> None:
        """Archive and remove lines by ``line_id``, rewriting only the affected partitions."""
        released_df = self.read().join(lines_df, "line_id", "left_semi")
        self.released.append(released_df)
        partitions = self.partitions_of(released_df)
        self.rewrite(
            partitions, self.read(partitions).join(lines_df, "line_id", "left_anti")
        )
