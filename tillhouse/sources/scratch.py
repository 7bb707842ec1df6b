"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources import files

SETTING = "spark.checkpoint.dir"
_TEMP_DIR_CONFIG_KEY = "tillhouse.temporaryFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(f"set {SETTING} to a folder that all executors share")
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = spark.conf.get(_TEMP_DIR_CONFIG_KEY, None) or get_checkpoint_dir(spark)
    return files.join(parent, f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate results created in the block when it exits successfully.

    DataFrames that depend on them must be written or collected within the block.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with files.FileSystem(spark, checkpoint_dir).work_folder(
        checkpoint_dir
    ) as temp_dir:
        spark.conf.set(_TEMP_DIR_CONFIG_KEY, temp_dir)
        try:
            yield
        finally:
            spark.conf.unset(_TEMP_DIR_CONFIG_KEY)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table has a known size, so Spark can decide whether to broadcast
    it in later joins, and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))
