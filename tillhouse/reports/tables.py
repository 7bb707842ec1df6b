"""Row counts and previews for inspecting catalog tables after a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count


def count_rows(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a single-row DataFrame with the table's row count as ``n_rows``."""
    return spark.table(table_name).select(count("*").alias("n_rows"))


def preview(
    spark: SparkSession,
    table_name: str,
    order_by: Sequence[Column | str] = (),
    n_rows: int = 10,
) -> DataFrame:
    """Return the first ``n_rows`` rows sorted by ``order_by``.

    All columns are used as tiebreakers, so the result is deterministic.
    """
    df = spark.table(table_name)
    return df.orderBy(*order_by, *df.columns).limit(n_rows)
