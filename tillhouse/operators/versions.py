"""Compare consecutive versions of keyed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillhouse.sources.scratch import materialize


def compare_with_previous_version(
    df: DataFrame, versions: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's ``old_value`` and ``new_value`` for every version after the first.

    ``versions`` holds the version number in ``place``; its other columns are the join keys to
    ``df``. A value is null if the key is absent from that version. If a key has several values in
    one version, the minimum is used.
    """
    versions = materialize(versions)
    version_cols = [name for name in versions.columns if name != "place"]
    is_old = col("steps_ahead") == 1
    # Each row is used twice: as the new value of its own version and the old value of the next.
    return (
        df.join(versions, version_cols)
        .withColumn("steps_ahead", explode(lit([0, 1])))
        .groupBy((col("place") + col("steps_ahead")).alias("place"), *key_cols)
        .agg(
            F.min(when(is_old, col(value_col))).alias("old_value"),
            F.min(when(~is_old, col(value_col))).alias("new_value"),
        )
        .join(versions.filter(col("place") > 1), "place")
        .select(*version_cols, *key_cols, "old_value", "new_value")
    )
