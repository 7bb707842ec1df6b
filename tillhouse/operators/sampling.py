"""Deterministic random sampling of rows that have no unique key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, row_number, sqrt, struct

from tillhouse.functions.draws import HashSampler
from tillhouse.operators.copies import number_duplicates
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize


def with_random_key(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a random 64-bit key per row, reproducible for a given seed on any cluster."""
    random_key = HashSampler(seed, *df.columns, "copy_no").bits("row")
    return number_duplicates(df).select(*df.columns, random_key.alias("draw"))


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int, spreads: float = 8
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, with ``weight`` summing to n.

    Selects the rows with the smallest random keys. A key estimates its row's rank to within a
    margin, so only the O(sqrt(n)) rows near the quota need sorting (Meng, 2013). ``spreads`` sets
    the margin, roughly in standard deviations. At 8, the probability that a stratum's ranks fall
    outside the margin is below 1e-13. If they do, a retry with a wider margin finds the same sample.
    """
    quota = col("quota")
    estimated_rank = col("likely_rank")
    margin = spreads * (sqrt(quota) + spreads)
    stratum_sizes = df.groupBy(struct(stratum_col).alias("stratum")).agg(
        count("*").alias("n_rows"), ceil(count("*") / one_in).alias("quota")
    )
    stratum_sizes = materialize(stratum_sizes)
    candidates = materialize(
        with_random_key(df, seed)
        .withColumn("stratum", struct(stratum_col))
        .join(stratum_sizes, "stratum")
        .withColumn("likely_rank", (col("draw") / 2.0**64 + 0.5) * col("n_rows"))
        .filter(estimated_rank < quota + margin)
    )
    is_accepted = estimated_rank < quota - margin
    remaining_quotas = candidates.groupBy("stratum").agg(
        (F.max(quota) - count_if(is_accepted)).alias("n_open"),
        count_if(~is_accepted).alias("n_near"),
    )
    feasible_strata = remaining_quotas.filter("n_open BETWEEN 0 AND n_near")
    if not stratum_sizes.join(feasible_strata, "stratum", "left_anti").isEmpty():
        return stratified_sample(df, stratum_col, one_in, seed, 2 * spreads + 1)
    window = Window.partitionBy("stratum").orderBy("draw", *df.columns)
    waitlist_sample = (
        candidates.filter(~is_accepted)
        .withColumn("place", row_number().over(window))
        .join(remaining_quotas, "stratum")
        .filter(col("place") <= col("n_open"))
    )
    sample = union_all([candidates.filter(is_accepted), waitlist_sample])
    return sample.select(*df.columns, (col("n_rows") / quota).alias("weight"))
