"""Deterministic k-means clustering, independent of input partitioning and row order."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.session import cached, run_concurrently

POINTS_PER_TASK = 200_000

# Training converges when no centroid moves further than this. Assumes unit-scale features.
TOLERANCE = 0.01


def k_means(
    df: DataFrame,
    key: str,
    feature_array: Column,
    k: int,
    *,
    seed: int = 0,
    n_starts: int = 1,
    max_iterations: int = 30,
) -> DataFrame:
    """Add ``cluster``, the zero-based index of the centroid nearest to ``feature_array``.

    Runs ``n_starts`` initializations concurrently and uses the model with the lowest training cost.
    """
    spark, n_rows = df.sparkSession, df.count()
    if n_rows == 0:
        return df.withColumn("cluster", lit(0))
    points = df.withColumn("features", array_to_vector(feature_array))
    # Initial centroids are sampled by position, so partitioning and row order must depend only on
    # the keys and the row count, never on the Spark cluster configuration.
    n_partitions = 2 + n_rows // POINTS_PER_TASK
    sorted_points = points.repartition(n_partitions, key).sortWithinPartitions(key)
    params = {
        "k": k,
        "maxIter": max_iterations,
        "tol": TOLERANCE,
        "predictionCol": "cluster",
    }
    estimators = [KMeans(seed=seed + i, **params) for i in range(n_starts)]
    with cached(sorted_points.select("features")) as features:
        models = run_concurrently(
            spark, lambda estimator: estimator.fit(features), estimators
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
