"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from tillhouse.mining.clustering import k_means
from tillhouse.model import WALK_IN_CUSTOMER
from tillhouse.operators.measures import with_revenue
from tillhouse.reports.customers import compute_rfm_metrics

_RFM_FEATURES = ("recency_days", "active_days", "revenue")


def segment_customers(
    sales: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster known customers into numbered segments using k-means on their RFM features.

    Features are log-transformed and standardised so that none dominates because of its scale and
    a few high-spending outliers do not each get their own segment.
    """
    customers = with_revenue(compute_rfm_metrics(sales)).filter(
        col("customer_id") != WALK_IN_CUSTOMER
    )
    log_features = [log1p(greatest(name, lit(0))) for name in _RFM_FEATURES]
    feature_stats = customers.select(
        *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    scaled_features = array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        )
    )
    clustered = k_means(
        customers, "customer_id", scaled_features, n_segments, seed=seed, n_starts=2
    )
    return clustered.withColumnRenamed("cluster", "segment")
