"""Data mining and prediction queries. Predictions hold out the dataset's last days for testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillhouse.mining import baskets, churn, forecast, identity
from tillhouse.mining.anomalies import score_sales
from tillhouse.mining.categories import predict_with_holdout
from tillhouse.mining.centrality import page_rank
from tillhouse.mining.history import get_holdout_cutoff, build_basket_items
from tillhouse.mining.recommend import recommend
from tillhouse.mining.segments import segment_customers
from tillhouse.sources.tables import read_table


def _read_facts(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "fact_sales")


def product_pair_affinity(
    spark: SparkSession, dataset: str, min_visits: int = 3
) -> DataFrame:
    """Return product pairs bought in the same visit, with their confidence and lift."""
    pairs = baskets.pair_affinity(
        baskets.build_baskets(build_basket_items(_read_facts(spark, dataset))),
        min_visits,
    )
    return pairs.withColumnsRenamed(
        {"a": "product_a", "b": "product_b", "n_baskets": "n_visits"}
    )


def frequent_product_sets(
    spark: SparkSession, dataset: str, min_visits: int = 5
) -> DataFrame:
    """Return frequent itemsets of products bought together, with no limit on itemset size."""
    return baskets.find_frequent_itemsets(
        build_basket_items(_read_facts(spark, dataset)), min_visits
    ).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("n_products"),
        col("n_baskets").alias("n_visits"),
    )


def product_copurchase_rank(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    ranks = page_rank(
        baskets.build_baskets(build_basket_items(_read_facts(spark, dataset)))
    )
    return ranks.withColumnRenamed("item", "product_id")


def customer_identity_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customer ids that share a name at the same store, transitively across renames."""
    return identity.build_identity_clusters(read_table(spark, dataset, "silver_sales"))


def customer_fuzzy_matches(spark: SparkSession, dataset: str) -> DataFrame:
    """Find likely duplicate accounts, allowing for reordered, abbreviated or misspelt names."""
    accounts = read_table(spark, dataset, "dim_customer")
    return identity.find_fuzzy_matches(
        read_table(spark, dataset, "silver_sales"), accounts
    )


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(_read_facts(spark, dataset))


def customer_churn_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each customer's 90-day churn probability and actual outcome in the last 90 days."""
    sales = _read_facts(spark, dataset)
    return churn.churn_scores(sales, get_holdout_cutoff(sales, churn.HORIZON_DAYS))


def product_recommendations(
    spark: SparkSession, dataset: str, held_days: int = 28
) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last ``held_days`` days."""
    sales = _read_facts(spark, dataset)
    return recommend(sales, get_holdout_cutoff(sales, held_days))


def store_demand_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Return forecast and actual daily units per store for the last four weeks."""
    sales = _read_facts(spark, dataset)
    return forecast.forecast_units(
        sales, get_holdout_cutoff(sales, forecast.HORIZON_DAYS)
    )


def product_category_prediction(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict categories from product names, to fill in missing values and check recorded ones."""
    return predict_with_holdout(read_table(spark, dataset, "dim_product"))


def suspicious_sale_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute an anomaly score for each sale relative to its customer, store and product."""
    return score_sales(
        _read_facts(spark, dataset), read_table(spark, dataset, "dim_product")
    )
