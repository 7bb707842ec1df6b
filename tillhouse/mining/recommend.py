"""Product recommendations using collaborative filtering.

ALS learns latent factors for each customer, which are then used to cluster the customers. Each
cluster ranks products by buyer count, and customers get the top products they have not yet bought.
This avoids scoring every customer against every product and uses the same model at any scale.
"""

import math
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.mining.clustering import k_means
from tillhouse.mining.history import filter_known_customer_sales, with_age
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.ranking import (
    number_rows,
    compute_running_totals,
    top_n_per_group,
)
from tillhouse.sources.scratch import materialize

# Implicit-feedback confidence of a purchase relative to a non-purchase (ALS alpha).
PURCHASE_WEIGHT = 40.0

N_LATENT_FACTORS = 16
PURCHASES_PER_ID = 100_000
PURCHASES_PER_BLOCK_PAIR = 10_000

# Group id of the global ranking, the fallback when a customer's own group has too few products.
ALL_CUSTOMERS = -1


def _split_hot_keys(purchases: DataFrame, key: str) -> DataFrame:
    """Return each key with ``n_bought`` and a range of ``n_ids`` surrogate ids from ``first_id``.

    ALS solves each id in a single task, so a hot customer or product is salted across several ids,
    each with a random subset of its purchases. Ids are assigned sequentially to avoid collisions.
    """
    key_counts = purchases.groupBy(key).agg(count("*").alias("n_bought"))
    key_counts = key_counts.withColumn(
        "n_ids", ceil(col("n_bought") / PURCHASES_PER_ID)
    )
    id_ranges, _ = compute_running_totals(key_counts, [key], {"end": col("n_ids")})
    return id_ranges.withColumn("first_id", col("end") - col("n_ids")).drop("end")


def _build_ratings(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Convert purchases to the user, item and rating columns that ALS expects."""

    def salted_id(salt_col: str) -> Column:
        return (col("first_id") + pmod(xxhash64(salt_col), "n_ids")).cast("int")

    return (
        purchases.join(customers, "customer_id")
        .select("customer_id", "product_id", salted_id("product_id").alias("user"))
        .join(_split_hot_keys(purchases, "product_id"), "product_id")
        .select(
            "user", salted_id("customer_id").alias("item"), lit(1.0).alias("rating")
        )
    )


def _fit_customer_factors(
    purchases: DataFrame, customers: DataFrame, n_purchases: int, seed: int
) -> DataFrame:
    """Fit ALS and return customer_id, n_bought and ``taste`` (factors summed over salted ids)."""
    # Every user block is paired with every item block, so scale the number of pairs with the data.
    n_blocks = 1 + math.isqrt(n_purchases // PURCHASES_PER_BLOCK_PAIR)
    als = ALS(
        rank=N_LATENT_FACTORS,
        maxIter=5,
        implicitPrefs=True,
        alpha=PURCHASE_WEIGHT,
        regParam=5.0,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    )
    factors = als.fit(_build_ratings(purchases, customers)).userFactors
    ids = explode(sequence("first_id", col("first_id") + col("n_ids") - 1))
    summed_factors = array(
        *(F.sum(col("features")[i]) for i in range(N_LATENT_FACTORS))
    )
    salted_factors = customers.withColumn("id", ids).join(factors, "id")
    return materialize(
        salted_factors.groupBy("customer_id", "n_bought").agg(
            summed_factors.alias("taste")
        )
    )


def _group_customers(purchases: DataFrame, seed: int) -> DataFrame:
    """Return customer_id, n_bought and k-means group. Group count and size grow with customers."""
    customers = _split_hot_keys(purchases, "customer_id")
    n_customers, n_purchases = customers.select(count("*"), F.sum("n_bought")).first()
    if n_customers == 0:
        return customers.withColumn("group", lit(0))
    l2_norm = sqrt(aggregate("taste", lit(1e-12), lambda acc, x: acc + x * x))
    factors = _fit_customer_factors(purchases, customers, n_purchases, seed).withColumn(
        "norm", l2_norm
    )
    unit_vector = transform("taste", lambda x: x / col("norm"))
    n_groups = 2 + math.isqrt(n_customers) // 2
    clustered = k_means(
        factors, "customer_id", unit_vector, n_groups, seed=seed, max_iterations=10
    )
    return materialize(
        clustered.select("customer_id", "n_bought", col("cluster").alias("group"))
    )


def recommend(
    sales: DataFrame, cutoff: date | None, limit: int = 10, seed: int = 0
) -> DataFrame:
    """Return each known customer's top unpurchased products as customer_id, place and product_id.

    Only sales on or before the cutoff are used.
    """
    training_sales = with_age(filter_known_customer_sales(sales), cutoff).filter(
        col("age") >= 0
    )
    purchases = materialize(
        training_sales.select("customer_id", "product_id").distinct()
    )
    customers = _group_customers(purchases, seed)

    buyer_counts = (
        purchases.join(customers, "customer_id")
        .select(
            "product_id", explode(array("group", lit(ALL_CUSTOMERS))).alias("group")
        )
        .groupBy("group", "product_id")
        .count()
    )
    # Number the rows globally, so each group's ranking is a contiguous range of row numbers.
    ranking = materialize(
        number_rows(buyer_counts, ["group", desc("count"), "product_id"])
    )
    group_ranges = ranking.groupBy("group").agg(
        F.min("place").alias("top"), count("*").alias("length")
    )

    # A customer's top unpurchased products are always within the first n_bought + limit ranks.
    n_needed = col("n_bought") + limit
    ranking_group = when(col("length") >= n_needed, col("group")).otherwise(
        ALL_CUSTOMERS
    )
    candidate_ranges = (
        customers.join(group_ranges, "group")
        .select("customer_id", "n_bought", ranking_group.alias("group"))
        .join(group_ranges, "group")
        .select("customer_id", "top", least(n_needed, "length").alias("depth"))
    )
    candidates = (
        repeat_rows(candidate_ranges, "depth")
        .select("customer_id", (col("top") + col("copy_no") - 1).alias("position"))
        .join(ranking.select(col("place").alias("position"), "product_id"), "position")
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_group(candidates, ["customer_id"], ["position"], limit)
    return recommendations.select("customer_id", "place", "product_id")
