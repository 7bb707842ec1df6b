"""Naive Bayes classifier that predicts a product's category from the words in its name.

The model is a (word, category) table applied with a join, so the vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, log, when

from tillhouse.functions.names import words
from tillhouse.operators.ranking import first_per_group, number_rows
from tillhouse.sources.scratch import materialize

# Pseudocount added to each word, split across categories in proportion to their priors.
# This smoothing keeps a rare word, such as a brand, from outweighing an informative one.
PRIOR_PSEUDOCOUNT = 8

# A token implicitly present in every name. It holds the prior of the most common category.
_BIAS_TOKEN = ""


def _fixed_point_log(odds: Column) -> Column:
    """Return a fixed-point logarithm, so sums are exact and identical names get equal scores."""
    return F.round(log(odds) * 1_000_000).cast("bigint")


def train_classifier(labelled: DataFrame) -> DataFrame:
    """Train the model: the word's ``evidence`` and the category's ``prior`` per (word, category)."""
    share = col("share")
    priors = labelled.groupBy("category").agg(
        (count("*") / labelled.count()).alias("share")
    )
    occurrences = labelled.select(
        "category", explode(words(col("product_name"))).alias("word")
    )
    fallback = priors.orderBy(share.desc(), "category").limit(1)
    return (
        occurrences.groupBy("category", "word")
        .count()
        .join(priors, "category")
        .unionByName(fallback.withColumns({"word": lit(_BIAS_TOKEN), "count": lit(0)}))
        .select(
            "word",
            "category",
            _fixed_point_log(1 + col("count") / (PRIOR_PSEUDOCOUNT * share)).alias(
                "evidence"
            ),
            _fixed_point_log(share).alias("prior"),
        )
    )


def predict(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category``, which is null only if the training set was empty."""
    scores = (
        products.select("product_id", explode(words(col("product_name"))).alias("word"))
        .join(model, "word")
        .groupBy("product_id", col("category").alias("predicted_category"))
        .agg((F.sum("evidence") + F.max("prior")).alias("score"))
    )
    if fallback := model.filter(col("word") == _BIAS_TOKEN).first():
        fallback_cols = lit(fallback.category), lit(fallback.prior)
        scores = scores.union(products.select("product_id", *fallback_cols))
    predictions = first_per_group(
        scores, ["product_id"], [desc("score"), "predicted_category"]
    )
    return products.join(predictions.drop("score"), "product_id", "left")


def predict_with_holdout(products: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict categories for all named products, training only on the train ``subset``.

    Every ``test_every``-th labelled product, ordered by id, is held out for testing.
    """
    named_products = products.filter(col("product_name").isNotNull())
    is_labelled = col("category").isNotNull()
    subset = (
        when(~is_labelled, "unlabelled")
        .when(col("place") % test_every == 0, "test")
        .otherwise("train")
    )
    numbered = number_rows(named_products, [~is_labelled, "product_id"])
    split = materialize(numbered.withColumn("subset", subset))
    model = materialize(train_classifier(split.filter(col("subset") == "train")))
    return predict(split, model).select(
        "product_id", "category", "subset", "predicted_category"
    )
