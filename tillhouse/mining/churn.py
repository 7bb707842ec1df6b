"""Customer churn prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log1p, when

from tillhouse.mining.history import filter_known_customer_sales, with_age
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90


def _customer_features(days_back: int) -> Column:
    """Aggregate a customer's active days into features as of ``days_back`` days before the cutoff.

    The result is null if the customer had made no purchases by then.
    """
    age = when(col("age") >= days_back, col("age") - days_back)
    recency = F.min(age)
    tenure = F.max(age)
    n_days = count(age)
    # Expected number of visits since the last purchase, at the customer's historical visit rate.
    missed_visits = recency * n_days / (tenure - recency + 30)
    features = [
        recency,
        tenure,
        n_days,
        missed_visits,
        count_if(age < 30),
        count_if(age < 90),
    ]
    return when(n_days > 0, array(*map(log1p, features)))


def _is_churned(days_back: int, horizon: int) -> Column:
    """Return an aggregate that is true if the customer made no purchase within the horizon.

    The horizon starts after the date ``days_back`` days before the cutoff.
    """
    return count_if(col("age").between(days_back - horizon, days_back - 1)) == 0


def churn_scores(
    sales: DataFrame, cutoff: date | None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate the probability of no purchase in the ``horizon`` days after the cutoff.

    Scores every customer known at the cutoff. A logistic regression is trained on features from
    one horizon earlier, whose labels are known at the cutoff. Later sales only populate
    ``churned``, for evaluating the scores.
    """
    customers = materialize(
        with_age(filter_known_customer_sales(sales), cutoff)
        .select("customer_id", "age")
        .distinct()
        .groupBy("customer_id")
        .agg(
            _customer_features(0).alias("habits"),
            _is_churned(0, horizon).alias("churned"),
            _customer_features(horizon).alias("earlier_habits"),
            _is_churned(horizon, horizon).cast("double").alias("label"),
        )
        .filter(col("habits").isNotNull())
    )
    examples = customers.filter(col("earlier_habits").isNotNull())
    n_examples, n_churned = examples.select(
        count("*"), count_if(col("label") == 1)
    ).first()

    if 0 < n_churned < n_examples:
        estimator = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("earlier_habits"))
        )
        weights = model.coefficients.toArray().tolist()
        terms = (col("habits")[i] * weight for i, weight in enumerate(weights))
        score = 1 / (1 + exp(-sum(terms, start=lit(model.intercept))))
    else:
        # Training requires both classes, so fall back to the smoothed base rate.
        score = lit((n_churned + 1) / (n_examples + 2))
    return customers.select(
        "customer_id", "churned", F.round(score, 6).alias("churn_score")
    )
