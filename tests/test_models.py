"""Evaluate the models on held-out data and injected test cases. All people here are fictional."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lit, pmod, xxhash64

from tests.building import NAN, to_multiset, make_df, sale
from tests.comparing import assert_matches_sql, connect_duckdb
from tillhouse.mining import queries
from tillhouse.mining.anomalies import score_sales
from tillhouse.mining.categories import predict_with_holdout
from tillhouse.mining.churn import churn_scores
from tillhouse.mining.forecast import forecast_units
from tillhouse.mining.history import filter_known_customer_sales
from tillhouse.mining.identity import find_fuzzy_matches
from tillhouse.mining.recommend import recommend
from tillhouse.mining.sql import CUSTOMER_FEATURES, RECOMMENDATION_CTES
from tillhouse.model import FACT_SALES
from tillhouse.sources.tables import read_table

both_dataset_sizes = pytest.mark.parametrize("tables", ["dataset", "large_dataset"])


@both_dataset_sizes
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    result_df = queries.customer_segments(spark, dataset)
    assert_matches_sql(result_df.drop("segment"), CUSTOMER_FEATURES, dataset)

    pdf = result_df.toPandas()
    points = np.log1p(
        pdf[["recency_days", "active_days", "revenue"]].clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    unexplained_variance_ratio = ((points - centroids[pdf.segment]) ** 2).sum() / (
        points**2
    ).sum()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest_centroid_rate = (squared_distances.argmin(axis=1) == pdf.segment).mean()
    assert unexplained_variance_ratio <= 0.32
    assert nearest_centroid_rate >= 0.95


def test_segments_do_not_depend_on_shuffle_partitions(spark, dataset, configure):
    expected = to_multiset(queries.customer_segments(spark, dataset))
    configure({"spark.sql.shuffle.partitions": "1"})
    assert to_multiset(queries.customer_segments(spark, dataset)) == expected


@both_dataset_sizes
def test_churn_scores_meet_auc_threshold(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    result_df = queries.customer_churn_scores(spark, dataset)
    labels_sql = """
        SELECT customer_id, max(date) <= max(cutoff) AS churned
        FROM (SELECT *, max(date) OVER () - 90 AS cutoff FROM fact_sales) WHERE customer_id <> 'C0'
        GROUP BY customer_id HAVING min(date) <= max(cutoff)"""
    assert_matches_sql(result_df.drop("churn_score"), labels_sql, dataset)

    pdf = result_df.toPandas()
    assert pdf.churn_score.between(0, 1).all()
    n_churned = pdf.churned.sum()
    n_retained = (~pdf.churned).sum()
    roc_auc = (
        pdf.churn_score.rank()[pdf.churned].mean() - (n_churned + 1) / 2
    ) / n_retained
    assert roc_auc >= 0.75


@pytest.mark.parametrize("tables", ["dataset", "large_dataset", "awkward_dataset"])
def test_recommendations_are_complete_novel_and_beat_popularity_baseline(
    spark, request, tables
):
    dataset = request.getfixturevalue(tables)
    connection = connect_duckdb(dataset)
    connection.register(
        "offered", queries.product_recommendations(spark, dataset).toArrow()
    )

    def count(from_clause: str) -> int:
        sql = f"WITH {RECOMMENDATION_CTES} SELECT count(*) FROM {from_clause}"
        return connection.sql(sql).fetchall()[0][0]

    assert count("offered SEMI JOIN bought USING (customer_id, product_id)") == 0
    assert count("offered ANTI JOIN products USING (product_id)") == 0
    assert count("by_popularity ANTI JOIN offered USING (customer_id, place)") == 0
    assert count("(SELECT DISTINCT customer_id, product_id FROM offered)") == count(
        "offered"
    )
    assert count("offered") == count("by_popularity")
    if tables != "awkward_dataset":
        hits_join = (
            "SEMI JOIN (FROM sales WHERE is_later) USING (customer_id, product_id)"
        )
        assert count(f"offered {hits_join}") > 1.2 * count(f"by_popularity {hits_join}")


def test_splitting_hot_customer_and_product_keys_drops_no_customers(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr("tillhouse.mining.recommend.PURCHASES_PER_ID", 2)
    sales_df = read_table(spark, dataset, "fact_sales")
    recommendation_counts = to_multiset(
        recommend(sales_df, date(2030, 1, 1)), "customer_id"
    )
    assert recommendation_counts == dict.fromkeys(
        to_multiset(filter_known_customer_sales(sales_df), "customer_id"), 10
    )


@pytest.mark.parametrize(
    ("tables", "bound"), [("dataset", 1.1), ("large_dataset", 0.85)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, tables, bound
):
    dataset = request.getfixturevalue(tables)
    result_df = queries.store_demand_forecast(spark, dataset)
    expected_sql = """
        WITH sales AS (SELECT *, max(date) OVER () - 28 AS cutoff FROM fact_sales),
        days AS (
            SELECT store_id, cutoff + unnest(range(1, 29))::INT AS date,
                sum(quantity_sold) / (cutoff - min(sales.date) + 1) AS baseline_units
            FROM sales WHERE sales.date <= cutoff GROUP BY store_id, cutoff)
        SELECT store_id, date, coalesce(sum(quantity_sold), 0)::BIGINT AS actual_units,
            baseline_units
        FROM days LEFT JOIN fact_sales USING (store_id, date) GROUP BY ALL"""
    assert_matches_sql(result_df.drop("forecast_units"), expected_sql, dataset)

    pdf = result_df.toPandas()
    errors = (
        pdf[["forecast_units", "baseline_units"]]
        .sub(pdf.actual_units, axis=0)
        .pow(2)
        .sum()
    )
    assert (pdf.forecast_units >= 0).all()
    assert errors.forecast_units <= bound * errors.baseline_units


@pytest.mark.parametrize("half", [0, 1])
@pytest.mark.parametrize("split_by", ["transaction_id", "customer_id", "product_id"])
def test_forecasts_beat_baseline_on_half_sample(spark, large_dataset, split_by, half):
    sales_df = read_table(spark, large_dataset, "fact_sales")
    sales_df = sales_df.where(pmod(xxhash64(split_by), lit(2)) == half)
    (cutoff,) = sales_df.select(date_sub(F.max("date"), 28)).first()
    pdf = forecast_units(sales_df, cutoff).toPandas()
    errors = (
        pdf[["forecast_units", "baseline_units"]]
        .sub(pdf.actual_units, axis=0)
        .pow(2)
        .sum()
    )
    assert errors.forecast_units <= 0.85 * errors.baseline_units


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(churn_scores, "churned"), (forecast_units, "actual_units"), (recommend, "")],
    ids=["churn", "forecast", "recommendations"],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, dataset, model, outcome
):
    sales_df = read_table(spark, dataset, "fact_sales")
    cutoff = date(2025, 7, 2)
    train_df = sales_df.where(col("date") <= cutoff).repartition(5)
    assert to_multiset(model(sales_df, cutoff).drop(outcome)) == to_multiset(
        model(train_df, cutoff).drop(outcome)
    )


@pytest.mark.parametrize(
    ("tables", "bound"), [("dataset", 0.6), ("large_dataset", 0.85)]
)
def test_category_prediction_meets_holdout_accuracy_threshold(
    spark, request, tables, bound
):
    dataset = request.getfixturevalue(tables)
    result_df = queries.product_category_prediction(spark, dataset)
    split_sql = """
        SELECT product_id, category,
            CASE WHEN category IS NULL THEN 'unlabelled'
                WHEN count(category) OVER (ORDER BY product_id) % 5 = 0 THEN 'test'
                ELSE 'train' END AS subset
        FROM dim_product WHERE product_name IS NOT NULL"""
    assert_matches_sql(result_df.drop("predicted_category"), split_sql, dataset)
    holdout_pdf = result_df.where(col("subset") == "test").toPandas()
    assert (holdout_pdf.category == holdout_pdf.predicted_category).mean() >= bound


def test_category_prediction_uses_only_names_and_training_rows(spark):
    held_out = [("Kite", "Toys")]
    labelled = [("Red Mug", "Café")] * 4 + held_out
    labelled += [("Hose", "")] * 3 + [("Cup", "Café")] + held_out
    unlabelled = [(name, None) for name in ("HOSE", "hose", "Kite", "", None)]
    rows = [(f"P{i:02}", *row) for i, row in enumerate(labelled + unlabelled)]
    result = (
        predict_with_holdout(make_df(spark, "dim_product", rows))
        .orderBy("product_id")
        .collect()
    )
    assert [row.predicted_category for row in result[9:]] == [
        "Café",
        "",
        "",
        "Café",
        "Café",
    ]
    untrained_df = predict_with_holdout(make_df(spark, "dim_product", rows[10:]))
    assert to_multiset(untrained_df, "predicted_category") == {None: 4}


def run_fuzzy_matches(spark, buyers: list[tuple], registered: list[tuple] = ()):
    silver_rows = [
        sale(customer_id=key, customer_name=name, store_id=store)
        for key, name, store in buyers
    ]
    customers_df = make_df(spark, "dim_customer", registered)
    return find_fuzzy_matches(make_df(spark, "silver_sales", silver_rows), customers_df)


def test_fuzzy_matching_finds_name_variants(spark):
    variants = {
        "QUILLFEATHER, Marguérite": "same_words",
        "Marguerite Quillfether": "misspelt",
        "Marguerite Auillfeather": "misspelt",
        "Margeurite Quillfeather": "misspelt",
        "Marg Quillfeather": "shortened",
        "M. Quillfeather": "initial",
        "Marguerite Ada Quillfeather": "extra_word",
    }
    non_matches = [
        "Tobias Quillfeather",
        "Marguerite Thistlewood",
        "Marguerite",
        "",
        None,
    ]
    buyers = [(f"id {name}", name, "S1") for name in [*variants, *non_matches]]
    buyers += [(key, "Marguerite Quillfeather", "S1") for key in ("A", "C0")]

    matches = to_multiset(
        run_fuzzy_matches(spark, buyers),
        "customer_id",
        "matched_customer_id",
        "match_kind",
    )
    match_kinds = {max(ids): kind for *ids, kind in matches if min(ids) == "A"}
    assert match_kinds == {f"id {name}": kind for name, kind in variants.items()}


def test_weak_fuzzy_matches_are_kept_with_lower_scores(spark):
    buyers = [("A", "Odile Brackenridge", "S1"), ("B", "O Brackenridge", "S2")]
    buyers += [(f"common {i:03}", "Jo Doe", "S1") for i in range(300)]
    buyers += [(f"few {i}", "Ximena Roe", "S1") for i in range(9)]
    buyers += [("L1", "Marguerite Lee", "S1"), ("L2", "Marguerite Lea", "S1")]
    buyers += [("K1", "やまだたろう", "S1"), ("K2", "やまだたろお", "S1")]
    buyers += [("W1", "Bo " + "ab" * 40, "S1"), ("W2", "Bo " + "ab" * 40 + "c", "S1")]
    matches = run_fuzzy_matches(
        spark, buyers, registered=[("D", "Brackenridge, Odile")]
    ).collect()
    scores = {tuple(sorted(row[:2])): row.score for row in matches}
    assert scores == pytest.approx(
        {
            ("A", "D"): 0.65,
            ("A", "B"): 0.65 * 0.6,
            ("B", "D"): 0.65 * 0.6,
            ("L1", "L2"): 0.85 * 3 / 5,
            ("K1", "K2"): 0.85 * 0.6,
            ("W1", "W2"): 0.85,
            **{("common 000", f"common {i:03}"): 4 / 300 for i in range(1, 300)},
            **{("few 0", f"few {i}"): 4 / 9 for i in range(1, 9)},
        }
    )


def test_injected_anomalies_get_highest_scores(spark):
    def make_sale(
        label: str, quantity: int = 1, price: float = 10.0, **overrides
    ) -> dict:
        amounts = {
            "quantity_sold": quantity,
            "unit_price": price,
            "total_amount": quantity * price,
        }
        return sale(transaction_id=label, **{**amounts, **overrides})

    normal_sales = [
        make_sale(
            "ordinary",
            1 + n % 3,
            10.0 + n % 2,
            customer_id=f"C{n % 2}",
            store_id=f"S{n % 2}",
        )
        for n in range(600)
    ]
    anomalies = [
        make_sale("price_for_product", price=100.0),
        make_sale("quantity_for_product", quantity=60),
        make_sale("faulty_amount", total_amount=3.0),
        make_sale("faulty_amount", price=NAN),
        make_sale("store_for_customer", store_id="S0"),
        make_sale("payment_for_store", payment_method=None),
        make_sale("unknown_product", product_id="P9"),
        make_sale("missing_date", date=None),
    ]
    products_df = make_df(spark, "dim_product", [("P1", "Lamp", None)])
    scored_df = score_sales(
        make_df(spark, "fact_sales", normal_sales + anomalies), products_df
    )
    for row in scored_df.orderBy(desc("suspicion_score")).take(len(anomalies)):
        assert row.main_reason == row.transaction_id


@pytest.mark.parametrize("tables", ["dataset", "awkward_dataset"])
def test_every_sale_gets_a_finite_score(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    scored_df = queries.suspicious_sale_scores(spark, dataset)
    assert to_multiset(scored_df, *FACT_SALES.columns) == to_multiset(
        read_table(spark, dataset, "fact_sales")
    )
    assert all(
        0 <= score < np.inf for score in to_multiset(scored_df, "suspicion_score")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_fuzzy_matches,
        queries.customer_segments,
        queries.customer_churn_scores,
        queries.product_recommendations,
        queries.store_demand_forecast,
        queries.product_category_prediction,
        queries.suspicious_sale_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dataset, query):
    assert query(spark, empty_dataset).collect() == []
