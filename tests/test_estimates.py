"""Test that sketch estimates stay within their error bounds of the exact results."""

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import connect_duckdb
from tillhouse.reports import estimates, queries

all_datasets = pytest.mark.parametrize(
    "tables", ["large_dataset", "awkward_dataset", "empty_dataset"]
)


def assert_customer_counts_close(result_df, sql: str, dataset: str) -> None:
    exact_counts = {
        row[:2]: row[2:] for row in connect_duckdb(dataset).sql(sql).fetchall()
    }
    rows = result_df.collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_sales, n_customers = exact_counts.pop(row[:2])
        assert row.n_sales == n_sales
        assert row.approx_customers == pytest.approx(n_customers, rel=0.03, abs=1)


@all_datasets
def test_approx_distinct_customers(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    sql = """
        SELECT store_id, date_trunc('month', date)::DATE AS sale_month,
            count(*), count(DISTINCT customer_id)
        FROM fact_sales WHERE date IS NOT NULL
        GROUP BY CUBE (store_id, sale_month) HAVING count(*) > 0"""
    assert_customer_counts_close(
        queries.approx_distinct_customers(spark, dataset), sql, dataset
    )


@all_datasets
def test_approx_rolling_customers(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    sql = """
        SELECT d.store_id, d.date, count(*), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT store_id, date FROM fact_sales) d
        JOIN fact_sales f ON f.store_id = d.store_id AND f.date BETWEEN d.date - 29 AND d.date
        GROUP BY ALL"""
    assert_customer_counts_close(
        queries.approx_rolling_customers(spark, dataset), sql, dataset
    )


@all_datasets
def test_approx_amount_quantiles(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    sql = """
        SELECT category, list(total_amount ORDER BY total_amount)
        FROM fact_sales LEFT JOIN dim_product USING (product_id)
        WHERE isfinite(total_amount) GROUP BY category"""
    amounts_by_category = dict(connect_duckdb(dataset).sql(sql).fetchall())
    for row in queries.approx_amount_quantiles(spark, dataset).collect():
        amounts = amounts_by_category.pop(row.category)
        assert row.n_sales == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            min_rank, max_rank = (
                (quantile + error) * len(amounts) for error in (-0.001, 0.001)
            )
            assert row[name] in amounts[max(int(min_rank) - 1, 0) : int(max_rank) + 1]
    assert not amounts_by_category


@all_datasets
def test_approx_best_sellers(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    sql = "SELECT product_id, count(*) FROM fact_sales GROUP BY product_id"
    counts = dict(connect_duckdb(dataset).sql(sql).fetchall())
    total = sum(counts.values())
    rows = queries.approx_best_sellers(spark, dataset).collect()
    heavy_hitters = {product_id for product_id, n in counts.items() if n * 200 >= total}
    assert {row.product_id for row in rows} >= heavy_hitters
    for row in rows:
        assert row.total_sales == total
        assert counts[row.product_id] >= 0.0045 * total
        assert 0 <= row.approx_sales - counts[row.product_id] <= 0.0005 * total


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product_id = when(row_id % 200 == 0, "on the line").when(row_id % 250 == 1, "below")
    sales_df = spark.range(1_000_000).select(
        product_id.otherwise(row_id.cast("string")).alias("product_id")
    )
    (row,) = estimates.estimate_best_sellers(sales_df).collect()
    assert row.product_id == "on the line"
    assert 5_000 <= row.approx_sales <= 5_500
