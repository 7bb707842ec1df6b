"""Independent DuckDB reference SQL used to test this package's queries."""

from tillhouse.operators.sql import REVENUE, star_sql

CSV_EXPORT_SQL = "SELECT * FROM fact_sales"

STAR_FULL_REBUILD_SQL = star_sql("silver_sales", first_by="ingested_at DESC,")

DIM_PRODUCT_HISTORY_SQL = """
    WITH votes AS (
        SELECT product_id, ingested_at, product_name, category, count(*) AS n
        FROM silver_sales GROUP BY ALL),
    states AS (
        FROM votes QUALIFY row_number() OVER (
            PARTITION BY product_id, ingested_at ORDER BY n DESC, product_name, category) = 1),
    changes AS (
        FROM states WINDOW w AS (PARTITION BY product_id ORDER BY ingested_at)
        QUALIFY row_number() OVER w = 1
            OR product_name IS DISTINCT FROM lag(product_name) OVER w
            OR category IS DISTINCT FROM lag(category) OVER w)
    SELECT product_id, (row_number() OVER w)::INT AS version, product_name, category,
        ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
        lead(ingested_at) OVER w IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY ingested_at)"""

FACT_PARTITION_BY_DATE_SQL = f"""
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS sale_month, count(*) AS n_rows,
        min(date) AS first_date, max(date) AS last_date, sum(quantity_sold)::BIGINT AS units,
        {REVENUE}::DOUBLE AS revenue
    FROM fact_sales GROUP BY 1"""
