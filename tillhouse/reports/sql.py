"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from tillhouse.operators.sql import FIELDS, MEASURES, REVENUE

_STAR_JOIN = """fact_sales
    LEFT JOIN dim_store USING (store_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)"""
_MONTH = "date_trunc('month', date)::DATE"

FACT_COUNT_SQL = "SELECT count(*) AS n_rows FROM fact_sales"

TABLE_PREVIEW_SQL = "SELECT * FROM dim_store ORDER BY store_id LIMIT 10"

STAR_JOIN_SQL = f"SELECT {FIELDS} FROM {_STAR_JOIN}"

REVENUE_BY_STORE_SQL = (
    f"SELECT store_id, store_name, city, {MEASURES} FROM {_STAR_JOIN} GROUP BY ALL"
)

SALES_BY_DIMENSION_SQL = (
    f"SELECT city, category, {MEASURES} FROM {_STAR_JOIN} GROUP BY ALL"
)

SALES_CUBE_SQL = f"""
    SELECT grouping(city, category, payment_method)::INT AS grouping_level,
        city, category, payment_method, {MEASURES}
    FROM {_STAR_JOIN} GROUP BY CUBE (city, category, payment_method) HAVING count(*) > 0"""

CATEGORY_MONTHLY_GROWTH_SQL = f"""
    WITH months AS (
        SELECT category, {_MONTH} AS sale_month, {REVENUE} AS amount
        FROM {_STAR_JOIN} WHERE date IS NOT NULL GROUP BY ALL)
    SELECT m.category, m.sale_month, m.amount::DOUBLE AS revenue,
        p.amount::DOUBLE AS previous_revenue,
        (m.amount - p.amount)::DOUBLE / nullif(p.amount, 0)::DOUBLE AS growth,
        (sum(m.amount) OVER (
            PARTITION BY m.category, year(m.sale_month) ORDER BY m.sale_month
        ))::DOUBLE AS year_to_date
    FROM months m LEFT JOIN months p
        ON p.category IS NOT DISTINCT FROM m.category
        AND p.sale_month + INTERVAL 1 MONTH = m.sale_month"""

PAYMENT_MIX_BY_STORE_SQL = f"""
    SELECT store_id, payment_method, count(*) AS n_sales, {REVENUE}::DOUBLE AS revenue,
        count(*) / sum(count(*)) OVER w AS sales_share,
        {REVENUE}::DOUBLE / nullif(sum({REVENUE}) OVER w, 0)::DOUBLE AS revenue_share
    FROM fact_sales GROUP BY store_id, payment_method WINDOW w AS (PARTITION BY store_id)"""

STORE_DAILY_TREND_SQL = f"""
    WITH calendar AS (
        SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM fact_sales GROUP BY store_id),
    days AS (
        SELECT store_id, date, count(transaction_id) AS n_sales, {REVENUE} AS amount
        FROM calendar LEFT JOIN fact_sales USING (store_id, date) GROUP BY store_id, date)
    SELECT store_id, date, n_sales, amount::DOUBLE AS revenue,
        (avg(amount) OVER (w ROWS 6 PRECEDING))::DOUBLE AS average_7d,
        (sum(amount) OVER w)::DOUBLE AS running_revenue
    FROM days WINDOW w AS (PARTITION BY store_id ORDER BY date)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY {REVENUE} DESC, product_id))::INT
            AS place,
        product_id, product_name, sum(quantity_sold)::BIGINT AS units, {REVENUE}::DOUBLE AS revenue
    FROM {_STAR_JOIN} GROUP BY category, product_id, product_name QUALIFY place <= 10"""

PRODUCT_ABC_CLASSES_SQL = f"""
    WITH ranked AS (
        SELECT product_id, amount, row_number() OVER w AS place, sum(amount) OVER w AS so_far,
            CASE WHEN sum(amount) OVER () > 0 THEN sum(amount) OVER () END AS total
        FROM (SELECT product_id, {REVENUE} AS amount FROM fact_sales GROUP BY product_id)
        WINDOW w AS (ORDER BY amount DESC, product_id))
    SELECT product_id, amount::DOUBLE AS revenue, place,
        so_far::DOUBLE / total::DOUBLE AS cumulative_share,
        CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
            WHEN total IS NOT NULL THEN 'C' END AS abc_class
    FROM ranked"""

CATEGORY_PRICE_ELASTICITY_SQL = f"""
    WITH centred AS (
        SELECT category, product_id,
            ln(unit_price) - avg(ln(unit_price)) OVER w AS x,
            ln(quantity_sold) - avg(ln(quantity_sold)) OVER w AS y
        FROM {_STAR_JOIN} WHERE quantity_sold > 0 AND unit_price > 0 AND isfinite(unit_price)
        WINDOW w AS (PARTITION BY product_id)
        QUALIFY min(unit_price) OVER w < max(unit_price) OVER w)
    SELECT category, count(*) AS n_sales, count(DISTINCT product_id) AS n_products,
        sum(x * y) / sum(x * x) AS elasticity
    FROM centred GROUP BY category"""

TOP_CUSTOMERS_PER_STORE_SQL = f"""
    SELECT store_id,
        (row_number() OVER (PARTITION BY store_id ORDER BY {REVENUE} DESC, customer_id))::INT
            AS place,
        customer_id, customer_name, count(*) AS n_sales, {REVENUE}::DOUBLE AS revenue
    FROM {_STAR_JOIN} GROUP BY store_id, customer_id, customer_name QUALIFY place <= 10"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
    WITH totals AS (
        SELECT customer_id, count(*) AS n_sales, {REVENUE}::DOUBLE AS revenue,
            min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days
        FROM fact_sales GROUP BY customer_id),
    gaps AS (
        SELECT customer_id, max(gap)::INT AS longest_gap_days
        FROM (
            SELECT customer_id,
                date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
            FROM (SELECT DISTINCT customer_id, date FROM fact_sales WHERE date IS NOT NULL))
        GROUP BY customer_id),
    usual AS (
        SELECT customer_id, store_id AS usual_store_id
        FROM fact_sales GROUP BY customer_id, store_id
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1)
    SELECT customer_id, customer_name, coalesce(n_sales, 0) AS n_sales,
        coalesce(revenue, 0) AS revenue, first_date, last_date,
        coalesce(active_days, 0) AS active_days, longest_gap_days, usual_store_id
    FROM dim_customer FULL JOIN totals USING (customer_id)
    LEFT JOIN gaps USING (customer_id) LEFT JOIN usual USING (customer_id)"""

CUSTOMER_ACTIVITY_SQL = f"""
    SELECT customer_id, ((SELECT max(date) FROM fact_sales) - max(date))::INT AS recency_days,
        count(DISTINCT date) AS active_days, {REVENUE}::DOUBLE AS revenue
    FROM fact_sales WHERE date IS NOT NULL GROUP BY customer_id"""

CUSTOMER_RFM_SCORES_SQL = f"""
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM ({CUSTOMER_ACTIVITY_SQL})"""

COHORT_RETENTION_SQL = f"""
    WITH sales AS (
        SELECT *, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM fact_sales WHERE date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS n FROM sales GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
        count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT customer_id) / max(n) AS retention, {REVENUE}::DOUBLE AS revenue
    FROM sales JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

NEW_AND_RETURNING_CUSTOMERS_SQL = f"""
    WITH buyers AS (
        SELECT DISTINCT store_id, customer_id, {_MONTH} AS sale_month
        FROM fact_sales WHERE date IS NOT NULL),
    known AS (
        SELECT *,
            EXISTS (FROM buyers e WHERE e.customer_id = b.customer_id
                AND e.sale_month < b.sale_month) AS to_chain,
            EXISTS (FROM buyers e WHERE e.customer_id = b.customer_id
                AND e.sale_month < b.sale_month AND e.store_id = b.store_id) AS to_store
        FROM buyers b)
    SELECT store_id, sale_month, count(*) FILTER (NOT to_chain) AS n_new_to_chain,
        count(*) FILTER (to_chain AND NOT to_store) AS n_new_to_store,
        count(*) FILTER (to_store) AS n_returning
    FROM known GROUP BY store_id, sale_month"""
