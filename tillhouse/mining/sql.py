"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from tillhouse.reports.sql import CUSTOMER_ACTIVITY_SQL

# Input rows for customer segmentation.
CUSTOMER_FEATURES = f"FROM ({CUSTOMER_ACTIVITY_SQL}) WHERE customer_id <> 'C0'"

# Customers and products eligible for recommendations, and a popularity baseline.
RECOMMENDATION_CTES = """
    sales AS (
        FROM (SELECT *, date > max(date) OVER () - 28 AS is_later FROM fact_sales)
        WHERE customer_id <> 'C0'),
    bought AS (SELECT DISTINCT customer_id, product_id FROM sales WHERE NOT is_later),
    products AS (
        SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS standing
        FROM bought GROUP BY product_id),
    by_popularity AS (
        SELECT customer_id, product_id,
            row_number() OVER (PARTITION BY customer_id ORDER BY standing) AS place
        FROM (SELECT customer_id, count(*) AS n_bought FROM bought GROUP BY customer_id)
        JOIN products ON standing <= n_bought + 10
        ANTI JOIN bought USING (customer_id, product_id) QUALIFY place <= 10)"""

_BASKET_ITEMS_CTE = """
    bought AS MATERIALIZED (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, date) AS visit,
            product_id
        FROM fact_sales WHERE date IS NOT NULL AND customer_id <> 'C0')"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
    WITH {_BASKET_ITEMS_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM bought)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_visits,
        count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
        count(*) * (SELECT max(visit) FROM bought) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.visit = b.visit AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE {_BASKET_ITEMS_CTE},
    frequent (products, visits) AS (
        SELECT [product_id], list(visit) FROM bought GROUP BY product_id
        UNION ALL
        SELECT list_append(products, product_id), list(visit)
        FROM (SELECT products, unnest(visits) AS visit FROM frequent) JOIN bought USING (visit)
        WHERE product_id > products[-1] GROUP BY products, product_id HAVING count(*) >= 5)
    SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS n_products,
        len(visits) AS n_visits
    FROM frequent WHERE len(products) > 1"""

_ITERATIONS = ", ".join(f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT nodes.product_id, nodes.n_neighbours,
            (0.15 + 0.85 * (
                SELECT coalesce(sum(score), 0) FROM scores_{iteration} WHERE n_neighbours = 0))
                / (SELECT count(*) FROM nodes) + 0.85 * coalesce(sum(s.score * share), 0) AS score
        FROM nodes LEFT JOIN edges ON target = nodes.product_id
        LEFT JOIN scores_{iteration} s ON s.product_id = source
        GROUP BY nodes.product_id, nodes.n_neighbours)""" for iteration in range(20))

PRODUCT_COPURCHASE_RANK_SQL = f"""
    WITH {_BASKET_ITEMS_CTE},
    edges AS MATERIALIZED (
        SELECT a.product_id AS source, b.product_id AS target,
            count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
        FROM bought a JOIN bought b ON a.visit = b.visit AND a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id),
    nodes AS MATERIALIZED (
        SELECT product_id, count(target) AS n_neighbours
        FROM (SELECT DISTINCT product_id FROM bought) LEFT JOIN edges ON source = product_id
        GROUP BY product_id),
    scores_0 AS (SELECT *, 1 / count(*) OVER () AS score FROM nodes),
    {_ITERATIONS}
    FROM scores_20"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE sightings AS (
        SELECT DISTINCT customer_id, store_id, nullif(lower(trim(customer_name, ' ')), '') AS name
        FROM silver_sales),
    links AS (
        SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
        FROM sightings a JOIN sightings b USING (store_id, name)),
    reach (customer_id, reached) AS (
        SELECT customer_id, customer_id FROM sightings
        UNION
        SELECT customer_id, there FROM reach JOIN links ON here = reached)
    SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY customer_id"""
