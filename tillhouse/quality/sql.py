"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from tillhouse.model import (
    DIMENSIONS,
    FACT_SALES,
    SALE_FIELDS,
    SALE_TYPES,
    STAR_TABLES,
    MAX_LENGTHS,
)
from tillhouse.operators.sql import (
    AMOUNT,
    BATCH_TIME,
    FIELDS,
    HAS_IDS,
    IS_VALID,
    LINE_TOTAL,
    RAW_CTES,
    REVENUE,
    SALE_DATE,
)


def inferred_fields_sql(by: str, condition: str) -> str:
    """Build SQL that infers field names and types from the raw lines matching ``condition``."""
    return f"""
        SELECT {by} key AS column_name,
            CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS data_type
        FROM (
            SELECT object_key, key, nullif(json_type(record, '$."' || key || '"'), 'NULL') AS kind
            FROM (SELECT *, unnest(json_keys(record)) AS key FROM lines WHERE {condition}))
        GROUP BY ALL"""


def _parse_date_sql(regex: str, date_format: str) -> str:
    return f"CASE WHEN regexp_full_match(text, '{regex}') THEN try_strptime(text, '{date_format}') END"


_ISO_DATE = _parse_date_sql(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")
_US_DATE = _parse_date_sql(r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")
_COMPACT_DATE = _parse_date_sql(r"\d{8}", "%Y%m%d")
GOLD_DATE = f"coalesce({_ISO_DATE}, {_US_DATE}, {_COMPACT_DATE})::DATE"

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_LAYOUT = ", ".join(
    f"('{table.name}', {position}, '{name}', '{SALE_TYPES[name]}', {MAX_LENGTHS.get(name, 'NULL')}, "
    f"{name == table.key}, {len(table.columns)})"
    for table in STAR_TABLES
    for position, name in enumerate(table.columns, start=1)
)

GOLD_CTES = rf"""
    layout (table_name, position, column_name, data_type, width, is_key, n_columns) AS (
        VALUES {_LAYOUT}),
    records AS (
        SELECT record_id, exported_at, table_name,
            regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1) AS fields,
            NOT regexp_full_match(record_text || ',', '({_CSV_FIELD_PATTERN},)+')
                OR len(fields) <> n_columns AS is_malformed
        FROM gold_records
        JOIN layout ON position = 1 AND starts_with(object_key, 'gold/' || table_name || '_csv/')
        WHERE record_no <> 1),
    cells AS MATERIALIZED (
        SELECT record_id, exported_at, layout.*, fields[position] AS field,
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                ELSE nullif(field, '') END AS text
        FROM records JOIN layout USING (table_name) WHERE NOT is_malformed),
    faults (exported_at, table_name, rule, column_name) AS (
        SELECT exported_at, table_name, 'malformed', '*' FROM records WHERE is_malformed
        UNION ALL
        SELECT exported_at, table_name, 'too_long', column_name FROM cells
        WHERE length(text) > width
        UNION ALL
        SELECT exported_at, table_name, 'null_key', column_name FROM cells
        WHERE is_key AND text IS NULL
        UNION ALL
        SELECT exported_at, table_name, 'duplicate_key', column_name FROM cells
        WHERE is_key AND text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY exported_at, table_name, text) > 1
        UNION ALL
        SELECT exported_at, table_name, 'bad_value', column_name FROM cells
        WHERE text IS NOT NULL AND CASE data_type
            WHEN 'date' THEN {GOLD_DATE} IS NULL
            WHEN 'int' THEN NOT regexp_full_match(text, '[+-]?\d+') OR try_cast(text AS INT) IS NULL
            WHEN 'double' THEN text <> trim(text) OR try_cast(text AS DOUBLE) IS NULL END)"""

CONSTRAINT_CHECK_SQL = (
    f"WITH {GOLD_CTES} SELECT *, count(*) AS n_records FROM faults GROUP BY ALL"
)

AUTO_DATE_PARSE_SQL = f"""
    WITH {GOLD_CTES}
    SELECT text AS date_text,
        CASE WHEN {_ISO_DATE} IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN {_US_DATE} IS NOT NULL THEN 'MM/dd/yyyy'
            WHEN {_COMPACT_DATE} IS NOT NULL THEN 'yyyyMMdd' END AS matched_format,
        {GOLD_DATE} AS parsed_date, count(*) AS n_records
    FROM cells WHERE column_name = 'date' AND text IS NOT NULL GROUP BY text"""

GOLD_EXPORT_CHANGES_SQL = f"""
    WITH {GOLD_CTES},
    keyed AS (
        SELECT exported_at, table_name, max(text) FILTER (is_key) AS key,
            max(text) FILTER (position = 2) AS name, max(text) FILTER (position = 3) AS detail
        FROM cells GROUP BY exported_at, table_name, record_id HAVING key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY exported_at, table_name, key
            ORDER BY name NULLS FIRST, detail NULLS FIRST) = 1),
    steps AS (
        SELECT exported_at AS new_at, lag(exported_at) OVER (ORDER BY exported_at) AS old_at
        FROM (SELECT DISTINCT exported_at FROM gold_records) QUALIFY old_at IS NOT NULL),
    compared AS (
        SELECT new_at, table_name,
            CASE WHEN a.key IS NULL THEN 'added' WHEN b.key IS NULL THEN 'removed'
                WHEN a.name IS DISTINCT FROM b.name OR a.detail IS DISTINCT FROM b.detail
                THEN 'changed' ELSE 'kept' END AS kind
        FROM (FROM steps JOIN keyed ON exported_at = old_at) a
        FULL JOIN (FROM steps JOIN keyed ON exported_at = new_at) b USING (new_at, table_name, key))
    SELECT new_at AS exported_at, table_name,
        count(*) FILTER (kind = 'added') AS n_added,
        count(*) FILTER (kind = 'removed') AS n_removed,
        count(*) FILTER (kind = 'changed') AS n_changed,
        count(*) FILTER (kind = 'kept') AS n_kept
    FROM compared GROUP BY new_at, table_name"""

SILVER_WIDTH_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT sales_year, sales_month, sales_day, '{name}' AS column_name, {limit} AS width,
        count(*) AS n_rows, max(length({name}))::INT AS max_length
    FROM silver_sales WHERE length({name}) > {limit} GROUP BY ALL"""
    for name, limit in MAX_LENGTHS.items()
)

RAW_QUARANTINE_SQL = f"""
    WITH {RAW_CTES}
    SELECT line_id, object_key,
        CASE WHEN record IS NULL THEN 'malformed'
            WHEN row_number() OVER (
                PARTITION BY object_key, record IS NULL, {FIELDS} ORDER BY line_id) > 1
                THEN 'duplicate'
            WHEN NOT ({HAS_IDS}) THEN 'null_key'
            WHEN (quantity_sold > 0) IS NOT TRUE THEN 'bad_quantity'
            WHEN (unit_price > 0) IS NOT TRUE THEN 'bad_price' END AS reason,
        line_text
    FROM typed WHERE batch_ts IS NOT NULL QUALIFY reason IS NOT NULL"""

CLEANING_FUNNEL_SQL = f"""
    WITH {RAW_CTES}
    SELECT object_key, coalesce(sum(n_copies), 0)::BIGINT AS rows_read,
        count(n_copies) AS rows_distinct,
        count(*) FILTER ({HAS_IDS}) AS rows_with_keys,
        count(*) FILTER ({HAS_IDS} AND quantity_sold > 0) AS rows_with_quantity,
        count(*) FILTER ({IS_VALID}) AS rows_kept,
        count(*) FILTER ({IS_VALID} AND {SALE_DATE} IS NULL) AS rows_undated
    FROM (SELECT DISTINCT object_key FROM raw_lines WHERE {BATCH_TIME} IS NOT NULL)
    LEFT JOIN distinct_rows USING (object_key) GROUP BY object_key"""

RAW_FIELD_PROFILE_SQL = f"WITH {RAW_CTES} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name,
        count(*) FILTER (kind IS NULL) AS n_absent,
        count(*) FILTER (kind = 'NULL') AS n_null,
        count(*) FILTER (kind <> 'NULL' AND {name} IS NULL) AS n_mistyped,
        count({name}) AS n_valid, count(DISTINCT {name}) AS n_distinct
    FROM (SELECT record, {name}, json_type(record, '$.{name}') AS kind FROM typed)
    WHERE record IS NOT NULL""" for name in SALE_FIELDS)

SCHEMA_DRIFT_SQL = f"""
    WITH {RAW_CTES},
    fields AS ({inferred_fields_sql("object_key,", "batch_ts IS NOT NULL")}),
    steps AS (
        SELECT object_key AS new_key,
            lag(object_key) OVER (ORDER BY {BATCH_TIME}, object_key) AS old_key
        FROM (
            SELECT DISTINCT object_key FROM lines WHERE record IS NOT NULL AND batch_ts IS NOT NULL)
        QUALIFY old_key IS NOT NULL),
    earlier AS (
        SELECT new_key, column_name, data_type AS old_type
        FROM steps JOIN fields ON object_key = old_key),
    later AS (
        SELECT new_key, column_name, data_type AS new_type
        FROM steps JOIN fields ON object_key = new_key)
    SELECT new_key AS object_key, column_name,
        CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_kind,
        old_type, new_type
    FROM earlier FULL JOIN later USING (new_key, column_name)
    WHERE old_type IS DISTINCT FROM new_type"""

SUPPLIED_TOTAL_AUDIT_SQL = f"""
    WITH {RAW_CTES},
    compared AS (
        SELECT store_id,
            {AMOUNT} - try_cast(({LINE_TOTAL})::VARCHAR AS DECIMAL(38, 2)) AS difference
        FROM distinct_rows WHERE {IS_VALID} AND isfinite(quantity_sold * unit_price))
    SELECT store_id, count(*) AS n_rows, count(*) FILTER (difference IS NULL) AS n_missing,
        count(*) FILTER (difference < 0) AS n_under, count(*) FILTER (difference > 0) AS n_over,
        coalesce(sum(difference), 0)::DOUBLE AS net_difference
    FROM compared GROUP BY store_id"""

RESENT_BATCH_OVERLAP_SQL = f"""
    WITH {RAW_CTES},
    traced AS (
        SELECT object_key, count(*) OVER (PARTITION BY object_key) AS n_records,
            first_value(object_key) OVER (
                PARTITION BY {FIELDS} ORDER BY {BATCH_TIME}, object_key) AS origin_key
        FROM distinct_rows WHERE transaction_id IS NOT NULL)
    SELECT object_key, origin_key, count(*) AS n_resent, count(*) / max(n_records) AS resent_share
    FROM traced WHERE object_key <> origin_key GROUP BY object_key, origin_key"""

DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS key_value, count(*) AS n_variants,
        sum(n)::BIGINT AS n_rows, max(n) / sum(n) AS top_share
    FROM (SELECT {", ".join(table.columns)}, count(*) AS n FROM silver_sales GROUP BY ALL)
    GROUP BY {table.key} HAVING count(*) > 1""" for table in DIMENSIONS)

_SALE_JOIN_CONDITION = " AND ".join(
    f"f.{name} IS NOT DISTINCT FROM s.{name}" for name in FACT_SALES.columns
)

SILVER_FACT_RECONCILIATION_SQL = f"""
    SELECT sales_year, sales_month, sales_day, count(*) AS n_rows,
        count(*) FILTER (is_loaded) AS n_loaded, count(*) FILTER (NOT is_loaded) AS n_missing,
        coalesce(sum({AMOUNT}) FILTER (NOT is_loaded), 0)::DOUBLE AS missing_revenue
    FROM (SELECT *, EXISTS (FROM fact_sales f WHERE {_SALE_JOIN_CONDITION}) AS is_loaded FROM silver_sales s)
    GROUP BY sales_year, sales_month, sales_day"""

LATE_ARRIVAL_PROFILE_SQL = """
    WITH stores AS (
        SELECT store_id, count(*) AS n_rows, count(days) AS n_dated, avg(days) AS mean_lag,
            list(days ORDER BY days) AS lags
        FROM (SELECT store_id, (ingested_at::DATE - date)::INT AS days FROM silver_sales)
        GROUP BY store_id)
    SELECT store_id, n_rows, n_rows - n_dated AS n_undated, lags[(n_dated + 1) // 2] AS median_lag,
        lags[(9 * n_dated + 9) // 10] AS p90_lag, lags[n_dated] AS max_lag, mean_lag
    FROM stores"""

TRANSACTION_ID_COLLISIONS_SQL = """
    SELECT transaction_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct_sales,
        CASE WHEN count(*) = 1 THEN 'copies' WHEN max(n) = 1 THEN 'collision'
            ELSE 'mixed' END AS kind
    FROM (SELECT *, count(*) AS n FROM fact_sales GROUP BY ALL)
    GROUP BY transaction_id HAVING sum(n) > 1"""

ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {table.key} AS key_value, count(*) AS n_sales,
        {REVENUE}::DOUBLE AS revenue
    FROM fact_sales ANTI JOIN {table.name} USING ({table.key}) GROUP BY {table.key}"""
    for table in DIMENSIONS
)

PRICE_OUTLIERS_SQL = """
    WITH priced AS (FROM fact_sales WHERE isfinite(unit_price) AND unit_price > 0),
    medians AS (
        SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product_id)
    SELECT priced.*, median_price FROM priced JOIN medians USING (product_id)
    WHERE unit_price > 4 * median_price OR unit_price < median_price / 4"""
