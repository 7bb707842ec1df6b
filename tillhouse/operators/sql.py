"""Independent DuckDB SQL reference implementations of this package's queries, used in tests.

The fragments at the top are shared with the reference SQL of the other packages.
"""

from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSIONS,
    FACT_SALES,
    RAW_TYPES,
    SALE_FIELDS,
    Table,
)

FIELDS = ", ".join(SALE_FIELDS)
FACT_COLUMNS = ", ".join(FACT_SALES.columns)

# Round doubles via their decimal string representation, so 1.005 becomes 1.01.
AMOUNT = (
    "CASE WHEN isfinite(total_amount) THEN total_amount::VARCHAR::DECIMAL(38, 2) END"
)
REVENUE = f"coalesce(sum({AMOUNT}), 0)"
MEASURES = f"count(*) AS n_sales, sum(quantity_sold)::BIGINT AS units, {REVENUE}::DOUBLE AS revenue"

BATCH_TIME = r"""try_strptime(
    regexp_extract(object_key, '(?:^|/)sales_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')"""
HAS_IDS = """transaction_id IS NOT NULL AND store_id IS NOT NULL
    AND product_id IS NOT NULL AND customer_id IS NOT NULL"""
IS_VALID = f"{HAS_IDS} AND quantity_sold > 0 AND unit_price > 0"
SALE_DATE = r"""CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
    THEN try_cast(date AS DATE) END"""
LINE_TOTAL = """CASE WHEN isfinite(quantity_sold * unit_price)
    THEN (quantity_sold * unit_price)::VARCHAR::DECIMAL(38, 2)::VARCHAR::DOUBLE
    ELSE quantity_sold * unit_price END"""


def _typed_field(name: str) -> str:
    text = f"(record ->> '$.{name}')"
    json_type = f"json_type(record, '$.{name}')"
    sql_by_type = {
        "string": text,
        "int": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS INT) END",
        "double": f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR {text} IN ('NaN', 'Infinity', '-Infinity') THEN try_cast({text} AS DOUBLE) END""",
    }
    return f"{sql_by_type[RAW_TYPES[name]]} AS {name}"


def ingestion_columns_sql(ingested_at: str) -> str:
    """Return SQL for the four ingestion columns derived from a timestamp expression."""
    return f"""{ingested_at} AS ingested_at, year({ingested_at})::INT AS sales_year,
        month({ingested_at})::INT AS sales_month, day({ingested_at})::INT AS sales_day"""


def dimension_sql(table: Table, source: str, first_by: str = "") -> str:
    """Return SQL for a dimension: the first row per key, by ``first_by`` and then attributes."""
    return f"""SELECT {", ".join(table.columns)} FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY {table.key} ORDER BY {first_by} {", ".join(table.attributes)}) = 1"""


def union_tables_sql(queries: dict[str, str]) -> str:
    """Return SQL that unions the four star schema tables, labelled by ``table_name``."""
    parts = (
        f"SELECT '{name}' AS table_name, * FROM ({query})"
        for name, query in queries.items()
    )
    return f"SELECT table_name, {FIELDS} FROM ({' UNION ALL BY NAME '.join(parts)})"


def star_sql(source: str, first_by: str = "") -> str:
    """Return SQL that builds the star schema tables from ``source`` and unions them."""
    dimensions = {
        table.name: dimension_sql(table, source, first_by) for table in DIMENSIONS
    }
    return union_tables_sql(
        {**dimensions, "fact_sales": f"SELECT {FACT_COLUMNS} FROM {source}"}
    )


RAW_CTES = f"""
    lines AS (
        SELECT *, {BATCH_TIME} AS batch_ts,
            CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\\s*{{')
                THEN line_text END AS record
        FROM raw_lines WHERE NOT regexp_full_match(line_text, '[ \\t]*')),
    typed AS MATERIALIZED (SELECT *, {", ".join(map(_typed_field, SALE_FIELDS))} FROM lines),
    batch_rows AS (SELECT object_key, {FIELDS} FROM typed WHERE batch_ts IS NOT NULL),
    distinct_rows AS (SELECT *, count(*) AS n_copies FROM batch_rows GROUP BY ALL),
    cleaned AS (
        SELECT * EXCLUDE (n_copies) REPLACE ({SALE_DATE} AS date, {LINE_TOTAL} AS total_amount)
        FROM distinct_rows WHERE {IS_VALID})"""

FILENAME_EPOCH_SQL = f"""
    SELECT DISTINCT object_key, epoch({BATCH_TIME})::BIGINT AS batch_epoch FROM raw_lines"""

DEDUP_ROWS_SQL = f"WITH {RAW_CTES} FROM distinct_rows"

DROP_NULL_KEYS_SQL = f"WITH {RAW_CTES} FROM batch_rows WHERE {HAS_IDS}"

FILTER_POSITIVE_SQL = (
    f"WITH {RAW_CTES} FROM batch_rows WHERE quantity_sold > 0 AND unit_price > 0"
)

RECOMPUTE_TOTAL_SQL = f"""
    WITH {RAW_CTES} SELECT * REPLACE ({LINE_TOTAL} AS total_amount) FROM batch_rows"""

PARSE_SALE_DATE_SQL = (
    f"WITH {RAW_CTES} SELECT * REPLACE ({SALE_DATE} AS date) FROM batch_rows"
)

INGEST_STAMP_SQL = (
    f"WITH {RAW_CTES} SELECT *, {ingestion_columns_sql(BATCH_TIME)} FROM batch_rows"
)

CLEAN_SALES_SQL = f"""
    WITH {RAW_CTES} SELECT *, {ingestion_columns_sql("TIMESTAMP '2025-10-13 06:00:00'")} FROM cleaned"""

STAGE_ROW_COUNTS_SQL = f"""
    WITH {RAW_CTES}
    SELECT 'raw' AS stage, count(*) AS n_rows FROM batch_rows
    UNION ALL SELECT 'cleaned', count(*) FROM cleaned
    UNION ALL SELECT 'silver', count(*) FROM silver_sales"""

ENFORCE_TYPES_SQL = f"SELECT {FIELDS} FROM silver_sales"

FACT_SALES_SQL = f"SELECT {FACT_COLUMNS} FROM silver_sales"

DIM_STORE_SQL = dimension_sql(DIM_STORE, "silver_sales")

DIM_PRODUCT_SQL = dimension_sql(DIM_PRODUCT, "silver_sales")

DIM_CUSTOMER_SQL = dimension_sql(DIM_CUSTOMER, "silver_sales")

BUILD_STAR_SQL = star_sql("silver_sales")
