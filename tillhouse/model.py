"""Sales schemas and table definitions for the raw, silver and gold layers."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# Column types of a cleaned sale, in storage order.
SALE_TYPES = {
    "transaction_id": "string",
    "date": "date",
    "store_id": "string",
    "store_name": "string",
    "city": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "customer_id": "string",
    "customer_name": "string",
    "quantity_sold": "int",
    "unit_price": "double",
    "total_amount": "double",
    "payment_method": "string",
}
SALE_FIELDS = tuple(SALE_TYPES)

# Raw point-of-sale records have the same fields, with the date as a string.
RAW_TYPES = {**SALE_TYPES, "date": "string"}

# A sale missing any of these ids cannot be loaded into the star schema.
REQUIRED_IDS = ("transaction_id", "store_id", "product_id", "customer_id")

# Silver partition columns. Despite their names, they hold the ingestion date.
INGESTION_DAY_COLUMNS = ("sales_year", "sales_month", "sales_day")
SILVER_TYPES = {
    **SALE_TYPES,
    "ingested_at": "timestamp",
    **dict.fromkeys(INGESTION_DAY_COLUMNS, "int"),
}

# Maximum length, in characters, of each varchar column in the warehouse.
MAX_LENGTHS = {
    "transaction_id": 50,
    "store_id": 20,
    "store_name": 100,
    "city": 100,
    "product_id": 20,
    "product_name": 100,
    "category": 50,
    "customer_id": 20,
    "customer_name": 100,
    "payment_method": 50,
}

# Placeholder customer id used at the point of sale for every buyer without an account.
WALK_IN_CUSTOMER = "C0"

OBJECT_EVENT_SCHEMA = (
    "event_id bigint, event_time timestamp, detail_type string, bucket_name string, "
    "object_key string, size_bytes bigint"
)
JOB_LOG_SCHEMA = (
    "log_id bigint, ts timestamp, run_id bigint, stage string, message string"
)


def quote_identifier(name: str) -> str:
    """Quote an identifier for Spark SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str], columns: Iterable[str] | None = None) -> str:
    """Build a DDL schema string for the given columns, defaulting to all in ``types``."""
    return ", ".join(
        f"{quote_identifier(name)} {types[name]}" for name in columns or types
    )


RAW_SCHEMA = to_ddl(RAW_TYPES)
SILVER_SCHEMA = to_ddl(SILVER_TYPES)


@dataclass(frozen=True)
class Table:
    """A star schema table. Column order matters because gold files are read by position."""

    name: str
    columns: tuple[str, ...]
    key: str | None = None

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name != self.key)

    @property
    def schema(self) -> str:
        return to_ddl(SALE_TYPES, self.columns)

    @property
    def limited_schema(self) -> str:
        """The DDL schema with each string column as a varchar of its warehouse length."""
        varchar_types = {
            name: f"varchar({max_length})" for name, max_length in MAX_LENGTHS.items()
        }
        return to_ddl({**SALE_TYPES, **varchar_types}, self.columns)

    @property
    def gold_folder(self) -> str:
        return f"{self.name}_csv"


DIM_STORE = Table("dim_store", ("store_id", "store_name", "city"), key="store_id")
DIM_PRODUCT = Table(
    "dim_product", ("product_id", "product_name", "category"), key="product_id"
)
DIM_CUSTOMER = Table(
    "dim_customer", ("customer_id", "customer_name"), key="customer_id"
)
DIMENSIONS = (DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER)

_ATTRIBUTES = {name for dimension in DIMENSIONS for name in dimension.attributes}
FACT_SALES = Table(
    "fact_sales", tuple(name for name in SALE_FIELDS if name not in _ATTRIBUTES)
)

# In load order, so that no fact row is visible before the dimension rows it references.
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
