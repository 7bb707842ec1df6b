"""Generate synthetic sales for load tests, optionally injecting defects at known rates.

Every value is a hash of the seed and the row, so the output is reproducible on any cluster.
"""

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    date_sub,
    lit,
    lower,
    lpad,
    octet_length,
    when,
)

from tillhouse.functions.dates import as_utc
from tillhouse.functions.draws import HashSampler
from tillhouse.functions.money import from_cents
from tillhouse.model import DIM_STORE, RAW_TYPES, SALE_FIELDS
from tillhouse.operators.cleaning import cast_to_schema
from tillhouse.operators.parsing import to_sale_json
from tillhouse.operators.sampling import with_random_key
from tillhouse.sources.raw import write_batch

Store = Sequence[str | None]

# Values to sample from when generating sales. Ranges are inclusive.
CATEGORIES = ("Liquor", "Grocery", "Clothing", "Electronics", "Furniture")
PAYMENT_METHODS = ("Credit Card", "Cash", "Debit Card", "Mobile Pay", "PayPal")
ID_NUMBERS = (1000, 9999)
QUANTITIES = (1, 5)
PRICE_CENTS = (100, 50_000)
AGE_DAYS = (0, 365)

# Fictional stores and names.
STORES = (
    ("S1", "Harbour Market", "Eastwick"),
    ("S2", "Mill Lane", "Northolm"),
    ("S3", "Old Granary", "Westerby"),
    ("S4", "Station Arcade", "Southmere"),
    ("S5", "Orchard Corner", "Midvale"),
)
PRODUCT_WORDS = (
    "Anchor Basket Candle Drum Easel Flask Globe Hammock Inkwell Jug Kettle Lantern"
)
GIVEN_NAMES = "Alva Bruno Cleo Dario Edda Femi Greta Hiro Ines Jonas Kaya Luca Mira Nico Oona Pavel"
FAMILY_NAMES = (
    "Ashvale Birchmoor Cloverby Dunmere Elmhollow Fernwick Gorsedale Hazelby Ivyford"
)

# Fraction of rows sampled for defects, each defect's probability per sampled row, and bad values.
DEFAULT_DEFECT_RATIO = 0.05
BAD_PRICE_CHANCE, BAD_PRICE = 0.5, "FREE"
MISSING_NAME_PROBABILITY = 0.5
BAD_QUANTITY_CHANCE, BAD_QUANTITY = 0.3, -5

_SIZE_SAMPLE_LINES = 10_000


def generate_sales(
    spark: SparkSession, n_rows: int, stores: Sequence[Store], as_of: date, seed: int
) -> DataFrame:
    """Generate ``n_rows`` valid raw sales for the year ending ``as_of``, indexed by ``row_no``.

    ``stores`` is a short list of (store_id, store_name, city).
    """
    if not stores:
        raise ValueError("at least one store is needed")
    sampler = HashSampler(seed, "row_no")
    store = sampler.choice("store", [array(*map(lit, row)) for row in stores])
    quantity = sampler.integer("quantity", *QUANTITIES)
    cents = sampler.integer("price", *PRICE_CENTS)
    given_name = sampler.choice("given name", GIVEN_NAMES.split())
    family_name = sampler.choice("family name", FAMILY_NAMES.split())
    fields = {
        "transaction_id": lpad(
            lower(F.hex(sampler.integer("sale", 0, 2**32 - 1))), 8, "0"
        ),
        "date": date_sub(lit(as_of), sampler.integer("age", *AGE_DAYS).cast("int")),
        **{name: store[index] for index, name in enumerate(DIM_STORE.columns)},
        "product_id": concat(lit("P"), sampler.integer("product", *ID_NUMBERS)),
        "product_name": sampler.choice("product name", PRODUCT_WORDS.split()),
        "category": sampler.choice("category", CATEGORIES),
        "customer_id": concat(lit("C"), sampler.integer("customer", *ID_NUMBERS)),
        "customer_name": concat_ws(" ", given_name, family_name),
        "quantity_sold": quantity,
        "unit_price": from_cents(cents),
        "total_amount": from_cents(quantity * cents),
        "payment_method": sampler.choice("payment", PAYMENT_METHODS),
    }
    row_numbers = spark.range(n_rows).toDF("row_no")
    return cast_to_schema(
        row_numbers.withColumns(fields), {"row_no": "bigint", **RAW_TYPES}
    )


def _build_defect_columns(sampler: HashSampler, ratio: float) -> dict[str, Column]:
    """Build the ``is_picked`` and ``line_text`` columns. The sale total is not recalculated."""
    is_picked = sampler.chance("picked", ratio)

    def should_inject(label: str, probability: float) -> Column:
        return is_picked & sampler.chance(label, probability)

    no_name = should_inject("no name", MISSING_NAME_PROBABILITY)
    bad_quantity = should_inject("bad quantity", BAD_QUANTITY_CHANCE)
    overrides = {
        "customer_name": when(~no_name, col("customer_name")),
        "quantity_sold": when(bad_quantity, BAD_QUANTITY).otherwise(
            col("quantity_sold")
        ),
    }
    # A column cannot mix types, so records with a string price are serialised separately.
    with_bad_price = to_sale_json({**overrides, "unit_price": lit(BAD_PRICE)})
    line = when(should_inject("bad price", BAD_PRICE_CHANCE), with_bad_price).otherwise(
        to_sale_json(overrides)
    )
    return {"is_picked": is_picked, "line_text": line}


def with_defects(
    sales: DataFrame, ratio: float = DEFAULT_DEFECT_RATIO, seed: int = 0
) -> DataFrame:
    """Add each sale's raw ``line_text``, which may contain defects where ``is_picked`` is true.

    Rows, including duplicates, are sampled independently with probability ``ratio``.
    """
    keyed = with_random_key(sales.select(*SALE_FIELDS), seed)
    return keyed.withColumns(
        _build_defect_columns(HashSampler(seed, "draw"), ratio)
    ).drop("draw")


def estimate_rows_for_size(
    spark: SparkSession, size_bytes: int, stores: Sequence[Store]
) -> int:
    """Estimate the number of synthetic sales needed for a batch of ``size_bytes``."""
    sample = generate_sales(spark, _SIZE_SAMPLE_LINES, stores, date.today(), seed=0)
    (avg_line_bytes,) = sample.select(avg(octet_length(to_sale_json()) + 1)).first()
    return math.ceil(size_bytes / avg_line_bytes)


def generate_batch(
    spark: SparkSession,
    landing: str,
    n_rows: int,
    stores: Sequence[Store],
    batch_time: datetime,
    seed: int = 0,
    defect_ratio: float = 0.0,
) -> str:
    """Write a synthetic batch named after ``batch_time`` to ``landing`` and return its object key.

    No shuffle is needed: each task generates and writes its own range of rows.
    """
    sales = generate_sales(spark, n_rows, stores, as_utc(batch_time).date(), seed)
    lines = sales.withColumns(
        _build_defect_columns(HashSampler(seed, "row_no"), defect_ratio)
    )
    return write_batch(lines, landing, batch_time)
