"""Test data builders and helpers. All sales, names and log lines are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

RAW_SALE = {
    "transaction_id": "t1",
    "date": "2025-03-14",
    "store_id": "S1",
    "store_name": "North",
    "city": "Alder",
    "product_id": "P1",
    "product_name": "Lamp",
    "category": "Furniture",
    "customer_id": "C1",
    "customer_name": "Kim Ito",
    "quantity_sold": 3,
    "unit_price": 19.99,
    "total_amount": 59.97,
    "payment_method": "Cash",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def line(**overrides) -> str:
    """Build a raw sale record as a JSON line."""
    return json.dumps({**RAW_SALE, **overrides})


def sale(at: str = "2025-10-01 08:00", **overrides) -> dict:
    """Build a silver row with the given ingestion time. Also usable as a fact row."""
    ts = utc(at)
    date_parts = {"sales_year": ts.year, "sales_month": ts.month, "sales_day": ts.day}
    return {
        **RAW_SALE,
        "date": date(2025, 3, 14),
        "ingested_at": ts,
        **date_parts,
        **overrides,
    }


def make_log_row(log_id: int, ts: str, message: str, run_id=None, stage=None) -> dict:
    return {
        "log_id": log_id,
        "ts": utc(ts),
        "run_id": run_id,
        "stage": stage,
        "message": message,
    }


def upload(event_id: int, time: str, **overrides) -> dict:
    event = {
        "event_id": event_id,
        "event_time": utc(time),
        "detail_type": "Object Created",
        "bucket_name": "lake-main",
        "object_key": "raw/sales/sales_20251001_080000.json",
        "size_bytes": 10,
    }
    return {**event, **overrides}


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{text}\n" for text in lines), encoding="utf-8", newline=""
    )


def _to_arrow_table(schema: str, rows) -> pa.Table:
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_dataset(output_dir: Path, **tables) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_parquet(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or scalars for one column. NaN becomes "NaN"."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = (
        [x if x == x else "NaN" for x in column.to_pylist()] for column in table.columns
    )
    return Counter(
        row[0] if len(row) == 1 else row for row in zip(*values, strict=True)
    )


class Crash(Exception):
    """Simulated application crash."""


def inject_failure(
    monkeypatch, target, name: str, call_no: int = 1, after: bool = False
) -> None:
    """Patch a function to raise `Crash` on call ``call_no``, before or after the original runs."""
    original = getattr(target, name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Crash(name)

    monkeypatch.setattr(target, name, wrapper)
