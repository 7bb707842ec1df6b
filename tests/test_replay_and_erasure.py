"""Test quarantine replay and customer erasure. All test data is synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import (
    Crash,
    to_multiset,
    inject_failure,
    make_df,
    line,
    sale,
    utc,
    write_lines,
)
from tillhouse.plans.erasure import erase_customers, find_inactive_customers
from tillhouse.plans.ingest import backfill
from tillhouse.plans.replay import find_recoverable_sales, replay_quarantine
from tillhouse.quality.raw import quarantine
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.quarantine import Quarantine
from tillhouse.sources.raw import read_batches, read_numbered_lines
from tillhouse.sources.silver import Silver
from tillhouse.sources.warehouse import Warehouse

FIRST = "sales_20251001_080000.json"
SECOND = "sales_20251002_235959.json"


def test_replay_writes_each_recoverable_sale_to_silver_exactly_once(
    spark, tmp_path, monkeypatch
):
    landing_dir, quarantine_dir, silver_dir = (
        str(tmp_path / name) for name in ("raw", "rejects", "silver")
    )
    recoverable = [
        line(quantity_sold=3.0, total_amount=1),
        line(transaction_id="t2", quantity_sold="02.0", unit_price="2.50"),
    ]
    still_quarantined = [
        line(quantity_sold="3"),
        recoverable[1],
        line(transaction_id="t2", quantity_sold=2, unit_price="2.5"),
        line(quantity_sold="4", store_id=None),
        *(line(quantity_sold=n) for n in (" 4", "4.", "+4", "4e0", 4.5, 2.0**31, "0")),
        *(line(unit_price=price) for price in ("FREE", ".5", "1,5", "٣", True)),
        line(quantity_sold="4")[:-1],
    ]
    write_lines(
        tmp_path / "raw/sales_20251001_080000.json",
        *recoverable,
        *still_quarantined,
        line(),
    )
    backfill(spark, landing_dir, silver_dir)
    quarantine(read_numbered_lines(spark, landing_dir), quarantine_dir)

    inject_failure(monkeypatch, PartitionedTable, "rewrite")
    with pytest.raises(Crash):
        replay_quarantine(spark, landing_dir, quarantine_dir, silver_dir)
    assert (
        replay_quarantine(spark, landing_dir, quarantine_dir, silver_dir).count() == 2
    )
    assert (
        replay_quarantine(spark, landing_dir, quarantine_dir, silver_dir).count() == 0
    )
    backfill(spark, landing_dir, silver_dir)

    ingested_at = utc("2025-10-01 08:00")
    actual = to_multiset(
        Silver(spark, silver_dir).read(),
        "transaction_id",
        "total_amount",
        "ingested_at",
    )
    assert actual == {("t1", 59.97, ingested_at): 2, ("t2", 5.0, ingested_at): 1}
    assert to_multiset(
        Quarantine(spark, quarantine_dir).read(), "line_text"
    ) == Counter(still_quarantined)


def test_replay_reads_only_batches_with_recoverable_sales(spark, tmp_path):
    landing_dir, quarantine_dir, silver_dir = (
        str(tmp_path / name) for name in ("raw", "rejects", "silver")
    )
    write_lines(
        tmp_path / "raw" / FIRST / "part-0", *[line(quantity_sold="4")] * 2, line()
    )
    write_lines(tmp_path / "raw" / SECOND / "part-0", line(unit_price="FREE"), line())
    quarantine(read_numbered_lines(spark, landing_dir), quarantine_dir)
    for batch, n_recovered in [(SECOND, 1), (FIRST, 0)]:
        # Deliberately corrupted for the test: reading this file would fail the replay.
        (tmp_path / "raw" / batch / "part-1.gz").write_bytes(b"no gzip")
        assert (
            replay_quarantine(spark, landing_dir, quarantine_dir, silver_dir).count()
            == n_recovered
        )


@pytest.mark.parametrize(
    "limit", ["10m", "-1"], ids=["few waiting", "too many to broadcast"]
)
def test_detects_duplicates_of_raw_sales_with_edge_case_values(
    spark, tmp_path, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    landing_dir = tmp_path / "raw [1] +%"
    special_char_batch = f"_re,sent é +%20/{FIRST}"
    valid_lines = [line(total_amount=-0.0), line(total_amount="NaN"), line(city=None)]
    write_lines(landing_dir / special_char_batch, *valid_lines)
    write_lines(landing_dir / SECOND, line())
    rows = [
        (1, special_char_batch, line(quantity_sold="3", total_amount=0.0)),
        (2, special_char_batch, line(quantity_sold="3", total_amount="NaN")),
        (3, special_char_batch, line(quantity_sold="3", city=None)),
        (4, special_char_batch, line(quantity_sold="3", city="North", store_name=None)),
        (5, special_char_batch, line(quantity_sold="3")),
        (6, SECOND, line(quantity_sold="3")),
    ]
    sales_df = find_recoverable_sales(
        make_df(spark, "raw_lines", rows), read_batches(spark, str(landing_dir))
    )
    plan = sales_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (limit != "-1")
    assert "SortMergeJoin" not in plan
    assert to_multiset(sales_df, "line_id") == {4: 1, 5: 1}


def test_replay_handles_null_and_duplicate_line_ids(spark, tmp_path):
    landing_dir = str(tmp_path / "raw")
    silver_dir = str(tmp_path / "silver")
    write_lines(tmp_path / "raw" / FIRST, line())
    rows = [
        (1, FIRST, line(quantity_sold="4")),
        (1, FIRST, line(quantity_sold="4")),
        (1, FIRST, line(quantity_sold="5")),
        (2, FIRST, line(quantity_sold="5")),
        (None, FIRST, line(quantity_sold="6")),
        (3, FIRST, line(quantity_sold="6")),
        (4, None, line(quantity_sold="3")),
        (5, SECOND, line(quantity_sold="3")),
        (6, FIRST, None),
        (7, FIRST, ""),
    ]
    quarantine_table = Quarantine(spark, str(tmp_path / "rejects"))
    assert replay_quarantine(
        spark, landing_dir, quarantine_table.path, silver_dir
    ).isEmpty()
    quarantine_table.create(
        make_df(spark, "raw_lines", rows).selectExpr("*", "'bad_quantity' AS reason")
    )

    recovered_df = replay_quarantine(
        spark, landing_dir, quarantine_table.path, silver_dir
    )
    assert to_multiset(recovered_df, "line_id", "quantity_sold") == Counter(
        [(1, 4), (1, 5), (4, 3), (5, 3)]
    )
    assert replay_quarantine(
        spark, landing_dir, quarantine_table.path, silver_dir
    ).isEmpty()
    assert to_multiset(quarantine_table.read(), "line_id") == Counter(
        [2, None, 3, 6, 7]
    )


def test_inactive_customers_have_a_dated_sale_but_no_recent_one(spark):
    cutoff = date(2025, 4, 1)
    silver_rows = [
        sale(customer_id="gone"),
        sale(customer_id="back"),
        sale(customer_id="?", date=None),
    ]
    fact_rows = [
        sale(customer_id="back", date=cutoff),
        sale(customer_id="gone", date=None),
    ]
    tables = make_df(spark, "silver_sales", silver_rows), make_df(
        spark, "fact_sales", fact_rows
    )
    assert to_multiset(find_inactive_customers(cutoff, *tables)) == {"gone": 1}


def test_interrupted_erasure_resumes_and_purges_pii(
    spark, tmp_path, warehouse, monkeypatch
):
    sale_to_erase = sale(
        "2025-10-02", customer_id="erased-id", customer_name="Erased Name"
    )
    rows = [
        sale("2025-10-01"),
        sale_to_erase,
        sale_to_erase,
        sale("2025-10-02", customer_id="C0"),
    ]
    silver = Silver(spark, str(tmp_path / "silver"))
    silver.append(make_df(spark, "silver_sales", rows).to(silver.schema))
    unaffected_files = silver.data_files(("2025", "10", "1"))
    warehouse.create_tables()
    rows_by_table = {"fact_sales": rows, "dim_customer": rows[:2] + rows[3:]}
    for _ in range(2):
        warehouse.replace(
            {
                name: make_df(spark, name, table_rows)
                for name, table_rows in rows_by_table.items()
            }
        )

    ids_df = make_df(
        spark, "customer_id string", [("erased-id",), ("erased-id",), ("C0",), (None,)]
    )
    inject_failure(monkeypatch, Warehouse, "forget_replaced_rows")
    with pytest.raises(Crash):
        erase_customers(ids_df, silver.path, warehouse.database)
    assert erase_customers(ids_df.limit(0), silver.path, warehouse.database) == []

    customer_counts = to_multiset(silver.read(), "customer_id", "customer_name")
    assert customer_counts == {
        ("C1", "Kim Ito"): 1,
        ("C0", None): 2,
        ("C0", "Kim Ito"): 1,
    }
    assert silver.data_files(("2025", "10", "1")) == unaffected_files
    assert to_multiset(warehouse.read("fact_sales"), "customer_id") == {
        "C1": 1,
        "C0": 3,
    }
    assert to_multiset(warehouse.read("dim_customer"), "customer_id") == {
        "C1": 1,
        "C0": 1,
    }
    for path in tmp_path.rglob("*.parquet"):
        assert (
            "erased" not in str(pq.ParquetFile(path).read().to_pylist()).lower()
        ), path
