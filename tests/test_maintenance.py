"""Tests for maintenance jobs that modify tables in place."""

from collections import Counter
from datetime import date

import pytest

from tests.building import NAN, Crash, to_multiset, inject_failure, make_df, sale
from tillhouse.model import DIM_CUSTOMER, FACT_SALES
from tillhouse.plans.daily_summary import DailySummary
from tillhouse.plans.layouts import MonthlyFacts
from tillhouse.plans.load import LoadRefused
from tillhouse.plans.merge import insert_new_sales, upsert_customers
from tillhouse.plans.repair import deduplicate_reruns
from tillhouse.sources.files import FileSystem
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.silver import Silver
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def silver(spark, tmp_path):
    return Silver(spark, str(tmp_path / "silver"))


def append(silver: Silver, *rows: dict) -> None:
    silver.append(make_df(silver.spark, "silver_sales", rows).to(silver.schema))


def append_reruns(silver: Silver) -> None:
    edge_case = {
        "transaction_id": "odd",
        "date": None,
        "city": None,
        "total_amount": NAN,
    }
    append(
        silver, sale("2025-10-01"), sale("2025-10-01"), sale("2025-10-01", **edge_case)
    )
    append(silver, sale("2025-10-02"), sale("2025-10-02", city="alder"))
    append(
        silver,
        sale("2025-10-02 09:00", city="alder"),
        sale("2025-10-02 09:00", city="Birch"),
    )
    append(silver, sale("2025-10-03", **edge_case))


EXPECTED_AFTER_REPAIR = {
    (1, "Alder"): 2,
    (1, None): 1,
    (2, "alder"): 1,
    (2, "Birch"): 1,
}


def test_repair_rewrites_only_partitions_with_rerun_duplicates(spark, silver):
    append_reruns(silver)
    first_day_files = silver.data_files(("2025", "10", "1"))

    assert deduplicate_reruns(spark, silver.path) == [
        date(2025, 10, 2),
        date(2025, 10, 3),
    ]
    assert to_multiset(silver.read(), "sales_day", "city") == EXPECTED_AFTER_REPAIR
    assert silver.data_files(("2025", "10", "1")) == first_day_files
    assert len(silver.data_files(("2025", "10", "2"))) == 1
    assert sorted(silver.partitions()) == [("2025", "10", "1"), ("2025", "10", "2")]
    assert deduplicate_reruns(spark, silver.path) == []


def test_repair_recovers_from_partial_overwrite_without_data_loss(
    spark, silver, monkeypatch
):
    append_reruns(silver)
    original_overwrite = PartitionedTable._overwrite

    def overwrite_partially_and_crash(table, path, df, mode):
        original_overwrite(table, path, df.limit(1), mode)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(PartitionedTable, "_overwrite", overwrite_partially_and_crash)
        deduplicate_reruns(spark, silver.path)
    deduplicate_reruns(spark, silver.path)
    assert to_multiset(silver.read(), "sales_day", "city") == EXPECTED_AFTER_REPAIR


def test_repair_retry_preserves_rows_appended_after_crash(spark, silver, monkeypatch):
    append_reruns(silver)
    inject_failure(monkeypatch, PartitionedTable, "_overwrite")
    with pytest.raises(Crash):
        deduplicate_reruns(spark, silver.path)
    append(silver, sale("2025-10-02 18:00", city="Cedar"))
    deduplicate_reruns(spark, silver.path)
    assert to_multiset(silver.read(), "sales_day", "city") == {
        **EXPECTED_AFTER_REPAIR,
        (2, "Cedar"): 1,
    }


def test_upsert_customers_uses_latest_non_null_name(spark, warehouse):
    warehouse.create_tables([DIM_CUSTOMER])
    existing = [
        ("same", "a"),
        ("renamed", "a"),
        ("nameless", None),
        ("kept", "a"),
        ("unseen", "a"),
    ]
    warehouse.append(DIM_CUSTOMER.name, make_df(spark, "dim_customer", existing))
    incoming = [
        *((1, "same", "z"), (2, "same", "a"), (3, "same", None)),
        *((1, "renamed", "a"), (2, "renamed", "c"), (2, "renamed", "b")),
        *((1, "nameless", ""), (1, "kept", None), (1, "new", None)),
    ]
    rows = [
        sale(f"2025-10-0{day}", customer_id=key, customer_name=name)
        for day, key, name in incoming
    ]
    silver_df = make_df(spark, "silver_sales", rows)

    expected = [
        ("same", "a", "unchanged"),
        ("renamed", "b", "updated"),
        ("nameless", "", "updated"),
        ("kept", "a", "unchanged"),
        ("unseen", "a", "unchanged"),
        ("new", None, "inserted"),
    ]
    assert to_multiset(upsert_customers(silver_df, warehouse)) == Counter(expected)
    assert to_multiset(upsert_customers(silver_df, warehouse), "action") == {
        "unchanged": 6
    }
    with pytest.raises(LoadRefused, match="dim_customer.customer_name"):
        upsert_customers(
            make_df(spark, "silver_sales", [sale(customer_name="x" * 101)]), warehouse
        )
    assert to_multiset(warehouse.read(DIM_CUSTOMER.name)) == Counter(
        row[:2] for row in expected
    )


def test_long_values_are_rejected_until_length_limits_are_removed(
    spark, warehouse, tmp_path
):
    warehouse.create_tables()
    warehouse.append(FACT_SALES.name, make_df(spark, "fact_sales", [sale()]))
    silver_df = make_df(spark, "silver_sales", [sale(payment_method="x" * 50 + " ")])
    with pytest.raises(LoadRefused, match="fact_sales.payment_method"):
        insert_new_sales(silver_df, warehouse)
    warehouse.lift_widths(FACT_SALES)
    insert_new_sales(silver_df, warehouse)

    reopened = Warehouse(
        spark, f"{warehouse.database}_again", str(tmp_path / "warehouse")
    )
    reopened.create_tables()
    assert to_multiset(reopened.read(FACT_SALES.name), "payment_method") == {
        "Cash": 1,
        "x" * 50 + " ": 1,
    }
    assert reopened.widths(FACT_SALES.name) == {}
    assert reopened.widths(DIM_CUSTOMER.name) == {
        "customer_id": 20,
        "customer_name": 100,
    }


def test_new_sales_are_inserted_exactly_once_after_crash(
    spark, warehouse, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse.create_tables([FACT_SALES])
    edge_case = sale(date=None, quantity_sold=0, total_amount=NAN)
    warehouse.append(
        FACT_SALES.name, make_df(spark, "fact_sales", [edge_case, edge_case])
    )
    silver_df = make_df(
        spark,
        "silver_sales",
        [edge_case, *(sale(quantity_sold=n) for n in range(1, 30))] * 2,
    )

    inject_failure(monkeypatch, FileSystem, "move", call_no=2)
    with pytest.raises(Crash):
        insert_new_sales(silver_df, warehouse)
    for _ in range(2):
        insert_new_sales(silver_df, warehouse)
        assert to_multiset(warehouse.read(FACT_SALES.name), "quantity_sold") == Counter(
            [0, *range(30)]
        )


def test_reading_one_month_prunes_other_partitions(spark, tmp_path):
    monthly = MonthlyFacts(spark, str(tmp_path))
    monthly.store(make_df(spark, "fact_sales", [sale(date=date(2020, 1, 1))]))
    sales_df = make_df(
        spark,
        "fact_sales",
        [sale(), sale(), sale(date=None), sale(date=date(2025, 4, 1))],
    )
    monthly.store(sales_df)
    assert to_multiset(monthly.read().drop("sale_month")) == to_multiset(sales_df)
    assert monthly.read("2025-03").count() == 2
    assert all(
        "sale_month=2025-03" in path for path in monthly.read("2025-03").inputFiles()
    )


def summary_rows(summary: DailySummary) -> Counter:
    return to_multiset(summary.read(), "store_id", "n_sales", "revenue", "action")


def test_summary_can_reprocess_a_changed_partition(spark, silver, tmp_path):
    summary = DailySummary(spark, str(tmp_path / "summary"))
    historical_rows = [
        sale("2025-09-29", store_id="A"),
        sale("2025-09-30", store_id="B", date=None),
    ]
    summary.rebuild(make_df(spark, "silver_sales", historical_rows))

    append(
        silver, sale(store_id="B", date=None), sale(store_id="C", date=date(2024, 1, 1))
    )
    for _ in range(2):
        summary.fold(silver)
        assert summary_rows(summary) == Counter(
            [
                ("A", 1, 59.97, "unchanged"),
                ("B", 2, 119.94, "updated"),
                ("C", 1, 59.97, "inserted"),
            ]
        )

    silver.overwrite(
        make_df(spark, "silver_sales", [sale(store_id="A")]).to(silver.schema)
    )
    summary.fold(silver)
    expected = [("A", 2, 119.94, "updated"), ("B", 1, 59.97, "unchanged")]
    assert summary_rows(summary) == Counter(expected)


def test_summary_catches_up_and_rejects_older_partitions(spark, silver, tmp_path):
    summary = DailySummary(spark, str(tmp_path / "summary"))
    append(silver, sale("2025-09-29"), sale("2025-09-30"))
    summary.catch_up(silver)
    append(silver, sale("2025-09-30 20:00"), sale("2025-10-01"), sale("2025-10-02"))
    summary.catch_up(silver)
    with pytest.raises(ValueError, match="2025-09-30"):
        summary.fold(silver, ("2025", "9", "30"))
    assert summary_rows(summary) == {("S1", 5, 299.85, "updated"): 1}
