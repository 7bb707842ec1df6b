"""Tests for the silver-to-gold CSV export and warehouse load. The invalid records are synthetic."""

import re
from collections import Counter
from datetime import date
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.awkward import TEXTS
from tests.building import (
    INFINITY,
    NAN,
    RAW_SALE,
    Crash,
    to_multiset,
    inject_failure,
    make_df,
    sale,
    write_lines,
    write_parquet,
)
from tillhouse.model import DIM_CUSTOMER, FACT_SALES, STAR_TABLES, to_ddl
from tillhouse.operators.star import split_star, union_star_tables
from tillhouse.plans.load import LoadRefused, append_facts, replace_tables
from tillhouse.plans.publish import PublishResult, publish_newest_day
from tillhouse.reports.tables import preview, count_rows
from tillhouse.sources import gold as gold_files
from tillhouse.sources.files import FileSystem
from tillhouse.sources.gold import QuotingSummary
from tillhouse.sources.silver import Silver
from tillhouse.sources.warehouse import Warehouse

VALID_RECORDS = {
    "dim_store": ["S1,North,Alder"],
    "dim_product": ["P1,Lamp,"],
    "dim_customer": ['C1,""'],
    "fact_sales": ["t1,03/14/2025,S1,P1,C9,3,19.99,59.97,Cash"] * 2,
}


def write_export(folder, **records) -> str:
    for table in STAR_TABLES:
        if (table_records := {**VALID_RECORDS, **records}[table.name]) is not None:
            write_lines(
                folder / table.gold_folder / "chunk.csv", "any,header", *table_records
            )
    return str(folder)


def write_silver_table(spark, folder, rows) -> str:
    silver = Silver(spark, str(folder))
    silver.append(make_df(spark, "silver_sales", rows).to(silver.schema))
    return silver.path


def test_publishes_only_latest_day_partition(spark, tmp_path):
    rows = [
        sale("2025-09-09", transaction_id="old"),
        sale("2025-09-30", transaction_id="old"),
        sale("2025-10-01", product_name="Apple", category="Grocery", total_amount=NAN),
        sale("2025-10-01", product_name=None, category="Audio"),
        sale("2025-10-01"),
    ]
    silver_dir = write_silver_table(spark, tmp_path / "silver", rows)
    gold_dir = write_export(tmp_path / "gold")
    assert publish_newest_day(spark, silver_dir, gold_dir) == PublishResult(3, 119.94)

    star_tables = gold_files.read_star(spark, gold_dir)
    assert to_multiset(star_tables["fact_sales"], "transaction_id") == {"t1": 3}
    assert to_multiset(star_tables["dim_product"]) == {("P1", "Apple", "Grocery"): 1}
    for table in STAR_TABLES:
        for path in (tmp_path / "gold" / table.gold_folder).glob("*.csv"):
            assert path.read_text().startswith(",".join(table.columns) + "\n")


def test_publish_enforces_schema_on_externally_written_silver(spark, tmp_path):
    string_record = {
        name: str(value) for name, value in {**RAW_SALE, "unit_price": "FREE"}.items()
    }
    partition_dir = tmp_path / "silver/sales_year=2025/sales_month=09/sales_day=01"
    write_parquet(
        partition_dir / "sales.parquet",
        to_ddl(dict.fromkeys(RAW_SALE, "string")),
        [string_record],
    )
    publish_newest_day(spark, str(tmp_path / "silver"), str(tmp_path / "gold"))
    (path,) = (tmp_path / "gold/fact_sales_csv").glob("*.csv")
    assert path.read_text().splitlines()[1:] == ["t1,2025-03-14,S1,P1,C1,3,,59.97,Cash"]


def test_missing_partition_error_includes_silver_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        publish_newest_day(spark, str(tmp_path), str(tmp_path / "gold"))


def test_publish_and_load_preserve_edge_case_values(spark, tmp_path, warehouse):
    texts = [
        *TEXTS,
        '"',
        '""',
        "\r\n",
        "a\r",
        '\n\n"\n",\n',
        "#",
        "\\",
        '\\"',
        "null",
        "\0",
    ]
    amounts = [NAN, -INFINITY, 1e-7, 1e21, 0.1 + 0.2]
    rows = [
        sale(
            customer_id=text or "",
            customer_name=text,
            payment_method=text,
            total_amount=amount,
        )
        for text in texts
        for amount in amounts
    ] + [sale(date=None), sale(date=date(1500, 1, 1))]
    gold_dir = str(tmp_path / "gold")
    publish_newest_day(
        spark, write_silver_table(spark, tmp_path / "silver", rows), gold_dir
    )
    replace_tables(spark, gold_dir, warehouse.database)
    expected_df = union_star_tables(split_star(make_df(spark, "silver_sales", rows)))
    assert to_multiset(union_star_tables(warehouse.read_star())) == to_multiset(
        expected_df
    )


def read_customers(spark, gold_dir):
    """Read the exported customers, asserting that splittable and whole-file reads match."""
    customers_df = gold_files.read_star(spark, str(gold_dir), [DIM_CUSTOMER])[
        DIM_CUSTOMER.name
    ]
    quoting = gold_files.scan_quoting(spark, str(gold_dir), [DIM_CUSTOMER])[
        DIM_CUSTOMER
    ]
    split_df = gold_files.read_fields(spark, str(gold_dir), DIM_CUSTOMER, quoting)
    assert to_multiset(split_df, *DIM_CUSTOMER.columns) == to_multiset(customers_df)
    return customers_df


def find_misquoted_files(spark, gold_dir):
    return gold_files.check_file_quoting(spark, str(gold_dir), [DIM_CUSTOMER]).filter(
        "NOT is_sound"
    )


def assert_round_trip(spark, gold_dir, rows) -> None:
    gold_files.export_csv(
        make_df(spark, "dim_customer", rows), str(gold_dir / DIM_CUSTOMER.gold_folder)
    )
    assert to_multiset(read_customers(spark, gold_dir)) == Counter(rows)


@pytest.mark.parametrize("breaks", ["\n\r", ""])
def test_short_special_character_sequences_round_trip_through_csv(
    spark, tmp_path, breaks
):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in product(f'",{breaks}\\ #a\t\0', repeat=n)
    ]
    assert_round_trip(spark, tmp_path, [(text, text) for text in texts])


ANY_TEXT = st.none() | st.text('",\n\r\\ #a\t') | st.text()


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(ANY_TEXT, ANY_TEXT), min_size=50))
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, rows):
    assert_round_trip(spark, tmp_path_factory.mktemp("gold"), rows)


def test_file_passes_quoting_check_iff_all_records_are_well_formed(spark, tmp_path):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    record_pattern = f"(?!\n){field_pattern}(?:,{field_pattern})*\n"
    bodies = [
        "".join(chars) + "\n"
        for length in range(6)
        for chars in product('",\na', repeat=length)
    ]
    for index, body in enumerate(bodies):
        write_lines(
            tmp_path / DIM_CUSTOMER.gold_folder / str(index), "id,name", body[:-1]
        )
    valid_bodies = [
        body for body in bodies if re.fullmatch(f"({record_pattern})+", body)
    ]
    misquoted = to_multiset(find_misquoted_files(spark, tmp_path), "file")
    assert {bodies[int(file.rsplit("/", 1)[1])] for file in misquoted} == {*bodies} - {
        *valid_bodies
    }

    records = [text[:-1] for text in re.findall(record_pattern, "".join(valid_bodies))]
    for quoting in (None, QuotingSummary(has_line_breaks=True), QuotingSummary()):
        texts = [
            text for text in records if quoting != QuotingSummary() or "\n" not in text
        ]
        gold_dir = write_export(tmp_path / "joined", dim_customer=texts)
        fields_df = gold_files.read_fields(spark, gold_dir, DIM_CUSTOMER, quoting)
        expected = Counter(
            not re.fullmatch(f"{field_pattern},{field_pattern}", text) for text in texts
        )
        assert Counter(row.is_malformed for row in fields_df.collect()) == expected


def test_quote_state_is_tracked_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    records = [f'C{index},"a\n""b"",\n\nc"' for index in range(40)]
    gold_dir = write_export(tmp_path, dim_customer=records)
    assert find_misquoted_files(spark, gold_dir).isEmpty()
    write_export(tmp_path, dim_customer=[*records, 'C,"a\nb,"c"\nd"', *records])
    assert find_misquoted_files(spark, gold_dir).count() == 1


@pytest.mark.parametrize("name", ['a,"b"', "a\nb", "a\rb", "C9,x\n" * 200])
def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.files.maxPartitionBytes": str(200 + len(name) // 2)})
    records = ['#1,""', "C2,", 'C3,"' + name.replace('"', '""') + '"'] * 400
    customers_df = read_customers(spark, write_export(tmp_path, dim_customer=records))
    assert to_multiset(customers_df) == {
        ("#1", ""): 400,
        ("C2", None): 400,
        ("C3", name): 400,
    }
    assert len(to_multiset(customers_df.select(spark_partition_id()))) > 2


def test_crlf_line_endings_are_stripped_unless_quoted(spark, tmp_path):
    write_lines(
        tmp_path / "dim_customer_csv/chunk.csv", "id,name\r", "C1,a\r", 'C2,"b"\r'
    )
    assert to_multiset(read_customers(spark, tmp_path), "customer_name") == Counter(
        "ab"
    )
    write_lines(
        tmp_path / "dim_customer_csv/more.csv", '"i\nd",name\r', 'C3,"c\r\nd"\r'
    )
    assert to_multiset(read_customers(spark, tmp_path), "customer_name") == Counter(
        ["a", "b", "c\r\nd"]
    )


INVALID_EXPORT_CASES = [
    ({"dim_product": None}, "dim_product_csv is missing"),
    ({"dim_store": ["S" * 21 + ",a,b"]}, "too_long in dim_store.store_id: 1"),
    ({"dim_store": ["S1,a," + "b" * 100 + " "]}, "too_long in dim_store.city: 1"),
    (
        {"dim_customer": ["C1,a", '"C1",b', "C1,a"]},
        "duplicate_key in dim_customer.customer_id: 2",
    ),
    ({"dim_customer": [",a", '"",b']}, "null_key in dim_customer.customer_id: 1"),
    ({"dim_customer": ["C1", "C2,a,b"]}, "malformed in dim_customer.*: 2"),
    ({"dim_customer": ["C1,a", "", "C2,b"]}, "malformed"),
    ({"dim_customer": ['C1,"open', "C2,swallowed"]}, "malformed"),
    ({"dim_product": ['P1,Hose 12",Garden', 'P2,Hose 24",Garden']}, "malformed"),
    (
        {"fact_sales": ["t1,2025-02-30,S1,P1,C1,1,1,1,"]},
        "bad_value in fact_sales.date: 1",
    ),
    (
        {"fact_sales": ["t1,,S1,P1,C1,1,FREE,1,"]},
        "bad_value in fact_sales.unit_price: 1",
    ),
]


def test_invalid_export_is_rejected_without_partial_load(spark, tmp_path, warehouse):
    replace_tables(
        spark, write_export(tmp_path / "sound", dim_store=["S0,,"]), warehouse.database
    )
    before = to_multiset(union_star_tables(warehouse.read_star()))
    for index, (records, reason) in enumerate(INVALID_EXPORT_CASES):
        with pytest.raises(LoadRefused) as exc_info:
            replace_tables(
                spark,
                write_export(tmp_path / str(index), **records),
                warehouse.database,
            )
        assert reason in str(exc_info.value)
    assert to_multiset(union_star_tables(warehouse.read_star())) == before


def test_replace_tables_loads_in_order_and_is_idempotent(spark, tmp_path, warehouse):
    gold_dir = write_export(tmp_path / "gold")
    loaded_tables = []
    for _ in range(3):
        replace_tables(
            spark, gold_dir, warehouse.database, on_loaded=loaded_tables.append
        )
        assert to_multiset(warehouse.read("fact_sales"), "date") == {
            date(2025, 3, 14): 2
        }
    assert (
        loaded_tables == ["dim_store", "dim_product", "dim_customer", "fact_sales"] * 3
    )
    assert {
        table.name for table in spark.catalog.listTables(warehouse.database)
    } == set(VALID_RECORDS)


def test_append_facts_preserves_existing_rows_and_ignores_dimensions(
    spark, tmp_path, warehouse
):
    gold_dir = write_export(
        tmp_path / "gold", dim_store=None, dim_customer=["too,many,fields"]
    )
    append_facts(spark, gold_dir, warehouse.database)
    append_facts(spark, gold_dir, warehouse.database)
    invalid_dir = write_export(
        tmp_path / "faulty", fact_sales=[*VALID_RECORDS["fact_sales"], "t2"]
    )
    with pytest.raises(LoadRefused):
        append_facts(spark, invalid_dir, warehouse.database)
    assert count_rows(spark, warehouse.full_name(FACT_SALES.name)).first().n_rows == 4
    assert not list((tmp_path / "warehouse").glob("*/_work/*"))


def test_retried_append_writes_each_record_exactly_once(
    spark, tmp_path, warehouse, monkeypatch
):
    gold_dir = write_export(tmp_path / "gold")
    for index in range(3):
        write_lines(
            tmp_path / f"gold/fact_sales_csv/{index}.csv",
            "header",
            *VALID_RECORDS["fact_sales"],
        )
    inject_failure(monkeypatch, FileSystem, "move", call_no=2)
    with pytest.raises(Crash):
        append_facts(spark, gold_dir, warehouse.database)
    assert warehouse.read(FACT_SALES.name).count() < 8
    for expected_count in (8, 16):
        append_facts(spark, gold_dir, warehouse.database)
        assert warehouse.read(FACT_SALES.name).count() == expected_count


def test_warehouse_rejects_local_default_path_on_cluster(spark, monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        spark.conf, "get", lambda key: f"file:{tmp_path}/spark-warehouse"
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        Warehouse(spark, "homeless")


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path, warehouse):
    replace_tables(spark, write_export(tmp_path / "gold"), warehouse.database)
    before = to_multiset(union_star_tables(warehouse.read_star()))
    too_long_df = warehouse.read("dim_customer").withColumn(
        "customer_name", lit("x" * 101)
    )
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        warehouse.replace(
            {"dim_store": make_df(spark, "dim_store", []), "dim_customer": too_long_df}
        )
    assert to_multiset(union_star_tables(warehouse.read_star())) == before


def test_tables_registered_in_new_database_read_existing_data(
    spark, tmp_path, warehouse
):
    for store_id in ("S1", "S2", "S3"):
        gold_dir = write_export(tmp_path / store_id, dim_store=[f"{store_id},,"])
        replace_tables(spark, gold_dir, warehouse.database)
        reopened = Warehouse(
            spark, f"{warehouse.database}_{store_id}", str(tmp_path / "warehouse")
        )
        reopened.create_tables()
        assert to_multiset(reopened.read("dim_store"), "store_id") == {store_id: 1}


def test_preview_applies_sort_order_and_row_limit(spark, warehouse):
    warehouse.create_tables()
    stores = [("S3", "b", None), ("S2", "b", None), ("S1", "a", None)]
    warehouse.append("dim_store", make_df(spark, "dim_store", stores))
    preview_df = preview(
        spark, warehouse.full_name("dim_store"), [desc("store_name")], n_rows=2
    )
    assert [row.store_id for row in preview_df.collect()] == ["S2", "S3"]
