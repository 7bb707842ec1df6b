"""Tests for the distributions and seed determinism of synthetic sales, defects and samples."""

import json
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.building import INFINITY, NAN, RAW_SALE, to_multiset, make_df, sale, utc
from tillhouse.model import FACT_SALES, SALE_FIELDS
from tillhouse.operators.cleaning import parse_dates
from tillhouse.operators.copies import number_duplicates
from tillhouse.operators.parsing import parse_sales
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans import generate
from tillhouse.plans.ingest import ingest_latest_batch
from tillhouse.plans.queries import inject_defects, synthetic_sales
from tillhouse.reports.queries import stratified_sales_sample
from tillhouse.sources.tables import read_table


def assert_proportion_close(count: float, n: int, expected: float) -> None:
    assert abs(count / n - expected) < 4 * math.sqrt(expected * (1 - expected) / n)


def test_synthetic_sales_are_uniform_over_value_domains(spark, dataset):
    sales = synthetic_sales(spark, dataset).toPandas()
    assert len(sales) == read_table(spark, dataset, "fact_sales").count()
    assert sales.transaction_id.str.fullmatch("[0-9a-f]{8}").all()
    assert sales.product_id.str.fullmatch("P[1-9][0-9]{3}").all()
    assert sales.customer_id.str.fullmatch("C[1-9][0-9]{3}").all()
    assert (sales.date.min(), sales.date.max()) == ("2024-10-13", "2025-10-13")
    assert sales.unit_price.between(1, 500).all()
    assert abs(sales.unit_price.mean() - 250.5) < 4 * sales.unit_price.sem()
    assert (
        sales.total_amount == (sales.quantity_sold * sales.unit_price).round(2)
    ).all()
    for column in ("store_id", "category", "payment_method", "quantity_sold"):
        assert sales[column].nunique() == 5
        for count in sales[column].value_counts():
            assert_proportion_close(count, len(sales), 0.2)


def test_seeded_sales_are_deterministic_regardless_of_parallelism(spark, configure):
    def generate_rows(seed: int, n_tasks: int) -> Counter:
        configure({"spark.sql.leafNodeDefaultParallelism": str(n_tasks)})
        stores = [("S1", None, None), ("S2", "South", None)]
        return to_multiset(
            generate.generate_sales(spark, 300, stores, date(2025, 1, 1), seed)
        )

    assert (
        generate_rows(1, n_tasks=1)
        == generate_rows(1, n_tasks=7)
        != generate_rows(2, n_tasks=7)
    )


def test_generated_batch_has_target_size_and_expected_rejection_rate(spark, tmp_path):
    landing = tmp_path / "raw"
    batch_time = utc("2025-10-13 06:00")
    n_rows = generate.estimate_rows_for_size(spark, 10_000_000, generate.STORES)
    key = generate.generate_batch(
        spark, str(landing), n_rows, generate.STORES, batch_time, defect_ratio=0.05
    )
    assert key == "sales_20251013_060000.json"
    size_bytes = sum(path.stat().st_size for path in (landing / key).glob("part-*"))
    assert size_bytes == pytest.approx(10_000_000, rel=0.01)

    result = ingest_latest_batch(
        spark, str(landing), str(tmp_path / "silver"), batch_time
    )
    assert_proportion_close(
        result.rows_kept, result.rows_read, 1 - 0.05 * (1 - 0.5 * 0.7)
    )
    with pytest.raises(FileExistsError):
        generate.generate_batch(spark, str(landing), 1, generate.STORES, batch_time)


def test_defects_are_injected_independently_into_duplicate_rows(spark):
    sales_df = make_df(spark, "silver_sales", [sale()] * 20_000)
    lines = to_multiset(
        generate.with_defects(sales_df, ratio=0.4, seed=3), "is_picked", "line_text"
    )
    selected = [json.loads(text) for is_picked, text in lines.elements() if is_picked]
    assert [json.loads(text) for is_picked, text in lines if not is_picked] == [
        RAW_SALE
    ]
    assert_proportion_close(len(selected), 20_000, 0.4)

    defects = {"unit_price": "FREE", "customer_name": None, "quantity_sold": -5}
    for (name, value), rate in zip(defects.items(), (0.5, 0.5, 0.3), strict=True):
        assert_proportion_close(
            sum(record[name] == value for record in selected), len(selected), rate
        )
    assert_proportion_close(
        selected.count({**RAW_SALE, **defects}), len(selected), 0.075
    )
    repartitioned_df = generate.with_defects(sales_df.repartition(5), ratio=0.4, seed=3)
    assert to_multiset(repartitioned_df, "is_picked", "line_text") == lines


def test_json_lines_serialize_nulls_and_non_finite_numbers(spark):
    edge_case_df = make_df(
        spark, "silver_sales", [sale(date=None, unit_price=NAN, total_amount=-INFINITY)]
    )
    (text,) = to_multiset(generate.with_defects(edge_case_df, ratio=0), "line_text")
    overrides = {"date": None, "unit_price": "NaN", "total_amount": "-Infinity"}
    assert json.loads(text) == {**RAW_SALE, **overrides}


def test_lines_not_selected_for_defects_round_trip(spark, awkward_dataset):
    silver_df = read_table(spark, awkward_dataset, "silver_sales")
    lines_df = inject_defects(spark, awkward_dataset)
    unchanged_columns = "transaction_id", "total_amount"
    assert to_multiset(lines_df, *unchanged_columns) == to_multiset(
        silver_df, *unchanged_columns
    )
    parsed_df = parse_dates(parse_sales(lines_df.where(~col("is_picked"))))
    assert to_multiset(parsed_df) <= to_multiset(silver_df, *SALE_FIELDS)


@pytest.mark.parametrize("tables", ["dataset", "awkward_dataset", "empty_dataset"])
def test_stratified_sample_has_exact_size_per_store(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    sales_df = read_table(spark, dataset, "fact_sales")
    sample_df = stratified_sales_sample(spark, dataset)
    quotas = {
        store: (n, math.ceil(n / 20))
        for store, n in to_multiset(sales_df, "store_id").items()
    }
    expected = {(store, n / k): k for store, (n, k) in quotas.items()}
    assert to_multiset(sample_df, "store_id", "weight") == expected
    assert to_multiset(sample_df, *FACT_SALES.columns) <= to_multiset(sales_df)


def test_stratified_sample_treats_duplicates_as_separate_rows(spark):
    df = spark.range(90_000).select(
        lit(None).cast("string").alias("store"),
        greatest("id", lit(29_999)).alias("value"),
    )
    sample = to_multiset(stratified_sample(df, "store", 20, seed=1), "value")
    assert sample.total() == 4_500
    assert_proportion_close(sample[29_999], 4_500, 1 / 3)
    assert (
        to_multiset(stratified_sample(df.repartition(3), "store", 20, seed=1), "value")
        == sample
    )
    assert to_multiset(stratified_sample(df, "store", 20, seed=2), "value") != sample
    assert (
        to_multiset(stratified_sample(df, "store", 20, seed=1, spreads=0), "value")
        == sample
    )


def test_duplicate_numbering_matches_with_and_without_broadcast_joins(spark, configure):
    expected = Counter(
        [("x", None, 1), (None, "x", 1), ("y", "y", 1), ("y", "y", 2), ("z", "", 1)]
    )
    df = make_df(spark, "a string, b string", [row[:2] for row in expected])
    assert to_multiset(number_duplicates(df)) == expected
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert to_multiset(number_duplicates(df)) == expected
