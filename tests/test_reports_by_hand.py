"""Check reports against hand-calculated results. All sales data is synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.building import NAN, to_multiset, sale, write_dataset
from tillhouse.cli import REPORTS

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
FIELDS = "date store_id product_id customer_id quantity_sold unit_price total_amount payment_method"
SALES = [
    (date(2024, 12, 31), "S1", "P1", "A", 4, 5.0, 20.0, "Cash"),
    (date(2024, 12, 31), "S1", "P1", "A", 4, 5.0, 20.0, "Cash"),
    (date(2025, 1, 2), "S1", "P1", "A", 2, 20.0, 40.0, None),
    (date(2025, 1, 2), "S1", "P2", "B", 1, 10.0, 9.995, "Cash"),
    (date(2025, 3, 5), "", "P3", "B", 1, NAN, NAN, ""),
    (None, "S1", "P3", "C", 1, 10.0, 10.0, None),
]

EXPECTED = {
    "revenue_by_store": [
        ("S1", "North", "Alder", 5, 12, 100.0),
        ("", None, None, 1, 1, 0.0),
    ],
    "category_monthly_growth": [
        ("Toys", DECEMBER, 40.0, None, None, 40.0),
        ("Toys", JANUARY, 40.0, 40.0, 0.0, 40.0),
        (None, JANUARY, 10.0, None, None, 10.0),
        (None, MARCH, 0.0, None, None, 10.0),
    ],
    "payment_mix_by_store": [
        ("S1", "Cash", 3, 50.0, 0.6, 0.5),
        ("S1", None, 2, 50.0, 0.4, 0.5),
        ("", "", 1, 0.0, 1.0, None),
    ],
    "store_daily_trend": [
        ("S1", date(2024, 12, 31), 2, 40.0, 40.0, 40.0),
        ("S1", date(2025, 1, 1), 0, 0.0, 20.0, 40.0),
        ("S1", date(2025, 1, 2), 2, 50.0, 30.0, 90.0),
        ("", date(2025, 3, 5), 1, 0.0, 0.0, 0.0),
    ],
    "top_products_per_category": [
        ("Toys", 1, "P1", "Kite", 10, 80.0),
        (None, 1, "P2", "Mug", 1, 10.0),
        (None, 2, "P3", None, 2, 10.0),
    ],
    "product_abc_classes": [
        ("P1", 80.0, 1, 0.8, "A"),
        ("P2", 10.0, 2, 0.9, "B"),
        ("P3", 10.0, 3, 1.0, "B"),
    ],
    "top_customers_per_store": [
        ("S1", 1, "A", "Ann", 3, 80.0),
        ("S1", 2, "B", None, 1, 10.0),
        ("S1", 3, "C", None, 1, 10.0),
        ("", 1, "B", None, 1, 0.0),
    ],
    "customer_lifetime_summary": [
        ("A", "Ann", 3, 80.0, date(2024, 12, 31), date(2025, 1, 2), 2, 2, "S1"),
        ("B", None, 2, 10.0, date(2025, 1, 2), date(2025, 3, 5), 2, 62, ""),
        ("C", None, 1, 10.0, None, None, 0, None, "S1"),
        ("D", "Dee", 0, 0.0, None, None, 0, None, None),
    ],
    "customer_rfm_scores": [("A", 62, 2, 80.0, 1, 1, 3), ("B", 0, 2, 10.0, 3, 1, 1)],
    "cohort_retention": [
        (DECEMBER, 0, 1, 1.0, 40.0),
        (DECEMBER, 1, 1, 1.0, 40.0),
        (JANUARY, 0, 1, 1.0, 10.0),
        (JANUARY, 2, 1, 1.0, 0.0),
    ],
    "new_and_returning_customers": [
        ("S1", DECEMBER, 1, 0, 0),
        ("S1", JANUARY, 1, 0, 1),
        ("", MARCH, 0, 1, 0),
    ],
}


def write_star_schema(output_dir, sales) -> str:
    return write_dataset(
        output_dir,
        fact_sales=[
            sale(**dict(zip(FIELDS.split(), row, strict=True))) for row in sales
        ],
        dim_store=[("S1", "North", "Alder"), ("S2", "North", None)],
        dim_product=[("P1", "Kite", "Toys"), ("P2", "Mug", None)],
        dim_customer=[("A", "Ann"), ("D", "Dee")],
    )


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_star_schema(tmp_path_factory.mktemp("reports"), SALES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tiny, name):
    assert to_multiset(REPORTS[name](spark, tiny)) == Counter(EXPECTED[name])


def test_each_cube_grouping_level_sums_to_grand_total(spark, tiny):
    cube_df = REPORTS["sales_cube"](spark, tiny)
    level_totals_df = cube_df.groupBy("grouping_level").sum(
        "n_sales", "units", "revenue"
    )
    assert to_multiset(level_totals_df) == {
        (level, 6, 13, 100.0): 1 for level in range(8)
    }
    assert (5, None, None, None, 3, 3, 20.0) in to_multiset(cube_df)


def test_elasticity_when_price_quadruples_and_quantity_halves(spark, tiny):
    (row,) = REPORTS["category_price_elasticity"](spark, tiny).collect()
    assert tuple(row) == ("Toys", 3, 1, pytest.approx(-0.5))


@pytest.mark.parametrize(
    "name", ["revenue_by_store", "product_abc_classes", "customer_rfm_scores"]
)
def test_revenue_includes_extremely_large_amounts(spark, tmp_path, name):
    outlier = (MARCH, "S2", "P9", "Z", 1, 1e17, 1e17, "Cash")
    dataset = write_star_schema(tmp_path, [*SALES, outlier, outlier])
    assert 2e17 in to_multiset(REPORTS[name](spark, dataset), "revenue")
