"""Test audit and monitoring reports against hand-computed results. All rows are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.building import (
    NAN,
    to_multiset,
    line,
    make_log_row,
    sale,
    upload,
    utc,
    write_dataset,
)
from tillhouse.cli import REPORTS

A, B, BLANK = (f"raw/sales/sales_2025100{day}_080000.json" for day in (1, 2, 3))
EXPORT_TIME = utc("2025-10-01")

RAW_LINES = [
    *(
        (A, text)
        for text in (line(), line(), line(total_amount=60), line(total_amount=None))
    ),
    *((A, text) for text in ("junk", "{", line(quantity_sold=0), line(unit_price=0))),
    (A, line(date="14.3.25", total_amount=59)),
    *((B, text) for text in (line(till={}), line(unit_price="FREE"))),
    (BLANK, " "),
]
GOLD_RECORDS = [
    *(
        ("dim_customer", text)
        for text in ("C1,a", '"C1",b', ",c", "C2," + "é" * 101, 'C3,"a"b')
    ),
    *(
        ("fact_sales", f"t,{day},S,P,C,1,NaN,1,")
        for day in ("03/04/2025", '"03/04/2025"', "")
    ),
    ("fact_sales", "t,2025-02-30,S,P,C,1.0,1,1,"),
]
NAN_SALE = {
    "transaction_id": "odd",
    "date": None,
    "unit_price": NAN,
    "total_amount": NAN,
}
MISMATCHED_TOTAL_SALE = {"transaction_id": "t2", "store_id": "", "total_amount": 1.005}
LOGS = [
    make_log_row(1, "2025-10-01 23:59:01", "stage started", 1, "clean"),
    make_log_row(2, "2025-10-01 23:59:02", f"picked batch {A}", 1, "clean"),
    *[
        make_log_row(
            3, "2025-10-01 23:59:59.999", "ValueError at 12\nline 3", 1, "clean"
        )
    ]
    * 2,
    *[make_log_row(4, "2025-10-02 00:00:00", "stage started", 1, "clean")] * 2,
    make_log_row(5, "2025-10-02 00:00:00", "ValueError at 7", 1, "clean"),
    make_log_row(6, "2025-10-02 00:00:01", "rows read: 5", 1, "clean"),
    make_log_row(7, "2025-10-02 00:00:01", "stage failed", 1, "clean"),
    make_log_row(8, "2025-10-02 00:00:01", "stage finished", 1, "clean"),
    make_log_row(9, "2025-10-02 00:02:00", "Failed"),
    make_log_row(10, "2025-10-02 00:03:00", f"picked batch {A}", 2, "clean"),
    make_log_row(11, "2025-10-02 00:03:00", "stage failed", 2, "clean"),
]
EVENTS = [
    *[upload(1, "2025-10-05", object_key=A)] * 2,
    upload(2, "2025-10-06", object_key=A, size_bytes=0),
    upload(3, "2025-10-02", object_key=B),
    upload(4, "2025-10-03", object_key=BLANK),
    upload(5, "2025-10-03", object_key=BLANK, detail_type="Object Deleted"),
    upload(6, "2025-10-04", object_key=BLANK, bucket_name="lake-test"),
]
MIDNIGHT, LAST_HIT, LAST_LINE = (
    utc(f"2025-10-02 00:0{minute}") for minute in (0, 2, 3)
)

EXPECTED = {
    "cleaning_funnel": [
        (A, 9, 7, 6, 5, 4, 1),
        (B, 2, 2, 2, 2, 1, 0),
        (BLANK, 0, 0, 0, 0, 0, 0),
    ],
    "schema_drift": [
        (B, "till", "added", None, "struct"),
        (B, "unit_price", "retyped", "double", "string"),
    ],
    "supplied_total_audit": [("S1", 5, 1, 1, 1, -0.94)],
    "resent_batch_overlap": [(B, A, 1, 0.5)],
    "constraint_check": [
        (EXPORT_TIME, "dim_customer", "duplicate_key", "customer_id", 1),
        (EXPORT_TIME, "dim_customer", "null_key", "customer_id", 1),
        (EXPORT_TIME, "dim_customer", "too_long", "customer_name", 1),
        (EXPORT_TIME, "dim_customer", "malformed", "*", 1),
        (EXPORT_TIME, "fact_sales", "bad_value", "date", 1),
        (EXPORT_TIME, "fact_sales", "bad_value", "quantity_sold", 1),
    ],
    "auto_date_parse": [
        ("03/04/2025", "MM/dd/yyyy", date(2025, 3, 4), 2),
        ("2025-02-30", None, None, 1),
    ],
    "dimension_conflicts": [("dim_store", "S1", 3, 4, 0.5)],
    "silver_fact_reconciliation": [
        (2025, 3, 15, 3, 2, 1, 59.97),
        (2025, 3, 20, 1, 1, 0, 0.0),
    ],
    "late_arrival_profile": [("S1", 4, 1, 1, 6, 6, 2.0)],
    "transaction_id_collisions": [
        ("odd", 2, 1, "copies"),
        ("t1", 3, 2, "mixed"),
        ("t2", 2, 2, "collision"),
    ],
    "orphan_fact_keys": [("dim_store", "", 2, 2.02), ("dim_customer", "C1", 7, 181.93)],
    "price_outliers": [
        ("t2", date(2025, 3, 14), "", "P1", "C1", 3, 80.0, 1.005, "Cash", 19.99)
    ],
    "alarm_episodes": [
        (utc("2025-10-01 23:59"), utc("2025-10-02 00:01"), 2, 3, 2),
        (LAST_HIT, LAST_LINE, 1, 1, 1),
    ],
    "error_signatures": [
        ("ValueError at #", 3, 1, utc("2025-10-01 23:59:59.999"), MIDNIGHT),
        ("Failed", 1, 0, LAST_HIT, LAST_HIT),
    ],
    "stage_run_summary": [
        (
            1,
            "clean",
            2,
            LOGS[0]["ts"],
            utc("2025-10-02 00:00:01"),
            60_000,
            "finished",
            5,
            None,
        ),
        (2, "clean", 0, LAST_LINE, LAST_LINE, 0, "failed", None, None),
    ],
    "unalarmed_failures": [(2, "failed", LAST_LINE, "clean", "stage failed")],
    "skipped_and_repeated_batches": [
        (A, "repeated", 2, 2, utc("2025-10-05")),
        (B, "skipped", 0, 1, utc("2025-10-02")),
        (BLANK, "skipped", 0, 1, utc("2025-10-03")),
    ],
    "batch_listing": [
        (A, utc("2025-10-01 08:00"), 1759305600, 0, False),
        (B, utc("2025-10-02 08:00"), 1759392000, 10, True),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("audits"),
        raw_lines=[(line_no, *row) for line_no, row in enumerate(RAW_LINES)],
        gold_records=[
            (line_no, EXPORT_TIME, f"gold/{table}_csv/chunk.csv", line_no, text)
            for line_no, (table, text) in enumerate(GOLD_RECORDS, start=2)
        ],
        silver_sales=[
            sale("2025-03-15 23:59"),
            sale("2025-03-20", city=None),
            sale("2025-03-15", city="", date=date(2025, 3, 16)),
            sale("2025-03-15", **NAN_SALE),
        ],
        fact_sales=[
            *[sale(), sale(**NAN_SALE)] * 2,
            sale(payment_method=None),
            *(
                sale(**MISMATCHED_TOTAL_SALE, unit_price=price)
                for price in (4 * 19.99, 80.0)
            ),
        ],
        dim_store=[("S1", None, None), ("S9", None, None)],
        dim_product=[("P1", None, None)],
        job_logs=LOGS,
        object_events=EVENTS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tiny, name):
    assert to_multiset(REPORTS[name](spark, tiny)) == Counter(EXPECTED[name])


def test_profiles_every_field_across_all_json_objects(spark, tiny):
    profile = {
        field: counts
        for field, *counts in to_multiset(REPORTS["raw_field_profile"](spark, tiny))
    }
    assert profile["unit_price"] == [0, 0, 1, 8, 2] and profile["total_amount"] == [
        0,
        1,
        0,
        8,
        3,
    ]
    assert [sum(counts[:4]) for counts in profile.values()] == [9] * 14
