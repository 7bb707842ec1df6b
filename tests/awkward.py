"""Generate a small edge-case dataset with many ties, duplicates, nulls and unusual strings.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.building import (
    INFINITY,
    NAN,
    RAW_SALE,
    make_log_row,
    sale,
    upload,
    utc,
    write_dataset,
)
from tillhouse.model import STAR_TABLES

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
CIRCLE = "\N{HALFWIDTH WHITE CIRCLE}"
FACE = "\N{GRINNING FACE}"
ACCENTED_TEXTS = ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    *ACCENTED_TEXTS,
    CIRCLE,
    FACE,
    'x,"y"\n\\z',
    "\\N",
]
STORES = ["S1", "s1", "S1 ", "", "S2"]
PRODUCTS = ["P1", "P2", "P3", "p1", "", CIRCLE, FACE]
CUSTOMERS = ["C0", "c0", "", *(f"C{number}" for number in range(1, 12))]
AMOUNTS = [
    0.0,
    1.005,
    -2.675,
    0.1,
    0.1,
    10.0,
    10.0,
    40.0,
    40.01,
    2.5,
    1e12,
    NAN,
    INFINITY,
]
DATES = [
    None,
    *(date(2024, 11, 30) + timedelta(days=n) for n in (0, 1, 32, 33, 100, 200)),
]
TIMESTAMPS = [
    "2025-09-09 08:00",
    "2025-09-30 23:59:59.999",
    "2025-10-01 00:00",
    "2025-10-01 12:00",
]
OBJECT_KEYS = [
    "raw/sales/sales_20250909_080000.json",
    "raw/sales/a b+c/sales_20251001_080000.json",
    "raw/sales/z[1]%41/sales_20251001_080000.json",
    "raw/sales/é=1/sales_20251001_070000.json",
    "raw/sales/sales_20250230_080000.json",
    "raw/sales/sales_20251002_240000.json",
    "raw/sales/sales_20251002_080000.json.tmp",
    "raw/sales/_notes: old.txt",
    "raw/sales/xsales_20251002_080000.json",
]
LOG_MESSAGES = [
    *(
        "stage started",
        "stage finished",
        "stage finished",
        "stage failed",
        "stage finished ",
    ),
    *(
        "rows read: 12",
        "rows kept: 007",
        "rows read: 1\n",
        "rows read: " + "9" * 19,
        "",
    ),
    *("FAILED 1", "picked batch " + OBJECT_KEYS[0], "picked batch " + OBJECT_KEYS[1]),
]
ERROR_MESSAGES = ["ValueError 12 of 3", "trace 7\nException", "ERROR Failed ٣"]


def _generate_sales(rng: Random, n_rows: int) -> list[dict]:
    text_cols = (
        "store_name",
        "city",
        "product_name",
        "category",
        "customer_name",
        "payment_method",
    )
    rows = [
        sale(
            rng.choice(TIMESTAMPS),
            transaction_id=f"t{rng.randrange(n_rows)}",
            date=rng.choice(DATES),
            store_id=rng.choice(STORES),
            product_id=rng.choice(PRODUCTS),
            customer_id=rng.choice(CUSTOMERS),
            quantity_sold=rng.choice([1, 2, 3, 0, -5, 2**31 - 1]),
            unit_price=rng.choice(AMOUNTS),
            total_amount=rng.choice(AMOUNTS),
            **{name: rng.choice(TEXTS) for name in text_cols},
        )
        for _ in range(n_rows)
    ]
    duplicates = [
        {name: row[name] for name in RAW_SALE}
        for row in rng.choices(rows, k=n_rows // 4)
    ]
    return rows + [sale(rng.choice(TIMESTAMPS), **fields) for fields in duplicates]


def _generate_raw_lines(rng: Random) -> list[tuple]:
    edge_values = {
        "transaction_id": [None, 12, "", "t2", "t3"],
        "date": [None, "2025-02-30", "2025-9-3", "20250903", "2025-09-03 ", 7],
        "store_id": [None, *STORES],
        "customer_name": [*TEXTS, True, [1, "x"], {"given": "Kim"}],
        "quantity_sold": [None, "3", 2.0, 0, -5, 2**31, 1],
        "unit_price": [
            None,
            "FREE",
            "2.50",
            "NaN",
            "Infinity",
            "+INF",
            0,
            -1.5,
            7,
            1.005,
        ],
        "total_amount": [None, "NaN", 59.974, 59.975, 1],
        "coupon": [None, 1, 1.5, "K"],
        "till": [None, {}, {"lane": 1}],
        "tags": [None, [], ["x"]],
    }
    texts = [
        "",
        " \t",
        "{}",
        "[]",
        '[{"transaction_id": "t9"}]',
        "null",
        "till offline",
    ]
    for _ in range(150):
        mutated_fields = rng.sample(sorted(edge_values), 2)
        record = {
            **RAW_SALE,
            **{name: rng.choice(edge_values[name]) for name in mutated_fields},
        }
        fields = rng.sample(sorted(record), len(record) - rng.choice([0, 0, 1]))
        is_escaped = rng.random() < 0.5
        text = json.dumps(
            {name: record[name] for name in fields}, ensure_ascii=is_escaped
        )
        texts.append(rng.choice([text] * 9 + [text[:-1], text + " x", text + text]))
    lines = [(rng.choice(OBJECT_KEYS), rng.choice(texts)) for _ in range(900)]
    lines += [("raw/sales/sales_20250910_080000.json", " "), (OBJECT_KEYS[0], texts[2])]
    lines += [("raw/sales/sales_20250911_080000.json", "{}")]
    return [(line_id, *entry) for line_id, entry in enumerate(lines)]


def _generate_gold_records() -> list[tuple]:
    valid = {
        "dim_store": ['S1,"a,""b""\n\nc",', '"", x ,""', "s1," + "😀" * 100 + ",\\"],
        "dim_product": ["P1,,"],
        "dim_customer": ["#1,Kim", "customer_id,customer_name"],
        "fact_sales": [
            't1,03/14/2025,S1,P1,C1,+3,1e2,NaN,""',
            't1,03/14/2025,S1,P1,C1,+3,1e2,NaN,""',
            ',20250314,,,,,"2.5",-Infinity,',
        ],
    }
    invalid = {
        "dim_store": [
            "S1,a,b",
            '"S1",c,d',
            "S1,e,f",
            ",a,b",
            ",a,b",
            "S" * 21 + ",a,b",
        ],
        "dim_product": ['P1,Hose 12",Garden', 'P2,"a"b,c', "P3,a", "P4,a,b,c", ""],
        "dim_customer": ["C1," + "x" * 100 + " "],
        "fact_sales": [
            "t1,2025-9-3,S1,P1,C1,2.0,FREE, 1,",
            't1,"",S1,P1,C1,2147483648,"",1,',
        ],
    }
    exports = {
        "2025-09-27": {
            **valid,
            "fact_sales": ["t0,2025-03-14,S1,P1,C1,1,1.0,1.0,Cash"],
        },
        "2025-09-28": valid,
        "2025-09-29": {"fact_sales": valid["fact_sales"]},
        "2025-09-30": invalid,
        "2025-10-01": {
            **valid,
            "fact_sales": ['t2,,S1,P1,C1,1,1,1,"Cash', "t3,,S1,P1,C1,1,1,1,"],
        },
    }
    headers = {table.name: ",".join(table.columns) for table in STAR_TABLES}
    records = [
        (utc(export_date), f"gold/{name}_csv/chunk-00000.csv", record_no, text)
        for export_date, tables in exports.items()
        for name, texts in tables.items()
        for record_no, text in enumerate([headers[name], *texts], start=1)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _random_time_near_midnight(rng: Random) -> str:
    seconds = rng.randrange(-90, 90) * 60 + rng.choice([0, 0, 59.999])
    return (utc("2025-10-01") + timedelta(seconds=seconds)).isoformat()


def _generate_logs(rng: Random) -> list[dict]:
    rows = [
        make_log_row(
            log_id,
            _random_time_near_midnight(rng),
            rng.choice(LOG_MESSAGES + ERROR_MESSAGES),
            rng.choice([None, *range(60)]),
            rng.choice([None, "clean", "load"]),
        )
        for log_id in range(500)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_events(rng: Random) -> list[dict]:
    rows = [
        upload(
            event_id,
            _random_time_near_midnight(rng),
            detail_type=rng.choice(["Object Created"] * 3 + ["Object Deleted"]),
            bucket_name=rng.choice(["lake-main"] * 5 + ["lake-test"]),
            object_key=rng.choice(
                [*OBJECT_KEYS, OBJECT_KEYS[0].upper(), "raw/sales_20240229_235959.json"]
            ),
            size_bytes=rng.choice([None, 0, 5]),
        )
        for event_id in range(70)
    ]
    return rows + rng.choices(rows, k=20)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    silver_rows = _generate_sales(rng, 120)
    # Low-frequency keys, where a single row can determine the result.
    rare_key_rows = [
        {
            **row,
            **{
                key: f"rare {rng.randrange(90)}"
                for key in ("customer_id", "product_id")
            },
        }
        for row in _generate_sales(rng, 160)
    ]
    rare_key_rows += [
        sale(customer_id="one day", store_id=store) for store in ("S7", "S8")
    ]
    rare_key_rows += [
        sale(customer_id="no day", store_id="undated", date=None, total_amount=NAN)
    ]
    return write_dataset(
        output_dir,
        raw_lines=_generate_raw_lines(rng),
        silver_sales=silver_rows + rare_key_rows[-60:],
        gold_records=_generate_gold_records(),
        fact_sales=silver_rows[::3] + _generate_sales(rng, 1200) + rare_key_rows,
        dim_store=[(key, *rng.choices(TEXTS, k=2)) for key in [*STORES[1:], "S9"]],
        dim_product=[
            (key, *rng.choices(TEXTS[:4], k=2)) for key in [*PRODUCTS[1:], "P9"]
        ],
        dim_customer=[(key, rng.choice(TEXTS)) for key in [*CUSTOMERS[:-3], "C99"]],
        object_events=_generate_events(rng),
        job_logs=_generate_logs(rng),
    )
