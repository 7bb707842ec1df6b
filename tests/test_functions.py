"""Tests for column expressions, checked against plain Python reference results."""

from calendar import monthrange
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from tests.building import INFINITY, NAN, to_multiset, make_df, utc
from tillhouse.functions import batch_names, csv_fields, dates, money, names
from tillhouse.functions.draws import HashSampler


def apply_to_values(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_cents_round_half_up_from_decimal_representation(spark):
    rng = Random(0)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.004999,
        0.005,
        3 * 1.005,
        1e15 + 0.125,
        99999999999.995,
    ]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000 for digits in [4, 8, 14] * 2000
    ]
    expected = [
        int(Decimal(repr(x)).scaleb(2).quantize(1, ROUND_HALF_UP)) for x in amounts
    ]
    assert apply_to_values(spark, money.to_cents, amounts, "double") == expected
    assert apply_to_values(spark, money.nearest_cent, amounts, "double") == [
        n / 100 for n in expected
    ]


def test_sum_cents_ignores_non_finite_amounts(spark):
    df = make_df(
        spark, "x double", [(NAN,), (INFINITY,), (-INFINITY,), (None,), (0.1,), (0.2,)]
    )
    assert df.select(money.from_cents(money.sum_cents(col("x")))).first()[0] == 0.3
    assert df.limit(4).select(money.sum_cents(col("x"))).first()[0] == 0


def test_sum_cents_is_exact_for_large_amounts(spark):
    df = make_df(spark, "x double", [(1e17,), (1e30,), (0.01,), (-1e30,), (-1e17,)])
    assert df.select(money.from_cents(money.sum_cents(col("x")))).first()[0] == 0.01


def test_date_parsing_requires_exact_format_match(spark):
    valid = dict.fromkeys(["2024-02-29", "02/29/2024", "20240229"], date(2024, 2, 29))
    invalid = [
        "2025-02-29",
        "2025-9-3",
        "31/08/2025",
        " 20240229",
        "2024-02-29\n",
        "",
        None,
    ]
    invalid += ["2024-02-29T00:00", "+12024-02-29", "0000-01-01", "٢٠٢٤٠٢٢٩"]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, dates.parse_any_date, expected) == list(
        expected.values()
    )


def test_date_parsing_uses_first_matching_format(spark):
    formats = ["dd/MM/yyyy", "MM/dd/yyyy", "d MMM yyyy"]
    date_strings = ["01/02/2025", "01/13/2025", "3 Sep 2025", "03 Sep 2025"]
    matched = apply_to_values(
        spark, lambda text: dates.detect_date_format(text, formats), date_strings
    )
    assert matched == [*formats, None]
    parsed = apply_to_values(
        spark, lambda text: dates.parse_any_date(text, formats), date_strings
    )
    assert parsed == [date(2025, 2, 1), date(2025, 1, 13), date(2025, 9, 3), None]


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        utc("2025-09-30 23:59:59.999"),
        utc("2025-10-01"),
        utc("1969-12-31 23:59:59.5"),
    ]
    assert apply_to_values(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_batch_epoch_requires_exact_batch_name(spark):
    expected = {
        "sales_19700101_000001.json": 1,
        "raw/a/b/sales_20251001_080000.json": 1759305600,
        "sales_20251001_080000.json/notes.txt": None,
        "sales_20251001_080000.json\n": None,
        "sales_20251001_240000.json": None,
        "sales_20251001_080060.json": None,
        "sales_20250229_080000.json": None,
        "Sales_20251001_080000.json": None,
        "old_sales_20251001_080000.json": None,
        "sales_old.json": None,
    }
    assert apply_to_values(spark, batch_names.batch_epoch, expected) == list(
        expected.values()
    )


def test_is_batch_requires_valid_date_and_full_name_match(spark):
    def is_valid_date(year: int, month: int, day: int) -> bool:
        return year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]

    days = [*product([0, 1582, 2024, 2025], range(14), range(33))]
    days += [(year, 2, 29) for year in range(10_000)]
    expected = {
        "a/sales_{:04}{:02}{:02}_235959.json".format(*day): is_valid_date(*day)
        for day in days
    }
    name = "sales_20251001_080000.json"
    expected |= dict.fromkeys(
        [None, "", f"\n{name}", f"{name} x", f"{name}/", name * 2], False
    )
    assert apply_to_values(spark, batch_names.is_batch, expected) == list(
        expected.values()
    )


def test_is_batch_filter_evaluates_key_expression_once(spark):
    keys_df = spark.range(1).select(F.hex("id").alias("key"))
    batches_df = keys_df.filter(batch_names.is_batch(col("key"))).select(lit(1))
    assert batches_df._jdf.queryExecution().executedPlan().toString().count("hex(") == 1


def test_csv_records_are_split_strictly(spark):
    expected = {
        'a,,"", b ,"x,""y""\n\\"': ["a", None, "", " b ", 'x,"y"\n\\'],
        "": [None],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        'a"b': None,
        '"a"b': None,
        '"a': None,
        ' "a"': None,
    }

    def parse_fields(record):
        return transform(csv_fields.split_record(record), csv_fields.unquote)

    assert apply_to_values(spark, parse_fields, expected) == list(expected.values())


@pytest.mark.parametrize(
    ("data_type", "wanted"),
    [
        (
            "int",
            {
                "+3": 3,
                "-2147483648": -(2**31),
                "2147483648": None,
                "2.0": None,
                " 1": None,
            },
        ),
        (
            "double",
            {"1.0E7": 1e7, ".5": 0.5, "-Infinity": -INFINITY, "1d": None, "1 ": None},
        ),
    ],
)
def test_csv_numbers_are_cast_strictly(spark, data_type, wanted):
    actual = apply_to_values(
        spark, lambda text: csv_fields.try_cast_strict(text, data_type), wanted
    )
    assert actual == list(wanted.values())


def test_name_variants_normalize_to_same_tokens(spark):
    # The name is fictional.
    variants = [
        "Zoë D'Ørsk",
        "D’ORSK, ZOË",
        ' zoe "Z" dorsk 🌿',
        "Zoe Dorsk\nc/o the desk",
    ]
    variants.append("Zoe\N{COMBINING DIAERESIS} Dorsk")
    assert (
        apply_to_values(spark, names.person_words, variants) == [["dorsk", "zoe"]] * 5
    )


def test_hash_sampler_draws_are_uniform_and_independent(spark):
    sampler = HashSampler(7, "id")
    actual = to_multiset(
        spark.range(60_000).select(
            sampler.choice("a", "xyz"), sampler.chance("b", 0.25)
        )
    )
    expected = Counter(
        {(a, b): 5_000 if b else 15_000 for a in "xyz" for b in (True, False)}
    )
    assert actual == pytest.approx(expected, abs=450)
