"""Tests for ingestion from the landing zone into silver. The malformed lines are synthetic."""

import json
from collections import Counter
from datetime import date

import pytest

from tests.building import (
    INFINITY,
    NAN,
    to_multiset,
    make_df,
    line,
    sale,
    utc,
    write_lines,
)
from tillhouse.model import INGESTION_DAY_COLUMNS, SALE_FIELDS
from tillhouse.operators.cleaning import cast_to_schema
from tillhouse.operators.inference import infer_fields
from tillhouse.operators.parsing import parse_sales
from tillhouse.plans import discover, ingest
from tillhouse.plans.discover import discover_schema, update_schema
from tillhouse.plans.ingest import IngestResult, backfill, ingest_latest_batch
from tillhouse.quality.raw import find_rejected_lines
from tillhouse.sources import raw
from tillhouse.sources.scratch import materialize
from tillhouse.sources.silver import Silver

BATCH = "sales_20251001_080000.json"
INGEST_TIME = utc("2025-10-13 23:30")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "raw [1] +%"


@pytest.fixture
def silver(spark, tmp_path):
    return Silver(spark, str(tmp_path / "silver [1] +%"))


def test_type_mismatch_nulls_only_the_affected_field(spark, landing):
    write_lines(
        landing / BATCH,
        line(transaction_id=12, quantity_sold="3", unit_price="NaN"),
        line(transaction_id={"a": [1, True]}, quantity_sold=2.0, unit_price="2.50"),
        line(transaction_id=" É ", quantity_sold=2**31, unit_price="+INF"),
        line(transaction_id="windows", unit_price=7) + "\r",
    )
    sales_df = raw.read_sales(spark, str(landing))
    actual = to_multiset(sales_df, "transaction_id", "quantity_sold", "unit_price")
    expected = [
        ("12", None, "NaN"),
        ('{"a":[1,true]}', None, None),
        (" É ", None, None),
    ]
    assert actual == Counter([*expected, ("windows", 3, 7.0)])


def test_line_that_is_not_a_single_json_object_yields_one_null_row(spark, landing):
    malformed = [
        line()[:-1],
        line() + line(),
        line() + " x",
        f"[{line()},{line()}]",
        "[]",
        "{'a': 1}",
    ]
    suffixes = [
        ',"x":1',
        ',"ended":true} junk',
        ",",
        ",{}",
        '],"x":[1',
        ',{}],"x":[1',
        "]}",
    ]
    malformed += [line() + suffix for suffix in suffixes] + [
        prefix + line() for prefix in ('0,"line":', "0,")
    ]
    malformed += [line(unit_price=NAN), line(extra=[-INFINITY]), "null", "1", '"text"']
    write_lines(landing / BATCH, *malformed, "", " \t")
    assert to_multiset(raw.read_sales(spark, str(landing)), *SALE_FIELDS) == {
        (None,) * 14: len(malformed)
    }
    lines_df = raw.read_numbered_lines(spark, str(landing))
    assert to_multiset(find_rejected_lines(lines_df), "reason") == {
        "malformed": len(malformed)
    }
    assert infer_fields(lines_df).isEmpty()


def test_is_object_matches_python_json_parser_on_corrupted_lines(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_line = line(
        city='é "}', unit_price="FREE", quantity_sold=[1], till={"lane": [True, None]}
    )
    corrupted_lines = {valid_line[:end] for end in range(1, len(valid_line))} | {
        valid_line[:index] + character + valid_line[index + 1 :]
        for index in range(len(valid_line))
        for character in ["", *'"\\{}[],:x1\t']
    }
    lines_df = make_df(spark, "line_text string", [(text,) for text in corrupted_lines])
    actual = to_multiset(
        parse_sales(lines_df, keep=["line_text", "is_object"]), "line_text", "is_object"
    )
    assert [
        text
        for text, parsed_as_object in actual
        if parsed_as_object != is_json_object(text)
    ] == []


def test_latest_batch_is_found_by_name_at_any_depth(spark, landing):
    part_keys = [f"a/x/{BATCH}/part-0", f"a/x/{BATCH}/part-1"]
    keys = [f"b/{BATCH}", *part_keys, "sales_20250930_080000.json"]
    for key in [*keys, "sales_old.json", "sales_20251399_250000.json", f"{BATCH}.tmp"]:
        write_lines(landing / key, line(transaction_id=key))
    assert raw.list_batches(spark, str(landing)).count() == 3
    assert raw.get_latest_batch_key(spark, str(landing)) == f"a/x/{BATCH}"
    assert to_multiset(
        raw.read_latest_batch(spark, str(landing)), "transaction_id"
    ) == Counter(part_keys)


def test_reads_hidden_paths_but_skips_markers_and_temporary_files(spark, landing):
    latest_key = "sales/_resent/sales_20251012_080000.json"
    keys = [BATCH, latest_key, f".old/_er/{BATCH}", "sales/_notes.txt", "_a/.b"]
    for key in [*keys, f"_work/1/{BATCH}", "sales/_SUCCESS", f"_temporary/{BATCH}"]:
        write_lines(landing / key, line(transaction_id=key))
    sales_df = raw.read_sales(spark, str(landing))
    assert to_multiset(sales_df, "object_key", "transaction_id") == Counter(
        zip(keys, keys)
    )
    assert to_multiset(raw.list_objects(spark, str(landing)), "object_key") == Counter(
        keys
    )
    assert to_multiset(raw.read_batches(spark, str(landing)), "object_key") == Counter(
        keys[:3]
    )
    assert to_multiset(raw.read_latest_batch(spark, str(landing)), "object_key") == {
        latest_key: 1
    }
    assert raw.read_lines(spark, str(landing), ["_a/.b"]).count() == 1


@pytest.mark.parametrize("names", [[], ["sales_old.json"]])
def test_missing_batch_error_includes_landing_path(spark, landing, silver, names):
    for name in names:
        write_lines(landing / name, line())
    with pytest.raises(FileNotFoundError) as exc_info:
        ingest_latest_batch(spark, str(landing), silver.path, INGEST_TIME)
    assert str(landing) in str(exc_info.value)


def test_ingest_applies_cleaning_rules(spark, landing, silver):
    rejected_lines = [
        json.dumps(json.loads(line(coupon="X")), sort_keys=True),
        line(transaction_id=None),
        *(line(**{name: None}) for name in ("store_id", "product_id", "customer_id")),
        *(line(unit_price=price) for price in ("FREE", 0, -1, None)),
        *(line(quantity_sold=quantity) for quantity in (-5, 0, "3")),
        "not json",
    ]
    valid_lines = [
        line(),
        line(total_amount=1.0),
        line(transaction_id="", store_id="", customer_name=None),
        line(transaction_id="undated", date="2024-02-30"),
        line(transaction_id="nan", unit_price="NaN"),
        line(transaction_id="tie", quantity_sold=1, unit_price=1.005),
    ]
    write_lines(landing / BATCH, *valid_lines, "", *rejected_lines)

    assert ingest_latest_batch(
        spark, str(landing), silver.path, INGEST_TIME
    ) == IngestResult(BATCH, 19, 6)
    sale_date = date(2025, 3, 14)
    assert to_multiset(silver.read(), "transaction_id", "date", "total_amount") == {
        ("t1", sale_date, 59.97): 2,
        ("", sale_date, 59.97): 1,
        ("undated", None, 59.97): 1,
        ("nan", sale_date, "NaN"): 1,
        ("tie", sale_date, 1.01): 1,
    }


def test_each_run_appends_to_its_ingestion_day_partition(spark, landing, silver):
    write_lines(landing / BATCH, line())
    for ingested_at in (INGEST_TIME, INGEST_TIME, utc("2025-09-09")):
        ingest_latest_batch(spark, str(landing), silver.path, ingested_at)
    assert to_multiset(silver.read(), *INGESTION_DAY_COLUMNS) == {
        (2025, 10, 13): 2,
        (2025, 9, 9): 1,
    }
    assert to_multiset(silver.read_newest_day(), "ingested_at", "object_key") == {
        (INGEST_TIME, BATCH): 2
    }


@pytest.mark.parametrize(("text", "rows_read"), [(" ", 0), ("not json", 1)])
def test_batch_without_valid_sales_writes_no_rows(
    spark, landing, silver, text, rows_read
):
    write_lines(landing / BATCH, text)
    result = ingest_latest_batch(spark, str(landing), silver.path, INGEST_TIME)
    assert result == IngestResult(BATCH, rows_read, 0)
    assert silver.read().isEmpty()


def test_backfill_overwrites_only_partitions_for_batch_dates(spark, landing, silver):
    write_lines(landing / BATCH, line(), line())
    write_lines(landing / "again" / BATCH, line())
    write_lines(landing / "sales_old.json", line(transaction_id="ignored"))
    ingest_latest_batch(spark, str(landing), silver.path, utc("2025-10-01 09:00"))
    ingest_latest_batch(spark, str(landing), silver.path, INGEST_TIME)
    for _ in range(2):
        backfill(spark, str(landing), silver.path)
        assert to_multiset(silver.read(), "ingested_at") == {
            utc("2025-10-01 08:00"): 2,
            INGEST_TIME: 1,
        }


def test_backfill_preserves_recovered_sales(spark, landing, silver):
    write_lines(landing / BATCH, line(), "", "not json")
    source_ids = [(BATCH, 0), (BATCH, 0), (None, 7), (BATCH, None), (None, None)]
    existing_rows = [
        sale(object_key=key, recovered_line=line_id, city=None)
        for key, line_id in source_ids
    ]
    silver.append(make_df(spark, silver.schema.toDDL(), existing_rows))
    for _ in range(2):
        backfill(spark, str(landing), silver.path)
        actual = to_multiset(silver.read(), "object_key", "recovered_line", "city")
        assert actual == {
            (BATCH, 0, None): 2,
            (None, 7, None): 1,
            (BATCH, None, "Alder"): 1,
        }


def test_backfill_pushes_down_recovered_sales_filter(
    spark, landing, silver, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(ingest, "materialize", capture_plan)
    write_lines(landing / BATCH, line())
    for _ in range(2):
        backfill(spark, str(landing), silver.path)
    (plan,) = plans
    assert "PushedFilters: [IsNotNull(recovered_line)]" in plan


def test_cast_to_schema_returns_null_for_invalid_values(spark):
    df = make_df(spark, "n string, day string", [("3", "2025-03-14"), ("FREE", "soon")])
    typed_df = cast_to_schema(df, {"n": "int", "day": "date"})
    assert to_multiset(typed_df) == Counter([(3, date(2025, 3, 14)), (None, None)])


def test_schema_discovery_infers_types_from_all_values(spark, landing, warehouse):
    cases_by_type = {
        "bigint": [[1, -(2**63), None]],
        "double": [[1, 2.0], [2**64], [1e300, 1]],
        "boolean": [[True, None]],
        "struct": [[{}], [{"a": 1}, {"a": "x", "b c": None}]],
        "array": [[[]], [[1], ["x"]]],
        "string": [[None], [1, ""], [1.5, "NaN"], [True, 1], [{}, []], ["2025-03-14"]],
    }
    fields = {
        (f"{data_type} `{index}`", data_type): samples
        for data_type, cases in cases_by_type.items()
        for index, samples in enumerate(cases)
    }
    lines = [
        json.dumps({name: value})
        for (name, _), samples in fields.items()
        for value in samples
    ]
    write_lines(
        landing / "deep" / "any.txt", *lines, '{"a": 1, "A": "x"}', '{"cut": 1', "{}"
    )
    actual = to_multiset(discover_schema(spark, str(landing), warehouse.database))
    assert actual == Counter([*fields, ("a", "bigint"), ("A", "string")])


def test_schema_discovery_registers_and_updates_table(spark, tmp_path, warehouse):
    write_lines(tmp_path / "raw" / BATCH, line())
    discover_schema(spark, str(tmp_path / "raw"), warehouse.database)
    assert to_multiset(warehouse.read("raw_sales"), "unit_price") == {19.99: 1}

    write_lines(
        tmp_path / "raw" / "deep" / "more.txt",
        line(unit_price="FREE", till={"lane": 4}),
    )
    discover_schema(spark, str(tmp_path / "raw"), warehouse.database)
    actual = to_multiset(
        warehouse.read("raw_sales").selectExpr("unit_price", "till:lane::int")
    )
    assert actual == Counter([("19.99", None), ("FREE", 4)])


def test_schema_discovery_handles_duplicate_keys_and_wide_records(
    spark, tmp_path, warehouse
):
    wide_record = {f"f{index}": index for index in range(10_001)}
    duplicate_key_line = r'{"m":{"k":1,"k":2},"z":1,"s":"{\":","t":"7","n":null,"l":[{"k":1,"k":2}],"d":1.0}'
    write_lines(
        tmp_path / "raw/notes",
        '{"till":{"lane":1,"Lane":2}}',
        duplicate_key_line,
        json.dumps(wide_record),
    )
    actual = dict(
        discover_schema(spark, str(tmp_path / "raw"), warehouse.database).collect()
    )
    assert actual == {
        **dict.fromkeys([*wide_record, "z"], "bigint"),
        **dict.fromkeys("stn", "string"),
        **{"till": "struct", "m": "struct", "l": "array", "d": "double"},
    }
    assert 2 in to_multiset(warehouse.read("raw_sales").selectExpr("till:Lane::int"))
    assert 9999 in to_multiset(
        warehouse.read("raw_sales_records").selectExpr("record:f9999::int")
    )


def test_schema_discovery_does_not_drop_managed_table(spark, landing, warehouse):
    spark.range(3).write.saveAsTable(warehouse.full_name("raw_sales"))
    write_lines(landing / BATCH, line())
    with pytest.raises(ValueError, match="raw_sales"):
        discover_schema(spark, str(landing), warehouse.database)
    assert warehouse.read("raw_sales").count() == 3


def test_schema_update_reads_only_new_objects(
    spark, landing, tmp_path, warehouse, monkeypatch
):
    read_calls = []

    def spy_read_lines(session, folder, keys):
        read_calls.append(keys)
        return raw.read_lines(session, folder, keys)

    def update_and_get_schema() -> dict[str, str]:
        objects_df = raw.list_objects(spark, str(landing))
        update_schema(
            objects_df, str(landing), warehouse.database, str(tmp_path / "memory")
        )
        return dict(warehouse.read("raw_sales").dtypes)

    monkeypatch.setattr(discover, "read_lines", spy_read_lines)
    write_lines(landing / "first", '{"a": 1, "b": null, "c": {"x": 1}, "d": 1}')
    assert update_and_get_schema() == {
        "a": "bigint",
        "b": "string",
        "c": "variant",
        "d": "bigint",
    }
    write_lines(
        landing / "second", '{"a": 1.5, "b": true, "c": {"y": 1}, "d": "x", "e": 1}'
    )
    expected = {
        "a": "double",
        "b": "boolean",
        "c": "variant",
        "d": "string",
        "e": "bigint",
    }
    assert update_and_get_schema() == update_and_get_schema() == expected
    assert read_calls == [("first",), ("second",)]
    assert to_multiset(warehouse.read("raw_sales"), "a") == Counter([1.0, 1.5])
