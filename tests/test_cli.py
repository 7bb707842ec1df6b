"""Test every CLI command end to end, in typical workflow order."""

import shlex

import pytest

from tests.building import make_log_row, upload, write_parquet
from tillhouse import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, status: int = 0) -> str:
        assert cli.main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run_command


def test_all_commands(spark, run, tmp_path, warehouse, dataset):
    write_parquet(
        tmp_path / "logs/1.parquet",
        "job_logs",
        [make_log_row(1, "2025-10-01", "ERROR")],
    )
    write_parquet(
        tmp_path / "events/1.parquet", "object_events", [upload(1, "2025-10-01")]
    )
    landing = f"--landing {tmp_path}/raw"
    database = f"--database {warehouse.database}"
    folders = ("silver", "gold", "logs", "events")
    silver, gold, logs, events = (f"--{name} {tmp_path}/{name}" for name in folders)

    def build_path_args(name: str, *options: str) -> str:
        return " ".join(f"--{option} {tmp_path}/{option}s/{name}" for option in options)

    commands = {
        f"generate {landing} --megabytes 0.1 --at 2025-10-12T08:00": "sales_20251012_080000.json",
        f"batches {landing}": "sales_20251012_080000.json",
        f"run --lake {tmp_path} {database} --at 2025-10-12T09:00": "fact_sales",
        f"discover {landing} {database}": "unit_price",
        f"clean {landing} {silver} --at 2025-10-13": "rows_kept",
        f"repair {silver}": "2025-10-13",
        f"backfill {landing} {silver}": "",
        f"publish {silver} {gold}": "rows_read",
        f"publish-history {silver} {gold}": "",
        f"load {gold} {database}": "",
        f"append-facts {gold} {database}": "",
        f"merge-customers {silver} {database}": "unchanged",
        f"merge-facts {silver} {database} --no-width-limits": "",
        f"product-history {silver} {database}": "",
        f"partition-facts {database} {build_path_args('months', 'target')}": "",
        f"summarise {silver} {build_path_args('summary', 'target')}": "",
        f"quarantine {landing} {build_path_args('rejects', 'target')}": "bad_price",
        f"replay {landing} --quarantine {tmp_path}/targets/rejects {silver}": "object_key",
        f"count {database}": "n_rows",
        f"count --database moved --warehouse {tmp_path}/databases": "n_rows",
        f"preview {database} --table dim_store --n-rows 1": "S1",
        f"slice {database} --by city payment_method": "PayPal",
        f"report --name revenue_by_store --dataset {dataset}": "revenue",
        f"refresh --lake {tmp_path} {database} {build_path_args('refresh', 'checkpoint')}": "",
        f"stream-ingest {landing} {silver} {build_path_args('ingest', 'checkpoint')}": "",
        f"stream-alarm {logs} {build_path_args('alerts', 'target', 'checkpoint')}": "",
        f"stream-triggers {events} {build_path_args('queue', 'target', 'checkpoint')}": "",
        f"stream-delays {events} {logs} {build_path_args('delays', 'target', 'checkpoint')}": "",
        f"stream-store-sales {silver} {database} {build_path_args('days', 'target', 'checkpoint')}": "",
        f"stream-products {silver} {database} {build_path_args('products', 'checkpoint')}": "",
        f"erase --customers {dataset}/dim_customer.parquet {silver} {database}": "",
    }
    assert {command.split()[0] for command in commands} == set(cli.COMMANDS)
    for command, expected_output in commands.items():
        assert expected_output in run(command)

    assert (tmp_path / "databases/moved/fact_sales.a").exists()
    n_sales = warehouse.read("fact_sales").count()
    n_rejected = spark.read.parquet(f"{tmp_path}/targets/rejects").count()
    assert n_sales + n_rejected == warehouse.read("raw_sales").count()
    daily_store_sales_df = spark.read.parquet(f"{tmp_path}/targets/days")
    assert daily_store_sales_df.groupBy().sum("n_sales").first()[0] == n_sales


def test_output_option_writes_parquet_instead_of_printing(
    spark, run, tmp_path, dataset
):
    assert (
        run(f"--output {tmp_path}/out report --name alarm_episodes --dataset {dataset}")
        == ""
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_rejected_load_exits_nonzero_and_logs_reason(run, tmp_path, warehouse, caplog):
    run(f"load --gold {tmp_path} --database {warehouse.database}", status=1)
    assert "fact_sales_csv is missing" in caplog.text
