"""Load gold into the warehouse, validating first so that a bad export cannot cause data loss.

An export is read twice: as lines to validate quoting, and as records to cast, validate and stage
alongside the live data. Primary keys are then checked on the staged data.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct

from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.model import FACT_SALES, STAR_TABLES, Table
from tillhouse.operators.constraints import count_duplicate_keys, fault_counts
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.gold import (
    QuotingSummary,
    needs_splitting,
    read_fields,
    scan_quoting,
    typed_columns,
)
from tillhouse.sources.warehouse import Warehouse


class LoadRefused(Exception):
    """Raised when incoming rows fail validation. The warehouse tables are left unchanged."""

    def __init__(self, source: str, reasons: Sequence[str]):
        super().__init__(f"refused to load {source}: {'; '.join(reasons)}")
        self.reasons = list(reasons)


def _find_quoting_errors(quoting: Mapping[Table, QuotingSummary]) -> list[str]:
    misquoted_files = (
        (table.name, summary.misquoted_file) for table, summary in quoting.items()
    )
    return [
        f"malformed files in {name}, such as {file}"
        for name, file in misquoted_files
        if file
    ]


def _write_typed(
    fields: DataFrame, table: Table, output_path: str, date_formats: Sequence[str]
) -> list[str]:
    """Cast records to the table schema, write them, and return any constraint violations."""
    observation = Observation()
    typed = struct(*typed_columns(table, tuple(date_formats)))
    df = (
        fields.withColumn("typed", typed)
        .observe(observation, *fault_counts(table))
        .select("typed.*")
    )
    df.write.parquet(output_path, mode="overwrite")
    violations = dict(observation.get)
    if table.key and not violations[f"malformed in {table.name}.*"]:
        staged = fields.sparkSession.read.schema(table.schema).parquet(
            files.escape_glob(output_path)
        )
        violations[f"duplicate_key in {table.name}.{table.key}"] = count_duplicate_keys(
            staged, table
        )
    return [
        f"{violation}: {n_records}"
        for violation, n_records in violations.items()
        if n_records
    ]


def _write_staging_tables(
    spark: SparkSession,
    gold_path: str,
    staging_paths: Mapping[Table, str],
    date_formats: Sequence[str],
) -> None:
    """Write each table to its staging path, raising `LoadRefused` if any check fails."""
    storage = files.FileSystem(spark, gold_path)
    folders = [table.gold_folder for table in staging_paths]
    if missing := [
        name for name in folders if not storage.exists(files.join(gold_path, name))
    ]:
        raise LoadRefused(gold_path, [f"{name} is missing" for name in missing])

    # Quoting must be scanned before files can be split. Other tables are scanned during the writes.
    large_tables = [
        table for table in staging_paths if needs_splitting(spark, gold_path, table)
    ]
    quoting = scan_quoting(spark, gold_path, large_tables)
    if errors := _find_quoting_errors(quoting):
        raise LoadRefused(gold_path, errors)

    def scan_small_tables() -> list[str]:
        return _find_quoting_errors(
            scan_quoting(
                spark, gold_path, [t for t in staging_paths if t not in large_tables]
            )
        )

    def stage_table(table: Table) -> list[str]:
        fields = read_fields(spark, gold_path, table, quoting.get(table))
        return _write_typed(fields, table, staging_paths[table], date_formats)

    steps = [
        scan_small_tables,
        *(partial(stage_table, table) for table in staging_paths),
    ]
    if errors := sorted(chain(*run_concurrently(spark, lambda step: step(), steps))):
        raise LoadRefused(gold_path, errors)


def replace_tables(
    spark: SparkSession,
    gold_path: str,
    database: str,
    tables: Sequence[Table] = STAR_TABLES,
    date_formats: Sequence[str] = DATE_FORMATS,
    on_loaded: Callable[[str], None] | None = None,
) -> None:
    """Fully refresh the given tables (by default the whole star schema) from their gold exports.

    ``on_loaded`` is called with each table's name as soon as its new rows are visible.
    """
    warehouse = Warehouse(spark, database)
    warehouse.create_tables(tables)
    with warehouse.replacing(
        [table.name for table in tables], on_loaded
    ) as staging_paths:
        _write_staging_tables(
            spark,
            gold_path,
            dict(zip(tables, staging_paths, strict=True)),
            date_formats,
        )


def append_facts(
    spark: SparkSession,
    gold_path: str,
    database: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> None:
    """Append all records in the gold fact export to the fact table.

    If an earlier append of the same files was interrupted, this call only completes it.
    """
    warehouse = Warehouse(spark, database)
    warehouse.create_tables([FACT_SALES])
    source_version = files.FileSystem(spark, gold_path).version(
        files.join(gold_path, FACT_SALES.gold_folder)
    )
    if warehouse.finish_append(FACT_SALES.name) != source_version:
        with warehouse.appending(FACT_SALES.name, source_version) as staging_path:
            _write_staging_tables(
                spark, gold_path, {FACT_SALES: staging_path}, date_formats
            )
