"""Infer the schema of the landing files and register external tables over them.

Two tables share the same files. ``raw_sales`` has a typed column per field, with objects and
arrays as variants. The catalog is case-insensitive and limits the number of columns, so
``raw_sales_records`` exposes each line as a single variant in which every field can be queried.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model import SALE_FIELDS, to_ddl
from tillhouse.operators.inference import (
    detect_field_types,
    infer_fields,
    resolve_common_types,
)
from tillhouse.sources import files
from tillhouse.sources.raw import read_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, quote_sql_string

RAW_TABLE = "raw_sales"
RECORD_TABLE = "raw_sales_records"

MAX_TYPED_COLUMNS = 1_000
OBJECTS_PER_READ = 10_000

_TYPE_OVERRIDES = {"struct": "variant", "array": "variant"}


def _build_typed_schema(fields: DataFrame) -> str:
    """Build the typed table's DDL, prioritising sale fields, then fields from smaller objects."""
    name = col("column_name")
    ranked = fields.filter(name != "").orderBy(
        ~name.isin(*SALE_FIELDS), "n_fields", name
    )
    selected = {
        field.column_name.lower(): field
        for field in reversed(ranked.take(MAX_TYPED_COLUMNS))
    }
    return to_ddl(
        {
            name: _TYPE_OVERRIDES.get(dtype, dtype)
            for name, dtype, _ in sorted(selected.values())
        }
    )


def _register_raw_tables(
    spark: SparkSession, landing: str, database: str, fields: DataFrame
) -> None:
    warehouse = Warehouse(spark, database)
    location = quote_sql_string(
        files.escape_glob(files.FileSystem(spark, landing).qualified(landing))
    )

    def replace_external_table(name: str, schema: str, options: str = "") -> None:
        table = warehouse.full_name(name)
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} holds data of its own, which replacing it would delete"
                )
            spark.sql(f"DROP TABLE {table}")
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING json "
            f"OPTIONS (recursiveFileLookup 'true'{options}) LOCATION {location}"
        )

    if schema := _build_typed_schema(fields):
        replace_external_table(RAW_TABLE, schema)
    replace_external_table(
        RECORD_TABLE, "record variant", ", singleVariantColumn 'record'"
    )


def discover_schema(spark: SparkSession, landing: str, database: str) -> DataFrame:
    """Register the raw tables and return the column_name and data_type of every inferred field.

    Scans all landing data. Rerunning replaces the table schemas.
    """
    fields = materialize(
        infer_fields(read_lines(spark, landing)).dropna(subset="column_name")
    )
    _register_raw_tables(spark, landing, database, fields)
    return fields.select("column_name", "data_type")


def update_schema(
    objects: DataFrame, landing: str, database: str, state_path: str
) -> None:
    """Incrementally update the raw table schemas, reading only new or modified objects.

    ``state_path`` tracks the processed objects and the field types detected so far. Types only
    widen, and fields are retained after their files are deleted. Objects are read in bounded batches.
    """
    spark = objects.sparkSession
    storage = files.FileSystem(spark, state_path)
    types_path = files.join(state_path, "kinds")
    processed_path = files.join(state_path, "objects")

    def read_state(path: str, schema: str) -> DataFrame:
        storage.make_folder(path)
        return spark.read.schema(schema).parquet(files.escape_glob(path))

    processed = read_state(processed_path, objects.schema.toDDL())
    unprocessed = objects.join(processed, objects.columns, "left_anti")
    unprocessed_keys = (row.object_key for row in unprocessed.toLocalIterator())
    has_new_objects = False
    for keys in batched(unprocessed_keys, OBJECTS_PER_READ):
        detect_field_types(read_lines(spark, landing, keys)).write.parquet(
            types_path, mode="append"
        )
        has_new_objects = True
    field_types = read_state(
        types_path, "column_name string, kind string, n_fields int"
    )
    _register_raw_tables(spark, landing, database, resolve_common_types(field_types))
    if has_new_objects:
        unprocessed.write.parquet(processed_path, mode="append")
