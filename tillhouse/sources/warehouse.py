"""The warehouse: typed Parquet tables in a database of the session's catalog.

Overwriting a Parquet table in place truncates it first, so a failed write loses data. Instead,
each table has an active and a standby directory. New data is written to the standby directory,
and the table location is switched only after the write completes.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import STAR_TABLES, Table, quote_identifier
from tillhouse.operators.star import Star
from tillhouse.session import run_concurrently, is_local
from tillhouse.sources import files
from tillhouse.sources.scratch import new_scratch_path

# A counter incremented on each location switch, so a new catalog can find the active directory.
_GENERATION = "_generation"
_PENDING_APPEND_FILE = "_pending_append.json"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _uses_local_warehouse_on_cluster(spark: SparkSession) -> bool:
    """Return whether a cluster session uses Spark's default, driver-local warehouse directory."""
    default = f"file:{os.path.abspath('spark-warehouse')}"
    return (
        not is_local(spark)
        and spark.conf.get("spark.sql.warehouse.dir").rstrip("/") == default
    )


class Warehouse:
    """A database, created if missing at ``location`` or in the session's warehouse directory."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = ""
        if location:
            location_clause = f"LOCATION {quote_sql_string(files.FileSystem(spark, location).qualified(location))}"
        elif _uses_local_warehouse_on_cluster(
            spark
        ) and not spark.catalog.databaseExists(database):
            raise RuntimeError(f"give {database} a location that all executors share")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
        )
        self.root = spark.catalog.getDatabase(database).locationUri
        self._files = files.FileSystem(spark, self.root)

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def create(self, name: str, schema: str, location: str | None = None) -> None:
        """Create a table if it does not exist. An explicit ``location`` is read recursively."""
        options = ""
        if location is None:
            location = max(self._folders(name), key=self._generation)
            self._files.make_folder(location)
        else:
            location = files.FileSystem(self.spark, location).qualified(location)
            options = "OPTIONS (recursiveFileLookup 'true')"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({schema}) "
            f"USING parquet {options} LOCATION {quote_sql_string(location)}"
        )

    def create_tables(self, tables: Iterable[Table] = STAR_TABLES) -> None:
        """Create any missing tables, with VARCHAR length limits unless `lift_widths` was called.

        Existing data is preserved.
        """
        for table in tables:
            is_unlimited = self._files.exists(self._unlimited_marker(table))
            self.create(
                table.name, table.schema if is_unlimited else table.limited_schema
            )

    def lift_widths(self, table: Table) -> None:
        """Remove a table's VARCHAR length limits for this and future sessions, keeping its data."""
        self._files.write_text(self._unlimited_marker(table), "")
        self.create_tables([table])
        if self.widths(table.name):
            self._require_own_folder(table.name)
            self.spark.sql(f"DROP TABLE {self.full_name(table.name)}")
            self.create_tables([table])

    def widths(self, name: str) -> dict[str, int]:
        """Return the maximum length, in characters, of each VARCHAR column in a table."""
        fields = self.read(name).schema
        types = {
            field.name: field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
            for field in fields
        }
        return {
            column: int(dtype.strip("varchar()"))
            for column, dtype in types.items()
            if dtype
        }

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table."""
        return self.spark.table(self.full_name(name))

    def read_star(self) -> Star:
        """Read the four star schema tables, keyed by name."""
        return {table.name: self.read(table.name) for table in STAR_TABLES}

    def location(self, name: str) -> str:
        """Return a table's current storage location."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    @contextmanager
    def appending(self, name: str, source: str = "") -> Iterator[str]:
        """Yield a staging directory whose Parquet files are appended to the table on success.

        A manifest is written before any file moves, so `finish_append` can resume a partial commit.
        """
        self.finish_append(name)
        location = self.location(name)
        with ExitStack() as stack:
            staging_path = stack.enter_context(self._files.work_folder(location))
            try:
                yield staging_path
            except Exception:
                # No manifest has been written yet, so recovery will not need the staged files.
                stack.close()
                raise
            manifest = json.dumps({"draft": staging_path, "source": source})
            self._files.write_text(files.join(location, _PENDING_APPEND_FILE), manifest)
            self.finish_append(name)

    def finish_append(self, name: str) -> str | None:
        """Commit any pending or interrupted append and return its source."""
        location = self.location(name)
        if not (
            manifest_json := self._files.read_text(
                files.join(location, _PENDING_APPEND_FILE)
            )
        ):
            return None
        manifest = json.loads(manifest_json)
        try:
            self._files.move_parts(manifest["draft"], location)
        finally:
            self.spark.catalog.refreshTable(self.full_name(name))
        self._files.write_text(files.join(location, _PENDING_APPEND_FILE), "")
        return manifest["source"]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Call `finish_append` first if they are derived from it."""
        with self.appending(name) as staging_path:
            self._write_like(name, df, staging_path)

    @contextmanager
    def replacing(
        self, names: Sequence[str], on_replaced: Callable[[str], None] | None = None
    ) -> Iterator[list[str]]:
        """Yield each table's standby directory to overwrite, and make them active on success."""
        standby_dirs = list(map(self._spare, names))
        yield standby_dirs
        for name, path in zip(names, standby_dirs, strict=True):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} SET LOCATION {quote_sql_string(path)}"
            )
            generation = 1 + max(map(self._generation, self._folders(name)))
            self._files.write_text(files.join(path, _GENERATION), str(generation))
            if on_replaced:
                on_replaced(name)

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Replace the tables' data, switching locations in order once all writes have succeeded."""
        with self.replacing(list(table_dfs)) as standby_dirs:
            writes = zip(table_dfs, table_dfs.values(), standby_dirs, strict=True)
            run_concurrently(self.spark, lambda args: self._write_like(*args), writes)

    def forget_replaced_rows(self, name: str) -> None:
        """Purge the previous version of the table's data from its standby directory."""
        self._require_own_folder(name)
        self.read(name).limit(0).write.parquet(self._spare(name), mode="overwrite")

    def _folders(self, name: str) -> tuple[str, str]:
        return files.join(self.root, f"{name}.a"), files.join(self.root, f"{name}.b")

    def _spare(self, name: str) -> str:
        dir_a, dir_b = self._folders(name)
        is_a_active = self._files.absolute(self.location(name)) == self._files.absolute(
            dir_a
        )
        return dir_b if is_a_active else dir_a

    def _require_own_folder(self, name: str) -> None:
        managed_dirs = map(self._files.absolute, self._folders(name))
        if self._files.absolute(self.location(name)) not in managed_dirs:
            raise ValueError(
                f"{self.full_name(name)} lies outside the warehouse's own folders"
            )

    def _unlimited_marker(self, table: Table) -> str:
        return files.join(self.root, f"{table.name}.unlimited")

    def _generation(self, path: str) -> int:
        return int(self._files.read_text(files.join(path, _GENERATION)) or 0)

    def _write_like(self, name: str, df: DataFrame, path: str) -> None:
        """Write via a staging table so Spark enforces the target's types and VARCHAR lengths."""
        staging_table = self.full_name(f"{name}_{uuid.uuid4().hex}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.full_name(name)} LOCATION {quote_sql_string(path)}"
        )
        try:
            df.select(*self.spark.table(staging_table).columns).write.insertInto(
                staging_table, overwrite=True
            )
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the session's checkpoint directory."""
    return Warehouse(
        spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
    )
