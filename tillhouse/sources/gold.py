"""Read and write the gold layer: one directory of CSV files with headers per star schema table.

See `tillhouse.functions.csv_fields` for the CSV dialect. All values round-trip losslessly.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from tillhouse.functions.csv_fields import try_cast_strict, is_well_quoted
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.functions.json_lines import is_blank
from tillhouse.model import SALE_TYPES, STAR_TABLES, Table, to_ddl
from tillhouse.operators.parsing import split_records
from tillhouse.operators.star import Star
from tillhouse.session import run_concurrently
from tillhouse.sources import files

# Keep files small because other readers cannot split CSV files that may have multiline fields.
RECORDS_PER_FILE = 1_000_000

# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape character.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "unread_record",
    # The reader substitutes this sentinel for unquoted empty fields and parses it as null, keeping
    # "" distinct from null. It uses Unicode noncharacters to avoid colliding with real data.
    "nullValue": chr(0xFFFF) + chr(0xFDD0),
}


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as CSV, overwriting ``output_dir``."""
    df.write.options(**_WRITE_OPTIONS).csv(output_dir, mode="overwrite")


def write_star_schema(spark: SparkSession, star: Star, gold_dir: str) -> None:
    """Overwrite all four star schema tables in the gold layer."""

    def export_table(table: Table) -> None:
        export_csv(
            star[table.name].select(*table.columns),
            files.join(gold_dir, table.gold_folder),
        )

    run_concurrently(spark, export_table, STAR_TABLES)


class QuotingSummary(NamedTuple):
    """A table's quoting scan result: an invalid file, if any, and whether fields span lines."""

    misquoted_file: str | None = None
    has_line_breaks: bool = False


def _read_lines(
    spark: SparkSession, gold_dir: str, tables: Sequence[Table]
) -> DataFrame:
    """Read each line's ``value`` with its ``file``, ``block`` offset and increasing ``position``."""
    table_dirs = [
        files.escape_glob(files.join(gold_dir, table.gold_folder)) for table in tables
    ]
    lines_df = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(
        table_dirs
    )
    return lines_df.select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )


def _has_odd_quotes(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


@cache
def _quote_state_columns() -> tuple[Column, ...]:
    """Build per-line flags for quote state toggles, embedded line breaks and valid quoting.

    Quoting is validated for both starting states: outside and inside a quoted field.
    """
    line = _strip_trailing_cr(col("value"))
    toggles_state = _has_odd_quotes(line)

    def has_valid_quoting(opening_quote: str, ends_in_quotes: Column) -> Column:
        closing_quote = when(ends_in_quotes, '"').otherwise("")
        return is_well_quoted(concat(lit(opening_quote), line, closing_quote))

    return (
        toggles_state.cast("int").alias("flips"),
        (toggles_state | line.contains("\r")).alias("has_line_breaks"),
        (has_valid_quoting("", toggles_state) & ~is_blank(line)).alias("sound_outside"),
        has_valid_quoting('"', ~toggles_state).alias("sound_inside"),
    )


def check_file_quoting(
    spark: SparkSession, gold_dir: str, tables: Sequence[Table]
) -> DataFrame:
    """Validate CSV quoting in each file that contains a quote or a blank line.

    Returns one row per ``file``, with ``is_sound`` (valid quoting) and ``has_line_breaks``.

    Spark's CSV reader tolerates malformed quoting and may silently lose subsequent records.
    Whether a line starts inside a quoted field depends on all preceding quotes, so each file block
    is validated for both starting states. The quote parity of earlier blocks selects the result.
    """
    lines_df = _read_lines(spark, gold_dir, tables)
    candidates_df = lines_df.filter(col("value").contains('"') | is_blank(col("value")))
    toggles = col("flips")
    cumulative_toggles = col("flips_so_far")
    is_toggled = (cumulative_toggles - toggles) % 2 == 1
    valid_outside = col("sound_outside")
    valid_inside = col("sound_inside")
    valid_if_starts_outside = when(is_toggled, valid_inside).otherwise(valid_outside)
    valid_if_starts_inside = when(is_toggled, valid_outside).otherwise(valid_inside)
    has_line_breaks = bool_or("has_line_breaks").alias("has_line_breaks")

    block_window = Window.partitionBy("file", "block").orderBy("position")
    blocks_df = (
        candidates_df.select("file", "block", "position", *_quote_state_columns())
        .withColumn("flips_so_far", F.sum(toggles).over(block_window))
        .groupBy("file", "block")
        .agg(
            F.sum(toggles).alias("flips"),
            bool_and(valid_if_starts_outside).alias("sound_outside"),
            bool_and(valid_if_starts_inside).alias("sound_inside"),
            has_line_breaks,
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    is_valid = bool_and(valid_if_starts_outside) & (F.sum(toggles) % 2 == 0)
    by_file = blocks_df.withColumn(
        "flips_so_far", F.sum(toggles).over(file_window)
    ).groupBy("file")
    return by_file.agg(is_valid.alias("is_sound"), has_line_breaks)


def scan_quoting(
    spark: SparkSession, gold_dir: str, tables: Sequence[Table]
) -> dict[Table, QuotingSummary]:
    """Aggregate the results of `check_file_quoting` into one summary per table."""
    if not tables:
        return {}
    depth = files.FileSystem(spark, gold_dir).url(gold_dir).count("/") + 1
    by_table_dir = check_file_quoting(spark, gold_dir, tables).groupBy(
        split("file", "/")[depth]
    )
    misquoted_file = F.min(when(~col("is_sound"), col("file")))
    summary_df = by_table_dir.agg(misquoted_file, F.max("has_line_breaks"))
    quoting_by_dir = {
        table_dir: quoting for table_dir, *quoting in summary_df.collect()
    }
    return {
        table: QuotingSummary(*quoting_by_dir.get(table.gold_folder, ()))
        for table in tables
    }


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into one ``record_text`` per record, excluding headers.

    Requires valid quoting. Each block is processed independently and only needs the quote toggle
    count of preceding blocks. This lets multiple tasks read a file of any size in parallel, which
    Spark's CSV reader cannot do for multiline records.
    """
    block_window = Window.partitionBy("file", "block").orderBy("position")
    toggles = _has_odd_quotes(col("value")).cast("int")
    # Both consumers of toggles_df reuse one shuffle, so they see the same block boundaries.
    toggles_df = lines_df.repartition("file", "block").withColumn("flips", toggles)
    toggles_df = toggles_df.withColumn("so_far", F.sum("flips").over(block_window))
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = toggles_df.groupBy("file", "block").agg(F.max("so_far").alias("n"))
    blocks_df = blocks_df.withColumn("before", F.sum("n").over(file_window) - col("n"))

    cumulative_toggles = col("before") + col("so_far")
    is_fragment = (col("flips") == 1) | (cumulative_toggles % 2 == 1)
    tagged_df = (
        toggles_df.withColumn(
            "is_header", col("block") + row_number().over(block_window) == 1
        )
        .join(blocks_df, ["file", "block"])
        .withColumn("record_no", when(is_fragment, ceil(cumulative_toggles / 2)))
    )
    fragments = sort_array(collect_list(struct("block", "position", "value")))
    multiline_df = (
        tagged_df.filter("record_no IS NOT NULL")
        .groupBy("file", "record_no")
        .agg(array_join(fragments["value"], "\n"), F.max("is_header"))
        .toDF("file", "record_no", "value", "is_header")
    )
    records_df = (
        tagged_df.filter("record_no IS NULL")
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    record_text = _strip_trailing_cr(col("value")).alias("record_text")
    return records_df.filter("NOT is_header").select(record_text)


def needs_splitting(spark: SparkSession, gold_dir: str, table: Table) -> bool:
    """Return whether any of the table's files exceeds ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    table_dir = files.join(gold_dir, table.gold_folder)
    if files.FileSystem(spark, table_dir).size(table_dir) <= max_partition_bytes:
        return False
    files_df = spark.read.load(
        files.escape_glob(table_dir), "binaryFile", recursiveFileLookup="true"
    )
    return not files_df.filter(col("length") > max_partition_bytes).isEmpty()


def read_fields(
    spark: SparkSession,
    gold_dir: str,
    table: Table,
    quoting: QuotingSummary | None = None,
) -> DataFrame:
    """Read a table's CSV fields by position as string columns, with an ``is_malformed`` flag.

    Requires valid quoting. If ``quoting`` is provided, files are split across tasks. Otherwise each
    file is read by one task, which returns the same records and only reduces parallelism when
    `needs_splitting` is true.
    """
    if quoting and quoting.misquoted_file:
        raise ValueError(
            f"{quoting.misquoted_file} has broken quoting or an empty record"
        )
    if quoting and quoting.has_line_breaks:
        return split_records(
            _assemble_records(_read_lines(spark, gold_dir, [table])), table
        )
    schema = to_ddl(dict.fromkeys([*table.columns, "unread_record"], "string"))
    reader = spark.read.schema(schema).options(
        **_READ_OPTIONS, multiLine=quoting is None
    )
    records_df = reader.csv(files.escape_glob(files.join(gold_dir, table.gold_folder)))
    return records_df.select(
        *table.columns, col("unread_record").isNotNull().alias("is_malformed")
    )


@cache
def typed_columns(table: Table, date_formats: tuple[str, ...]) -> tuple[Column, ...]:
    """Build expressions that cast the string columns from `read_fields` to the table's types."""
    return tuple(
        try_cast_strict(col(name), SALE_TYPES[name], date_formats).alias(name)
        for name in table.columns
    )


def read_star(
    spark: SparkSession,
    gold_dir: str,
    tables: Sequence[Table] = STAR_TABLES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> Star:
    """Read the gold tables as typed DataFrames, keyed by table name."""
    tables_to_split = [
        table for table in tables if needs_splitting(spark, gold_dir, table)
    ]
    quoting_by_table = scan_quoting(spark, gold_dir, tables_to_split)
    return {
        table.name: read_fields(
            spark, gold_dir, table, quoting_by_table.get(table)
        ).select(*typed_columns(table, tuple(date_formats)))
        for table in tables
    }
