"""Recover quarantined sales that were rejected only because of numeric formatting."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    rint,
    when,
    xxhash64,
)

from tillhouse.functions.batch_names import parse_batch_time
from tillhouse.functions.json_lines import parse_line, extract_complete_object
from tillhouse.model import SALE_FIELDS
from tillhouse.operators import cleaning
from tillhouse.operators.joins import union_all, is_broadcastable
from tillhouse.operators.parsing import evaluate_once, parse_sales
from tillhouse.sources.quarantine import Quarantine
from tillhouse.sources.raw import read_batches
from tillhouse.sources.scratch import materialize
from tillhouse.sources.silver import Silver

_PLAIN_NUMBER = r"\A[0-9]+(?:\.[0-9]+)?\z"


def _parse_number(name: str) -> Column:
    """Parse a field as a JSON number, falling back to an unsigned integer or decimal string."""
    text = extract_complete_object(col("as_text"))[name]
    parsed_text = when(text.rlike(_PLAIN_NUMBER), text.cast("double"))
    return coalesce(extract_complete_object(col("as_numbers"))[name], parsed_text)


def repair_sales(lines: DataFrame) -> DataFrame:
    """Return line_id, object_key and raw fields for lines that are valid sales only after repair.

    Quoted quantities and prices are cast to numbers, and whole quantities such as 2.0 to integers.
    """
    line = col("line_text")
    quantity = _parse_number("quantity_sold")
    as_text = parse_line(line, "struct<quantity_sold string, unit_price string>")
    as_numbers = parse_line(line, "struct<quantity_sold double, unit_price double>")
    integer_quantity = when(quantity == rint(quantity), quantity.try_cast("int"))
    repaired = (
        parse_sales(lines, keep=["line_id", "object_key", "line_text"])
        .filter("quantity_sold IS NULL OR unit_price IS NULL")
        .withColumn("as_text", evaluate_once(as_text))
        .withColumn("as_numbers", evaluate_once(as_numbers))
        .withColumn("quantity_sold", coalesce("quantity_sold", integer_quantity))
        .withColumn("unit_price", coalesce("unit_price", _parse_number("unit_price")))
        .select("line_id", "object_key", *SALE_FIELDS)
    )
    return cleaning.drop_non_positive(cleaning.drop_null_ids(repaired))


def _get_pending_sales(quarantined: DataFrame, released: DataFrame | None) -> DataFrame:
    """Repair quarantined sales, dropping duplicates of earlier quarantined or released lines."""
    repaired = repair_sales(quarantined).withColumn("waiting_id", col("line_id"))
    if released is not None:
        repaired = union_all([repaired, repair_sales(released)])
    is_pending = (F.min("waiting_id") == F.min("line_id")) & bool_and(
        isnotnull("line_id")
    )
    return (
        repaired.groupBy("object_key", *SALE_FIELDS)
        .agg(F.min("line_id").alias("line_id"), is_pending.alias("is_waiting"))
        .filter("is_waiting")
        .select("line_id", "object_key", *SALE_FIELDS)
    )


def _find_duplicate_candidates(
    landed: DataFrame, pending: DataFrame, batch_keys: list[str]
) -> DataFrame:
    """Return the landed sales in ``batch_keys`` that may duplicate a pending sale.

    Spark pushes the batch filter down to the file listing, so other batches are not read. The hash
    semi-join is used only if it can be broadcast, since a shuffle would cost more than it saves.
    """
    landed = landed.filter(col("object_key").isin(batch_keys))
    sale_hash = xxhash64("object_key", *SALE_FIELDS)
    hashes = pending.select(sale_hash.alias("sale_hash"))
    if not is_broadcastable(hashes):
        return landed
    return landed.join(hashes, sale_hash == col("sale_hash"), "left_semi")


def find_recoverable_sales(
    quarantined: DataFrame, landed: DataFrame, released: DataFrame | None = None
) -> DataFrame:
    """Return cleaned `repair_sales` rows that do not duplicate a landed or earlier repaired sale.

    ``released`` holds lines already released from quarantine and is used only for deduplication.
    Duplicates are matched on all raw fields within a batch. Silver cannot be used for this because
    it does not retain the source total or the original date string.
    """
    observation = Observation()
    batch_keys = collect_set("object_key").alias("batches")
    pending = materialize(
        _get_pending_sales(quarantined, released).observe(observation, batch_keys)
    )
    combined = union_all(
        [
            pending,
            _find_duplicate_candidates(landed, pending, observation.get["batches"]),
        ]
    )
    deduplicated = combined.groupBy("object_key", *SALE_FIELDS).agg(
        F.min("line_id").alias("line_id"), bool_or(isnull("line_id")).alias("was_kept")
    )
    new_sales = deduplicated.filter(~col("was_kept")).select(
        "line_id", "object_key", *SALE_FIELDS
    )
    return cleaning.apply_cleaning_rules(new_sales)


def replay_quarantine(
    spark: SparkSession, landing: str, quarantine_path: str, silver_path: str
) -> DataFrame:
    """Move the sales found by `find_recoverable_sales` from quarantine to silver and return them.

    Each row takes its ingestion time from the batch name and stores its line ID in
    ``recovered_line``. The quarantine tracks released lines so that later replays can still detect
    their duplicates. Replays are idempotent, including after an interruption.
    """
    quarantine = Quarantine(spark, quarantine_path)
    silver = Silver(spark, silver_path)
    quarantine.finish_rewrite()
    silver.finish_rewrite()
    landed = read_batches(spark, landing)
    sales = find_recoverable_sales(
        quarantine.read(), landed, quarantine.released.read()
    )
    recovered = materialize(sales)

    df = cleaning.add_ingestion_columns(recovered, parse_batch_time(col("object_key")))
    df = df.withColumnRenamed("line_id", "recovered_line")
    if partitions := silver.partitions_of(df):
        silver.append(
            df.join(
                silver.read(partitions), ["object_key", "recovered_line"], "left_anti"
            )
        )
        quarantine.release(recovered)
    return recovered
