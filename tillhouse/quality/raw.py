"""Data quality checks for raw lines. Each takes a DataFrame with object_key and line_text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    map_contains_key,
    struct,
    when,
)

from tillhouse.functions.batch_names import parse_batch_time, is_batch
from tillhouse.functions.dates import parse_date
from tillhouse.functions.json_lines import is_blank, parse_line, extract_complete_object
from tillhouse.functions.logic import any_of, is_false_or_null
from tillhouse.functions.money import from_cents, is_finite, nearest_cent, to_cents
from tillhouse.model import RAW_TYPES, SALE_FIELDS
from tillhouse.operators import cleaning
from tillhouse.operators.inference import infer_fields
from tillhouse.operators.parsing import evaluate_once, parse_sales
from tillhouse.operators.ranking import number_rows
from tillhouse.operators.versions import compare_with_previous_version
from tillhouse.sources.quarantine import Quarantine
from tillhouse.sources.scratch import materialize


def filter_batch_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines from batch files."""
    return lines.filter(is_batch(col("object_key")))


def _deduplicate_per_batch(lines: DataFrame) -> DataFrame:
    sales = parse_sales(filter_batch_lines(lines), keep=["object_key"])
    return cleaning.deduplicate(sales, within=["object_key"])


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the batch lines that cleaning drops, each with the first ``reason`` that applies.

    Requires a unique ``line_id``; among duplicates, the lowest ID is treated as the original.
    Deduplication uses an aggregation, so a heavily duplicated line cannot skew a single task.
    """
    lines = filter_batch_lines(lines).filter(~is_blank(col("line_text")))
    malformed_line_id = when(~col("is_object"), col("line_id")).alias("broken_line")
    validation_status = (
        when(col("broken_line").isNotNull(), "malformed")
        .when(~cleaning.has_ids(), "null_key")
        .when(is_false_or_null(cleaning.is_positive("quantity_sold")), "bad_quantity")
        .when(is_false_or_null(cleaning.is_positive("unit_price")), "bad_price")
        .otherwise("kept")
    )
    first_occurrences = (
        parse_sales(lines, keep=["line_id", "object_key", "is_object"])
        .groupBy("object_key", malformed_line_id, *SALE_FIELDS)
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", validation_status.alias("verdict"))
    )
    reason = coalesce("verdict", lit("duplicate"))
    return (
        lines.join(first_occurrences, "line_id", "left")
        .filter(reason != "kept")
        .select("line_id", "object_key", reason.alias("reason"), "line_text")
    )


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write `find_rejected_lines` output to a new `Quarantine` at ``path`` and return its rows."""
    table = Quarantine(lines.sparkSession, path)
    table.create(find_rejected_lines(lines))
    return table.read()


def compute_cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning rule, per batch."""
    has_keys = cleaning.has_ids()
    has_keys_and_quantity = has_keys & cleaning.is_positive("quantity_sold")
    is_valid = has_keys_and_quantity & cleaning.is_positive("unit_price")
    counts = (
        _deduplicate_per_batch(lines)
        .groupBy("object_key")
        .agg(
            F.sum("n_copies").alias("rows_read"),
            count("*").alias("rows_distinct"),
            count_if(has_keys).alias("rows_with_keys"),
            count_if(has_keys_and_quantity).alias("rows_with_quantity"),
            count_if(is_valid).alias("rows_kept"),
            count_if(is_valid & parse_date(col("date")).isNull()).alias("rows_undated"),
        )
    )
    all_batches = filter_batch_lines(lines.select("object_key").distinct())
    return all_batches.join(counts, "object_key", "left").fillna(0)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the JSON objects in which each raw field is absent, null, mistyped or valid."""
    # Reparse only the lines with a null field, to recover the field's raw value.
    has_null = any_of(col(name).isNull() for name in SALE_FIELDS)
    reparsed = when(has_null, parse_line(col("line_text"), "map<string, string>"))
    raw_fields = extract_complete_object(col("as_sent"))

    def classify_field(name: str) -> Column:
        state = (
            when(col(name).isNotNull(), "valid")
            .when(raw_fields[name].isNotNull(), "mistyped")
            .when(map_contains_key(raw_fields, name), "null")
            .otherwise("absent")
        )
        is_string = RAW_TYPES[name] == "string"
        return struct(
            lit(name).alias("field_name"),
            state.alias("state"),
            lit(col(name) if is_string else None).cast("string").alias("text"),
            lit(None if is_string else col(name)).cast("double").alias("number"),
        )

    def count_lines_in_state(state: str) -> Column:
        return F.sum(when(col("state") == state, col("count"))).alias(f"n_{state}")

    profile = (
        parse_sales(lines, keep=["line_text", "is_object"])
        .filter("is_object")
        .withColumn("as_sent", evaluate_once(reparsed))
        .select(inline(array(*map(classify_field, SALE_FIELDS))))
        .groupBy("field_name", "state", "text", "number")
        .count()
        .groupBy("field_name")
        .agg(
            *map(count_lines_in_state, ("absent", "null", "mistyped", "valid")),
            count_if(col("state") == "valid").alias("n_distinct"),
        )
    )
    field_names = lines.sparkSession.tvf.explode(lit(list(SALE_FIELDS))).toDF(
        "field_name"
    )
    return field_names.join(profile, "field_name", "left").fillna(0)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive batches."""
    fields = materialize(infer_fields(filter_batch_lines(lines), by=["object_key"]))
    batch_order = [parse_batch_time(col("object_key")), "object_key"]
    batches = number_rows(fields.select("object_key").distinct(), batch_order)
    old, new = col("old_value"), col("new_value")
    kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("retyped")
    )
    return (
        compare_with_previous_version(
            fields.dropna(subset="column_name"), batches, ["column_name"], "data_type"
        )
        .filter(~old.eqNullSafe(new))
        .select("object_key", "column_name", kind.alias("change_kind"), old, new)
        .withColumnsRenamed({"old_value": "old_type", "new_value": "new_type"})
    )


def audit_supplied_totals(lines: DataFrame) -> DataFrame:
    """Compare point-of-sale totals with the totals recomputed during cleaning, per store."""
    supplied = col("supplied")
    recomputed = col("total_amount")
    deduplicated = _deduplicate_per_batch(lines).withColumn(
        "supplied", nearest_cent(recomputed)
    )
    has_supplied_total = is_finite(supplied)
    difference = when(supplied != recomputed, to_cents(supplied) - to_cents(recomputed))
    return (
        cleaning.apply_cleaning_rules(deduplicated)
        .filter(is_finite(recomputed))
        .groupBy("store_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_false_or_null(has_supplied_total)).alias("n_missing"),
            count_if(has_supplied_total & (supplied < recomputed)).alias("n_under"),
            count_if(has_supplied_total & (supplied > recomputed)).alias("n_over"),
            from_cents(coalesce(F.sum(difference), lit(0))).alias("net_difference"),
        )
    )


def count_resent_records(lines: DataFrame) -> DataFrame:
    """Count each batch's distinct resent records, grouped by the batch they first appeared in."""
    key = col("object_key")
    # Rows are deduplicated per batch, so each window partition has at most one row per batch.
    record_window = Window.partitionBy(*SALE_FIELDS).orderBy(parse_batch_time(key), key)
    n_resent = col("n_resent")
    return (
        _deduplicate_per_batch(lines)
        .filter(col("transaction_id").isNotNull())
        .withColumn("origin_key", first(key).over(record_window))
        .groupBy("object_key", "origin_key")
        .agg(count("*").alias("n_resent"))
        .withColumn(
            "resent_share", n_resent / F.sum(n_resent).over(Window.partitionBy(key))
        )
        .filter(key != col("origin_key"))
    )
