"""Data quality queries over a dataset's raw, silver, gold and warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import facts, gold, raw, silver
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_repartitioned, read_star_tables, read_table


def _read_raw_lines(spark: SparkSession, dataset: str) -> DataFrame:
    return read_repartitioned(spark, dataset, "raw_lines", "line_id")


def raw_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Write rejected raw lines and their reasons to a quarantine table and return its rows."""
    return raw.quarantine(
        _read_raw_lines(spark, dataset), new_scratch_path(spark, "quarantine")
    )


def cleaning_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule, per batch."""
    return raw.compute_cleaning_funnel(_read_raw_lines(spark, dataset))


def raw_field_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Count how often each schema field is absent, null or of the wrong type."""
    return raw.profile_fields(_read_raw_lines(spark, dataset))


def schema_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive batches."""
    return raw.detect_schema_drift(_read_raw_lines(spark, dataset))


def supplied_total_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare point-of-sale totals with quantity times price, per store."""
    return raw.audit_supplied_totals(_read_raw_lines(spark, dataset))


def resent_batch_overlap(spark: SparkSession, dataset: str) -> DataFrame:
    """Count records resent from an earlier batch, which cleaning does not deduplicate."""
    return raw.count_resent_records(_read_raw_lines(spark, dataset))


def constraint_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Count violations of the warehouse's type, length and key constraints per gold export."""
    return gold.count_export_violations(read_table(spark, dataset, "gold_records"))


def auto_date_parse(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile the date strings in the gold fact files, showing which the load cannot parse."""
    return gold.profile_date_formats(read_table(spark, dataset, "gold_records"))


def gold_export_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """Count dimension rows added, removed and changed between consecutive exports."""
    return gold.count_export_changes(read_table(spark, dataset, "gold_records"))


def silver_width_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Find silver ingestion days with strings too long to load into the warehouse."""
    return silver.count_length_violations(read_table(spark, dataset, "silver_sales"))


def dimension_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find dimension keys with conflicting attribute values."""
    return silver.find_conflicting_attributes(
        read_table(spark, dataset, "silver_sales")
    )


def silver_fact_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the silver sales and revenue missing from the fact table, per ingestion day."""
    fact_sales = read_table(spark, dataset, "fact_sales")
    return silver.reconcile(read_table(spark, dataset, "silver_sales"), fact_sales)


def late_arrival_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarise the lag in days between sale and ingestion, per store."""
    return silver.compute_arrival_lags(read_table(spark, dataset, "silver_sales"))


def transaction_id_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find repeated transaction IDs and classify them as exact copies, collisions or both."""
    return facts.find_duplicate_transaction_ids(
        read_table(spark, dataset, "fact_sales")
    )


def orphan_fact_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return fact table foreign keys with no dimension row, and the revenue affected."""
    return facts.find_orphan_keys(read_star_tables(spark, dataset))


def price_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find sales whose price passed cleaning but is far from the product's median."""
    return facts.find_price_outliers(read_table(spark, dataset, "fact_sales"))
