"""A copy of the fact table partitioned by month for date-range reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.model import FACT_SALES
from tillhouse.sources.partitioned import PartitionedTable


class MonthlyFacts:
    """Sales partitioned by ``sale_month``: yyyy-MM, or ``unknown`` when the date is null."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FACT_SALES.schema}, sale_month string"
        self._folder = PartitionedTable(spark, path, schema, ["sale_month"])

    def store(self, sales: DataFrame) -> None:
        """Overwrite the table. Large partitions are split across write tasks according to size."""
        self._folder.overwrite(sales.withColumn("sale_month", month_label(col("date"))))

    def read(self, *months: str) -> DataFrame:
        """Read only the partitions for the given months, or all partitions if none are given."""
        return self._folder.read([(month,) for month in months] or None)

    def contents(self) -> DataFrame:
        """Return n_rows, first_date, last_date, units and revenue for each month."""
        return (
            self.read()
            .groupBy("sale_month")
            .agg(
                count("*").alias("n_rows"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.sum("quantity_sold").alias("units"),
                from_cents(sum_cents(col("total_amount"))).alias("revenue"),
            )
        )
