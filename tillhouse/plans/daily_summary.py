"""Sales totals by sale date and store, updated incrementally one ingestion day at a time.

Each group stores the delta from its latest ingestion day alongside its totals. When that day is
merged again, possibly after later runs have appended to it, the previous delta is retracted first.
Merges are therefore idempotent and never need to read earlier silver partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_date, max_by, when

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import CENTS_TYPE
from tillhouse.model import INGESTION_DAY_COLUMNS
from tillhouse.operators.measures import MEASURES, summarise, sum_measures, with_revenue
from tillhouse.sources.partitioned import Partition, PartitionedTable
from tillhouse.sources.silver import Silver, day_of

_SCHEMA = (
    f"date date, store_id string, n_sales bigint, units bigint, cents {CENTS_TYPE}, last_day date, "
    f"last_n_sales bigint, last_units bigint, last_cents {CENTS_TYPE}, sale_month string"
)
_GROUP_KEYS = ("sale_month", "date", "store_id")
_LAST_DAY_MEASURES = {f"last_{name}": name for name in MEASURES}


def _compute_daily_deltas(silver: DataFrame) -> DataFrame:
    """Compute the delta that each ingestion day adds to each group."""
    per_day = summarise(
        silver, "date", "store_id", make_date(*INGESTION_DAY_COLUMNS).alias("last_day")
    )
    delta_cols = {delta: col(total) for delta, total in _LAST_DAY_MEASURES.items()}
    return per_day.withColumns({**delta_cols, "sale_month": month_label(col("date"))})


def _compute_retractions(stored: DataFrame) -> DataFrame:
    """Return negated deltas that retract each row's latest ingestion day."""
    return stored.withColumns(
        {
            name: -col(delta)
            for delta, total in _LAST_DAY_MEASURES.items()
            for name in (total, delta)
        }
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    per_day = deltas.groupBy(*_GROUP_KEYS, "last_day").agg(
        *sum_measures(), *(F.sum(delta).alias(delta) for delta in _LAST_DAY_MEASURES)
    )
    group_totals = per_day.groupBy(*_GROUP_KEYS).agg(
        *sum_measures(),
        F.max("last_day").alias("last_day"),
        *(max_by(delta, "last_day").alias(delta) for delta in _LAST_DAY_MEASURES),
    )
    return group_totals.filter(col("n_sales") > 0)


class DailySummary:
    """Daily sales summary table stored at ``path``, partitioned by sale month."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = PartitionedTable(spark, path, _SCHEMA, ["sale_month"])

    def rebuild(self, silver: DataFrame) -> None:
        """Fully rebuild the summary from the given silver rows."""
        self._folder.rewrite(
            self._folder.partitions(), _aggregate_deltas(_compute_daily_deltas(silver))
        )

    def fold(self, silver: Silver, partition: Partition | None = None) -> None:
        """Merge one ingestion day, by default the latest. Days must be merged chronologically."""
        partition = partition or silver.newest_partition()
        day = day_of(partition)
        latest_day = self._latest_day()
        if latest_day is not None and day < latest_day:
            raise ValueError(
                f"cannot fold in {day} after {latest_day}; rebuild the summary instead"
            )

        deltas = _compute_daily_deltas(silver.read([partition]))
        if day == latest_day:
            previously_merged = self._folder.read().filter(col("last_day") == day)
            deltas = deltas.unionByName(_compute_retractions(previously_merged))
        self._folder.merge(
            deltas, lambda old, new: _aggregate_deltas(old.unionByName(new))
        )

    def catch_up(self, silver: Silver) -> None:
        """Reprocess the last merged day, which may have new rows, then merge every later day."""
        if (latest_day := self._latest_day()) is None:
            self.rebuild(silver.read_all())
            return
        for partition in sorted(silver.partitions(), key=day_of):
            if day_of(partition) >= latest_day:
                self.fold(silver, partition)

    def read(self) -> DataFrame:
        """Read the summary, with ``action`` showing how the latest ingestion day changed each group."""
        stored = self._folder.read()
        latest_day = stored.select(F.max("last_day")).scalar()
        action = (
            when(
                (col("last_day") < latest_day) | (col("last_n_sales") == 0), "unchanged"
            )
            .when(col("last_n_sales") == col("n_sales"), "inserted")
            .otherwise("updated")
        )
        return with_revenue(
            stored.select("date", "store_id", *MEASURES, action.alias("action"))
        )

    def _latest_day(self) -> date | None:
        self._folder.finish_rewrite()
        return self._folder.read().select(F.max("last_day")).first()[0]
