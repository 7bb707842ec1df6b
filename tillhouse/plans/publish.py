"""Publish silver sales to the gold layer as a star schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.model import FACT_SALES
from tillhouse.operators.cleaning import cast_to_schema
from tillhouse.operators.measures import control_totals
from tillhouse.operators.star import newest_dimension, split_star
from tillhouse.sources.gold import write_star_schema
from tillhouse.sources.silver import Silver

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Control totals for the rows read from silver."""

    rows_read: int
    revenue: float


def publish_newest_day(
    spark: SparkSession, silver_path: str, gold_path: str
) -> PublishResult:
    """Overwrite the four gold tables with a star schema built from silver's latest partition."""
    tables = dict(
        split_star(cast_to_schema(Silver(spark, silver_path).read_newest_day()))
    )
    observation = Observation()
    tables[FACT_SALES.name] = tables[FACT_SALES.name].observe(
        observation, *control_totals()
    )
    write_star_schema(spark, tables, gold_path)

    result = PublishResult(observation.get["n_rows"], observation.get["revenue"])
    log.info("rows read: %d", result.rows_read)
    return result


def publish_history(silver: DataFrame, gold_path: str) -> None:
    """Overwrite the four gold tables with all sales and the latest attributes per dimension key."""
    write_star_schema(
        silver.sparkSession, split_star(silver, newest_dimension), gold_path
    )
