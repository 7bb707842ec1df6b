"""Forecast daily unit sales per store for the coming weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from tillhouse.mining.history import with_age
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28

# Exponential decay half-lives in days, for the chain-wide level and for each store's share.
LEVEL_HALF_LIFE = 28
SHARE_HALF_LIFE = 120

# Units added to each weekday as a uniform prior on the weekly seasonality.
WEEKDAY_PRIOR_UNITS = 100


def _decay_weight(half_life: int, age: Column) -> Column:
    return F.pow(0.5, age / half_life)


def _decayed_units(half_life: int) -> Column:
    return F.sum(col("units") * _decay_weight(half_life, col("age")))


def _daily_rate(half_life: int) -> Column:
    """Return an aggregate for the exponentially weighted mean of daily units.

    Covers every day since the first sale, including days without sales.
    """
    total_weight = (1 - _decay_weight(half_life, F.max("age") + 1)) / (
        1 - 0.5 ** (1 / half_life)
    )
    return _decayed_units(half_life) / total_weight


def _weekday_factor(history: DataFrame) -> Column:
    """Return the chain-wide seasonal factor for the weekday of ``date``. Factors average to 1."""
    units_by_weekday = dict(
        history.groupBy(F.weekday("date")).agg(F.sum("units")).collect()
    )
    units = [
        max(units_by_weekday.get(weekday, 0), 0) + WEEKDAY_PRIOR_UNITS
        for weekday in range(7)
    ]
    return lit([7 * n / sum(units) for n in units])[F.weekday("date")]


def forecast_units(
    sales: DataFrame, cutoff: date | None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast units per store and day after the cutoff, with actuals and a store-mean baseline.

    A single store's daily sales are too noisy to estimate seasonality or trend, so both come from
    the whole chain. The forecast is the store's long-run rate, times the ratio of the chain's
    recent rate to its long-run rate, times the weekday factor. It uses only sales up to the cutoff.
    """
    daily = sales.groupBy("store_id", "date").agg(F.sum("quantity_sold").alias("units"))
    daily = materialize(with_age(daily, cutoff))
    history = daily.filter(col("age") >= 0)
    weekday_factor = _weekday_factor(history)
    units_sold = col("units")
    deseasonalized = history.withColumns(
        {"sold": units_sold, "units": units_sold / weekday_factor}
    )

    trend_factor = try_divide(
        _daily_rate(LEVEL_HALF_LIFE), _daily_rate(SHARE_HALF_LIFE)
    )
    trend_factor = deseasonalized.select(coalesce(trend_factor, lit(1.0))).scalar()
    store_rates = deseasonalized.groupBy("store_id").agg(
        (F.sum("sold") / (F.max("age") + 1)).alias("baseline_units"),
        _daily_rate(SHARE_HALF_LIFE).alias("rate"),
    )
    forecast = col("rate") * trend_factor * weekday_factor
    return (
        store_rates.withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("date", date_add(lit(cutoff), "ahead"))
        .join(daily.filter(col("age") < 0), ["store_id", "date"], "left")
        .select(
            "store_id",
            "date",
            coalesce("units", lit(0)).alias("actual_units"),
            "baseline_units",
            F.round(greatest(forecast, lit(0.0)), 4).alias("forecast_units"),
        )
    )
