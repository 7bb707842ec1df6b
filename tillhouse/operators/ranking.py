"""Ordering, ranking and quantiles without sorting a whole table or skewed group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, split, when

from tillhouse.sources.scratch import materialize


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the standard tie-break ordering: ascending, strings by code point, nulls last."""
    return [col(name).asc_nulls_last() for name in columns]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("place")


class RunningTotals(NamedTuple):
    rows: DataFrame
    totals: dict[str, int]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> RunningTotals:
    """Add a global cumulative sum, including the current row, for each integer weight.

    Rows are range-partitioned and summed in parallel, with each partition offset by the total of
    the preceding ones. Only the per-partition totals are collected to the driver. Range boundaries
    are sampled, so the partitioned rows are materialised first to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    partition_totals = partitioned.groupBy("range").agg(*sums)
    totals_by_id = {row["range"]: row for row in partition_totals.collect()}
    types = dict(partition_totals.dtypes)
    partition_ids = range(max(totals_by_id, default=0) + 1)

    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, weight in weights.items():
        subtotals = (
            int(totals_by_id[i][name] or 0) if i in totals_by_id else 0
            for i in partition_ids
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        offset_array = split(lit(",".join(map(str, offsets))), ",").cast(
            f"array<{types[name]}>"
        )
        columns[name] = offset_array[col("range")] + F.sum(weight).over(window)
    return RunningTotals(partitioned.withColumns(columns).drop("range"), totals)


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global row number, starting at 1, as ``place``."""
    return compute_running_totals(df, order_by, {"place": lit(1)}).rows


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Add exact quantiles to a histogram that has ``n_rows`` per group and value.

    Each quantile is the smallest value whose cumulative count reaches the given fraction of the
    group's rows. Nulls are ignored. The window spans only a group's distinct values, not the
    underlying rows.
    """
    weight = when(col(value_col).isNotNull(), col("n_rows"))
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "n_so_far": F.sum(weight).over(running_window),
            "n_in_all": F.sum(weight).over(full_window),
        }
    )

    def compute_quantile(fraction: Fraction) -> Column:
        reached = (
            col("n_so_far") * fraction.denominator
            >= col("n_in_all") * fraction.numerator
        )
        return F.min(when(reached, col(value_col))).over(full_window)

    quantiles = {
        name: compute_quantile(fraction) for name, fraction in fractions.items()
    }
    return cumulative_counts.withColumns(quantiles).drop("n_so_far", "n_in_all")
