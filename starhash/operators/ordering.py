"""Scalable row numbers, percentile ranks and exact quantiles.

A plain window sorts each group in a single task, so it is used only when the row count is small.
Larger tables are range-partitioned and numbered in parallel. These operators scan their input
more than once, so pass them materialised DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.sources.storage import materialise

ONE_TASK_ROWS = 10_000

SortOrder = Sequence[Column | str]


def top(rows: DataFrame, order: SortOrder, count: int, rank: str) -> DataFrame:
    """Return the top ``count`` rows, ranked from 1. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order).limit(count)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")


def number_rows(
    rows: DataFrame, order: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not have ties."""
    numbered_df = _running_total(rows, order, F.lit(1), name, by, at_most=rows.count())
    return numbered_df.withColumn(name, F.col(name).cast("int"))


def range_boundaries(rows: DataFrame, column: str, parts: int) -> list:
    """Return the inclusive upper bounds that split a unique column into ``parts`` equal ranges.

    The last range has no upper bound.
    """
    row_count = rows.count()
    positions = {math.ceil(row_count * part / parts) for part in range(1, parts)} - {
        row_count
    }
    numbered_df = _running_total(
        rows, [column], F.lit(1), "_position", (), at_most=row_count
    )
    boundaries_df = numbered_df.filter(F.col("_position").isin(positions))
    return sorted(row[column] for row in boundaries_df.collect())


def percentile_ranks(
    rows: DataFrame, ranks: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a percentile rank for each entry of ``ranks`` (output name to non-null input column).

    A value's rank is its ascending position in the group, averaged over ties and divided by the
    group size. Large tables are ranked by their distinct values, so a heavily skewed value
    contributes only one row to the sort.
    """
    row_count = rows.count()
    if row_count <= ONE_TASK_ROWS:
        return rows.withColumns(
            {name: _window_rank(value, by) for name, value in ranks.items()}
        )
    lookup_df = _rank_distinct_values(rows, list(ranks.values()), by, row_count)
    ranked_df = rows
    for name, value in ranks.items():
        metric_df = lookup_df.filter(F.col("_metric") == value)
        metric_df = metric_df.select(
            *by, F.col("_value").alias(value), F.col("_rank").alias(name)
        )
        ranked_df = ranked_df.join(metric_df, [*by, value], "left")
    return ranked_df.select(*rows.columns, *ranks)


def quantile(rows: DataFrame, column: str, probability: Fraction) -> float | None:
    """Return the exact, linearly interpolated quantile of a non-null column, or None if empty."""
    row_count = rows.count()
    if row_count == 0:
        return None
    position = probability * (row_count - 1)
    counts_df = rows.groupBy(column).agg(F.count("*").alias("_ties"))
    counts_df = _running_total(
        counts_df, [column], F.col("_ties"), "_through", (), at_most=row_count
    )
    bounds = [
        F.min(F.when(F.col("_through") > index, F.col(column)))
        for index in (math.floor(position), math.ceil(position))
    ]
    low, high = counts_df.agg(*bounds).first()
    return low + float(position % 1) * (high - low)


def _window_rank(value: str, by: Sequence[str]) -> Column:
    window = Window.partitionBy(*by)
    min_rank = F.rank().over(window.orderBy(value))
    max_rank = F.count("*").over(window.orderBy(value))
    return (min_rank + max_rank) / 2 / F.count("*").over(window)


def _rank_distinct_values(
    rows: DataFrame, metrics: Sequence[str], by: Sequence[str], size: int
) -> DataFrame:
    keys = [*by, "_metric"]
    unpivoted_df = rows.unpivot(list(by), list(metrics), "_metric", "_value")
    counts_df = materialise(
        unpivoted_df.groupBy(*keys, "_value").agg(F.count("*").alias("_ties"))
    )
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("_ties").alias("_size"))
    cumulative_df = _running_total(
        counts_df, ["_value"], F.col("_ties"), "_through", keys, at_most=size
    )
    rank = (F.col("_through") - (F.col("_ties") - 1) / 2) / F.col("_size")
    return materialise(
        cumulative_df.join(sizes_df, keys).select(*keys, "_value", rank.alias("_rank"))
    )


def _running_total(
    rows: DataFrame,
    order: SortOrder,
    weight: Column,
    name: str,
    by: Sequence[str],
    at_most: int,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group. ``at_most`` is the maximum group size."""

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if at_most <= ONE_TASK_ROWS:
        return rows.withColumn(name, cumulative_sum(*by))

    # Range boundaries are sampled, so materialise to give both reads below the same partitions.
    partitioned_df = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialise(partitioned_df)
    cumulative_weight = F.sum("_weight").over(Window.partitionBy(*by).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(*by, "_range", (cumulative_weight - F.col("_weight")).alias("_offset"))
    )
    total = F.col("_offset") + cumulative_sum(*by, "_range")
    return partitioned_df.join(offsets_df, [*by, "_range"], "left").select(
        *rows.columns, total.alias(name)
    )
