"""Exact percentiles for groups of any size."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake.operators.ordering import add_running_totals
from market_lake.sources.scratch import materialize

# Bins are about 1% wide, so the bin count is bounded by the range of a double.
_BINS_PER_DOUBLING = 64
_BIN_COLUMNS = ["_sign", "_scale"]


def exact_percentiles(
    df: DataFrame, group_key: str, value_column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each fraction p's percentile per group, interpolating at (n - 1) * p and ignoring nulls.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This function uses a
    histogram to find the few bins containing the target positions, then sorts only their values across
    as many tasks as needed. Requires a low-cardinality group key, such as the day.
    """
    scale = F.coalesce(
        F.floor(F.log2(F.abs(value_column)) * _BINS_PER_DOUBLING), F.lit(0)
    )
    binned = df.filter(F.col(value_column).isNotNull()).select(
        group_key,
        value_column,
        F.signum(value_column).alias("_sign"),
        scale.alias("_scale"),
    )
    target_bins = materialize(
        _find_percentile_bins(binned, group_key, value_column, fractions.values())
    )
    value_counts = (
        binned.join(F.broadcast(target_bins), [group_key, *_BIN_COLUMNS])
        .groupBy(group_key, "size", "below_bin", value_column)
        .agg(F.count("*").alias("copies"))
    )
    ranked = add_running_totals(
        value_counts,
        [group_key, "below_bin"],
        [value_column],
        {"within_bin": F.col("copies")},
    )
    cumulative_count = F.col("below_bin") + F.col("within_bin")

    def get_value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (cumulative_count - F.col("copies") <= index)
                & (index < cumulative_count),
                F.col(value_column),
            )
        )

    def compute_percentile(fraction: float) -> Column:
        position = _percentile_position(fraction)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(group_key).agg(
        *(compute_percentile(p).alias(name) for name, p in fractions.items())
    )


def _percentile_position(fraction: float) -> Column:
    return (F.col("size") - 1) * fraction


def _find_percentile_bins(
    binned: DataFrame, group_key: str, value_column: str, fractions: Iterable[float]
) -> DataFrame:
    """Return at most two bins per group and fraction, with the group size and the row count below each."""
    group_window = Window.partitionBy(group_key)
    start = F.col("below_bin")
    end = F.col("below_bin") + F.col("in_bin")
    contains_position = (
        (start <= F.ceil(_percentile_position(p)))
        & (F.floor(_percentile_position(p)) < end)
        for p in fractions
    )
    return (
        binned.groupBy(group_key, *_BIN_COLUMNS)
        .agg(F.count("*").alias("in_bin"), F.min(value_column).alias("lowest"))
        .withColumn("size", F.sum("in_bin").over(group_window))
        .withColumn(
            "below_bin",
            F.sum("in_bin").over(group_window.orderBy("lowest")) - F.col("in_bin"),
        )
        .filter(reduce(operator.or_, contains_position))
    )
