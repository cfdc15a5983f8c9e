"""Order-dependent calculations for groups too large for one task.

A window partitioned by day, or by a heavily quoted coin, sends the whole group to one task. These
operators instead range-partition on group *and* sort key, which splits even the largest group into
evenly sized partitions (slices). Each slice is processed independently, and state from preceding
slices comes from a summary with about one row per slice. The slices are checkpointed because their
boundaries are sampled and would change if the plan were recomputed.

Sort keys must be unique within a group.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from market_lake.sources.scratch import materialize
from market_lake.sources.tables import create_small_dataframe

SortKeys = Sequence[Column | str]

# Up to this rank limit, Spark applies a per-task top-N before the shuffle for a ranking window.
_PARTIAL_TOP_LIMIT = 1000


def range_partition_and_sort(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition by ``keys`` and sort within each partition."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def add_row_numbers(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. Requires low-cardinality group keys, such as days."""
    sliced = _materialize_slices(range_partition_and_sort(df, *group_keys, *sort_keys))
    join_keys = ["_slice", *group_keys]
    slice_stats = sliced.groupBy(join_keys).agg(F.count("*"), F.min("_place"))
    group_counts, offsets = Counter(), []
    for slice_id, *group, row_count, first_row_id in sorted(
        slice_stats.collect(), key=lambda row: row[0]
    ):
        offsets.append(
            (slice_id, *group, group_counts[tuple(group)] + 1 - first_row_id)
        )
        group_counts[tuple(group)] += row_count
    schema = slice_stats.select(join_keys).schema.add("_shift", "long")
    with_offsets = sliced.join(
        F.broadcast(create_small_dataframe(df.sparkSession, offsets, schema)), join_keys
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def add_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total of each amount. Requires low-cardinality group keys, such as days."""
    sliced = _materialize_slices(range_partition_and_sort(df, *group_keys, *sort_keys))
    slice_totals = sliced.groupBy(*group_keys, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = _preceding_slices_window(group_keys)
    preceding_totals = F.struct(
        *(
            F.coalesce(F.sum(n).over(preceding_window), F.lit(0)).alias(n)
            for n in amounts
        )
    )
    offsets = slice_totals.select(
        *group_keys, "_slice", preceding_totals.alias("_before")
    )
    running_window = _within_slice_window(group_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _repartition_by_slice(sliced)
        .join(F.broadcast(offsets), [*group_keys, "_slice"])
        .select(
            *df.columns,
            *(
                (F.col("_before")[name] + F.sum(amount).over(running_window)).alias(
                    name
                )
                for name, amount in amounts.items()
            ),
        )
    )


def add_previous_non_null(
    df: DataFrame,
    group_key: str,
    sort_keys: SortKeys,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of each row's group.

    This is equivalent to ``lag`` if every row has a value, and to an as-of join otherwise. It supports
    any number of groups, since only the group spanning a slice boundary needs a value carried forward.
    """
    sliced = _materialize_slices(range_partition_and_sort(df, group_key, *sort_keys))
    keyed_value = F.struct(F.col(group_key).alias("group"), value.alias("value"))
    last_values = sliced.groupBy("_slice").agg(
        F.max_by(keyed_value, F.when(value.isNotNull(), F.col("_place"))).alias("_tail")
    )
    carryover = last_values.select(
        "_slice",
        F.last("_tail", ignorenulls=True)
        .over(_preceding_slices_window([]))
        .alias("_carried"),
    )
    preceding_window = _within_slice_window([group_key]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_value = F.coalesce(
        F.last(value, ignorenulls=True).over(preceding_window),
        F.when(F.col("_carried.group") == F.col(group_key), F.col("_carried.value")),
    )
    with_carryover = _repartition_by_slice(sliced).join(
        F.broadcast(carryover), "_slice"
    )
    return with_carryover.select(*df.columns, previous_value.alias(output_column))


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Each task emits at most ``limit`` rows per group, so no task has to hold an entire group.
    """
    if limit > _PARTIAL_TOP_LIMIT:
        return add_row_numbers(df, group_keys, sort_keys, rank_column).filter(
            F.col(rank_column) <= limit
        )
    if not group_keys:
        df = df.orderBy(*sort_keys).limit(limit)
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys)),
    )
    return ranked.filter(F.col(rank_column) <= limit).withColumn(
        rank_column, F.col(rank_column).cast("long")
    )


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys
) -> DataFrame:
    """Return the row with the lowest sort key in each group, using map-side partial aggregation."""
    return _one_per_group(df, group_keys, sort_keys, F.min_by)


def last_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys
) -> DataFrame:
    """Return the row with the highest sort key in each group, using map-side partial aggregation."""
    return _one_per_group(df, group_keys, sort_keys, F.max_by)


def _one_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(column for column in df.columns if column not in group_keys))
    aggregated = df.groupBy(*group_keys).agg(
        agg_func(payload, F.struct(*sort_keys)).alias("_row")
    )
    return aggregated.select(
        *(c if c in group_keys else f"_row.{c}" for c in df.columns)
    )


def _materialize_slices(ordered: DataFrame) -> DataFrame:
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_columns))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hashing would put several slices in one task."""
    return sliced.repartitionById(max(sliced.rdd.getNumPartitions(), 1), "_slice")


def _within_slice_window(group_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *group_keys).orderBy("_place")


def _preceding_slices_window(group_keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
