"""Compare generic operators with window-function and Python reference implementations on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.operators import ordering
from market_lake.operators.components import connected_components
from market_lake.operators.joins import (
    broadcast_if_small,
    chunked_join,
    with_group_summary,
)
from market_lake.operators.percentiles import exact_percentiles
from market_lake.schemas import DOUBLE, LONG
from market_lake.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        (
            n,
            5 if n % 4 else rng.randrange(12),
            float(rng.choice([0, 0, rng.randrange(-9, 99)])),
        )
        for n in rng.sample(range(5000), 1500)
    ]
    return create_small_dataframe(
        spark, records, schemas.columns(id=LONG, key=LONG, value=DOUBLE)
    ).repartition(7)


def test_hot_key_is_distributed_across_partitions(rows):
    partition_sizes_df = (
        ordering.range_partition_and_sort(rows, "key", "value", "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 0.35 * rows.count()


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(rows, groups):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    assert_same_rows(
        ordering.add_row_numbers(rows, groups, order_by, "n"),
        rows.select("*", F.row_number().over(window)),
    )
    assert_same_rows(
        ordering.add_running_totals(rows, groups, order_by, {"total": F.col("value")}),
        rows.select("*", F.sum("value").over(window)),
    )


@pytest.mark.parametrize("rarity", [1, 7, 900])
def test_previous_non_null_crosses_partitions_but_not_groups(rows, rarity):
    value = F.when(F.col("id") % rarity == 1 % rarity, F.col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordering.add_previous_non_null(rows, "key", ["id"], value, "found"),
        rows.select("*", F.last(value, ignorenulls=True).over(preceding_window)),
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
@pytest.mark.parametrize("limit", [3, 1050])
def test_top_per_group_matches_row_number_filter(rows, groups, limit):
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy("value", "id"))
    assert_same_rows(
        ordering.top_per_group(rows, groups, ["value", "id"], limit, "place"),
        rows.withColumn("place", row_number).filter(F.col("place") <= limit),
    )


@pytest.mark.parametrize(
    "spread", ["value", "1 + id / 1e9", "-value * 1e-300", "exp(id / 10) * value"]
)
def test_percentiles_match_numpy(rows, spread):
    rows = rows.withColumn("value", F.expr(spread))
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    records = collect_rows(rows)
    expected = [
        (
            key,
            *np.quantile(
                [v for _, k, v in records if k == key], list(quantiles.values())
            ).tolist(),
        )
        for key in range(12)
    ]
    assert_same_rows(exact_percentiles(rows, "key", "value", quantiles), expected)


def test_salted_group_summary_matches_window_aggregate(rows):
    salted_df = with_group_summary(
        rows, "key", "id", F.sum("value").alias("total"), rows_per_salt=50
    )
    assert_same_rows(
        salted_df.select("id", "total"),
        rows.select("id", F.sum("value").over(Window.partitionBy("key"))),
    )


@pytest.mark.parametrize(("text_length", "fits"), [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, text_length, fits
):
    input_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
    result_df = broadcast_if_small(input_df, max_bytes=50_000)
    assert ("strategy=broadcast" in get_query_plan(result_df, "extended")) == fits
    assert result_df.count() == 100


def test_chunked_join_matches_inner_join(rows):
    left_df = rows.select("key", "id")
    right_df = rows.filter("value > 90").select("key", "value")
    assert_same_rows(
        chunked_join(left_df, right_df, "key", "id", chunk_rows=40),
        left_df.join(right_df, "key"),
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(5)
    chain_nodes = rng.sample(range(150), 150)
    random_graph_nodes = range(1000, 1200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((777, neighbour) for neighbour in range(700, 800)),
        (9999, 9999),
    ]
    edges += [
        (rng.choice(random_graph_nodes), rng.choice(random_graph_nodes))
        for _ in range(140)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_small_dataframe(
        spark, edges, schemas.columns(node=LONG, parent=LONG)
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)
