import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from market_lake.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, data_folder, get_query_plan, collect_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "map")


@pytest.fixture
def corpus(spark):
    text = F.concat(
        F.col("id").cast("string"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int"))
    )
    return spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))


def imbalance(assigned_df, num_shards: int) -> float:
    shard_sizes = dict(collect_rows(assigned_df.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(num_shards))
    return max(shard_sizes.values()) / min(shard_sizes.values()) - 1


def test_query_returns_balanced_shards_with_contiguous_positions_and_colocated_duplicates(
    spark,
):
    text_by_id = dict(
        collect_rows(
            queries.read_documents(spark, data_folder("sf0.01")).select(
                "doc_id", "text"
            )
        )
    )
    result_df = queries.balanced_shards(spark, data_folder("sf0.01"))
    rows = result_df.collect()
    assert imbalance(result_df, 8) < 0.01 and "Python" not in get_query_plan(result_df)
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in text_by_id.items()
    }
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert len({(text_by_id[row.doc_id], row.shard) for row in rows}) == len(
        set(text_by_id.values())
    )


def test_rebalance_moves_few_slots_and_retains_previous_versions(spark, corpus, folder):
    initial_map = sharding.create_slot_map(corpus, folder, 8)
    scaled_up_map = sharding.rebalance(corpus, folder, 9)
    scaled_down_map = sharding.rebalance(corpus, folder, 3)

    move_targets = [
        new
        for old, new in zip(initial_map.shard_of_slot, scaled_up_map.shard_of_slot)
        if old != new
    ]
    assert len(move_targets) < 1.3 * sharding.NUM_SLOTS / 9 and move_targets.count(
        8
    ) > 0.85 * len(move_targets)
    assert all(
        old == new
        for old, new in zip(scaled_up_map.shard_of_slot, scaled_down_map.shard_of_slot)
        if old < 3
    )
    assert imbalance(sharding.assign_shards(corpus, scaled_up_map), 9) < 0.01
    assert imbalance(sharding.assign_shards(corpus, scaled_down_map), 3) < 0.01
    assert [
        sharding.read_slot_map(spark, folder, version) for version in (1, 2, None)
    ] == [initial_map, scaled_up_map, scaled_down_map]
    with pytest.raises(LookupError):
        sharding.read_slot_map(spark, folder, 4)
    with pytest.raises(AnalysisException):
        sharding.create_slot_map(corpus, folder, 8)


def test_hot_key_does_not_skew_shard_sizes(corpus, folder):
    skewed_df = corpus.withColumn(
        "text", F.when(F.col("doc_id") % 3 == 0, "copy " * 20).otherwise(F.col("text"))
    )
    slot_map = sharding.create_slot_map(skewed_df, folder, 8)
    assert (
        len(slot_map.spread) == 1
        and imbalance(sharding.assign_shards(skewed_df, slot_map), 8) < 0.01
    )


def test_all_edge_case_rows_are_assigned_and_written(spark, folder, tmp_path):
    assigned_df = sharding.assign_shards(
        make_edge_case_documents(spark),
        sharding.create_slot_map(make_edge_case_documents(spark), folder, 4),
    )
    index_df = sharding.build_shard_index(assigned_df)
    expected = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(index_df.select("doc_id", "size"), expected)
    assert index_df.select("shard", "position").dropna().distinct().count() == len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(index_df, "size", "shard", "position")

    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text", "shard"),
        assigned_df.select("doc_id", "text", "shard"),
    )


def test_empty_input_produces_uniform_slot_map(spark, folder):
    slot_map = sharding.create_slot_map(make_documents(spark, []), folder, 8)
    assert set(Counter(slot_map.shard_of_slot).values()) == {sharding.NUM_SLOTS // 8}
    assert (
        sharding.build_shard_index(
            sharding.assign_shards(make_documents(spark, []), slot_map)
        ).collect()
        == []
    )
