"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame functions.

Each record's text is hashed to one of a few thousand slots, which co-locates duplicates. A small slot
map assigns each slot to a shard. Rebalancing updates the map and saves it as a new version; only the
records in reassigned slots change shard, and old versions remain readable.

A record's size is the UTF-8 byte length of its full text plus 1 for a separator; null text is treated
as empty. A skewed slot that would fill over half a shard (e.g. a huge group of duplicates) is marked
``spread``: its records are rehashed, salted with their ids. Null ids are hashed like any other, and
duplicate rows are all kept, in one shard. Empty input yields a map with slots split evenly over shards.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.llm.rows import pack_row
from market_lake.llm.text import bind, long_array, text_or_empty
from market_lake.operators.ordering import add_row_numbers
from market_lake.sources.scratch import store

NUM_SLOTS = 4096
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    version: int
    shard_of_slot: tuple[int, ...]
    spread: frozenset[int]


def create_slot_map(
    docs: DataFrame, folder: str, num_shards: int, num_slots: int = NUM_SLOTS
) -> SlotMap:
    """Assign slots to shards by byte size and save the map as version 1 in a new ``folder``."""
    empty_map = SlotMap(0, (_UNASSIGNED,) * num_slots, frozenset())
    return _save_slot_map(
        docs.sparkSession,
        folder,
        _update_slot_map(empty_map, docs, num_shards),
        "errorifexists",
    )


def rebalance(docs: DataFrame, folder: str, num_shards: int) -> SlotMap:
    """Save the next map version for changed data or a new shard count. Not safe for concurrent writers."""
    spark = docs.sparkSession
    return _save_slot_map(
        spark,
        folder,
        _update_slot_map(read_slot_map(spark, folder), docs, num_shards),
        "append",
    )


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap:
    """Read a saved slot map, defaulting to the latest version."""
    versions_df = spark.read.schema(
        "slot int, shard int, spread boolean, version int"
    ).parquet(folder)
    version = version or versions_df.agg(F.max("version")).first()[0]
    slot_rows = sorted(versions_df.filter(F.col("version") == version).collect())
    if not slot_rows:
        raise LookupError(f"{folder} holds no slot map of version {version}")
    salted_slots = frozenset(row.slot for row in slot_rows if row.spread)
    return SlotMap(version, tuple(row.shard for row in slot_rows), salted_slots)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` without a shuffle."""
    slot = _virtual_slot(len(slot_map.shard_of_slot), slot_map.spread)
    shard = F.get(long_array(slot_map.shard_of_slot), F.col("virtual_slot")).cast("int")
    return docs.withColumns(
        {"size": _document_size(), "virtual_slot": slot}
    ).withColumn("shard", shard)


def build_shard_index(assigned_df: DataFrame) -> DataFrame:
    """Return the assigned rows without text, adding a contiguous 0-based ``position`` within each shard."""
    order_cols = ["virtual_slot", "doc_id", "size"]
    entries_df = store(
        assigned_df.select(
            pack_row(assigned_df, "text", "position"), "shard", *order_cols
        ),
        "index",
    )
    numbered_df = add_row_numbers(entries_df, ["shard"], order_cols, "number")
    return numbered_df.select("row.*", (F.col("number") - 1).alias("position"))


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write one ``shard=N`` partition per shard. Large shards are split across tasks and files."""
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + 1


def _virtual_slot(num_slots: int, salted_slots: frozenset[int]) -> Column:
    def hash_to_slot(text_hash: Column) -> Column:
        base_slot = F.pmod(text_hash, F.lit(num_slots))
        rehashed_slot = F.pmod(
            F.xxhash64(text_hash, F.col("doc_id").cast("long")), F.lit(num_slots)
        )
        return (
            F.when(base_slot.isin(sorted(salted_slots)), rehashed_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    return bind(F.xxhash64(text_or_empty()), hash_to_slot)


def _bytes_per_slot(
    docs: DataFrame, num_slots: int, salted_slots: frozenset[int]
) -> list[int]:
    sizes_df = docs.select(
        _virtual_slot(num_slots, salted_slots).alias("slot"),
        _document_size().alias("size"),
    )
    bytes_by_slot = dict(sizes_df.groupBy("slot").agg(F.sum("size")).collect())
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]


def _update_slot_map(old_map: SlotMap, docs: DataFrame, num_shards: int) -> SlotMap:
    num_slots = len(old_map.shard_of_slot)
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"shards must be between 1 and the {num_slots} slots")
    sizes = _bytes_per_slot(docs, num_slots, old_map.spread)
    skew_threshold = sum(sizes) / num_shards / 2
    salted_slots = old_map.spread | {
        slot for slot, size in enumerate(sizes) if size > skew_threshold
    }
    if salted_slots != old_map.spread:
        sizes = _bytes_per_slot(docs, num_slots, salted_slots)
    # Add one byte per slot so that empty slots are also distributed evenly for future records.
    weights = [size + 1 for size in sizes]
    return SlotMap(
        old_map.version + 1,
        _balance_slots(old_map.shard_of_slot, weights, num_shards),
        salted_slots,
    )


def _balance_slots(
    shard_of_slot: Sequence[int], weights: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Free excess slots from overloaded shards; assign free slots, largest first, to the least-loaded shard."""
    loads = [0] * num_shards
    for shard, weight in zip(shard_of_slot, weights):
        if 0 <= shard < num_shards:
            loads[shard] += weight
    target_load = sum(weights) / num_shards
    free_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if not 0 <= shard < num_shards:
            free_slots.append(slot)
        elif loads[shard] - weights[slot] >= target_load:
            loads[shard] -= weights[slot]
            free_slots.append(slot)

    assignments = list(shard_of_slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(free_slots, key=lambda slot: -weights[slot]):
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], assignments[slot]))
    return tuple(assignments)


def _save_slot_map(
    spark: SparkSession, folder: str, slot_map: SlotMap, mode: str
) -> SlotMap:
    """Write the slot map as a single file so that each version appears atomically."""
    slot = F.col("id").cast("int")
    slots_df = spark.range(0, len(slot_map.shard_of_slot), numPartitions=1).select(
        slot.alias("slot"),
        F.get(long_array(slot_map.shard_of_slot), slot).cast("int").alias("shard"),
        slot.isin(sorted(slot_map.spread)).alias("spread"),
        F.lit(slot_map.version).alias("version"),
    )
    slots_df.write.mode(mode).partitionBy("version").parquet(folder)
    return slot_map
