"""Data-dependent join strategies: size-based broadcasting and skew handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.schemas import STRING
from market_lake.sources.scratch import materialize

_MAX_BROADCAST_BYTES = 32 * 2**20
_ROWS_PER_SALT = 200_000
_MAX_HOT_KEYS = 10_000


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a flat-schema DataFrame and broadcast it if its estimated size is within ``max_bytes``.

    Spark cannot predict that a filter or aggregate of a large table is small, and by the time
    adaptive execution detects it, the other side has been shuffled. A DataFrame over the limit falls
    back to a regular shuffle join.
    """
    df = materialize(df)
    string_columns = (field.name for field in df.schema if field.dataType == STRING)
    fixed_width = F.lit(8 * (len(df.columns) + 1)).cast("long")
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns),
        fixed_width,
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def prepare_for_skew_join(aggregated: DataFrame, key: str = "crypto_key") -> DataFrame:
    """Repartition a per-key aggregate before joining it to a table that may be skewed on that key.

    Adaptive execution splits a skewed partition only if neither side is computed in the join stage.
    An extra shuffle of the small aggregate ensures this. It partitions by a hash of the key because
    round-robin partitioning could misplace rows whose sums differ slightly when a task is retried.
    """
    return aggregated.repartition(F.xxhash64(key))


def chunked_join(
    left: DataFrame, right: DataFrame, key: str, chunk_by: str, chunk_rows: int
) -> DataFrame:
    """Perform a many-to-many inner join, splitting hot keys into chunks.

    Adaptive execution detects skew from input size, so it misses row explosion. A hot key's left rows
    are hashed into chunks by ``chunk_by``, and its right rows are replicated for each chunk.
    """
    chunk_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / chunk_rows).alias("_chunks")
    )
    hot_keys = broadcast_if_small(chunk_counts.filter(F.col("_chunks") > 1))
    num_chunks = F.coalesce("_chunks", F.lit(1))
    left = left.join(hot_keys, key, "left").withColumn(
        "_chunk", F.pmod(F.xxhash64(chunk_by), num_chunks)
    )
    right = right.join(hot_keys, key, "left").withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    return (
        left.drop("_chunks").join(right.drop("_chunks"), [key, "_chunk"]).drop("_chunk")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join ``df`` to ``groups``, which has one row per key with its ``count`` in ``df``.

    Hot keys are salted by ``salt_by``, which must vary within a group, and their ``groups`` rows are
    replicated for every salt. Only the capped list of hot keys is broadcast; any group beyond the cap
    holds less than 1/10,000 of the rows. ``groups`` is read twice, so it should be materialized.
    """
    hot_keys = F.broadcast(
        groups.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .groupBy(F.xxhash64(key).alias("_key_hash"))
        .agg(F.ceil(F.max("count") / rows_per_salt).alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, F.xxhash64(key) == F.col("_key_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    replicated_groups = add_salt(
        groups.drop("count"), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    return salted.join(replicated_groups, [key, "_salt"], how).drop("_salt")


def with_group_summary(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key`` but without one task per group.

    Large groups are salted as in ``salted_join``. Rows with a null key are dropped.
    """
    groups = materialize(df.groupBy(key).agg(F.count("*").alias("count"), *aggregates))
    return salted_join(df, groups, key, salt_by, rows_per_salt=rows_per_salt)
