"""Row-level helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_lake.llm.text import long_array
from market_lake.operators.joins import broadcast_if_small, salted_join
from market_lake.sources.scratch import store

BROADCAST_ROWS = 500_000

# Ratio of rows sampled to rows requested, before the sample is trimmed to size.
_OVERSAMPLING_FACTOR = 1.25


def columns_by_name(docs: DataFrame, *exclude: str) -> dict[str, Column]:
    """Map exact names to columns, escaping dots and backticks and skipping those in ``exclude``."""
    names = (name for name in docs.columns if name.lower() not in exclude)
    return {name: F.col("`" + name.replace("`", "``") + "`") for name in names}


def pack_row(docs: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*columns_by_name(docs, *exclude).values()).alias("row")


def document_key() -> Column:
    """Build a join key that distinguishes documents even if ids are duplicated or null."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.xxhash64(F.isnull("doc_id"), "text").alias("content"),
    )


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialised lookup table with one fixed-width row per key. ``df`` may be skewed.

    The lookup table is counted first. A small one is broadcast; a large one uses a shuffle join with
    its hot keys salted.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, "left")
    lookup_with_counts = store(
        lookup_df.join(df.groupBy(key).count(), key, "left"), "counted"
    )
    return salted_join(df, lookup_with_counts, key, F.spark_partition_id(), "left")


def first_row_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Unpack the ``row`` with the smallest ``doc_id`` in each group, ordering null ids last.

    Ties are broken by a hash of the row. Each task emits one row per group, regardless of group size.
    """
    sort_key = F.struct(
        F.isnull("row.doc_id"), "row.doc_id", F.xxhash64(F.col("row").cast("string"))
    )
    return (
        df.groupBy(group_col)
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def id_range_bucket(docs: DataFrame, num_buckets: int) -> Column:
    """Assign each row to one of ``num_buckets`` ascending ``doc_id`` ranges with similar row counts.

    The bounds are computed from the id column alone and embedded as literals, so a retried task
    partitions its rows the same way. Null ids go to bucket 0.
    """
    if num_buckets == 1:
        return F.lit(0)
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    bounds = long_array(
        [int(b) for b in docs.approxQuantile("doc_id", quantiles, 0.05 / num_buckets)]
    )

    def advance(bucket: Column, step: Column) -> Column:
        reached_bound = F.get(bounds, bucket + step - 1) <= F.col("doc_id")
        return F.when(reached_bound, bucket + step).otherwise(bucket)

    binary_search_steps = F.lit(
        [2**power for power in reversed(range(num_buckets.bit_length()))]
    )
    return F.aggregate(binary_search_steps, F.lit(0), advance)


def sample_texts(labelled: DataFrame, size: int, per_label: bool = False) -> DataFrame:
    """Sample at most ``size`` distinct texts, overall or per label, as ``text``, ``label`` and ``draw``.

    The texts with the smallest hashes are selected, so the sample does not depend on partitioning and
    duplicate texts count once. Duplicates with conflicting labels get the largest label.
    """
    hashed = labelled.select(
        "text",
        "label",
        uniform(F.xxhash64("text")).alias("draw"),
        (F.xxhash64("label") if per_label else F.isnull("text").cast("long")).alias(
            "stratum"
        ),
    ).filter(F.isnotnull("text"))
    strata = hashed.groupBy("stratum").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    candidates = store(
        hashed.join(broadcast_if_small(strata), "stratum")
        .filter(F.col("draw") * F.col("texts") <= _OVERSAMPLING_FACTOR * size + 50)
        .groupBy("stratum", "draw", "text")
        .agg(F.max("label").alias("label")),
        "sample",
    )
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    selected = candidates.select("stratum", "draw", row_number.alias("place")).filter(
        F.col("place") <= size
    )
    thresholds = selected.groupBy("stratum").agg(F.max("draw").alias("last_draw"))
    sample = candidates.join(broadcast_if_small(thresholds), "stratum").filter(
        "draw <= last_draw"
    )
    return sample.select("text", "label", "draw")
