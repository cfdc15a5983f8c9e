"""Skew-aware join of every word or byte in a corpus to a lookup table that grows with the corpus.

A fixed number of the most frequent keys covers nearly all occurrences and includes every hot key.
These keys are broadcast and looked up map-side, so only the rare keys need a shuffle join. The result
does not depend on the cutoff between frequent and rare.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.operators.joins import salted_join
from market_lake.sources.scratch import store

MAX_FREQUENT_KEYS = 2**19
# Longer words are never broadcast or cached, so a limit on word count also bounds the size in bytes.
SHORT_WORD_BYTES = 48


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    bucket = F.floor(F.log2("count") * 8)
    histogram = counts.groupBy(bucket.alias("level")).agg(F.count("*")).collect()
    for bucket_id, row_count in sorted(histogram, reverse=True):
        limit -= row_count
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def add_rare_values(
    partial_sums: DataFrame, lookup_values: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the values of the keys in each row's ``rare`` array to that row's partial sums.

    ``lookup_values`` takes the distinct rare keys (``key``, ``count``) and adds one value column for
    each column of ``partial_sums`` to be incremented.
    """
    partial_sums = store(
        partial_sums.withColumn("place", F.monotonically_increasing_id()),
        "partial_sums",
    )
    occurrences = partial_sums.select("place", F.explode("rare").alias("key"))
    rare_values = store(
        lookup_values(occurrences.groupBy("key").count()), "rare_values"
    )
    value_cols = [name for name in rare_values.columns if name not in ("key", "count")]
    sums = F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("added")
    rare_sums = (
        salted_join(occurrences, rare_values, "key", "place").groupBy("place").agg(sums)
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("added")[name], F.lit(0))
        for name in value_cols
    }
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "place", "left")
        .withColumns(totals)
        .drop("place", "added")
    )
