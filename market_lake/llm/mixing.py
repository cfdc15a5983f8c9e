"""Mix sources to target weights by Poisson resampling.

A source's repetition rate is its target bytes divided by its actual bytes. Each of its documents is
repeated a Poisson-distributed number of times with that mean, so the mix matches the weights in
expectation. The random draw is a hash of the document, so reruns and task retries give the same mix.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_lake.llm.rows import (
    columns_by_name,
    lookup_join,
    shuffle_partitions,
    uniform,
)
from market_lake.llm.text import bind, text_or_empty
from market_lake.sources.scratch import store
from market_lake.sources.tables import create_small_dataframe

_COPIES_PER_RUN = 32
_ANNOTATION_COLUMNS = ("target_weight", "rate", "copy", "shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the row ``count``, ``bytes``, ``target_weight`` and repetition ``rate`` per ``source``.

    ``weights`` are relative shares of the output bytes. Unlisted sources get 0, and the share of a
    source with no documents is redistributed. By default, a source's weight is its bytes to the power
    ``exponent``: 1 keeps the natural mix and 0 weights all sources equally. The mix has ``epochs`` times
    the corpus's bytes. A document's size is its UTF-8 bytes plus 1, and null is a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    sources = docs.groupBy("source").agg(
        F.count("*").alias("count"),
        F.sum(F.octet_length(text_or_empty()) + 1).alias("bytes"),
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("bytes", F.lit(exponent)))
    else:
        schema = StructType().add("named", "string").add("weight", "double")
        weights_df = create_small_dataframe(
            docs.sparkSession, list(weights.items()), schema
        )
        sources = sources.join(
            F.broadcast(weights_df), F.col("source").eqNullSafe(F.col("named")), "left"
        )
    sources = store(sources.fillna({"weight": 0.0}), "sources")
    total_weight, total_bytes = sources.agg(F.sum("weight"), F.sum("bytes")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_bytes or 0) / F.col("bytes")
    return sources.select(
        "source", "count", "bytes", share.alias("target_weight"), rate.alias("rate")
    )


def mix(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = False
) -> DataFrame:
    """Replicate each row at its source's rate, and shuffle all copies into a global random order.

    ``annotate`` adds ``target_weight``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``, by which the
    result is globally sorted. Texts are never truncated; null or empty texts and null ids are sampled
    like any other. Rows with the same id and text each get the same number of copies. Sources without a
    rate, and empty input, produce no rows.
    """
    annotation_cols = _ANNOTATION_COLUMNS if annotate else ()
    # Alias the columns instead of packing a struct, whose fields Spark prunes wrongly across two explodes.
    input_cols = columns_by_name(docs, *annotation_cols)
    aliases = [f"given_{i}" for i in range(len(input_cols))]
    rows = docs.select(
        *(column.alias(name) for column, name in zip(input_cols.values(), aliases)),
        _source_key(),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text").alias("draw"),
    )
    with_rates = lookup_join(
        rows, rates.select(_source_key(), "target_weight", "rate"), "source_key"
    )
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(uniform(F.col("draw")), F.col("rate"))
    )
    runs = with_counts.withColumn(
        "first", F.explode(_range_array(F.lit(0), F.col("copies"), _COPIES_PER_RUN))
    )
    num_partitions = shuffle_partitions(docs.sparkSession)
    is_high_rate = F.col("rate") > _COPIES_PER_RUN
    if not rates.filter(is_high_rate).isEmpty():
        # Repartition to avoid skew: the few tasks reading a small source would write all of its copies.
        runs = runs.filter(~is_high_rate).union(
            runs.filter(is_high_rate).repartition(num_partitions, "draw", "first")
        )
    copy_indices = _range_array(
        F.col("first"), F.least("copies", F.col("first") + _COPIES_PER_RUN)
    )
    copies = runs.withColumn("copy", F.explode(copy_indices))
    keyed = copies.withColumn("shuffle_key", uniform(F.xxhash64("draw", "copy")))
    # The keys are uniform, so range partitioning needs no sampling pass over the corpus.
    partitioned = keyed.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    return (
        partitioned.sortWithinPartitions("shuffle_key")
        .select(*aliases, *annotation_cols)
        .toDF(*input_cols, *annotation_cols)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are computed in log space, since exp(-mean) underflows a double for means of 746 or more.
    """

    def make_state(count: Column, log_term: Column, mass: Column) -> Column:
        return F.struct(
            count.alias("count"), log_term.alias("log_term"), mass.alias("mass")
        )

    def search(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            log_term = acc["log_term"] + F.log(mean / count)
            next_state = make_state(count, log_term, acc["mass"] + F.exp(log_term))
            return F.when(acc["mass"] >= target, acc).otherwise(next_state)

        max_count = F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int")
        initial = make_state(F.lit(0), -mean, F.exp(-mean))
        return F.aggregate(
            F.sequence(F.lit(1), max_count), initial, step, lambda acc: acc["count"]
        )

    return bind(probability, search)


def _source_key() -> Column:
    """Build a fixed-width, null-safe join key from ``source``."""
    return F.coalesce(F.unhex(F.md5(F.col("source").cast("string"))), F.lit(b"")).alias(
        "source_key"
    )


def _range_array(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an array like Python's ``range``, or null if the range is empty."""
    return F.when(stop > start, F.sequence(start, stop - 1, F.lit(step)))
