"""Find highly correlated coins with locality-sensitive hashing (LSH), without comparing all pairs.

Correlation is the cosine similarity of mean-centred series, and two series at a small angle fall on
the same side of most random hyperplanes (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Series that match on a whole band of hyperplanes become candidate pairs. Each
candidate is then verified exactly, so false negatives are possible but false positives are not.

Coins are listed at different times, and correlation uses only their shared days. Series are therefore
hashed over overlapping periods as well as the full history, so that any span of ``min_days`` shared by
two coins almost fully contains at least one period.

A single outlier on a day missing from the other series could still change a vector's direction. A
series with outliers is therefore also hashed with its largest outlier removed and with all of them
removed. All variants use the same hyperplanes, so any variant of one coin can collide with any variant
of another.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.functions.statistics import correlation
from market_lake.operators.joins import chunked_join, salted_join
from market_lake.operators.series import build_change_series, get_loaded_date_keys
from market_lake.sources.scratch import materialize

# Probability that a pair at the threshold collides in at least one band in a given period.
_RECALL_PER_PERIOD = 0.95
# Unrelated coins still follow the overall market, so they match on more than half of the hyperplanes.
_BASELINE_COLLISION_PROBABILITY = 0.65
_FALSE_POSITIVES_PER_BUCKET = 20
_FINGERPRINT_WORDS = 4
# Outlier threshold in median absolute deviations, about three standard deviations.
_LARGE_MOVE = 4.5
_BUCKET_CHUNK = 500
_PROJECTIONS_PER_BATCH = 2**23


def find_correlated_pairs(
    facts: DataFrame, min_days: int = 60, min_correlation: float = 0.9, seed: int = 7
) -> DataFrame:
    """Find key pairs whose daily changes reach ``min_correlation`` over ``min_days`` or more shared days."""
    if min_days < 3 or not 0.5 <= min_correlation < 1:
        raise ValueError("min_days must be at least 3, and min_correlation in [0.5, 1)")
    date_keys = get_loaded_date_keys(facts)
    eligible = materialize(_eligible_series(facts, date_keys, min_days))
    # Deduplicate identical series before the search, then expand the results back to all keys.
    copy_count = F.count("*").alias("copies")
    series = materialize(
        eligible.groupBy("series").agg(F.first("changes").alias("changes"), copy_count)
    )
    bits, bands = _choose_lsh_params(series.count(), min_correlation)
    hashed = series.select("series", "changes").mapInArrow(
        _make_lsh_hasher(_build_periods(len(date_keys), min_days), bits, bands, seed),
        "series binary, period int, fingerprint array<long>, bands array<long>",
    )
    self_pairs = series.filter(F.col("copies") > 1).select("series", "series")
    hashed = materialize(hashed.withColumn("hashing", F.monotonically_increasing_id()))
    candidates = _find_candidate_pairs(hashed, min_correlation).union(self_pairs)
    matches = _compute_pair_correlations(candidates, series).filter(
        (F.col("shared_days") >= min_days) & (F.col("correlation") >= min_correlation)
    )
    keys = eligible.select("series", "crypto_key")
    with_left_key = materialize(matches.join(keys.toDF("a", "one"), "a"))
    return (
        chunked_join(with_left_key, keys.toDF("b", "other"), "b", "one", _BUCKET_CHUNK)
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("key_a"),
            F.greatest("one", "other").alias("key_b"),
            "shared_days",
            "correlation",
        )
    )


def _eligible_series(
    facts: DataFrame, date_keys: list[int], min_days: int
) -> DataFrame:
    """Return keys with non-constant ``changes`` on enough days, and their digest as ``series``."""
    return (
        build_change_series(facts, date_keys, gap_value=None)
        .filter(F.array_size(F.array_compact("changes")) >= min_days)
        .filter(F.array_min("changes") < F.array_max("changes"))
        .withColumn("series", F.unhex(F.md5(F.to_json("changes"))))
    )


def _collision_probability(cosine: float) -> float:
    """Return the probability that two series fall on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _choose_lsh_params(series_count: int, min_correlation: float) -> tuple[int, int]:
    """Choose bits per band to limit bucket size, then the number of bands to meet the target recall."""
    target_buckets = max(series_count / _FALSE_POSITIVES_PER_BUCKET, 2)
    bits = math.ceil(math.log(target_buckets, 1 / _BASELINE_COLLISION_PROBABILITY))
    bands = math.log(
        1 - _RECALL_PER_PERIOD, 1 - _collision_probability(min_correlation) ** bits
    )
    return bits, math.ceil(bands)


def _build_periods(days: int, min_days: int) -> list[tuple[int, int, int]]:
    """Return (start, exclusive end, minimum trading days) for each period."""
    max_start = max(days - min_days, 0)
    steps = math.ceil(max_start / (min_days / 4))
    starts = (
        sorted({max_start * step // steps for step in range(steps + 1)})
        if steps
        else []
    )
    return [
        (0, days, min_days),
        *((start, start + min_days, min_days // 2) for start in starts),
    ]


def _make_lsh_hasher(
    periods: list[tuple[int, int, int]], bits: int, bands: int, seed: int
):
    """Build a ``mapInArrow`` function emitting bands and fingerprints per series and active period."""
    fingerprint_bits = 64 * _FINGERPRINT_WORDS
    plane_count = fingerprint_bits + bands * bits
    chunk_size = max(_PROJECTIONS_PER_BATCH // plane_count, 1)

    def hash_series(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def to_list_array(matrix):
            offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), matrix.ravel()
            )

        def compute_hashes(changes, planes):
            centred = np.nan_to_num(changes - np.nanmean(changes, 1, keepdims=True))
            fingerprint, band_bits = np.hsplit(centred @ planes > 0, [fingerprint_bits])
            return {
                "fingerprint": to_list_array(
                    np.packbits(fingerprint, 1).view(np.int64)
                ),
                "bands": to_list_array(
                    band_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits))
                ),
            }

        def generate_variants(changes):
            """Yield (row mask, changes) with no outliers removed, then the largest, then all."""
            deviation = np.abs(changes - np.nanmedian(changes, 1, keepdims=True))
            is_outlier = deviation > _LARGE_MOVE * np.nanmedian(
                deviation, 1, keepdims=True
            )
            is_largest = (
                np.arange(deviation.shape[1]) == np.nanargmax(deviation, 1)[:, None]
            )
            for min_outliers, drop_mask in enumerate([False, is_largest, is_outlier]):
                masked = np.where(drop_mask, np.nan, changes)
                row_mask = (is_outlier.sum(1) >= min_outliers) & (
                    np.fmin.reduce(masked, 1) < np.fmax.reduce(masked, 1)
                )
                if row_mask.any():
                    yield row_mask, masked[row_mask]

        for batch in batches:
            values = batch["changes"].flatten().to_numpy(zero_copy_only=False)
            for period, (start, end, required_days) in enumerate(periods):
                changes = values.reshape(len(batch), -1)[:, start:end]
                eligible_rows = np.flatnonzero(
                    np.isfinite(changes).sum(1) >= required_days
                )
                rng = np.random.default_rng([seed, period])
                planes = rng.standard_normal((end - start, plane_count))
                for chunk_start in range(0, len(eligible_rows), chunk_size):
                    rows = eligible_rows[chunk_start : chunk_start + chunk_size]
                    for row_mask, variant in generate_variants(changes[rows]):
                        yield pa.record_batch(
                            {
                                "series": batch["series"].take(rows[row_mask]),
                                "period": np.full(len(variant), period, np.int32),
                                **compute_hashes(variant, planes),
                            }
                        )

    return hash_series


def _find_candidate_pairs(hashed: DataFrame, min_correlation: float) -> DataFrame:
    """Find series pairs (``a``, ``b``) that share a bucket, filtered by fingerprint Hamming distance."""
    words = [
        F.col("fingerprint")[word].alias(f"w{word}")
        for word in range(_FINGERPRINT_WORDS)
    ]
    # Drop singleton buckets using narrow (id, bucket) rows before joining in the fingerprints.
    entries = hashed.select("hashing", "period", F.posexplode("bands")).select(
        "hashing", F.xxhash64("period", "pos", "col").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    colliding_entries = salted_join(entries, shared_buckets, "bucket", "hashing")
    buckets = colliding_entries.groupBy("hashing").agg(
        F.collect_list("bucket").alias("buckets")
    )
    fingerprints = hashed.select("hashing", F.struct("series", *words).alias("member"))
    members = materialize(fingerprints.join(buckets, "hashing")).select(
        "member", F.explode("buckets")
    )
    left = members.toDF("x", "bucket")
    right = members.toDF("y", "bucket")
    hamming_distance = sum(
        F.bit_count(F.col(f"x.w{word}").bitwiseXOR(F.col(f"y.w{word}")))
        for word in range(_FINGERPRINT_WORDS)
    )
    # Non-overlapping days and sampling noise widen the angle, so prefilter well below the threshold.
    max_distance = (
        64 * _FINGERPRINT_WORDS * (1 - _collision_probability(min_correlation - 0.2))
    )
    return (
        chunked_join(left, right, "bucket", "x.series", _BUCKET_CHUNK)
        .filter(
            (hamming_distance <= max_distance) & (F.col("x.series") < F.col("y.series"))
        )
        .select(F.col("x.series").alias("a"), F.col("y.series").alias("b"))
        .distinct()
    )


def _compute_pair_correlations(candidates: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the exact number of shared days and the correlation for each candidate pair."""
    changes = series.select("series", "changes")
    return (
        candidates.join(changes.toDF("a", "of_a"), "a")
        .join(changes.toDF("b", "of_b"), "b")
        .select("a", "b", F.inline(F.arrays_zip("of_a", "of_b")).alias("x", "y"))
        .dropna(subset=["x", "y"])
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("shared_days"),
            correlation("x", "y").alias("correlation"),
        )
    )
