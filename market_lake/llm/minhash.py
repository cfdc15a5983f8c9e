"""Document fingerprinting with one-permutation MinHash, using only built-in column functions.

Each shingle is hashed once. The hash's top bits select a bin and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). Empty bins are filled from non-empty ones by optimal densification
(Shrivastava, 2017), and only the low bits of each bin are stored (Li and König, 2010). A fingerprint
depends only on its own text, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.llm.text import (
    bind,
    hex_digits,
    shingle_hashes,
    text_or_empty,
    split_words,
)

# With this many probes per bin, the probability of never probing a given bin is exp(-32).
_PROBES_PER_BIN = 32


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash fingerprints.

    The defaults use 128 bytes per document and estimate similarity to about ±0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add ``fingerprint``, an array of longs, to every row, including duplicates.

        Case and whitespace differences are ignored. Texts of any length are read in full, a text with
        too few words forms a single shingle, and a null, empty or blank text gives all zeros. No other
        column is read, and empty input gives an empty result.
        """
        return docs.withColumn("fingerprint", self.fingerprint(text_or_empty()))

    def fingerprint(self, text: Column) -> Column:
        def build_fingerprint(hashes: Column) -> Column:
            dense = bind(self._bin_minima(hashes), self._densify)
            zeros = F.array_repeat(F.lit(0).cast("long"), self.bins * self.bits // 64)
            return F.when(F.size(hashes) > 0, bind(dense, self._pack)).otherwise(zeros)

        return bind(
            F.sort_array(
                shingle_hashes(split_words(F.lower(text)), self.shingle_words)
            ),
            build_fingerprint,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets, from 0 to 1.

        The estimate is corrected for different minima whose stored bits collide by chance.
        """
        low_bit_mask = (
            -1
            if self.bits == 1
            else sum(1 << offset for offset in range(0, 64, self.bits))
        )

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        corrected = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(corrected < 0, 0.0).otherwise(corrected)

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if it is empty, up to the last non-empty bin."""
        shift = 65 - self.bins.bit_length()

        def bin_delta(hashes: Column, i: Column) -> Column:
            prev_bin = F.coalesce(
                F.shiftright(F.get(hashes, i - 1), shift), F.lit(-self.bins // 2 - 1)
            )
            return (F.shiftright(F.get(hashes, i), shift) - prev_bin).cast("int")

        def pad_empty_bins(minima: Column) -> Column:
            def prepend_nulls(minimum: Column, i: Column) -> Column:
                padding = F.array_repeat(
                    F.lit(None).cast("long"), bin_delta(minima, i) - 1
                )
                return F.concat(padding, F.array(minimum))

            return F.flatten(F.transform(minima, prepend_nulls))

        return bind(
            F.filter(sorted_hashes, lambda _, i: bin_delta(sorted_hashes, i) > 0),
            pad_empty_bins,
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its hashed probe sequence."""

        def probe_range(empty_bin: Column, first: int, last: int) -> Column:
            def probe(attempt: Column) -> Column:
                source_bin = F.xxhash64(empty_bin, attempt).bitwiseAND(self.bins - 1)
                return F.get(minima, source_bin.cast("int"))

            attempts = F.sequence(F.lit(first), F.lit(last))
            initial = F.lit(None).cast("long")
            return F.aggregate(
                attempts, initial, lambda acc, n: F.coalesce(acc, probe(n))
            )

        def fill_bin(bin_idx: Column) -> Column:
            # A lambda cannot exit early but coalesce short-circuits, so probe in batches of growing size.
            bounds = [0, 4]
            while bounds[-1] < _PROBES_PER_BIN * self.bins:
                bounds.append(bounds[-1] * 8)
            fallback = F.coalesce(
                *(probe_range(bin_idx, a + 1, b) for a, b in zip(bounds, bounds[1:]))
            )
            # Rehash, or one low-bit collision would repeat in every bin filled from the same source.
            return F.coalesce(F.get(minima, bin_idx), F.xxhash64(fallback, bin_idx))

        return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), fill_bin)

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(start: Column) -> Column:
            def append_bits(acc: Column, i: Column) -> Column:
                low_bits = F.get(values, i).bitwiseAND(2**self.bits - 1)
                return F.shiftleft(acc, self.bits).bitwiseOR(low_bits)

            return F.aggregate(
                F.sequence(start, start + bins_per_long - 1),
                F.lit(0).cast("long"),
                append_bits,
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, hex_digits), "")
