"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: a block of 64 has one word per bit position, and each
fingerprint occupies one lane of those words. The distance counters are also bit-sliced, with one word
per counter bit, so a few bitwise operations update 64 counters.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_COMPARISONS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Word ``[bit, block]`` holds that bit of each fingerprint in the block, the first in the lowest lane.
    """
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    block_counts = (ends[probe_indices] - 1) // LANES - (probe_indices + 1) // LANES + 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // _COMPARISONS_PER_BATCH)) + 1
    )
    for batch, counts in zip(
        np.split(probe_indices, split_points), np.split(block_counts, split_points)
    ):
        probe = np.repeat(batch, counts)
        block = (
            (probe + 1) // LANES
            + np.arange(len(probe))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        skip_low = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - ends[probe], 0).astype(np.uint64)
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matches, lane_masks = _within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        bits = np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
        match_index, lane = np.divmod(np.flatnonzero(bits), LANES)
        yield probe[matches[match_index]], block[matches[match_index]] * LANES + lane


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block.

    Return the indices of the comparisons that have a match, and bitmasks of their matching lanes.
    """
    counter_width = max(radius.bit_length(), 1)
    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES * (bias >> k & 1)) for k in range(counter_width)
    ]
    indices = np.arange(len(probes))
    for low_bit in range(32):
        low_diff, high_diff = (
            planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_LANES
            for bit in (low_bit, low_bit + 32)
        )
        # A carry-save adder adds two planes at once; only its carry propagates to the higher bits.
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | partial_sum & counter_bits[0]
        counter_bits[0] ^= partial_sum
        for k in range(1, counter_width):
            counter_bits[k], carry = counter_bits[k] ^ carry, counter_bits[k] & carry
        lane_masks = lane_masks & ~carry
        if low_bit % 4 == 3:
            # Prune blocks in which every lane has exceeded the radius.
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [counter_bit[active] for counter_bit in counter_bits]
            if not len(indices):
                break
    return indices, lane_masks
