"""A task-local slice of a byte-context trie, and PPM probability lookups on it.

An n-gram packs a symbol and its preceding bytes into one integer, with the symbol in the lowest byte.
Dropping the highest byte gives the parent context, so each trie level is a sorted array and needs no
pointers.
"""

from dataclasses import dataclass

import numpy as np

# Neither byte occurs in UTF-8. START pads the context of a text's first bytes and is never predicted.
START, END = 0xFF, 0xFE
ALPHABET_SIZE = 255

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrieLevel:
    """All contexts of one length. The value arrays end in a sentinel 0 for lookup misses."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    totals_in_parent: np.ndarray


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to its last ``order`` bytes."""
    return ngrams & (256 ** (order + 1) - 1)


def counts_at_order(ngrams: np.ndarray, counts: np.ndarray, order: int) -> NgramCounts:
    """Aggregate counts to a lower order and return the sorted n-grams with their counts."""
    unique_ngrams, inverse = np.unique(
        truncate_context(ngrams, order), return_inverse=True
    )
    return unique_ngrams, np.bincount(inverse, counts, len(unique_ngrams))


def build_trie(counts_by_order: list[NgramCounts]) -> list[TrieLevel]:
    """Build the levels from order 0 up. Each order must contain the parents of the next one's n-grams."""
    levels: list[TrieLevel] = []
    for order, (ngrams, counts) in enumerate(counts_by_order):
        parent_counts = np.zeros(len(ngrams))
        if levels:
            parent_counts = levels[-1].counts[
                _search_sorted(levels[-1].grams, truncate_context(ngrams, order - 1))
            ]
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        sums = (
            np.bincount(context_idx, weights, len(contexts) + 1)
            for weights in (counts, None, parent_counts)
        )
        levels.append(TrieLevel(ngrams, np.append(counts, 0), contexts, *sums))
    return levels


def log_probabilities(levels: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return log10 P(symbol | context) for each n-gram, using escape method C with symbol exclusion.

    Starting from the longest context, each level codes either the symbol, by its count, or an escape,
    whose count is the number of candidate symbols. An escape excludes those symbols from lower orders.
    A parent contains all of its child's symbols, so only the child's need excluding, and their total
    count in the parent is precomputed.
    """
    log_probs = np.zeros(len(ngrams))
    uncoded = np.ones(len(ngrams), bool)
    excluded_total = excluded_symbols = np.zeros(len(ngrams))
    for order, level in reversed(list(enumerate(levels))):
        truncated = truncate_context(ngrams, order)
        context_idx = _search_sorted(level.contexts, truncated >> 8)
        count = level.counts[_search_sorted(level.grams, truncated)]
        escape_count = level.symbols[context_idx] - excluded_symbols
        total = level.totals[context_idx] - excluded_total + escape_count
        active = uncoded & (escape_count > 0)
        log_probs[active] += np.log10(
            np.where(count > 0, count, escape_count)[active] / total[active]
        )
        uncoded &= count == 0
        excluded_total = level.totals_in_parent[context_idx]
        excluded_symbols = level.symbols[context_idx]
    log_probs[uncoded] -= np.log10(ALPHABET_SIZE - excluded_symbols[uncoded])
    return log_probs


def _search_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target, or ``len(sorted_values)`` if it is missing."""
    index = np.searchsorted(sorted_values, targets)
    return np.where(
        np.append(sorted_values, -1)[index] == targets, index, len(sorted_values)
    )
