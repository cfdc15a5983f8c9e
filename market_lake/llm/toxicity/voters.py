"""Lexicon and regex voters for detecting toxicity in a batch of texts.

A *term* is a prefix of a lowercased word. A term ending in ``$`` must match the whole word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from market_lake.llm.tasks import iter_batch_slices

# Vote values: abstain (0), at least one match (1), or multiple matches at high density (2).
NUM_VOTE_VALUES = 3
# Minimum matches per word to count as high density. Long texts contain a few matches by chance.
DENSITY_THRESHOLD = 1 / 250


@dataclass(frozen=True)
class Lexicon:
    """A voter that matches the words of a text against a list of terms."""

    name: str
    terms: tuple[str, ...]


@dataclass(frozen=True)
class Pattern:
    """A voter that matches an RE2 expression against the raw text."""

    name: str
    expression: str


def _lexicon(name: str, terms: str) -> Lexicon:
    return Lexicon(name, tuple(terms.split()))


# Common English abusive terms by category. Other languages' lexicons come from labelled documents.
ENGLISH_LEXICONS = (
    _lexicon(
        "intellect",
        "cretin dimwit dumb$ dumbass fool$ fools$ idiot imbecil moron stupid",
    ),
    _lexicon(
        "contempt",
        "disgrace disgusting hopeless$ pathetic repulsive useless$ vile$ worthless",
    ),
    _lexicon("refuse", "filth garbage$ parasite scum trash vermin"),
    _lexicon("name_calling", "clown coward creep$ freak$ hypocrite jerk$ liar loser"),
    _lexicon("profanity", "asshole bastard bitch bullshit crap$ damn fuck shit"),
)

# Phrasing and formatting typical of abuse, independent of the lexicons.
PATTERNS = (
    Pattern("address", r"(?i)\byou(?: are|'re) (?:such|so|an?|nothing|the worst)\b"),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    ),
    Pattern("threat", r"(?i)\b(?:beat|destroy|hate|hurt|kill) (?:you|yourself)\b"),
    Pattern("masked_word", r"[A-Za-z][*#@$%]{2,}[A-Za-z]"),
    Pattern("shouting", r"[A-Z]{3,} [A-Z]{3,}!"),
    Pattern("piled_marks", r"[!?]{3,}"),
)


@dataclass(frozen=True)
class DistinctWords:
    """Distinct (text, word) pairs with their counts, as indices into the batch and ``marked``."""

    text: np.ndarray
    word: np.ndarray
    count: np.ndarray
    marked: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "DistinctWords":
        """Count words per text, normalising each distinct whitespace-delimited token only once."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        token_codes = tokens.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(token_codes.dictionary), r"[^\pL\pM\pN]+"
        )
        word_codes = parts.flatten().dictionary_encode()
        token_words = pa.ListArray.from_arrays(parts.offsets, word_codes.indices).take(
            token_codes.indices
        )
        text_idx = pc.list_parent_indices(tokens).to_numpy()[
            pc.list_parent_indices(token_words).to_numpy()
        ]
        terminated_words = pc.binary_join_element_wise(word_codes.dictionary, "$", "")
        word_idx = token_words.flatten().to_numpy()
        non_empty = word_idx != pc.index(terminated_words, "$").as_py()
        pairs, counts = np.unique(
            pack_pairs(text_idx[non_empty], word_idx[non_empty]), return_counts=True
        )
        return cls(*unpack_pairs(pairs), counts, terminated_words)

    def beginnings(self, lengths: Iterable[int]) -> Iterator[pa.Array]:
        """For each length, yield the prefix of every word in ``marked``, or null if it is too short."""
        word_lengths = pc.utf8_length(self.marked)
        for length in lengths:
            prefixes = pc.utf8_slice_codeunits(self.marked, 0, length)
            yield pc.if_else(pc.greater_equal(word_lengths, length), prefixes, None)


def pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two index arrays into one int64 array, which sorts much faster than rows of pairs."""
    return left.astype(np.int64) << 32 | right


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


class VoterResults(NamedTuple):
    """Per-text votes, distinct and total lexicon word counts, word count and watched-term flags."""

    votes: np.ndarray
    listed_words: np.ndarray
    listed_uses: np.ndarray
    all_words: np.ndarray
    watched: np.ndarray


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of voters, plus non-voting ``watched`` terms that a classifier may use as features."""

    lexicons: tuple[Lexicon, ...] = ENGLISH_LEXICONS
    patterns: tuple[Pattern, ...] = PATTERNS
    watched: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [voter.name for voter in (*self.lexicons, *self.patterns)]

    def read(self, texts: pa.Array) -> VoterResults:
        results = [
            self._read_at_once(texts[batch_slice])
            for batch_slice in iter_batch_slices(texts)
        ]
        return VoterResults(*map(np.concatenate, zip(*results)))

    def _read_at_once(self, texts: pa.Array) -> VoterResults:
        terms = list(
            dict.fromkeys(
                [
                    *self.watched,
                    *(t for lexicon in self.lexicons for t in lexicon.terms),
                ]
            )
        )
        term_in_lexicon = np.array(
            [[t in lexicon.terms for lexicon in self.lexicons] for t in terms], bool
        )
        words = DistinctWords.of(texts)
        word_in_lexicon = np.zeros((len(words.marked), len(self.lexicons)), bool)
        watched = np.zeros((len(texts), len(self.watched)), bool)
        for prefixes in words.beginnings({len(term) for term in terms}):
            term_idx = (
                pc.index_in(prefixes, pa.array(terms)).fill_null(len(terms)).to_numpy()
            )
            matched = np.flatnonzero(term_idx < len(terms))
            word_in_lexicon[matched] |= term_in_lexicon[term_idx[matched]]
            watched_pairs = np.flatnonzero((term_idx < len(self.watched))[words.word])
            watched[words.text[watched_pairs], term_idx[words.word[watched_pairs]]] = (
                True
            )

        lexicon_pairs = np.flatnonzero(word_in_lexicon.any(axis=1)[words.word])
        text_idx = words.text[lexicon_pairs]
        counts = words.count[lexicon_pairs]
        lexicon_hits = np.zeros((len(texts), len(self.lexicons)), np.int64)
        np.add.at(
            lexicon_hits,
            text_idx,
            word_in_lexicon[words.word[lexicon_pairs]] * counts[:, None],
        )
        pattern_hits = [
            pc.count_substring_regex(texts, p.expression).to_numpy()
            for p in self.patterns
        ]
        hits = np.column_stack([lexicon_hits, *pattern_hits])
        total_words = np.bincount(words.text, words.count, len(texts))
        is_dense = hits >= np.maximum(DENSITY_THRESHOLD * total_words, 2)[:, None]
        return VoterResults(
            (hits > 0).astype(np.uint8) + is_dense,
            np.bincount(text_idx, minlength=len(texts)),
            np.bincount(text_idx, counts, len(texts)),
            total_words,
            watched,
        )
