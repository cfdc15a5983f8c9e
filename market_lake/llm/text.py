"""Column expressions that split text into words and shingles."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def shingle_hashes(word_list: Column, shingle_words: int) -> Column:
    """Hash each space-joined shingle of ``shingle_words`` words with XXH64 (seed 42), keeping duplicates.

    A shorter word list yields one shingle, and an empty list yields none.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(words, start + i) for i in range(shingle_words))
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(long_array([]))

    return bind(word_list, hash_shingles)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array from a single JSON literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def hex_digits(number: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
