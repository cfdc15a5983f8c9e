"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind and possessive quantifiers keep matching linear on long runs of inner whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_symbol(text: Column | str) -> Column:
    """Uppercase and strip surrounding Unicode whitespace; ``trim`` would strip only spaces."""
    return F.upper(F.regexp_replace(text, _TRIM_PATTERN, ""))
