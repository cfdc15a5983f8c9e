"""Test documents. All texts are synthetic and use invented words."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.schemas import LONG, STRING
from market_lake.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = schemas.columns(doc_id=LONG, text=STRING, lang=STRING, source=STRING)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Names that collide with output and intermediate columns, plus two that need escaping.
CONFLICTING_COLUMNS = """
    row place count key rare found fingerprint root component_id digest bit word kept keep_id score label
    predicted draw rate copy size shard position part ids id piece decoded document lang_pred _salt
    a.b `quoted`
""".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id`` and ``text``, optionally with ``lang`` and ``source``."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


EDGE_CASE_ROWS = [
    (7, generate_text(1, 40), "aa", "web"),
    (7, generate_text(1, 40), "aa", "web"),
    (7, generate_text(2, 40), "aa", "web"),
    (3, generate_text(1, 40).replace(" ", " \t\n", 5), "bb", "books"),
    (None, generate_text(1, 40), "aa", None),
    (None, generate_text(3, 40), None, "web"),
    (None, None, None, None),
    (11, None, "aa", "web"),
    (10, "", "bb", "books"),
    (12, " \r\n\x0b\x0c", "bb", "books"),
    (13, "One", "aa", "web"),
    (-(2**63), "12 ... 34", "aa", "web"),
    (2**63 - 1, "ΑΣ İx É é ́a 币 😀 \x00\x01 \x01 I'M <|endoftext|>end", "bb", "web"),
    (14, generate_text(4, 30_000), "aa", "books"),
    (15, "x" * 20_000, "bb", "books"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and long texts, duplicate rows and ids, and conflicting columns."""
    return make_documents(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that column names are unique and only ``overwritten_columns`` changed among the extra columns."""
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in CONFLICTING_COLUMNS:
        assert ("mine" in table[name].to_pylist()) == (
            name not in overwritten_columns
        ), name


def split_words(text: str | None) -> list[bytes]:
    """Lowercase and split the text as bytes, so that only ASCII letters and whitespace are recognised."""
    return (text or "").encode().lower().split()
