"""Five-stage pipeline that turns raw documents into shuffled, tokenized training data.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. In every stage, null text is
treated as empty, text is never truncated, null ids sort last in tie-breaks, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.llm import bpe, exact_dedup, mixing, simhash
from market_lake.llm.queries import read_documents, token_digests, training_labels
from market_lake.llm.toxicity import classifier
from market_lake.sources.scratch import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, then drop those it flags.

    Duplicate rows are either all kept or all dropped.
    """
    return classifier.drop_toxic(
        docs, classifier.fit(docs, training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the smallest id.

    Fully identical rows are also reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    Null counts as a source. A document may be sampled several times, as identical rows, or not at all.
    """
    return mixing.mix(docs, mixing.repetition_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids``, adding digests of the ids and the decoded text.

    Duplicates from sampling are retained, and ``position`` records the shuffled order.
    """
    indexed_docs = docs.withColumn("position", F.monotonically_increasing_id())
    tokens = bpe.encode(indexed_docs, order_by="position", decode_again=True)
    return tokens.withColumns(token_digests()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
