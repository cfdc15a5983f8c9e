"""Queries that run the corpus operators on a folder with ``documents.parquet`` and ``labels.parquet``.

Models are trained on all but one fold of the documents, so the rows marked ``held_out`` can be used for
evaluation. Large outputs, such as token ids, are returned as digests.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.llm import (
    bpe,
    exact_dedup,
    language_id,
    mixing,
    ppm,
    sharding,
    simhash,
    token_files,
    unigram,
)
from market_lake.llm.rows import document_key
from market_lake.llm.tasks import split_lists
from market_lake.llm.text import hex_digits, text_or_empty
from market_lake.llm.toxicity import classifier
from market_lake.sources.scratch import new_scratch_path

NUM_SHARDS = 8
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, as a string, falls in ``fold``. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the toxicity labels, excluding the held-out fold (one of five)."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(5, 0))


def token_digests() -> dict[str, Column]:
    """Return expressions for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under PPM and under a unigram baseline."""
    docs = read_documents(spark, folder)
    docs = docs.select("doc_id", "text", held_out(10, 0), document_key().alias("key"))
    train_docs = docs.filter(~F.col("held_out"))
    unigram_model = unigram.fit(train_docs)
    baseline = unigram.score(docs.select("key", "text"), unigram_model).dropDuplicates(
        ["key"]
    )
    return (
        ppm.score(docs, ppm.fit(train_docs))
        .join(baseline, "key")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id kept from each document's exact-duplicate group, and its normalised text's digest."""
    digest = F.sha2(exact_dedup.normalise_whitespace(text_or_empty()), 256).alias(
        "text_sha256"
    )
    annotated = exact_dedup.find_exact_duplicates(
        read_documents(spark, folder).select("doc_id", "text", digest)
    )
    return annotated.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each text is to be toxic."""
    docs = read_documents(spark, folder)
    scored = classifier.score(
        docs, classifier.fit(docs, training_labels(spark, folder))
    )
    return scored.select("doc_id", held_out(5, 0), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size in bytes."""
    docs = read_documents(spark, folder)
    return mixing.mix(docs, mixing.repetition_rates(docs), annotate=True)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    annotated = simhash.find_near_duplicates(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return annotated.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's most likely language."""
    docs = read_documents(spark, folder)
    predictions = language_id.predict(
        docs, language_id.fit(docs.filter(~held_out(3, 1)))
    )
    return predictions.select("doc_id", held_out(3, 1), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded text."""
    decoded = bpe.encode(
        read_documents(spark, folder).select("doc_id", "text"), decode_again=True
    )
    return decoded.withColumns(token_digests()).drop("ids", "decoded")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal bytes; ``slot`` is the position in the shard.

    Shards are assigned by size (``law`` is ``bytes``), not by id, so ``grown_shard`` cannot be
    determined in advance.
    """
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    docs = read_documents(spark, folder).select("doc_id", "text", checksum)
    slot_map = sharding.create_slot_map(
        docs, new_scratch_path(spark, "slot_map"), NUM_SHARDS
    )
    return sharding.build_shard_index(sharding.assign_shards(docs, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to Parquet, then read them back to get each document's location and checksum."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.astype("<u4")) for ids in split_lists(id_lists)], pa.int64()
        )

    tokens_path = new_scratch_path(spark, "tokens")
    token_files.write(read_documents(spark, folder), tokens_path, END_OF_DOCUMENT)
    return (
        token_files.read(spark, tokens_path)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )
