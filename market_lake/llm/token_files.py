"""Token ids stored as Parquet list columns, laid out for selective reads.

``documents/`` has one file, or *part*, per ``doc_id`` range, with one row per document in ascending
order. Token ids are dictionary-encoded, and sorted columns are delta-encoded. Row group and page sizes
are set so that Parquet statistics and page indexes prune a read to a few pages, and reading only the
metadata columns skips the token ids. ``parts/`` stores each part's offset in the global token
sequence. It is written last: a folder without it is incomplete and cannot be read.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_lake.llm.frequent import SHORT_WORD_BYTES
from market_lake.llm.rows import id_range_bucket, shuffle_partitions
from market_lake.llm.tasks import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    iter_batch_slices,
    valid_utf8_text,
)
from market_lake.llm.vocabulary import Vocabulary, read_tokenizer_json

_DOCUMENTS_SCHEMA = "doc_id long, part int, first long, stop long, ids array<int>"
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"
_CACHED_WORDS = 2**20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet layout settings. Smaller row groups and pages give cheaper selective reads but slightly larger files."""

    parts: int | None = None
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int]:
        return {
            "compression": "zstd",
            # Version 2 pages use delta encoding for integers that have no dictionary.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_file: str | None = None,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each text in full, append ``eos_token_id``, and write the token ids to a new ``folder``.

    Null or empty text yields only the EOS token. Null document ids sort first; rows that share an id are
    all kept, ordered by text. Other columns are not written. Empty input yields a folder that reads
    as empty. The number of parts defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, _TextEncoder, read_tokenizer_json(tokenizer_file), eos_token_id
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_batch_slices(full_batch["text"])
        ):
            ids = get_encoder().encode(batch["text"])
            offsets = tokens_written + lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
            tokens_written = offsets[-1]
            columns = [batch["doc_id"], batch["part"], offsets[:-1], offsets[1:], ids]
            yield pa.record_batch(columns, ["doc_id", "part", "first", "stop", "ids"])

    num_parts = layout.parts or shuffle_partitions(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    partitioned_df = texts_df.withColumn(
        "part", id_range_bucket(texts_df, num_parts)
    ).repartitionById(num_parts, "part")
    encoded_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_partition, _DOCUMENTS_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{folder}/documents")

    part_sizes_df = (
        _read_documents(spark, folder)
        .groupBy("part")
        .agg(F.max("stop").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    part_sizes_df.withColumn("part_start", part_start).write.parquet(f"{folder}/parts")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` skips files, row groups and pages. Omit ``ids`` to read only metadata.
    """
    return _join_part_offsets(_read_documents(spark, folder), folder)


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Like ``read``, but limited to the token range ``[start, stop)``; documents are trimmed to the range."""
    part_stop = F.col("part_start") + F.col("part_tokens")
    overlapping_parts_df = _read_parts(spark, folder).filter(
        (F.col("part_start") < stop) & (part_stop > start)
    )
    part_info = F.struct("part", "part_start")
    first_part, last_part = overlapping_parts_df.agg(
        F.min(part_info), F.max(part_info)
    ).first()
    if first_part is None or start >= stop:
        return read(spark, folder).limit(0)

    def build_bound_filter(
        part_filter: Column, boundary_part: int, offset_filter: Column
    ) -> Column:
        return part_filter | (F.col("part") == boundary_part) & offset_filter

    overlapping_docs = _read_documents(spark, folder).filter(
        build_bound_filter(
            F.col("part") > first_part.part,
            first_part.part,
            F.col("stop") > start - first_part.part_start,
        )
        & build_bound_filter(
            F.col("part") < last_part.part,
            last_part.part,
            F.col("first") < stop - last_part.part_start,
        )
    )
    trimmed_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - trimmed_start
    ids = F.slice(
        "ids", (trimmed_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return _join_part_offsets(overlapping_docs, folder).withColumns(
        {"start": trimmed_start, "n_tokens": length, "ids": ids}
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")


def _join_part_offsets(documents: DataFrame, folder: str) -> DataFrame:
    """Convert per-part token offsets to global ones. The broadcast table has only three numbers per file."""
    return documents.join(
        F.broadcast(_read_parts(documents.sparkSession, folder)), "part"
    ).select(
        "doc_id",
        (F.col("part_start") + F.col("first")).alias("start"),
        (F.col("stop") - F.col("first")).alias("n_tokens"),
        "ids",
    )


class _TextEncoder:
    """Encodes full texts, using a bounded word cache if the tokenizer supports word-by-word encoding."""

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        self._vocabulary = Vocabulary(tokenizer_json)
        self._end_id = eos_token_id
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._vocabulary.works_word_by_word():
            id_lists = [
                [*self._vocabulary.encode(text), self._end_id]
                for text in texts.to_pylist()
            ]
            return pa.array(id_lists, pa.list_(pa.int32()))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        get_cached = self._known.get
        encode_and_cache = self._learn
        packed_ids = [
            get_cached(word) or encode_and_cache(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids_per_word = pa.array(packed_ids, pa.large_binary()).take(words.indices)
        ids_per_text = pc.binary_join(
            to_list_array(ids_per_word, word_lists.offsets),
            pa.scalar(b"", ids_per_word.type),
        )
        id_buffer = (
            array("i", [self._end_id]).tobytes().join([*ids_per_text.to_pylist(), b""])
        )
        lengths = pc.binary_length(ids_per_text).to_numpy() // 4 + 1
        return to_list_array(
            np.frombuffer(id_buffer, np.int32), lengths_to_offsets(lengths)
        )

    def _learn(self, word: str) -> bytes:
        packed_ids = array("i", self._vocabulary.encode_word(word)).tobytes()
        if len(self._known) < _CACHED_WORDS and len(word) <= SHORT_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids
