"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Spark splits the texts into words, and each distinct word is tokenized once. Token IDs are joined back
by position, using a size-bounded broadcast for frequent words and a shuffle join for the rest. Documents
go through that join as codes of about two bytes per word, so their text is never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.llm.frequent import SHORT_WORD_BYTES, most_frequent
from market_lake.llm.rows import document_key, pack_row
from market_lake.llm.tasks import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    valid_utf8_text,
)
from market_lake.llm.text import split_words
from market_lake.llm.vocabulary import Vocabulary, read_tokenizer_json
from market_lake.operators.joins import salted_join
from market_lake.operators.ordering import range_partition_and_sort
from market_lake.sources.scratch import store

MAX_FREQUENT_WORDS = 2**20
# Words with fewer occurrences are cheaper to shuffle than to broadcast.
_MIN_WORD_COUNT = 3

# A word's code is its rank among the frequent words, or 0 if it is rare.
_CODE_BYTES = 3
_WORDS_AT_ONCE = 250_000

TokenDecoder = Callable[[pa.Array], pa.Array]


def build_word_table(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each distinct whitespace-delimited ``word`` with its ``count`` and token ``ids``."""
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    if not Vocabulary(tokenizer_json).works_word_by_word():
        raise ValueError(
            "This tokenizer encodes white space, so its words cannot be encoded apart"
        )
    get_vocabulary = cache_per_worker(docs.sparkSession, Vocabulary, tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return get_vocabulary().encode_words(words.to_pylist())

    word_counts = (
        docs.select(F.explode(split_words(valid_utf8_text())).alias("word"))
        .groupBy("word")
        .count()
    )
    return store(word_counts.withColumn("ids", encode_words("word")), "words")


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
    order_by: str | None = None,
    decode_again: bool = False,
) -> DataFrame:
    """Replace each row's text with its token ``ids``. Rows are unordered unless ``order_by`` is set.

    The IDs match the tokenizer's output for the full text, without truncation or added special tokens.
    Null, empty or blank text yields no tokens. Rows with null or duplicate document IDs are each encoded
    from their own text, and empty input gives empty output. ``decode_again`` also decodes the IDs in the
    same UDF, avoiding the second Python process per task that calling ``decode`` would need.
    """
    if frequent_words >= 256**_CODE_BYTES:
        raise ValueError(f"frequent_words must be below {256**_CODE_BYTES}")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    word_table = build_word_table(docs, tokenizer_file)
    broadcasts = _broadcast_frequent(word_table, frequent_words)
    lookup_words = _make_word_lookup(broadcasts["word"])
    decode_tokens = _make_token_decoder(spark, tokenizer_file) if decode_again else None
    assemble_ids = _make_id_assembler(broadcasts["ids"], decode_tokens)

    lookups = docs.select(
        pack_row(docs, "text", "ids", *["decoded"] * decode_again),
        document_key().alias("document"),
        lookup_words(split_words(valid_utf8_text())).alias("found"),
    )
    rare_ids = _lookup_rare_ids(
        lookups.select("document", F.inline_outer("found.rare")).dropna(), word_table
    )
    doc_codes = lookups.select("row", "document", "found.codes")
    joined = salted_join(
        doc_codes, rare_ids, "document", F.spark_partition_id(), "left"
    )
    if order_by:
        joined = range_partition_and_sort(joined, F.col("row")[order_by])
    assembled = joined.withColumn(
        "assembled", assemble_ids("codes", "rare_ids", "rare_lengths")
    )
    return assembled.select("row.*", "assembled.*")


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null or empty ``ids`` decode to an empty string. Out-of-vocabulary IDs are skipped.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    decode_udf = F.arrow_udf(
        _make_token_decoder(encoded.sparkSession, tokenizer_file), "string"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


def _make_token_decoder(
    spark: SparkSession, tokenizer_file: str | None
) -> TokenDecoder:
    """Build a decoder that maps token IDs to pieces with a broadcast hash join.

    The tokenizer file bounds the size of the piece table. The join runs on each batch's flattened lists,
    because tokens exploded into Spark rows would have to be shuffled, or sent to Python one at a time,
    to be reassembled.
    """
    vocabulary = Vocabulary(read_tokenizer_json(tokenizer_file))
    pieces = spark.sparkContext.broadcast(vocabulary.piece_table())
    decoder = vocabulary.tokenizer.decoder

    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(id_lists.flatten(), pieces.value["id"])
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(piece_indices.is_null()), offsets)
        piece_lists = to_list_array(
            pieces.value["piece"].take(piece_indices.drop_null()), offsets
        )
        if decoder:
            return pa.array(map(decoder.decode, piece_lists.to_pylist()), pa.string())
        return pc.binary_join(piece_lists, " ")

    return decode_tokens


def _broadcast_frequent(word_table: DataFrame, limit: int) -> dict[str, Broadcast]:
    """Broadcast the ``word`` and ``ids`` columns of the frequent words, sorted by descending count."""
    is_eligible = (F.octet_length("word") <= SHORT_WORD_BYTES) & (
        F.col("count") >= _MIN_WORD_COUNT
    )
    top_words = most_frequent(word_table.filter(is_eligible), limit).toArrow()
    sort_indices = pc.sort_indices(top_words, [("count", "descending")])
    broadcast = word_table.sparkSession.sparkContext.broadcast
    columns = {
        name: broadcast(top_words[name].combine_chunks().take(sort_indices))
        for name in ("word", "ids")
    }
    # Broadcasts are stored on disk, but Arrow would retain the memory used by the copies above.
    del top_words, sort_indices
    pa.default_memory_pool().release_unused()
    return columns


def _make_word_lookup(frequent_words: Broadcast) -> Callable[[Column], Column]:
    """Build a UDF that maps a text's words to ``codes`` and lists its ``rare`` words with positions."""

    @F.arrow_udf("codes binary, rare array<struct<position long, word string>>")
    def lookup_words(word_lists: pa.Array) -> pa.Array:
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        codes = (
            pc.index_in(words, frequent_words.value).fill_null(-1).to_numpy() + 1
        ).astype("<u4")
        # Store low, middle and high bytes separately, since high bytes are mostly 0 and compress well.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T[:_CODE_BYTES]
        packed_codes = [
            byte_planes[:, start:stop].tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        rare_indices = np.flatnonzero(codes == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
        rare_words = pa.StructArray.from_arrays(
            [positions, words.take(rare_indices)], ["position", "word"]
        )
        fields = [
            pa.array(packed_codes, pa.binary()),
            to_list_array(rare_words, rare_offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["codes", "rare"])

    return lookup_words


def _lookup_rare_ids(rare_words: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return each document's ordered rare-word token IDs, tokens per word and input row ``count``."""
    positioned_ids = F.collect_set(F.struct("position", "ids"))
    per_document = (
        salted_join(rare_words, word_table, "word", "document")
        .groupBy("document")
        .agg(
            F.sort_array(positioned_ids)["ids"].alias("ids"),
            (F.count("*") / F.size(positioned_ids)).alias("count"),
        )
    )
    flattened_cols = {
        "rare_ids": F.flatten("ids"),
        "rare_lengths": F.transform("ids", F.size),
    }
    return store(per_document.withColumns(flattened_cols).drop("ids"), "rare_ids")


def _make_id_assembler(
    frequent_ids: Broadcast, decode_tokens: TokenDecoder | None
) -> Callable[..., Column]:
    """Build a UDF that combines word codes and rare-word IDs into ``ids`` and, optionally, ``decoded``."""

    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in _iter_id_lists(frequent_ids.value, *batch):
                fields = (
                    {"ids": ids, "decoded": decode_tokens(ids)}
                    if decode_tokens
                    else {"ids": ids}
                )
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return F.arrow_udf(
        assemble_ids, "ids array<int>" + (", decoded string" if decode_tokens else "")
    )


def _iter_id_lists(
    frequent_ids: pa.Array,
    packed_codes: pa.Array,
    rare_ids: pa.Array,
    rare_lengths: pa.Array,
) -> Iterator[pa.Array]:
    """Yield a batch's token ID lists in chunks, since they use far more memory than the word codes."""
    rare_id_lists = to_list_array(
        rare_ids.flatten(), lengths_to_offsets(rare_lengths.flatten().to_numpy())
    )
    ids_by_word = pa.concat_arrays(
        [frequent_ids, rare_id_lists.cast(frequent_ids.type)]
    )
    next_rare_index = len(frequent_ids)
    word_offsets = lengths_to_offsets(
        pc.binary_length(packed_codes).to_numpy() // _CODE_BYTES
    )
    split_points = np.flatnonzero(np.diff(word_offsets[:-1] // _WORDS_AT_ONCE)) + 1
    for start, stop in pairwise([0, *split_points, len(packed_codes)]):
        codes = packed_codes[start:stop].to_pylist()
        byte_planes = np.hstack(
            [
                np.frombuffer(doc_codes, np.uint8).reshape(_CODE_BYTES, -1)
                for doc_codes in codes
            ]
        )
        word_indices = (
            sum(plane.astype(np.int32) << 8 * k for k, plane in enumerate(byte_planes))
            - 1
        )
        rare_positions = np.flatnonzero(word_indices < 0)
        word_indices[rare_positions] = next_rare_index + np.arange(len(rare_positions))
        next_rare_index += len(rare_positions)
        word_tokens = ids_by_word.take(word_indices)
        token_offsets = lengths_to_offsets(word_tokens.value_lengths().to_numpy())
        yield to_list_array(
            word_tokens.flatten(),
            token_offsets[word_offsets[start : stop + 1] - word_offsets[start]],
        )
