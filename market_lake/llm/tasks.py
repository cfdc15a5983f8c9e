"""Helpers for operators that process Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from market_lake.llm.text import text_or_empty

Built = TypeVar("Built")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 16 MB, unless the session already sets a limit.

    A task holds several working copies of its batch, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "16m")


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast plain-data ``args`` and return a getter that caches ``factory(*args)`` per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_slices(texts: pa.Array, target_bytes: int = 2**22) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes``, for work that needs far more memory than its input."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return each numeric list as a zero-copy NumPy view of the batch."""
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return np.split(lists.flatten().to_numpy(), offsets[1:])[:-1]
