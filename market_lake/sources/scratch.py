"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, or the SparkContext's checkpoint directory.

    Only a local session may leave both unset; it then uses a temporary folder that is removed on exit.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors can reach"
                )
            folder = _create_temp_folder()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@functools.cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="market-lake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    Prefer this to ``materialize`` for large or expensive results: it runs a single job, uses far less
    storage, and supports column pruning on read. Upstream shuffle files are removed immediately
    instead of at a later garbage collection.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless it is explicitly configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
