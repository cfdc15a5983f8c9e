"""Read ``<name>.parquet`` input tables from a folder using their declared schemas."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from market_lake import schemas
from market_lake.sources import files

TABLE_SCHEMAS = {
    "market_quotes": schemas.QUOTES,
    "bronze_envelopes": schemas.ENVELOPES,
    "silver_quotes": schemas.SILVER,
    "gold_coins": schemas.with_run_date(schemas.DIM_CRYPTO),
    "gold_dates": schemas.with_run_date(schemas.DIM_DATE),
    "gold_facts": schemas.with_run_date(schemas.FACT),
    "coin_mapping": schemas.COIN_MAPPING,
    **{name: spec.schema for name, spec in schemas.MODEL.items()},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a partitioned or unpartitioned table as a stream, picking up files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source only accepts a single file as a glob pattern.
        path = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder)) + f"/{{{name}.parquet}}"
    return reader.parquet(path).select(TABLE_SCHEMAS[name].names)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
