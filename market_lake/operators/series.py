"""Collect each coin's daily price changes into an array for comparing entire time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.sources.tables import create_small_dataframe


def get_loaded_date_keys(facts: DataFrame) -> list[int]:
    return sorted(row.date_key for row in facts.select("date_key").distinct().collect())


def build_change_series(
    facts: DataFrame, date_keys: list[int], gap_value: float | None
) -> DataFrame:
    """Build a ``changes`` array per coin key over ``date_keys``, filling missing dates with ``gap_value``."""
    schema = schemas.columns(place=schemas.LONG, date_key=schemas.LONG)
    date_positions = create_small_dataframe(
        facts.sparkSession, list(enumerate(date_keys)), schema
    )
    position = F.col("place").cast("int")
    fill_value = F.lit(gap_value).cast("double")
    gap_length = (
        position
        - F.lag(position, 1, -1).over(Window.partitionBy("crypto_key").orderBy("place"))
        - 1
    )
    padded_change = F.array_append(
        F.array_repeat(fill_value, gap_length), F.col("price_change_pct_24h")
    )
    changes = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "stretch")))["stretch"]
    )
    trailing_padding = F.array_repeat(fill_value, len(date_keys) - 1 - F.max(position))
    return (
        facts.join(F.broadcast(date_positions), "date_key")
        .withColumn("stretch", padded_change)
        .groupBy("crypto_key")
        .agg(F.concat(changes, trailing_padding).alias("changes"))
    )
