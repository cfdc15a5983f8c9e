"""Daily data profiling for the Silver layer: column profiles, price statistics and row previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from market_lake import schemas
from market_lake.functions.numbers import finite_or_null, nan_to_null
from market_lake.operators.ordering import top_per_group
from market_lake.operators.percentiles import exact_percentiles

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(silver: DataFrame) -> DataFrame:
    """Report each column's data type and null count per day, counting NaN as null."""

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        if field.dataType == schemas.DOUBLE:
            value = nan_to_null(value)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(schemas.CLEAN_QUOTE)).cast("long").alias("column_count"),
            F.count_if(value.isNull()).alias("null_count"),
        )

    profiles = F.array(*map(profile_field, schemas.CLEAN_QUOTE)).alias("profiles")
    return (
        silver.groupBy("run_date")
        .agg(profiles)
        .select("run_date", F.inline("profiles"))
    )


def price_summary(silver: DataFrame) -> DataFrame:
    """Compute exact summary statistics for each day's finite prices."""
    prices = silver.select(
        "run_date", finite_or_null(F.col("current_price")).alias("price")
    )
    daily_stats = prices.groupBy("run_date").agg(
        F.count("price").alias("price_count"),
        F.count_if(F.col("price").isNull()).alias("non_finite"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    quartiles = exact_percentiles(prices, "run_date", "price", _QUARTILES)
    return daily_stats.join(F.broadcast(quartiles), "run_date", "left").select(
        "run_date",
        "price_count",
        "non_finite",
        "mean",
        "std",
        "min_price",
        *_QUARTILES,
        "max_price"
    )


def first_rows(silver: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of each day in feed order."""
    return top_per_group(silver, ["run_date"], ["pos"], num_rows, "_number").drop(
        "_number"
    )
