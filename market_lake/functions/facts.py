"""Column expressions for the price fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from market_lake.functions.numbers import finite_or_null
from market_lake.schemas import MEASURES


def fact_id() -> Column:
    """Append the eight digits of ``date_key`` to ``crypto_key``, returning null on overflow."""
    return F.try_add(F.try_multiply("crypto_key", F.lit(100_000_000)), "date_key")


def daily_range() -> Column:
    """Return high minus low, shown as volatility in the dashboards. The result may be negative."""
    return F.col("high_24h") - F.col("low_24h")


def relative_range() -> Column:
    """Return the daily range as a fraction of the price, which must be nonzero."""
    return daily_range() / F.col("current_price")


def imputed_measures() -> dict[str, Column]:
    """Return expressions that impute null, NaN and infinite measures, which the warehouse disallows.

    High and low default to the imputed price to avoid inflating the range. The rest default to 0.
    """

    def impute(name: str, fallback: Column) -> Column:
        return F.coalesce(finite_or_null(F.col(name)), fallback)

    measures = {name: impute(name, F.lit(0.0)) for name in MEASURES}
    for name in ("high_24h", "low_24h"):
        measures[name] = impute(name, measures["current_price"])
    return {**measures, "market_cap_rank": F.coalesce("market_cap_rank", F.lit(0))}
