"""Filter the polled feed to quotes that are usable in a coin's price time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.functions.numbers import is_finite
from market_lake.functions.times import parse_instant


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with an id, a finite positive price and a valid timestamp, added as ``updated_at``."""
    has_valid_price = (F.col("current_price") > 0) & is_finite("current_price")
    # The generator blocks predicate pushdown, which would duplicate the parsing in the filter below.
    parsed_timestamp = F.explode(F.array(parse_instant(F.col("last_updated"))))
    return (
        quotes.filter(F.col("id").isNotNull() & has_valid_price)
        .withColumn("updated_at", parsed_timestamp)
        .filter(F.col("updated_at").isNotNull())
    )
