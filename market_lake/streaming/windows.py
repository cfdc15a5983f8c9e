"""Streaming price aggregations over event-time windows. Late quotes update the windows they fall in."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.times import MICROS_PER_HOUR, time_bucket
from market_lake.operators.quotes import filter_valid_quotes
from market_lake.schemas import DOUBLE, LONG, STRING, TICK, TIMESTAMP
from market_lake.session import run_concurrently
from market_lake.sources.scratch import materialize
from market_lake.streaming.live_table import BatchLog, LiveJob, LiveTable, parts_of

_CANDLE_SCHEMA = schemas.columns(
    id=STRING,
    hour_start=TIMESTAMP,
    open=TICK,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close=TICK,
    quotes=LONG,
)
_RANGE_SCHEMA = schemas.columns(
    id=STRING, period_start=TIMESTAMP, high_price=DOUBLE, low_price=DOUBLE
)


@dataclass(frozen=True)
class HourlyCandles(LiveJob):
    """Maintains open, high, low and close (OHLC) prices per coin and UTC hour.

    Each candle stores its open and close timestamps, so it can be updated without rereading earlier
    quotes. Only quote ids are logged, partitioned by time slot, to deduplicate redelivered quotes.
    """

    slot_hours: int = 24

    @property
    def candles(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/candles",
            _CANDLE_SCHEMA,
            _merge_candles,
            "hour_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_slot = time_bucket("updated_at", self.slot_hours * MICROS_PER_HOUR)
        return filter_valid_quotes(stream).select(
            "id", *TICK.names, time_slot.alias("part")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        quote_id_log = BatchLog(
            self.spark, f"{self.root}/seen", schemas.columns(quote_id=LONG)
        )
        batch = materialize(batch.distinct())
        new_quotes = batch.join(
            quote_id_log.before(batch_id, parts_of(batch)), "quote_id", "left_anti"
        )
        hour_start_micros = time_bucket("updated_at", MICROS_PER_HOUR) * MICROS_PER_HOUR
        single_quote_candles = new_quotes.select(
            "id",
            F.timestamp_micros(hour_start_micros).alias("hour_start"),
            F.struct(*TICK.names).alias("open"),
            F.col("current_price").alias("high_price"),
            F.col("current_price").alias("low_price"),
            F.struct(*TICK.names).alias("close"),
            F.lit(1).alias("quotes"),
        )
        run_concurrently(
            self.spark,
            partial(quote_id_log.append, batch_id, new_quotes),
            partial(self.candles.apply, batch_id, single_quote_candles),
        )

    def result(self) -> DataFrame:
        return self.candles.read().select(
            "id",
            "hour_start",
            F.col("open.current_price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("close.current_price").alias("close_price"),
            "quotes",
        )


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("id", "hour_start").agg(
        F.min("open").alias("open"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("close").alias("close"),
        F.sum("quotes").alias("quotes"),
    )


@dataclass(frozen=True)
class SlidingRanges(LiveJob):
    """Maintains each coin's high and low price over sliding windows aligned to UTC hours."""

    period_hours: int = 24
    slide_hours: int = 6

    @property
    def ranges(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/ranges",
            _RANGE_SCHEMA,
            _merge_ranges,
            "period_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sliding_window = F.window(
            "updated_at", f"{self.period_hours} hours", f"{self.slide_hours} hours"
        )
        return (
            filter_valid_quotes(stream)
            .select("id", sliding_window.alias("period"), "current_price")
            .select(
                "id",
                F.col("period.start").alias("period_start"),
                F.col("current_price").alias("high_price"),
                F.col("current_price").alias("low_price"),
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.ranges.apply(batch_id, batch)

    def result(self) -> DataFrame:
        price_range = F.col("high_price") - F.col("low_price")
        return self.ranges.read().select(
            *_RANGE_SCHEMA.names, price_range.alias("price_range")
        )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    grouped = ranges.groupBy("id", "period_start")
    return grouped.agg(
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price")
    )
