"""Live tables of the feed's quotes: deduplicated updates and the latest quote per coin."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from market_lake import schemas
from market_lake.functions.text import normalize_symbol
from market_lake.operators.gold import with_mapped_keys
from market_lake.operators.ordering import last_per_group
from market_lake.operators.quotes import filter_valid_quotes
from market_lake.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from market_lake.streaming.live_table import LiveJob, LiveTable

_QUOTE_UPDATE_SCHEMA = schemas.columns(
    id=STRING,
    updated_at=TIMESTAMP,
    quote_id=LONG,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    fetched_at=TIMESTAMP,
)
_LATEST_QUOTE_SCHEMA = schemas.columns(
    coin_id=STRING,
    quote_id=LONG,
    updated_at=TIMESTAMP,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    fetched_at=TIMESTAMP,
)
_MAPPED_KEYS_SCHEMA = schemas.columns(category_key=LONG, platform_key=LONG)


@dataclass(frozen=True)
class QuoteUpdates(LiveJob):
    """Deduplicates quotes by coin and event time, keeping the latest fetch so that corrections apply."""

    @property
    def updates(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/updates",
            _QUOTE_UPDATE_SCHEMA,
            _deduplicate_polls,
            "updated_at",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_quotes(stream).select(_QUOTE_UPDATE_SCHEMA.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.apply(batch_id, batch)

    def result(self) -> DataFrame:
        return self.updates.read().drop("fetched_at")


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    return last_per_group(polls, ["id", "updated_at"], ["fetched_at", "quote_id"])


@dataclass(frozen=True)
class LatestQuotes(LiveJob):
    """Maintains the latest quote per coin by event time, so a stale quote never overwrites a newer one."""

    mapping: DataFrame

    @property
    def latest(self) -> LiveTable:
        schema = schemas.concat_schemas(_LATEST_QUOTE_SCHEMA, _MAPPED_KEYS_SCHEMA)
        return LiveTable(
            self.spark, f"{self.root}/latest", schema, _get_latest_quotes, "coin_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_quotes(stream)
            .withColumnRenamed("id", "coin_id")
            .select(_LATEST_QUOTE_SCHEMA.names)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        latest_quotes = _get_latest_quotes(batch).withColumn(
            "symbol", normalize_symbol("symbol")
        )
        self.latest.apply(batch_id, with_mapped_keys(latest_quotes, self.mapping))

    def result(self) -> DataFrame:
        return self.latest.read().drop("fetched_at")


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return last_per_group(quotes, ["coin_id"], ["updated_at", "fetched_at", "quote_id"])
