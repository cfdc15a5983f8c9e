"""Test data builders. All coins and prices are synthetic."""

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from market_lake.functions.times import key_of_day
from market_lake.operators.bronze import latest_documents
from market_lake.seeds import create_default_seeds
from market_lake.sources.tables import TABLE_SCHEMAS, create_small_dataframe
from market_lake.star import Star
from tests.odd_tables import make_date_row


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 11) -> datetime:
    return datetime.combine(day(day_number), time(), UTC) + timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return create_small_dataframe(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def make_record(coin: str | None, on: int, **overrides) -> dict:
    return {
        "id": coin,
        "symbol": " sym ",
        "name": f"Coin {coin}",
        "current_price": 2.0,
        "market_cap": 100.0,
        "market_cap_rank": 1,
        "total_volume": 10.0,
        "high_24h": 3.0,
        "low_24h": 1.0,
        "price_change_24h": 0.0,
        "price_change_percentage_24h": 0.0,
        "last_updated": make_timestamp(on).isoformat(),
        **overrides,
    }


def make_quote(
    quote_id: int, coin: str | None, on: int, hours: float = 11, **overrides
) -> dict:
    timestamps = {
        "fetched_at": make_timestamp(on, hours),
        "last_updated": make_timestamp(on, hours).isoformat(),
    }
    return {"quote_id": quote_id, **make_record(coin, on), **timestamps, **overrides}


def make_envelope(
    envelope_id: int, on: int, records: list | str, page: int = 1
) -> dict:
    body = (
        records if isinstance(records, str) else json.dumps({"data": records}, indent=2)
    )
    key = f"{day(on):%Y/%m/%d}/raw-{page:06d}.json"
    return {
        "envelope_id": envelope_id,
        "object_key": key,
        "landed_at": make_timestamp(on),
        "body": body,
    }


def make_documents(spark: SparkSession, *envelopes: dict) -> DataFrame:
    return latest_documents(table(spark, "bronze_envelopes", list(envelopes)))


def make_silver_row(coin: str, on: int, pos: int, **overrides) -> dict:
    metadata = {
        "run_date": day(on),
        "pos": pos,
        "coin_id": coin,
        "collected_at": make_timestamp(on),
    }
    return {
        **make_record(coin, on),
        "symbol": "SYM",
        "price_change_pct_24h": 0.0,
        **metadata,
        **overrides,
    }


def make_coin(key: int, coin_id: str, **overrides) -> dict:
    identifiers = {"coin_id": coin_id, "name": f"Coin {coin_id}", "symbol": "SYM"}
    return {
        "crypto_key": key,
        **identifiers,
        "category_key": 8,
        "platform_key": 9,
        **overrides,
    }


def make_fact(key: int, on: int, **overrides) -> dict:
    date_key = key_of_day(day(on))
    keys = {"fact_id": key * 10**8 + date_key, "crypto_key": key, "date_key": date_key}
    return {
        **make_silver_row("", on, 0),
        "category_key": 8,
        "platform_key": 9,
        **keys,
        **overrides,
    }


def gold_runs(spark: SparkSession, quotes_by_run: dict[int, list[dict]]) -> Star:
    """Build the Gold star schema from each run's quotes, given in feed order.

    Each quote requires ``coin`` and may also set ``on`` (a day number) and measures.
    """
    coins, facts, dates = [], [], {}
    for run_day, quotes in quotes_by_run.items():
        for key, quote in enumerate(quotes, start=1):
            values = {"on": run_day, **quote, "run_date": day(run_day)}
            coins.append(make_coin(key, quote["coin"], **values))
            facts.append(make_fact(key, **values))
            dates[run_day, values["on"]] = {
                "run_date": day(run_day),
                **make_date_row(day(values["on"])),
            }
    seeds = create_default_seeds(spark)
    return Star(
        seeds.categories,
        seeds.platforms,
        table(spark, "gold_coins", coins),
        table(spark, "gold_dates", list(dates.values())),
        table(spark, "gold_facts", facts),
    )


def data_files(folder: str) -> dict[str, int]:
    """Map each data file under a folder to its modification time, for detecting rewrites."""
    paths = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in paths}
