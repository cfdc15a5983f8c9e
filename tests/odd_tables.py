"""Generate small synthetic input tables with ties, duplicates, missing data and malformed values."""

import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from market_lake.sources.tables import TABLE_SCHEMAS

FIRST_DAY = date(2024, 11, 24)
COINS = [
    "",
    " a",
    "A",
    "a",
    "a ",
    "é",
    "～",
    "\U0001f600",
    *(f"coin-{n}" for n in range(62)),
]
NAMES = ["", "Twin", "twin", " Twin", "é", "é", "～", "\U0001f600", "\U0001f600" * 100]
SYMBOLS = ["", " ", "ab", "\tAB\n", "　ab\xa0", "a b", "ж", "twin", "x" * 20 + " "]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
NUMERIC_STRINGS = [" 2 ", "1e3", "+.5", "7.", "INF", "+Infinity", "1E-2"]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "1d",
    "1f",
    "1,000",
    "0x10",
    "1 2",
    "infinit",
    True,
    [1],
    {"a": 1},
]
INVALID_TIMESTAMPS = [None, "", "pending", "2025-02-30T00:00:00Z", "now", "1700000000"]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to the folder as Parquet. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    gold_coins, gold_facts, gold_dates = _generate_gold(rng)
    return {
        "market_quotes": _generate_quotes(rng),
        "bronze_envelopes": _generate_envelopes(rng),
        "silver_quotes": _generate_silver(rng),
        "gold_coins": gold_coins,
        "gold_facts": gold_facts,
        "gold_dates": gold_dates,
        "fact_crypto_prices": _generate_facts(rng),
        "dim_crypto": [
            _make_coin(rng, coin_id, rng.randint(1, 55)) for coin_id in COINS[:60]
        ],
        "dim_date": [make_date_row(_day(n)) for n in range(42) if n not in (7, 20)],
        "dim_category": [
            {
                "category_key": key,
                "category_name": name,
                "category_desc": rng.choice([None, "d"]),
            }
            for key, name in [
                (1, "Novelty"),
                (2, "Novelty"),
                (3, "n" * 101),
                (8, "Unsorted"),
            ]
        ],
        "dim_platform": [
            {"platform_key": key, "platform_name": name, "blockchain": "chain"}
            for key, name in [(1, "One"), (2, "One"), (5, "Unused"), (9, "")]
        ],
        "coin_mapping": [
            {
                "coin_id": coin_id,
                "category_key": rng.randint(1, 3),
                "platform_key": rng.randint(1, 2),
            }
            for coin_id in ["A", "a ", "É", *COINS[10:40]]
        ]
        + [{"coin_id": "mismapped", "category_key": 77, "platform_key": 1}],
    }


def make_date_row(day: date) -> dict:
    return {
        "date_key": int(day.strftime("%Y%m%d")),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": day.strftime("%B"),
        "week": day.isocalendar().week,
        "day": day.day,
        "day_name": day.strftime("%A"),
        "is_weekend": day.isoweekday() > 5,
    }


class _RandomValueGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_rate=0.1):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def amount(self) -> float:
        """Return one of a few exactly representable floats, so that ties are common."""
        return self.choice([0.5, 1.0, 1.25, 2.0, 4.0, 5.0, 8.0, 1024.0])


def _day(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def _noon(day: date) -> datetime:
    return datetime.combine(day, time(12), UTC)


def _format_timestamp(rng: _RandomValueGenerator, timestamp: datetime) -> str:
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    local_timestamp = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([-120, 330])))
    )
    return rng.choice([naive_iso, naive_iso + "Z", local_timestamp.isoformat()])


def _make_optional_measures(
    rng: _RandomValueGenerator, pct_change_column: str, edge_case_values: list
) -> dict:
    columns = (
        "total_volume",
        "high_24h",
        "low_24h",
        "price_change_24h",
        pct_change_column,
    )
    return {
        column: rng.mostly(rng.amount() - 2, edge_case_values) for column in columns
    }


def _make_record(
    rng: _RandomValueGenerator,
    coin_id: str | None,
    timestamp: datetime,
    error_rate: float,
) -> dict:
    return {
        "id": coin_id,
        "symbol": rng.mostly(
            rng.mostly(f"s{coin_id}", SYMBOLS, 0.02), [None, "x" * 21], error_rate
        ),
        "name": rng.mostly(
            rng.mostly(f"N{coin_id}", NAMES, 0.02), [None, "n" * 101], error_rate
        ),
        "current_price": rng.mostly(rng.amount(), [0.0, -1.0], error_rate),
        "market_cap": rng.mostly(rng.amount() - 0.5, [-1.0], error_rate),
        "market_cap_rank": rng.mostly(rng.randint(1, 60), [None], error_rate),
        **_make_optional_measures(rng, "price_change_percentage_24h", [None]),
        "last_updated": rng.mostly(
            _format_timestamp(rng, timestamp), INVALID_TIMESTAMPS, error_rate
        ),
    }


def _generate_quotes(rng: _RandomValueGenerator) -> list[dict]:
    rows = []
    for quote_id in rng.sample(range(10_000), 1200):
        day_offset = rng.choice([39, 40, 41, 42, 44, 45, 46])
        fetched_at = _noon(_day(day_offset)) + timedelta(
            hours=rng.randrange(-12, 12, 3), microseconds=rng.mostly(0, [1, 999_999])
        )
        updated_at = fetched_at - timedelta(hours=rng.mostly(0, [3, 24, 72]))
        coin_id = rng.mostly(rng.mostly(rng.choice(COINS), ["a"], 0.33), [None], 0.02)
        record = _make_record(
            rng, coin_id, updated_at, 0.05 if day_offset in (41, 45) else 0
        )
        for column in ("current_price", "market_cap", "high_24h", "price_change_24h"):
            record[column] = rng.mostly(
                record[column], [None, math.nan, math.inf], 0.04
            )
        rows += [
            {"quote_id": quote_id, "fetched_at": fetched_at, **record}
        ] * rng.mostly(1, [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_envelopes(rng: _RandomValueGenerator) -> list[dict]:
    writes = []
    for day_offset in set(range(38, 62)) - {47}:
        day = _day(day_offset)
        coin_ids = rng.sample(COINS, 12) + ["mismapped"] * (day_offset == 50)
        for page in range(3):
            for _ in range(rng.mostly(1, [2, 3], 0.25)):
                object_key = f"{day:%Y/%m/%d}/raw-{page + 1:06d}.json"
                writes.append(
                    (object_key, _make_body(rng, day, coin_ids[page::3], day_offset))
                )
    writes += [
        writes[0],
        ("stray.json", writes[1][1]),
        ("2025/13/40/raw-000001.json", "{}"),
    ]
    envelope_ids = sorted(rng.sample(range(10_000), len(writes)))
    rows = [
        {
            "envelope_id": envelope_id,
            "object_key": object_key,
            "landed_at": _noon(FIRST_DAY),
            "body": body,
        }
        for envelope_id, (object_key, body) in zip(envelope_ids, writes)
    ]
    rng.shuffle(rows)
    return rows


def _make_body(
    rng: _RandomValueGenerator, day: date, coin_ids: list[str], day_offset: int
) -> str:
    records = []
    for coin_id in coin_ids:
        timestamp = _noon(day) + timedelta(days=rng.mostly(0, [-2, -1, 1], 0.03))
        record = _make_record(
            rng, rng.mostly(coin_id, [None, None, None, "a"], 0.05), timestamp, 0.003
        )
        for column in ("current_price", "market_cap", "total_volume", "low_24h"):
            record[column] = rng.mostly(
                record[column], NUMERIC_STRINGS + INVALID_NUMBERS, 0.2
            )
        record["market_cap_rank"] = rng.mostly(
            record["market_cap_rank"], [" 3 ", 4.9, "1e1"]
        )
        record.update(
            rng.mostly({}, [{"tags": ["x"]}, {"ID": None}, {"a.b": {"id": 1}}])
        )
        record.pop(
            "high_24h" if day_offset == 44 else rng.mostly("", ["id", "high_24h"]), None
        )
        records.append(rng.mostly(record, [None, 5, "text", [], {}], 0.03))
    envelope = {
        "collected_at": rng.mostly(
            _format_timestamp(rng, _noon(day)), INVALID_TIMESTAMPS
        ),
        "count": rng.mostly(len(records), [None, 99, "many"]),
        "data": [] if day_offset == 53 else rng.mostly(records, [[]], 0.05),
    }
    body = json.dumps(envelope, indent=2, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        body[:-1],
        body + " x",
        body + body,
        f"[{body}]",
        "",
        "null",
        '{"data": {}}',
    ]
    return rng.mostly(body, malformed_bodies, 0.9 if day_offset == 56 else 0.04)


def _generate_silver(rng: _RandomValueGenerator) -> list[dict]:
    rows = []
    for day_offset in (33, 34, 35, 37, 38, 39, 40):
        error_rate = 0.05 if day_offset in (34, 39) else 0
        coin_ids = (
            rng.choices(COINS, k=40)
            if day_offset % 2
            else rng.sample(COINS, 3 + day_offset % 4 * 20)
        )
        coin_ids += ["mismapped"] * (day_offset == 35)
        for pos, coin_id in zip(rng.sample(range(3, 500), len(coin_ids)), coin_ids):
            timestamp = _noon(_day(day_offset)) + timedelta(
                hours=rng.mostly(0, [-60, -12, 12])
            )
            rows.append(
                {
                    "run_date": _day(day_offset),
                    "pos": pos,
                    "coin_id": coin_id,
                    "symbol": rng.mostly("S", [None, "T", "x" * 21]),
                    "name": rng.mostly("Twin", [None, *NAMES, "n" * 101], 0.3),
                    "current_price": rng.mostly(
                        rng.amount(), [0.0, -0.0, -1.0, *NON_FINITE_VALUES]
                    ),
                    "market_cap": rng.mostly(
                        rng.amount(), [0.0, -1.0, *NON_FINITE_VALUES]
                    ),
                    "market_cap_rank": rng.mostly(
                        rng.randint(1, 60), [None], error_rate
                    ),
                    **_make_optional_measures(
                        rng, "price_change_pct_24h", [None, *NON_FINITE_VALUES]
                    ),
                    "collected_at": rng.mostly(timestamp, [None], error_rate),
                }
            )
    return rows


def _make_coin(rng: _RandomValueGenerator, coin_id: str, crypto_key: int) -> dict:
    return {
        "crypto_key": crypto_key,
        "coin_id": coin_id,
        "name": rng.mostly(f"N{coin_id}", NAMES, 0.4),
        "symbol": "S",
        "category_key": rng.mostly(8, [1, 2, 77], 0.4),
        "platform_key": rng.mostly(9, [1, 77], 0.4),
    }


def _make_fact(
    rng: _RandomValueGenerator, crypto_key: int, day: date, edge_case_values: list
) -> dict:
    date_key = make_date_row(day)["date_key"]
    return {
        "fact_id": crypto_key * 10**8 + date_key,
        "crypto_key": crypto_key,
        "date_key": date_key,
        "category_key": rng.mostly([1, 2, 3, 8][crypto_key % 4], [8, 77]),
        "platform_key": rng.mostly([1, 2, 9][crypto_key % 3], [9, 77]),
        "current_price": rng.mostly(rng.amount(), [0.0, -1.0, *edge_case_values[1:]]),
        "market_cap": rng.mostly(
            rng.amount() * (1 + crypto_key % 7), [0.0, *edge_case_values[1:]]
        ),
        "market_cap_rank": rng.randint(0, 70),
        **_make_optional_measures(rng, "price_change_pct_24h", edge_case_values),
    }


def _generate_facts(rng: _RandomValueGenerator) -> list[dict]:
    rows = []
    for day_offset in set(range(40)) - {3, 15, 16, 37}:
        for crypto_key in rng.sample(range(1, 61), rng.mostly(45, [1, 10, 11], 0.25)):
            if crypto_key < 55 or rng.random() < 0.1:
                rows.append(_make_fact(rng, crypto_key, _day(day_offset), [0.0]))
                if crypto_key % 20 == 0:
                    rows[-1].update(current_price=1.0, price_change_pct_24h=0.1)
                if day_offset == 9:
                    rows[-1].update(market_cap=0.0)
    rng.shuffle(rows)
    return rows


def _generate_gold(
    rng: _RandomValueGenerator,
) -> tuple[list[dict], list[dict], list[dict]]:
    coins, facts, dates = [], [], []
    for day_offset in set(range(37, 49)) - {42}:
        run_fields = {"run_date": _day(day_offset)}
        for crypto_key, coin_id in enumerate(rng.choices(COINS, k=25), start=1):
            if day_offset != 46 and rng.random() < 0.9:
                coins.append({**run_fields, **_make_coin(rng, coin_id, crypto_key)})
                coins[-1].update(
                    rng.mostly({}, [{"name": None}, {"symbol": "x" * 21}], 0.008)
                )
            if day_offset != 48:
                day = _day(day_offset + rng.mostly(0, [-3, -1, -1, 1], 0.06))
                facts.append(
                    {
                        **run_fields,
                        **_make_fact(rng, crypto_key, day, [None, *NON_FINITE_VALUES]),
                    }
                )
        dates += [
            {**run_fields, **make_date_row(_day(day_offset + n))}
            for n in (-1, 0, 5)
            if rng.random() < 0.8
        ]
    return coins, facts, dates
