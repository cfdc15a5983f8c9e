import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from market_lake.operators.bronze import parse_typed_envelopes
from market_lake.plans.ingest import ingest_bronze
from market_lake.queries.bronze import bronze_read
from market_lake.sources import files
from market_lake.sources.lake import Lake
from tests import odd_tables
from tests.builders import data_files, day, make_envelope, make_quote, table
from tests.support import collect_rows


def create_market_quotes(spark, num_coins: int, on: int = 1):
    rows = [
        make_quote(on * 100 + n, f"c{n}", on, market_cap=100.0 - n)
        for n in range(num_coins)
    ]
    return table(spark, "market_quotes", rows)


def get_ids_by_object_key(lake):
    return dict(
        collect_rows(
            parse_typed_envelopes(lake.bronze.read()).select("object_key", "data.id")
        )
    )


def test_ingest_writes_strict_json_with_all_record_fields(spark, lake):
    roi = {"times": 1.5, "currency": None, "percentage": 150.0}
    quotes = [
        make_quote(1, "old", 1, hours=9, market_cap=900.0),
        make_quote(2, "old", 1, hours=10, market_cap=math.nan, name=None),
        make_quote(3, "币", 1, roi=roi, notice="n" * 25_000, current_price=math.inf),
        make_quote(4, None, 1, hours=0.5),
    ]
    ingest_bronze(
        table(spark, "market_quotes", quotes).withColumn("tags", F.lit(["new"])), lake
    )

    text = Path(lake.bronze.path, "2025/01/01/raw.json").read_text(encoding="utf-8")
    document = json.loads(text, parse_constant=pytest.fail)
    first, second = document.pop("data")
    assert document == {
        "collected_at": "2025-01-01T00:30:00.000000+00:00",
        "source": "market_quotes",
        "vs_currency": "usd",
        "count": 2,
    }
    assert (first["id"], first["symbol"], first["current_price"]) == (
        "币",
        " sym ",
        "Infinity",
    )
    assert (first["roi"], len(first["notice"]), first["tags"]) == (roi, 25_000, ["new"])
    assert (second["name"], second["roi"], second["market_cap"]) == (None, None, "NaN")
    assert not {"quote_id", "fetched_at"} & set(first)


def test_ingests_only_requested_page(spark, lake):
    ingest_bronze(create_market_quotes(spark, 5), lake, page_size=2, page=2)
    assert get_ids_by_object_key(lake) == {"2025/01/01/raw.json": ["c2", "c3"]}


def test_rerun_overwrites_all_pages_of_target_day_only(spark, lake):
    ingest_bronze(
        create_market_quotes(spark, 5).union(create_market_quotes(spark, 1, on=2)),
        lake,
        page_size=2,
        page=None,
    )
    other_day_files = data_files(lake.bronze.location(day(2)))
    assert len(get_ids_by_object_key(lake)) == 4

    report = ingest_bronze(
        create_market_quotes(spark, 1), lake, [day(1), day(2)], page_size=2, page=None
    )

    assert get_ids_by_object_key(lake) == {
        "2025/01/01/raw-000001.json": ["c0"],
        "2025/01/02/raw-000001.json": ["c0"],
    }
    assert data_files(lake.bronze.location(day(2))) == other_day_files
    assert [(o.rows_written, o.reason) for o in report.outcomes] == [
        (1, None),
        (0, "missing: no quotes"),
    ]


def test_single_document_overwrites_paginated_day(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake with 100% odd ñame"))
    ingest_bronze(create_market_quotes(spark, 3), lake, page_size=2, page=None)
    ingest_bronze(create_market_quotes(spark, 3), lake, page_size=2)
    assert get_ids_by_object_key(lake) == {"2025/01/01/raw.json": ["c0", "c1"]}


def test_rerun_with_fewer_pages_replaces_and_archives_old_pages(spark, lake):
    ingest_bronze(create_market_quotes(spark, 5), lake, page_size=2, page=None)
    ingest_bronze(create_market_quotes(spark, 1), lake, page_size=2, page=None)
    assert [path.name for path in Path(lake.bronze.location(day(1))).iterdir()] == [
        "raw-000001.json"
    ]
    assert (
        len(list(Path(lake.bronze.path + ".replaced").glob("2025-01-01.*/raw-*.json")))
        == 3
    )


def test_rerun_failure_before_swap_preserves_existing_data(spark, lake):
    ingest_bronze(create_market_quotes(spark, 2), lake)
    with pytest.raises(Exception, match="on purpose"):
        ingest_bronze(
            create_market_quotes(spark, 3).withColumn(
                "name", F.raise_error("on purpose").cast("string")
            ),
            lake,
        )
    assert get_ids_by_object_key(lake) == {"2025/01/01/raw.json": ["c0", "c1"]}


def test_partially_written_day_is_hidden_until_rerun(spark, lake, monkeypatch):
    def fail_after_first_page(spark, staging_path: str, destination: str):
        """Simulate a partial rename, since object stores move a directory one file at a time."""
        Path(destination).mkdir(parents=True)
        Path(staging_path, "raw-000001.json").rename(
            Path(destination, "raw-000001.json")
        )
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(files, "rename", fail_after_first_page)
        ingest_bronze(create_market_quotes(spark, 3), lake, page_size=2, page=None)
    assert get_ids_by_object_key(lake) == {}

    ingest_bronze(create_market_quotes(spark, 3), lake, page_size=3, page=None)
    assert get_ids_by_object_key(lake) == {
        "2025/01/01/raw-000001.json": ["c0", "c1", "c2"]
    }


def test_read_existing_raises_for_missing_partition(lake):
    for store in (lake.bronze, lake.silver, lake.gold("dim_date")):
        with pytest.raises(FileNotFoundError):
            store.read_existing(day(1))


def test_bronze_read_preserves_raw_values(spark, tmp_path):
    envelopes = [
        make_envelope(1, 1, [{"id": "replaced"}]),
        make_envelope(
            2, 1, [{"id": "a", "current_price": " 2 "}, {"current_price": True}]
        ),
        make_envelope(3, 1, [], page=2),
    ]
    records_df = bronze_read(
        spark, odd_tables.write(tmp_path, {"bronze_envelopes": envelopes})
    )
    actual_df = records_df.select("envelope_id", "record_index", "id", "current_price")
    assert collect_rows(actual_df) == [(2, 0, "a", " 2 "), (2, 1, None, "true")]
