"""Streams must end with the batch answer, whatever the arrival order, batching and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from market_lake.plans.ingest import ingest_bronze
from market_lake.plans.load import load_warehouse
from market_lake.plans.maintenance import restate_fact_mapping
from market_lake.plans.pipeline import Pipeline
from market_lake.plans.reload import reload_dates
from market_lake.queries import inputs, live, runs
from market_lake.schemas import FACT_TABLE
from market_lake.seeds import create_default_seeds
from market_lake.sources.tables import read_table, stream_table
from market_lake.sources.unfinished import UnfinishedDays
from market_lake.streaming import live_table
from market_lake.streaming.alerts import FeedOutages, PriceJumps
from market_lake.streaming.incremental import IncrementalLoad
from market_lake.streaming.live_table import LiveTable
from market_lake.streaming.quotes import LatestQuotes, QuoteUpdates
from market_lake.streaming.totals import DashboardTotals
from market_lake.streaming.windows import HourlyCandles, SlidingRanges
from tests import odd_tables
from tests.builders import (
    make_timestamp,
    make_coin,
    data_files,
    day,
    make_envelope,
    gold_runs,
    make_quote,
    make_record,
    table,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    collect_rows,
)

QUOTES_TABLE = "market_quotes"
JOBS = {
    QuoteUpdates: (QUOTES_TABLE, [], live.QUOTE_UPDATES_SQL),
    LatestQuotes: (QUOTES_TABLE, ["coin_mapping"], live.LATEST_QUOTES_SQL),
    HourlyCandles: (QUOTES_TABLE, [], live.HOURLY_CANDLES_SQL),
    SlidingRanges: (QUOTES_TABLE, [], live.SLIDING_RANGES_SQL),
    FeedOutages: (QUOTES_TABLE, [], live.FEED_OUTAGES_SQL),
    PriceJumps: (QUOTES_TABLE, [], live.PRICE_JUMPS_SQL),
    DashboardTotals: (FACT_TABLE, ["dim_crypto"], live.NAME_TOTALS_SQL),
}


class FileStreamSource:
    """A table that grows by one file for each delivery."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = folder / f"{name}.parquet"
        self.path.mkdir()

    def deliver(self, rows: list[dict]):
        number = len(list(self.path.iterdir()))
        odd_tables.write_rows(self.path / f"{number}.parquet", self.name, rows)
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def crash_before_commit(job, stream, monkeypatch):
    """Let a batch do all its writing and then die, so that Spark will replay it."""
    update = type(job).update

    def update_and_die(self, batch, batch_id):
        update(self, batch, batch_id)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(type(job), "update", update_and_die)
        job.catch_up(stream)


def crash_during_overwrite(job, stream, monkeypatch):
    """Die when only some of a batch's rows are in a live table."""
    apply = LiveTable.apply

    def lose_rows(self, batch_id, changes):
        apply(self, batch_id, changes.sample(0.5, 1))
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(LiveTable, "apply", lose_rows)
        job.catch_up(stream)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_shuffled_deliveries_and_crashes_change_nothing(
    spark, odd_folder, tmp_path, monkeypatch, kind
):
    # Every second batch then compacts, so the stops hit plain and compacting batches alike.
    monkeypatch.setattr(live_table, "_RUNS_PER_LEVEL", 2)
    name, lookups, sql = JOBS[kind]
    job = kind(
        spark,
        str(tmp_path / "job"),
        *(read_table(spark, odd_folder, n) for n in lookups),
    )
    rows = odd_tables.generate_tables(seed=1)[name]
    feed = FileStreamSource(spark, tmp_path, name)
    random.Random(2).shuffle(rows)

    crash_before_commit(job, feed.deliver(rows[:300]), monkeypatch)
    job.catch_up(feed.deliver([]))
    crash_before_commit(job, feed.deliver(rows[300:600]), monkeypatch)
    job.catch_up(feed.deliver(rows[600:-40]))
    crash_during_overwrite(job, feed.deliver(rows[-40:-5]), monkeypatch)
    job.catch_up(feed.deliver(rows[-5:]))

    assert_matches_sql(job.result(), odd_folder, sql)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_one_row_batch_writes_a_few_rows_however_large_the_table(
    spark, tmp_path, kind
):
    name, lookups, _ = JOBS[kind]
    folder = data_folder("sf0.01")
    job = kind(
        spark, str(tmp_path / "job"), *(read_table(spark, folder, n) for n in lookups)
    )
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    feed = FileStreamSource(spark, tmp_path, name)
    late_row = rows.pop(len(rows) // 2)

    def rows_written_for(delivery: list[dict]) -> int:
        before = data_files(job.root).items()
        job.catch_up(feed.deliver(delivery))
        written = [
            path
            for path, _ in data_files(job.root).items() - before
            if path.endswith(".parquet")
        ]
        return sum(pq.read_metadata(path).num_rows for path in written)

    assert rows_written_for(rows) > 100
    assert 1 <= rows_written_for([late_row]) <= 4


def test_a_partitioned_table_can_be_streamed(spark, odd_folder, tmp_path):
    for name, partitions in ((FACT_TABLE, ["date_key"]), ("dim_crypto", None)):
        read_table(spark, odd_folder, name).write.parquet(
            f"{tmp_path}/{name}.parquet", partitionBy=partitions
        )
    assert_matches_sql(
        live.stream_dashboard_totals(spark, str(tmp_path)),
        odd_folder,
        live.NAME_TOTALS_SQL,
    )


def test_a_late_quote_withdraws_and_raises_jump_alerts_days_away(spark, tmp_path):
    job = PriceJumps(spark, str(tmp_path / "job"))
    feed = FileStreamSource(spark, tmp_path, QUOTES_TABLE)

    def alerts_after(*prices: tuple[int, float]):
        job.catch_up(
            feed.deliver([make_quote(on, "a", on, current_price=p) for on, p in prices])
        )
        return sorted(
            collect_rows(job.result().select("quote_id", "previous_quote_id"))
        )

    assert alerts_after((10, 100.0), (30, 150.0)) == [(30, 10)]
    assert alerts_after((20, 125.0)) == []
    assert collect_rows(job.alerts.read().select("quote_id", "withdrawn")) == [
        (30, True)
    ]
    assert alerts_after((1, 10.0), (25, 100.0)) == [(10, 1), (30, 25)]


def test_outages_open_close_and_are_withdrawn(spark, tmp_path):
    job = FeedOutages(spark, str(tmp_path / "job"))
    feed = FileStreamSource(spark, tmp_path, QUOTES_TABLE)

    def outages_after(*polls: tuple[str, int]):
        job.catch_up(
            feed.deliver([make_quote(on, coin_id, on) for coin_id, on in polls])
        )
        return job.result()

    assert_same_rows(outages_after(("a", 1), ("b", 2)), [])
    assert_same_rows(outages_after(("b", 3)), [("a", make_timestamp(1), None)])
    assert_same_rows(
        outages_after(("a", 3)), [("a", make_timestamp(1), make_timestamp(3))]
    )
    assert_same_rows(outages_after(("a", 2)), [])


def test_running_totals_follow_the_warehouse_as_it_is_loaded(
    spark, warehouse, tmp_path
):
    coins = table(spark, "dim_crypto", [make_coin(1, "a")])
    job = DashboardTotals(spark, str(tmp_path / "job"), coins)
    query = job.start(warehouse.stream_facts(), every="1 second")
    try:
        for on in (1, 2):
            load_warehouse(gold_runs(spark, {on: [{"coin": "a"}]}), warehouse)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [("Coin a", 2, 4.0, 200.0, 4.0, 20250102)]


def test_running_totals_count_a_rewritten_date_once(spark, warehouse, tmp_path):
    job = DashboardTotals(
        spark,
        str(tmp_path / "job"),
        table(spark, "dim_crypto", [make_coin(1, "a"), make_coin(2, "b")]),
    )
    gold = gold_runs(spark, {n: [{"coin": "a"}, {"coin": "b"}] for n in (1, 2)})

    def totals():
        job.catch_up(warehouse.stream_facts())
        return sorted(
            collect_rows(
                job.result().select(
                    "name", "facts", "total_market_cap", "last_date_key"
                )
            )
        )

    load_warehouse(gold, warehouse, [day(1)])
    half_written = gold.facts.filter("fact_id = 120250102").withColumn(
        "batch_size", F.lit(2)
    )
    warehouse.append(FACT_TABLE, half_written)
    assert totals() == [("Coin a", 2, 200.0, 20250102), ("Coin b", 1, 100.0, 20250101)]

    load_warehouse(gold, warehouse)
    recovered = totals()
    assert recovered == [("Coin a", 2, 200.0, 20250102), ("Coin b", 2, 200.0, 20250102)]

    mapping = table(
        spark, "coin_mapping", [{"coin_id": "a", "category_key": 1, "platform_key": 1}]
    )
    assert (
        restate_fact_mapping(warehouse, mapping).count() == 2 and totals() == recovered
    )

    reload_dates(
        gold_runs(spark, {2: [{"coin": "a", "market_cap": 5.0}]}),
        warehouse,
        {day(2): day(2)},
    )
    assert totals() == [("Coin a", 2, 105.0, 20250102), ("Coin b", 1, 100.0, 20250101)]


def test_a_job_refuses_to_resume_with_another_layout(spark, tmp_path):
    job = HourlyCandles(spark, str(tmp_path / "job"))
    stream = FileStreamSource(spark, tmp_path, QUOTES_TABLE).deliver(
        [make_quote(1, "a", 1)]
    )
    job.catch_up(stream)
    with pytest.raises(ValueError, match="slot_hours"):
        replace(job, slot_hours=1).catch_up(stream)


def test_incremental_load_equals_a_backfill_despite_crashes_and_replays(
    spark, odd_folder, tmp_path, monkeypatch
):
    job = IncrementalLoad(
        spark, str(tmp_path / "job"), inputs.create_pipeline(spark, odd_folder)
    )
    feed = FileStreamSource(spark, tmp_path, "bronze_envelopes")
    rows = odd_tables.generate_tables(1)["bronze_envelopes"]
    early = [row for row in rows if row["object_key"] < "2025/01/12"]

    crash_before_commit(job, feed.deliver(early), monkeypatch)
    job.catch_up(feed.deliver(rows))

    added = job.pipeline.warehouse.loaded_facts().select(
        "coin_id",
        "date_key",
        "category_key",
        "platform_key",
        "current_price",
        "market_cap",
    )
    assert_matches_sql(added, odd_folder, runs.STREAMED_FACTS_SQL)


def test_a_late_page_is_processed_with_the_rest_of_its_day(
    spark, lake, warehouse, tmp_path
):
    job = IncrementalLoad(
        spark,
        str(tmp_path / "job"),
        Pipeline(lake, warehouse, create_default_seeds(spark)),
    )
    feed = FileStreamSource(spark, tmp_path, "bronze_envelopes")

    job.catch_up(feed.deliver([make_envelope(1, 1, [make_record("a", 1)])]))
    job.catch_up(feed.deliver([make_envelope(2, 1, [make_record("b", 1)], page=2)]))

    assert_same_rows(lake.silver.read().select("pos", "coin_id"), [(0, "a"), (1, "b")])
    assert collect_rows(warehouse.loaded_facts().select("coin_id")) == [("a",)]


def test_incremental_load_can_follow_the_bronze_folder(
    spark, lake, warehouse, tmp_path
):
    job = IncrementalLoad(
        spark,
        str(tmp_path / "job"),
        Pipeline(lake, warehouse, create_default_seeds(spark)),
    )
    ingest_bronze(
        table(spark, QUOTES_TABLE, [make_quote(1, "a", 1), make_quote(2, "b", 2)]), lake
    )

    job.catch_up(lake.bronze.stream())

    assert_same_rows(
        warehouse.loaded_facts().select("fact_id"), [(120250101,), (220250102,)]
    )


def test_triggers_between_the_pages_of_a_day_lose_none_of_its_facts(
    spark, lake, warehouse, tmp_path
):
    job = IncrementalLoad(
        spark,
        str(tmp_path / "job"),
        Pipeline(lake, warehouse, create_default_seeds(spark)),
    )
    Path(lake.bronze.location(day(1))).mkdir(parents=True)

    with UnfinishedDays(spark, lake.bronze.path).writing([day(1)]) as finished:
        for page, coin_id in enumerate("ab", start=1):
            document = make_envelope(page, 1, [make_record(coin_id, 1)], page)
            Path(lake.bronze.path, document["object_key"]).write_text(document["body"])
            job.catch_up(lake.bronze.stream())
            assert warehouse.loaded_facts().isEmpty()
        finished.add(day(1))
    job.catch_up(lake.bronze.stream())

    assert_same_rows(warehouse.loaded_facts().select("coin_id"), [("a",), ("b",)])
