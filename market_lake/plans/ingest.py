"""The Bronze job: land the quote feed as raw JSON documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from market_lake.functions.times import covering_date_range
from market_lake.operators.bronze import (
    PAGE_SIZE,
    collection_start_times,
    pack_envelopes,
    quotes_fetched_on,
)
from market_lake.plans.report import DONE, FAILED, Outcome, Report, build_and_log_report
from market_lake.sources.lake import Lake


def ingest_bronze(
    quotes: DataFrame,
    lake: Lake,
    days: Sequence[date] | None = None,
    page_size: int = PAGE_SIZE,
    page: int | None = 1,
) -> Report:
    """Write one page of each day's coins, ranked by market cap, or all pages if ``page=None``.

    No cleaning is applied, so downstream stages can always be replayed from Bronze. ``days`` defaults
    to the feed's full date range. A rerun overwrites only the days it has quotes for.
    """
    if days is not None:
        quotes = quotes_fetched_on(quotes, days)
    start_times = collection_start_times(quotes).toArrow()
    days = (
        covering_date_range(start_times["run_date"].to_pylist())
        if days is None
        else sorted(set(days))
    )
    documents = pack_envelopes(
        quotes, lake.spark.createDataFrame(start_times), page_size, page
    )
    written_counts = lake.bronze.replace_days(documents)
    outcomes = (
        (
            Outcome(day, "bronze", DONE, written_counts[day])
            if day in written_counts
            else Outcome(day, "bronze", FAILED, reason="missing: no quotes")
        )
        for day in days
    )
    return build_and_log_report(outcomes, {"bronze": lake.bronze.path})
