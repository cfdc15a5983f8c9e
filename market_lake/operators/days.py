"""Helpers for tables with one row per day, which are small enough to broadcast safely."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake.functions.times import day_literals, date_range


def filter_by_run_dates(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep the rows whose ``run_date`` is in ``days``."""
    return df.filter(F.col("run_date").isin(day_literals(days)))


def cross_join_run_dates(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Replicate the rows of a static table for each run date."""
    run_dates = F.array(*day_literals(days)).cast("array<date>")
    return df.select(F.explode(run_dates).alias("run_date"), "*")


def days_spanned(df: DataFrame, date_col: Column | str = "run_date") -> list[date]:
    """Return every calendar day from the minimum to the maximum of ``date_col``."""
    first, last = df.agg(F.min(date_col), F.max(date_col)).first()
    return date_range(first, last) if first else []


def fill_calendar(daily_counts: DataFrame) -> DataFrame:
    """Sum counts by ``run_date``, zero-filling missing dates between the first and the last.

    The input must already be aggregated to a few rows per day.
    """
    count_cols = [column for column in daily_counts.columns if column != "run_date"]
    daily = daily_counts.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    gap_end = F.coalesce(
        F.date_sub(F.lead("run_date").over(Window.orderBy("run_date")), 1), "run_date"
    )
    exploded = daily.withColumn("until", gap_end).withColumn(
        "day", F.explode(F.sequence("run_date", "until"))
    )
    is_source_date = F.col("day") == F.col("run_date")
    return exploded.select(
        F.col("day").alias("run_date"),
        *(
            F.coalesce(F.when(is_source_date, F.col(name)), F.lit(0)).alias(name)
            for name in count_cols
        ),
    )


def with_full_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``full_date`` and ``epoch_day`` from the date dimension, dropping unmatched facts."""
    date_lookup = dates.select(
        "date_key", "full_date", F.unix_date("full_date").alias("epoch_day")
    )
    return facts.join(F.broadcast(date_lookup), "date_key")


def loaded_dates(facts: DataFrame) -> DataFrame:
    """Return the distinct fact dates, with a 0-based index and the previous and next date keys."""
    by_date = Window.orderBy("date_key")
    return (
        facts.select("date_key")
        .distinct()
        .withColumns(
            {
                "date_number": F.row_number().over(by_date) - 1,
                "previous_date_key": F.lag("date_key").over(by_date),
                "next_date_key": F.lead("date_key").over(by_date),
            }
        )
    )
