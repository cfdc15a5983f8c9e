"""Queries for the sheets of the market dashboard and its detail view.

Sheets group by coin *name*, so coins with the same name are merged, and a fact counts once per
distinct name of its key. Category and platform come from the fact's own foreign keys. Facts are
pre-aggregated by key before joining the coin dimension, so the join processes one row per coin instead
of one per coin and day.

``names`` is always a DataFrame of any size with a ``name`` column; ``None`` selects all names.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.functions.facts import daily_range
from market_lake.functions.numbers import round_to_significant_digits
from market_lake.functions.times import key_of_day
from market_lake.operators.days import with_full_date
from market_lake.operators.joins import broadcast_if_small, prepare_for_skew_join
from market_lake.operators.ordering import add_row_numbers, top_per_group
from market_lake.schemas import FOREIGN_KEYS, MEASURES
from market_lake.seeds import CATEGORY_ORDER
from market_lake.sources.scratch import materialize
from market_lake.star import Star


def filter_by_date_range(model: Star, start_date: date, end_date: date) -> Star:
    """Filter the model to an inclusive date range. By default, sheets aggregate all loaded dates."""
    in_range = F.col("date_key").between(key_of_day(start_date), key_of_day(end_date))
    return model.with_tables(facts=model.facts.filter(in_range))


def filter_by_names(model: Star, names: DataFrame | None) -> Star:
    """Filter the model to the given coin names, without duplicating facts that match several."""
    if names is None:
        return model
    coins = materialize(_filter_coins_by_name(model.coins, names))
    keys = broadcast_if_small(coins.select("crypto_key").distinct())
    return model.with_tables(
        coins=coins, facts=model.facts.join(keys, "crypto_key", "left_semi")
    )


def denormalize_facts(model: Star) -> DataFrame:
    """Join the facts to all four dimensions for export to a BI tool."""
    return (
        model.facts.join(
            model.coins.select("crypto_key", "coin_id", "name", "symbol"), "crypto_key"
        )
        .join(F.broadcast(model.dates), "date_key")
        .join(model.categories, "category_key")
        .join(model.platforms, "platform_key")
        .select(
            "fact_id",
            "coin_id",
            "name",
            "symbol",
            "full_date",
            "year",
            "quarter",
            "month",
            "week",
            "is_weekend",
            "category_name",
            "platform_name",
            "blockchain",
            *MEASURES,
            "market_cap_rank",
            daily_range().alias("volatility"),
        )
    )


def kpi_totals(model: Star) -> DataFrame:
    """Return the two KPIs: price and market cap, summed over all facts."""
    return model.facts.agg(
        F.sum("current_price").alias("total_current_price"),
        F.sum("market_cap").alias("total_market_cap"),
    )


def coins_by_category(model: Star, order: Sequence[str] = CATEGORY_ORDER) -> DataFrame:
    """Count distinct coin names per category. Categories missing from ``order`` sort last."""
    position = F.array_position(F.lit(list(order)), F.col("category_name"))
    counts = _count_names_per_label(
        model, model.categories, "category_key", "category_name"
    )
    return counts.withColumn(
        "sort_order", F.when(position > 0, position).otherwise(len(order) + 1)
    )


def coins_by_platform(model: Star) -> DataFrame:
    """Count distinct coin names per platform."""
    return _count_names_per_label(
        model, model.platforms, "platform_key", "platform_name"
    )


def price_evolution(model: Star, names: DataFrame | None = None) -> DataFrame:
    """Sum prices by date and coin name."""
    if names is None:
        coin_names = distinct_key_names(model.coins)
    else:
        coin_names = broadcast_if_small(
            distinct_key_names(_filter_coins_by_name(model.coins, names))
        )
    return (
        with_full_date(model.facts, model.dates)
        .join(coin_names, "crypto_key")
        .groupBy("full_date", "name")
        .agg(F.sum("current_price").alias("total_price"))
    )


def top_market_cap(model: Star, limit: int | None = None) -> DataFrame:
    """Rank coin names by summed market cap."""
    return _rank_names(model, F.col("market_cap"), "total_market_cap", limit)


def top_current_price(model: Star, limit: int | None = None) -> DataFrame:
    """Rank coin names by summed price."""
    return _rank_names(model, F.col("current_price"), "total_price", limit)


def volatility_by_coin(model: Star, limit: int | None = None) -> DataFrame:
    """Rank coin names by summed daily range (high minus low)."""
    return _rank_names(model, daily_range(), "total_range", limit)


def market_cap_sheet(model: Star) -> DataFrame:
    """Materialize the market-cap sheet (``name``, ``value``) for reuse across selections."""
    return materialize(_sum_per_name(model, F.col("market_cap")))


def select_top_names(sheet: DataFrame, limit: int) -> DataFrame:
    """Return a sheet's top ``limit`` names by value."""
    return sheet.orderBy(F.desc("value"), "name").limit(limit).select("name")


def market_dashboard(
    model: Star, names: DataFrame | None = None, cap_sheet: DataFrame | None = None
) -> DataFrame:
    """Return the marks (data points) for all eight sheets.

    ``names`` filters every sheet except the market-cap sheet, where the selection is made.
    """
    selected = _apply_selection(model, names)
    sheets = {
        "top_market_cap": (
            _sum_per_name(model, F.col("market_cap"))
            if cap_sheet is None
            else cap_sheet
        ),
        "top_price": _sum_per_name(selected, F.col("current_price")),
        "category": coins_by_category(selected)
        .drop("sort_order")
        .toDF("name", "value"),
        "platform": coins_by_platform(selected).toDF("name", "value"),
    }
    marks = [_to_marks(sheet_name, df) for sheet_name, df in sheets.items()] + [
        _detail_marks(selected)
    ]
    return reduce(DataFrame.unionByName, marks).withColumnRenamed("name", "label")


def detail_dashboard(model: Star, names: DataFrame | None = None) -> DataFrame:
    """Return the marks for the detail view: two KPIs, price history and summed daily range."""
    return _detail_marks(_apply_selection(model, names))


def distinct_key_names(coins: DataFrame) -> DataFrame:
    return coins.select("crypto_key", "name").distinct()


def _filter_coins_by_name(coins: DataFrame, names: DataFrame) -> DataFrame:
    return coins.join(
        broadcast_if_small(names.select("name").distinct()), "name", "left_semi"
    )


def _apply_selection(model: Star, names: DataFrame | None) -> Star:
    """Filter the model by ``names`` and materialize the selected facts for reuse across sheets."""
    if names is None:
        return model
    selected = filter_by_names(model, names)
    facts = selected.facts.select(
        *FOREIGN_KEYS, "current_price", "market_cap", "high_24h", "low_24h"
    )
    return selected.with_tables(facts=materialize(facts))


def _detail_marks(model: Star) -> DataFrame:
    kpis = (
        kpi_totals(model)
        .toDF("kpi_price", "kpi_market_cap")
        .unpivot([], None, "sheet", "value")
    )
    return (
        _to_marks(
            "price_evolution",
            price_evolution(model).withColumnRenamed("total_price", "value"),
        )
        .unionByName(_to_marks("volatility", _sum_per_name(model, daily_range())))
        .unionByName(kpis, allowMissingColumns=True)
    )


def _to_marks(sheet_name: str, df: DataFrame) -> DataFrame:
    day = F.col("full_date") if "full_date" in df.columns else F.lit(None).cast("date")
    return df.select(
        F.lit(sheet_name).alias("sheet"),
        "name",
        day.alias("full_date"),
        F.col("value").cast("double"),
    )


def _sum_per_name(model: Star, measure: Column) -> DataFrame:
    key_totals = model.facts.groupBy("crypto_key").agg(F.sum(measure).alias("value"))
    with_names = prepare_for_skew_join(key_totals).join(
        distinct_key_names(model.coins), "crypto_key"
    )
    return with_names.groupBy("name").agg(F.sum("value").alias("value"))


def _rank_names(
    model: Star, measure: Column, total_col: str, limit: int | None
) -> DataFrame:
    totals = _sum_per_name(model, measure).withColumn(
        "rounded", round_to_significant_digits("value", 9)
    )
    order_by = [F.desc("rounded"), "name"]
    if limit is None:
        ranked = add_row_numbers(totals, [], order_by, "position")
    else:
        ranked = top_per_group(totals, [], order_by, limit, "position")
    return ranked.select("name", F.col("value").alias(total_col), "position")


def _count_names_per_label(
    model: Star, dimension: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    return (
        model.facts.select(join_key, "crypto_key")
        .distinct()
        .join(dimension.select(join_key, label_col), join_key)
        .join(distinct_key_names(model.coins), "crypto_key")
        .groupBy(label_col)
        .agg(F.count_distinct("name").alias("coin_names"))
    )
