"""Queries that build the dashboard sheets from the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import dashboards
from market_lake.queries import sql_parts as sql
from market_lake.queries.inputs import read_warehouse_tables
from market_lake.sources.tables import read_table

# Sort order for the category sheet, using this warehouse's category names.
CATEGORY_ORDER = (
    "Unsorted",
    "Base Ledger",
    "Pegged Asset",
    "Novelty",
    "Venue Token",
    "Open Finance",
    "Data Relay",
    "Scaling Network",
)
SELECTED_NAMES = 10


def star_join_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Join facts to the coin, date, category and platform dimensions and add the daily price range."""
    return dashboards.denormalize_facts(read_warehouse_tables(spark, folder))


WIDE_FACTS_SQL = """
SELECT fact_id, coin_id, name, symbol, full_date, year, quarter, month, week, is_weekend,
    category_name, platform_name, blockchain, current_price, high_24h, low_24h, price_change_24h,
    price_change_pct_24h, total_volume, market_cap, market_cap_rank, high_24h - low_24h AS volatility
FROM fact_crypto_prices
JOIN dim_date USING (date_key)
JOIN dim_category USING (category_key)
JOIN dim_platform USING (platform_key)
JOIN dim_crypto USING (crypto_key)
"""


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum price and market cap over all fact rows."""
    return dashboards.kpi_totals(read_warehouse_tables(spark, folder))


KPI_TOTALS_SQL = """
SELECT sum(current_price) AS total_current_price, sum(market_cap) AS total_market_cap
FROM fact_crypto_prices
"""


def coins_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct coin names per category and add the sheet's fixed sort order."""
    return dashboards.coins_by_category(
        read_warehouse_tables(spark, folder), CATEGORY_ORDER
    )


COINS_BY_CATEGORY_SQL = f"""
WITH {sql.NAMED_FACTS}
SELECT category_name, count(DISTINCT name) AS coin_names,
    coalesce(list_position({list(CATEGORY_ORDER)}, category_name), 9)::BIGINT AS sort_order
FROM named JOIN dim_category USING (category_key) GROUP BY category_name
"""


def coins_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct coin names per platform."""
    return dashboards.coins_by_platform(read_warehouse_tables(spark, folder))


COINS_BY_PLATFORM_SQL = f"""
WITH {sql.NAMED_FACTS}
SELECT platform_name, count(DISTINCT name) AS coin_names
FROM named JOIN dim_platform USING (platform_key) GROUP BY platform_name
"""


def price_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Sum prices by day and coin name."""
    return dashboards.price_evolution(read_warehouse_tables(spark, folder))


PRICE_EVOLUTION_SQL = f"""
WITH {sql.NAMED_FACTS}
SELECT full_date, name, sum(current_price) AS total_price
FROM named JOIN dim_date USING (date_key) GROUP BY full_date, name
"""


def price_evolution_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price history for names that belong to a coin in the manual mapping table."""
    warehouse = read_warehouse_tables(spark, folder)
    mapped_coins = warehouse.coins.join(
        read_table(spark, folder, "coin_mapping"), "coin_id", "left_semi"
    )
    return dashboards.price_evolution(warehouse, names=mapped_coins)


MAPPED_PRICE_EVOLUTION_SQL = f"""
SELECT * FROM ({PRICE_EVOLUTION_SQL})
WHERE name IN (SELECT name FROM dim_crypto JOIN coin_mapping USING (coin_id))
"""


def top_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coin names by market cap summed over all loaded days."""
    return dashboards.top_market_cap(read_warehouse_tables(spark, folder))


def top_current_price(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coin names by price summed over all loaded days."""
    return dashboards.top_current_price(read_warehouse_tables(spark, folder))


def volatility_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coin names by daily price range summed over all loaded days."""
    return dashboards.volatility_by_coin(read_warehouse_tables(spark, folder))


_RANKING_SQL_TEMPLATE = f"""
WITH {sql.NAMED_FACTS}
SELECT name, sum({{measure}}) AS {{total}},
    row_number() OVER (ORDER BY printf('%.8e', {{total}})::DOUBLE DESC, name) AS position
FROM named GROUP BY name
"""
MARKET_CAP_RANKING_SQL = _RANKING_SQL_TEMPLATE.format(
    measure="market_cap", total="total_market_cap"
)
PRICE_RANKING_SQL = _RANKING_SQL_TEMPLATE.format(
    measure="current_price", total="total_price"
)
RANGE_RANKING_SQL = _RANKING_SQL_TEMPLATE.format(
    measure="high_24h - low_24h", total="total_range"
)

_SELECTION_CTES = f"""{sql.NAMED_FACTS},
caps AS (SELECT name, sum(market_cap) AS value FROM named GROUP BY name),
selected AS (
    SELECT * FROM named WHERE name IN (SELECT name FROM caps ORDER BY value DESC, name LIMIT 10)),
once AS (SELECT DISTINCT fact_id, current_price, market_cap FROM selected),
detail AS (
    SELECT 'price_evolution' AS sheet, name, full_date, sum(current_price) AS value
    FROM selected JOIN dim_date USING (date_key) GROUP BY name, full_date
    UNION ALL SELECT 'volatility', name, NULL, sum(high_24h - low_24h) FROM selected GROUP BY name
    UNION ALL SELECT 'kpi_price', NULL, NULL, sum(current_price) FROM once
    UNION ALL SELECT 'kpi_market_cap', NULL, NULL, sum(market_cap) FROM once)"""


def dashboard_cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eight market dashboard sheets with the top ten coin names by market cap selected."""
    warehouse = read_warehouse_tables(spark, folder)
    market_caps = dashboards.market_cap_sheet(warehouse)
    return dashboards.market_dashboard(
        warehouse, dashboards.select_top_names(market_caps, SELECTED_NAMES), market_caps
    )


MARKET_DASHBOARD_SQL = f"""
WITH {_SELECTION_CTES}
SELECT sheet, name AS label, full_date, value FROM detail
UNION ALL SELECT 'top_market_cap', name, NULL, value FROM caps
UNION ALL SELECT 'top_price', name, NULL, sum(current_price) FROM selected GROUP BY name
UNION ALL SELECT 'category', category_name, NULL, count(DISTINCT name)
    FROM selected JOIN dim_category USING (category_key) GROUP BY category_name
UNION ALL SELECT 'platform', platform_name, NULL, count(DISTINCT name)
    FROM selected JOIN dim_platform USING (platform_key) GROUP BY platform_name
"""


def dashboard_detail_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Build the drill-down view for the top ten coin names by market cap."""
    warehouse = read_warehouse_tables(spark, folder)
    top_names = dashboards.select_top_names(
        dashboards.market_cap_sheet(warehouse), SELECTED_NAMES
    )
    return dashboards.detail_dashboard(warehouse, top_names)


DETAIL_DASHBOARD_SQL = f"WITH {_SELECTION_CTES} SELECT * FROM detail"
