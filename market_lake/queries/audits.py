"""Data quality audits of the lake layers, and dry-run checks for loading pending Gold runs."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import audits
from market_lake.operators.integrity import audit_constraints
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.schemas import FACT_TABLE
from market_lake.sources.tables import read_table, read_tables


def warehouse_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the warehouse has any fact rows for each day."""
    return audits.check_daily_loads(
        *read_tables(spark, folder, FACT_TABLE, "gold_facts")
    )


LOAD_CHECK_SQL = f"""
WITH known AS (
    SELECT run_date FROM gold_facts UNION SELECT {sql.date_from_key("date_key")} FROM fact_crypto_prices),
days AS (SELECT run_date, {sql.date_key("run_date")} AS date_key FROM ({sql.date_spine("known")}))
SELECT run_date, date_key, count(fact_id) AS fact_count, fact_count > 0 AS passed
FROM days LEFT JOIN fact_crypto_prices USING (date_key) GROUP BY run_date, date_key
"""


def warehouse_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each not-null, length, uniqueness and foreign key constraint."""
    return audit_constraints(inputs.read_warehouse_tables(spark, folder))


CONSTRAINT_VIOLATIONS_SQL = """
WITH whole_rows AS (
    SELECT 'dim_category' AS table_name, to_json(t) AS r FROM dim_category t
    UNION ALL SELECT 'dim_platform', to_json(t) FROM dim_platform t
    UNION ALL SELECT 'dim_crypto', to_json(t) FROM dim_crypto t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'fact_crypto_prices', to_json(t) FROM fact_crypto_prices t),
declared AS (
    SELECT table_name, column_name,
        ordinal_position = 1 AS is_key,
        column_name IN ('category_name', 'platform_name', 'coin_id', 'full_date') AS is_natural_key,
        CASE WHEN column_name = 'category_desc' THEN 255
            WHEN column_name IN ('symbol', 'month_name', 'day_name') THEN 20
            WHEN data_type = 'VARCHAR' THEN 100 END AS max_length
    FROM information_schema.columns
    WHERE table_name IN (
        'dim_category', 'dim_platform', 'dim_crypto', 'dim_date', 'fact_crypto_prices')),
cells AS (SELECT *, r->>column_name AS value FROM declared LEFT JOIN whole_rows USING (table_name)),
keys AS (SELECT DISTINCT column_name, value, true AS known FROM cells WHERE is_key)
SELECT table_name, column_name, 'not_null' AS rule, count(r) - count(value) AS violations
FROM cells WHERE column_name <> 'category_desc' GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'length', count(*) FILTER (length(value) > max_length)
FROM cells WHERE max_length IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'unique', count(value) - count(DISTINCT value)
FROM cells WHERE is_key OR is_natural_key GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(value) - count(known)
FROM cells LEFT JOIN keys USING (column_name, value)
WHERE suffix(column_name, '_key') AND NOT is_key GROUP BY 1, 2
"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each warehouse table and in each pending run's Gold tables."""
    gold = {
        n: read_table(spark, folder, n)
        for n in ("gold_coins", "gold_dates", "gold_facts")
    }
    return audits.count_table_rows(inputs.read_warehouse_tables(spark, folder), gold)


ROW_COUNTS_SQL = """
WITH gold_rows AS (
    SELECT 'gold_coins' AS table_name, run_date, 1 AS one FROM gold_coins
    UNION ALL SELECT 'gold_dates', run_date, 1 FROM gold_dates
    UNION ALL SELECT 'gold_facts', run_date, 1 FROM gold_facts),
expected AS (
    SELECT DISTINCT unnest(['gold_coins', 'gold_dates', 'gold_facts']) AS table_name, run_date
    FROM gold_rows)
SELECT 'gold' AS layer, table_name, run_date, count(one) AS row_count
FROM expected LEFT JOIN gold_rows USING (table_name, run_date) GROUP BY table_name, run_date
UNION ALL SELECT 'warehouse', 'dim_category', NULL, count(*) FROM dim_category
UNION ALL SELECT 'warehouse', 'dim_platform', NULL, count(*) FROM dim_platform
UNION ALL SELECT 'warehouse', 'dim_crypto', NULL, count(*) FROM dim_crypto
UNION ALL SELECT 'warehouse', 'dim_date', NULL, count(*) FROM dim_date
UNION ALL SELECT 'warehouse', 'fact_crypto_prices', NULL, count(*) FROM fact_crypto_prices
"""


def late_fact_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending facts a load would skip on already-loaded dates, and the facts blocking them."""
    return audits.audit_late_facts(
        *read_tables(spark, folder, "gold_facts", FACT_TABLE)
    )


LATE_FACT_LOSSES_SQL = f"""
WITH batches AS (SELECT run_date, date_key, count(*) AS facts FROM gold_facts GROUP BY ALL),
stored AS (SELECT date_key, count(*) AS held FROM fact_crypto_prices GROUP BY ALL)
SELECT run_date, date_key, facts, run_date - {sql.date_from_key("date_key")} AS days_late,
    CASE WHEN held > 0 THEN 'in_warehouse' WHEN row_number() OVER runs > 1 THEN 'earlier_run'
        ELSE 'loads' END AS outcome,
    CASE WHEN held IS NULL THEN first(run_date) OVER runs END AS holder_run,
    coalesce(held, first(facts) OVER runs) AS holder_facts
FROM batches LEFT JOIN stored USING (date_key)
WINDOW runs AS (PARTITION BY date_key ORDER BY run_date)
"""


def filled_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, NaN and infinite values a load would impute, per pending run and measure."""
    return audits.count_imputed_values(read_table(spark, folder, "gold_facts"))


FILLED_VALUES_SQL = """
SELECT run_date, measure, count(*) AS facts, count(*) - count(value) AS "nulls",
    count(*) FILTER (isnan(value)) AS nans, count(*) FILTER (isinf(value)) AS infinities
FROM gold_facts UNPIVOT INCLUDE NULLS (value FOR measure IN (
    current_price, high_24h, low_24h, price_change_24h, price_change_pct_24h, total_volume,
    market_cap))
GROUP BY run_date, measure
"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile pending runs against the warehouse for dates that are already loaded."""
    gold = inputs.gold_runs(spark, folder)
    warehouse = inputs.read_warehouse_tables(spark, folder)
    return audits.reconcile_loaded_dates(gold, warehouse)


RECONCILIATION_SQL = f"""
WITH offered AS (
    SELECT run_date, crypto_key, date_key, {sql.FILLED_MEASURES}
    FROM gold_facts SEMI JOIN fact_crypto_prices USING (date_key)),
compared AS (
    SELECT o.run_date, o.crypto_key, o.date_key, g.coin_id, d.crypto_key AS warehouse_key, f.fact_id,
        to_json(o) AS new, to_json(f) AS old,
        [k FOR k IN json_keys(new)[4:] IF (new->>k)::DOUBLE <> (old->>k)::DOUBLE] AS changed
    FROM offered o
    LEFT JOIN gold_coins g ON g.run_date = o.run_date AND g.crypto_key = o.crypto_key
    LEFT JOIN dim_crypto d ON d.coin_id = g.coin_id
    LEFT JOIN fact_crypto_prices f ON f.crypto_key = d.crypto_key AND f.date_key = o.date_key)
SELECT run_date, crypto_key, date_key, coin_id, warehouse_key,
    CASE WHEN warehouse_key IS NULL THEN 'unknown_coin' WHEN fact_id IS NULL THEN 'not_loaded'
        WHEN len(changed) = 0 THEN 'same' ELSE 'differs' END AS status,
    nullif(array_to_string(changed, ','), '') AS changed_columns
FROM compared
"""


def key_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect coins whose facts would be misattributed if per-run surrogate keys were not remapped."""
    return audits.detect_key_drift(
        *read_tables(spark, folder, "gold_coins", "dim_crypto")
    )


KEY_DRIFT_SQL = """
SELECT g.run_date, g.crypto_key, g.coin_id, own.crypto_key AS warehouse_key,
    count(other.coin_id) AS other_coins, min(other.coin_id) AS credited_to,
    CASE WHEN own.crypto_key = g.crypto_key THEN 'same' WHEN own.crypto_key IS NOT NULL THEN 'moved'
        WHEN other_coins > 0 THEN 'new_taken' ELSE 'new_free' END AS status
FROM gold_coins g
LEFT JOIN dim_crypto own ON own.coin_id = g.coin_id
LEFT JOIN dim_crypto other ON other.crypto_key = g.crypto_key AND other.coin_id <> g.coin_id
GROUP BY g.run_date, g.crypto_key, g.coin_id, own.crypto_key
"""


def lake_layer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day's record count per layer and the next pipeline stage to run."""
    layers = (
        "market_quotes",
        "bronze_envelopes",
        "silver_quotes",
        "gold_facts",
        FACT_TABLE,
    )
    return audits.layer_coverage(*read_tables(spark, folder, *layers))


LAYER_COVERAGE_SQL = f"""
WITH {sql.ENVELOPES},
items AS (
    SELECT {sql.to_utc("any_value(fetched_at)")}::DATE AS run_date, 'feed' AS layer
    FROM market_quotes GROUP BY quote_id
    UNION ALL SELECT run_date, 'bronze' FROM envelopes WHERE is_current
    UNION ALL SELECT run_date, 'silver' FROM silver_quotes
    UNION ALL SELECT run_date, 'gold' FROM gold_facts
    UNION ALL SELECT {sql.date_from_key("date_key")}, 'warehouse' FROM fact_crypto_prices),
days AS ({sql.date_spine("items")})
SELECT run_date,
    count(*) FILTER (layer = 'feed') AS feed_quotes,
    count(*) FILTER (layer = 'bronze') AS bronze_documents,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows,
    count(*) FILTER (layer = 'warehouse') AS warehouse_facts,
    CASE WHEN warehouse_facts > 0 THEN 'none' WHEN gold_rows > 0 THEN 'load'
        WHEN silver_rows > 0 THEN 'gold' WHEN bronze_documents > 0 THEN 'silver'
        WHEN feed_quotes > 0 THEN 'bronze' ELSE 'lost' END AS next_stage
FROM days LEFT JOIN items USING (run_date) GROUP BY run_date
"""
