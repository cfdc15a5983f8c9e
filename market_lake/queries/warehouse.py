"""Queries that load pending Gold runs into a copy of the warehouse or apply corrections to a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.plans import maintenance
from market_lake.plans.dimensions import merge_coins, merge_dimension
from market_lake.plans.load import LoadMode, load_warehouse, preview_load
from market_lake.plans.reload import reload_dates
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.schemas import DIM_CRYPTO, FACT, FACT_TABLE, MEASURES
from market_lake.sources.tables import read_table, read_tables
from market_lake.sources.warehouse import Warehouse

_ACCEPTED_RUNS_CTES = f"""
refused AS (SELECT run_date FROM gold_coins WHERE NOT {sql.COIN_IS_VALID}),
offered AS (SELECT * FROM gold_facts ANTI JOIN refused USING (run_date))"""

_STABLE_KEYS_CTES = f"""{_ACCEPTED_RUNS_CTES},
newcomers AS (
    SELECT * FROM gold_coins ANTI JOIN refused USING (run_date) ANTI JOIN dim_crypto USING (coin_id)
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY run_date, crypto_key) = 1),
merged AS (
    SELECT *, false AS inserted FROM dim_crypto
    UNION ALL
    SELECT (SELECT coalesce(max(crypto_key), 0) FROM dim_crypto)
            + row_number() OVER (ORDER BY run_date, crypto_key),
        coin_id, name, symbol, category_key, platform_key, true
    FROM newcomers),
rekeyed AS (
    SELECT f.* REPLACE (m.crypto_key AS crypto_key), f.crypto_key AS run_key, coin_id
    FROM offered f JOIN gold_coins USING (run_date, crypto_key) JOIN merged m USING (coin_id))"""


def skip_loaded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the facts that ``job_warehouse_load`` would insert, with missing measures filled."""
    facts = preview_load(
        inputs.gold_runs(spark, folder), inputs.read_warehouse_tables(spark, folder)
    )
    return facts.select("run_date", *FACT.names)


FACTS_ON_OPEN_DATES_SQL = f"""
WITH {_ACCEPTED_RUNS_CTES}
SELECT run_date, fact_id, crypto_key, date_key, category_key, platform_key, {sql.FILLED_MEASURES}
FROM offered ANTI JOIN fact_crypto_prices USING (date_key)
QUALIFY run_date = min(run_date) OVER (PARTITION BY date_key)
"""


def _build_loaded_warehouse(
    spark: SparkSession, folder: str, mode: LoadMode
) -> Warehouse:
    warehouse = inputs.create_warehouse_copy(spark, folder)
    load_warehouse(inputs.gold_runs(spark, folder), warehouse, mode=mode)
    return warehouse


def job_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending runs using their per-run positional keys and return the full fact table."""
    return _build_loaded_warehouse(spark, folder, LoadMode.RUN_KEYS).table(FACT_TABLE)


FACTS_UNDER_RUN_KEYS_SQL = f"""
WITH {_ACCEPTED_RUNS_CTES}
SELECT * FROM fact_crypto_prices
UNION ALL
SELECT fact_id, crypto_key, date_key, category_key, platform_key, {sql.FILLED_MEASURES}
FROM offered ANTI JOIN fact_crypto_prices USING (date_key)
QUALIFY run_date = min(run_date) OVER (PARTITION BY date_key)
"""


def job_warehouse_load_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending runs using a stable surrogate key per coin and return the inserted facts."""
    return (
        _build_loaded_warehouse(spark, folder, LoadMode.STABLE_KEYS)
        .loaded_facts()
        .select("coin_id", *FACT.names)
    )


FACTS_UNDER_STABLE_KEYS_SQL = f"""
WITH {_STABLE_KEYS_CTES}
SELECT coin_id, TRY(crypto_key * 100000000 + date_key) AS fact_id, crypto_key, date_key,
    category_key, platform_key, {sql.FILLED_MEASURES}
FROM rekeyed ANTI JOIN fact_crypto_prices USING (date_key)
QUALIFY run_date = min(run_date) OVER (PARTITION BY date_key)
"""


def job_warehouse_load_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return facts for missing (coin, date) pairs, including late-arriving quotes."""
    return (
        _build_loaded_warehouse(spark, folder, LoadMode.LATE_ROWS)
        .loaded_facts()
        .select(
            "crypto_key",
            "date_key",
            "coin_id",
            "run_date",
            "category_key",
            "platform_key",
            *MEASURES,
            "market_cap_rank",
        )
    )


FACTS_WITH_LATE_ROWS_SQL = f"""
WITH {_STABLE_KEYS_CTES}
SELECT crypto_key, date_key, coin_id, run_date, category_key, platform_key, {sql.FILLED_MEASURES}
FROM rekeyed ANTI JOIN fact_crypto_prices USING (crypto_key, date_key)
QUALIFY row_number() OVER (PARTITION BY crypto_key, date_key ORDER BY run_date, run_key) = 1
"""


def job_warehouse_reload_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each pending run's date with that run's facts and return the full fact table."""
    gold = inputs.gold_runs(spark, folder)
    warehouse = inputs.create_warehouse_copy(spark, folder)
    run_dates = [
        row.run_date for row in gold.facts.select("run_date").distinct().collect()
    ]
    reload_dates(gold, warehouse, {run_date: run_date for run_date in run_dates})
    return warehouse.table(FACT_TABLE)


FACTS_AFTER_RELOAD_SQL = f"""
WITH gold_coins AS (SELECT * FROM main.gold_coins SEMI JOIN gold_facts USING (run_date)), {_STABLE_KEYS_CTES},
replacements AS (
    SELECT TRY(crypto_key * 100000000 + date_key) AS fact_id, crypto_key, date_key,
        category_key, platform_key, {sql.FILLED_MEASURES}
    FROM rekeyed WHERE date_key = {sql.date_key("run_date")}
    QUALIFY run_key = min(run_key) OVER (PARTITION BY crypto_key, date_key))
SELECT * FROM fact_crypto_prices ANTI JOIN replacements USING (date_key)
UNION ALL SELECT * FROM replacements
"""


def _with_inserted_flag(
    merged: DataFrame, existing: DataFrame, join_key: str
) -> DataFrame:
    existing_keys = existing.select(join_key, F.lit(False).alias("inserted"))
    flagged = merged.join(existing_keys, join_key, "left").fillna({"inserted": True})
    return flagged.select(*merged.columns, "inserted")


def merge_dim_crypto(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new coins from pending runs with new surrogate keys and return the dimension."""
    warehouse = inputs.create_warehouse_copy(spark, folder, ["dim_crypto"])
    merge_coins(read_table(spark, folder, "gold_coins"), warehouse)
    existing = read_table(spark, folder, "dim_crypto")
    return _with_inserted_flag(warehouse.table("dim_crypto"), existing, "coin_id")


MERGED_COINS_SQL = f"WITH {_STABLE_KEYS_CTES} SELECT * FROM merged"


def merge_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new dates from pending runs and return the dimension."""
    warehouse = inputs.create_warehouse_copy(spark, folder, ["dim_date"]).create()
    merge_dimension(warehouse, "dim_date", read_table(spark, folder, "gold_dates"))
    existing = read_table(spark, folder, "dim_date")
    return _with_inserted_flag(warehouse.table("dim_date"), existing, "date_key")


MERGED_DATES_SQL = """
SELECT *, false AS inserted FROM dim_date
UNION ALL
SELECT * EXCLUDE (run_date), true FROM gold_dates ANTI JOIN dim_date USING (date_key)
QUALIFY run_date = min(run_date) OVER (PARTITION BY date_key)
"""


def dim_crypto_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert renamed, remapped and new coins from Silver into the coin dimension."""
    warehouse = inputs.create_warehouse_copy(spark, folder, ["dim_crypto"])
    silver, mapping = read_tables(spark, folder, "silver_quotes", "coin_mapping")
    actions = maintenance.upsert_coins(warehouse, silver, mapping)
    return (
        warehouse.table("dim_crypto")
        .join(actions, "coin_id")
        .select(*DIM_CRYPTO.names, "action")
    )


UPSERTED_COINS_SQL = f"""
WITH supplied AS (
    SELECT coin_id, name, symbol,
        coalesce(category_key, 8) AS category_key, coalesce(platform_key, 9) AS platform_key,
        min((run_date, pos)) OVER (PARTITION BY coin_id) AS first_seen
    FROM silver_quotes LEFT JOIN coin_mapping USING (coin_id) WHERE {sql.COIN_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY run_date DESC, pos) = 1)
SELECT *, 'kept' AS action FROM dim_crypto ANTI JOIN supplied USING (coin_id)
UNION ALL
SELECT d.crypto_key, s.* EXCLUDE (first_seen),
    CASE WHEN (s.name, s.symbol, s.category_key, s.platform_key)
        = (d.name, d.symbol, d.category_key, d.platform_key) THEN 'kept' ELSE 'updated' END
FROM supplied s JOIN dim_crypto d ON s.coin_id = d.coin_id
UNION ALL
SELECT (SELECT coalesce(max(crypto_key), 0) FROM dim_crypto) + row_number() OVER (ORDER BY first_seen),
    * EXCLUDE (first_seen), 'inserted'
FROM supplied ANTI JOIN dim_crypto USING (coin_id)
"""


def fact_mapping_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Restate historical facts using the current coin mapping and return the changed facts."""
    warehouse = inputs.create_warehouse_copy(spark, folder, ["dim_crypto", FACT_TABLE])
    return maintenance.restate_fact_mapping(
        warehouse, read_table(spark, folder, "coin_mapping")
    )


RESTATED_FACTS_SQL = """
WITH sole AS (
    SELECT crypto_key, coin_id FROM dim_crypto QUALIFY count(*) OVER (PARTITION BY crypto_key) = 1)
SELECT fact_id, coin_id, date_key,
    f.category_key AS old_category_key, f.platform_key AS old_platform_key,
    coalesce(m.category_key, 8) AS new_category_key, coalesce(m.platform_key, 9) AS new_platform_key
FROM fact_crypto_prices f JOIN sole USING (crypto_key) LEFT JOIN coin_mapping m USING (coin_id)
WHERE old_category_key <> new_category_key OR old_platform_key <> new_platform_key
"""


def warehouse_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write a warehouse without key collisions and return each fact's coin, evidence and new key."""
    source_tables = inputs.read_warehouse_tables(spark, folder)
    gold = inputs.gold_runs(spark, folder)
    return maintenance.repair_keys(
        source_tables, gold, inputs.create_scratch_warehouse(spark)
    )
