"""Multi-stage pipeline runs that load the warehouse from the feed or stored raw documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.functions.numbers import finite_or_null
from market_lake.functions.times import date_from_key, day_literals, key_of_day, utc_day
from market_lake.operators.bronze import with_run_date, original_documents
from market_lake.operators.days import days_spanned
from market_lake.plans.lineage import trace_records
from market_lake.plans.pipeline import AFTER_BRONZE, Pipeline
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.schemas import MEASURES
from market_lake.sources.scratch import new_scratch_path
from market_lake.sources.tables import read_table, stream_table
from market_lake.streaming.incremental import IncrementalLoad

_FACT_KEYS = ("coin_id", "date_key", "category_key", "platform_key")


def job_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily top 50 coins from the feed into the warehouse and return the inserted facts."""
    quotes = read_table(spark, folder, "market_quotes")
    pipeline = inputs.create_pipeline(spark, folder)
    pipeline.run(
        days_spanned(quotes, utc_day("fetched_at")), quotes=quotes, check=False
    )
    return pipeline.warehouse.loaded_facts().select(
        *_FACT_KEYS, *MEASURES, "market_cap_rank"
    )


FACTS_FROM_FEED_SQL = f"""
WITH {sql.DAILY_RANKING},
silver AS (
    SELECT run_date, id AS coin_id, {sql.normalize_symbol("symbol")} AS symbol, name, current_price, market_cap,
        market_cap_rank, total_volume, high_24h, low_24h, price_change_24h,
        price_change_percentage_24h AS price_change_pct_24h,
        {sql.parse_timestamp("last_updated")} AS collected_at
    FROM ranking WHERE pos < 50 AND NOT isnan(current_price) AND NOT isnan(market_cap)
    QUALIFY bool_and(current_price > 0 AND market_cap >= 0) OVER (PARTITION BY run_date)),
gold AS ({sql.build_gold_query("silver")}),
added AS ({sql.build_new_facts_query("gold")})
SELECT * EXCLUDE (run_date) FROM added
"""


def _run_backfill(spark: SparkSession, folder: str) -> Pipeline:
    pipeline = inputs.create_pipeline(spark, folder)
    documents = inputs.read_raw_documents(spark, folder)
    pipeline.run(
        inputs.read_raw_days(spark, folder),
        AFTER_BRONZE,
        documents=documents,
        check=False,
    )
    return pipeline


def job_backfill_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver, Gold and the warehouse for all Bronze dates and return the inserted facts."""
    facts = _run_backfill(spark, folder).warehouse.loaded_facts()
    return facts.select(*_FACT_KEYS, *MEASURES, "market_cap_rank")


BACKFILLED_FACTS_SQL = f"WITH {sql.BACKFILL} SELECT * EXCLUDE (run_date) FROM added"


def job_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all Bronze dates and return the run log of stage statuses and failure reasons."""
    run_log = _run_backfill(spark, folder).lake.run_log.read()
    return run_log.select("run_date", "stage", "status", "rows_written", "reason")


# Covers all run log columns except the free-text reason.
STAGE_STATUS_SQL = f"""
WITH {sql.BACKFILL},
days AS ({sql.date_spine("documents")}),
progress AS (
    SELECT run_date,
        (SELECT count(*) FROM silver s WHERE s.run_date = d.run_date) AS silver_rows,
        (SELECT count(*) FROM gold g WHERE g.run_date = d.run_date) AS gold_rows,
        (SELECT count(*) FROM added a WHERE a.run_date = d.run_date) AS added_rows,
        (SELECT bool_and({sql.COIN_IS_VALID}) FROM gold g WHERE g.run_date = d.run_date)
            AND {sql.date_key("run_date")} IN (
                SELECT date_key FROM fact_crypto_prices
                UNION SELECT date_key FROM added a WHERE a.run_date <= d.run_date) AS loaded
    FROM days d)
SELECT run_date, unnest(['silver', 'gold', 'load']) AS stage,
    unnest([
        if(silver_rows > 0, 'done', 'failed'),
        if(silver_rows = 0, 'skipped', if(gold_rows > 0, 'done', 'failed')),
        if(gold_rows = 0, 'skipped', if(loaded, 'done', 'failed'))]) AS status,
    unnest([silver_rows, gold_rows, added_rows]) AS rows_written
FROM progress
"""


def job_record_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all Bronze dates and return each record's resulting fact or drop reason."""
    pipeline = inputs.create_pipeline(spark, folder)
    trace_records(
        pipeline,
        read_table(spark, folder, "bronze_envelopes"),
        inputs.read_raw_days(spark, folder),
    )
    return pipeline.lake.record_lineage.read()


RECORD_OUTCOMES_SQL = f"""
WITH {sql.BACKFILL},
accepted AS (SELECT * FROM gold QUALIFY bool_and({sql.COIN_IS_VALID}) OVER (PARTITION BY run_date)),
coin_keys AS (
    SELECT coin_id, crypto_key FROM dim_crypto
    UNION ALL
    SELECT coin_id, (SELECT coalesce(max(crypto_key), 0) FROM dim_crypto)
        + row_number() OVER (ORDER BY min((run_date, pos)))
    FROM accepted ANTI JOIN dim_crypto USING (coin_id) GROUP BY coin_id),
records AS (
    SELECT envelope_id, generate_subscripts(data, 1) - 1 AS record_index, run_date, is_current,
        unnest(data) AS r
    FROM envelopes),
judged AS (
    SELECT envelope_id, record_index, run_date, r->>'id' AS coin_id,
        CASE WHEN run_date IS NULL THEN 'stray'
            WHEN NOT is_current THEN 'replaced'
            WHEN coin_id IS NULL OR {sql.parse_number("(r->>'current_price')")} IS NULL
                OR {sql.parse_number("(r->>'market_cap')")} IS NULL THEN 'incomplete'
            WHEN run_date NOT IN (SELECT run_date FROM silver) THEN 'silver_failed'
            WHEN run_date NOT IN (SELECT run_date FROM gold) THEN 'gold_failed'
            WHEN run_date NOT IN (SELECT run_date FROM accepted) THEN 'load_refused' END AS loss
    FROM records)
SELECT envelope_id, record_index, run_date, coin_id,
    coalesce(loss, if(f.date_key IS NULL, 'date_taken', 'loaded')) AS outcome,
    if(loss IS NULL, f.crypto_key, NULL) AS crypto_key, if(loss IS NULL, f.date_key, NULL) AS date_key
FROM judged LEFT JOIN (FROM added JOIN coin_keys USING (coin_id)) f USING (run_date, coin_id)
"""


def job_rerun_corrected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Process the original documents, rerun corrected dates and return stored totals per date."""
    envelopes = read_table(spark, folder, "bronze_envelopes")
    run_dates = inputs.read_raw_days(spark, folder)
    pipeline = inputs.create_pipeline(spark, folder)
    pipeline.run(
        run_dates, AFTER_BRONZE, documents=original_documents(envelopes), check=False
    )
    rerun = pipeline.rerun_corrected_days(envelopes, check=False)
    was_rerun = F.col("run_date").isin(
        day_literals(outcome.run_date for outcome in rerun.outcomes)
    )
    summary = (
        with_run_date(envelopes)
        .select("run_date")
        .distinct()
        .withColumn("rerun", was_rerun)
    )
    return _with_stored_totals(summary, pipeline, run_dates)


def _with_stored_totals(
    summary: DataFrame, pipeline: Pipeline, run_dates: list[date]
) -> DataFrame:
    facts = pipeline.warehouse.facts_with_lineage(map(key_of_day, run_dates))
    layers = (
        (
            pipeline.lake.silver.read(),
            F.col("run_date"),
            "silver_rows",
            "silver_market_cap",
        ),
        (
            facts,
            date_from_key(F.col("date_key")),
            "warehouse_facts",
            "warehouse_market_cap",
        ),
    )
    for layer_df, date_col, count_alias, cap_alias in layers:
        totals = layer_df.groupBy(date_col.alias("run_date")).agg(
            F.count("*").alias(count_alias),
            F.sum(finite_or_null(F.col("market_cap"))).alias(cap_alias),
        )
        summary = summary.join(F.broadcast(totals), "run_date", "left")
    return summary.fillna(0)


STATE_AFTER_CORRECTIONS_SQL = f"""
WITH {sql.ENVELOPES},
originals AS (SELECT * FROM envelopes WHERE is_original AND run_date IS NOT NULL),
days AS (
    SELECT o.run_date, bool_or(o.body <> c.body) AS rerun
    FROM originals o JOIN envelopes c ON c.object_key = o.object_key AND c.is_current GROUP BY 1),
corrections AS (SELECT * FROM envelopes JOIN days USING (run_date) WHERE is_current AND rerun),
first_silver AS ({sql.build_silver_query("originals")}),
first_gold AS ({sql.build_gold_query("first_silver")}),
first_facts AS (
    SELECT date_key, market_cap FROM fact_crypto_prices
    UNION ALL SELECT date_key, market_cap FROM ({sql.build_new_facts_query("first_gold")})),
second_silver AS ({sql.build_silver_query("corrections")}),
second_gold AS ({sql.build_gold_query("second_silver")}),
facts AS (
    SELECT * FROM first_facts
    UNION ALL SELECT date_key, market_cap FROM ({sql.build_new_facts_query("second_gold", "first_facts")})),
silver AS (
    SELECT * FROM second_silver
    UNION ALL SELECT * FROM first_silver ANTI JOIN second_silver USING (run_date))
SELECT run_date, rerun,
    (SELECT count(*) FROM silver s WHERE s.run_date = d.run_date) AS silver_rows,
    (SELECT coalesce(sum(market_cap), 0) FROM silver s
        WHERE s.run_date = d.run_date AND isfinite(market_cap)) AS silver_market_cap,
    (SELECT count(*) FROM facts WHERE date_key = {sql.date_key("run_date")}) AS warehouse_facts,
    (SELECT coalesce(sum(market_cap), 0) FROM facts
        WHERE date_key = {sql.date_key("run_date")}) AS warehouse_market_cap
FROM days d
"""


def stream_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze documents into the warehouse and return the inserted facts."""
    pipeline = inputs.create_pipeline(spark, folder)
    job = IncrementalLoad(spark, new_scratch_path(spark, "stream"), pipeline)
    job.catch_up(stream_table(spark, folder, "bronze_envelopes"))
    facts = pipeline.warehouse.create().loaded_facts()
    return facts.select(*_FACT_KEYS, "current_price", "market_cap")


STREAMED_FACTS_SQL = f"""
WITH {sql.BACKFILL}
SELECT coin_id, date_key, category_key, platform_key, current_price, market_cap FROM added
"""
