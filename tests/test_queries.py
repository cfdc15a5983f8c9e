"""Compare each predefined query with its reference SQL on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from market_lake.queries import (
    audits,
    bronze,
    coins,
    dashboards,
    estimates,
    feed,
    gold,
    live,
    market,
    models,
    runs,
    silver,
    warehouse,
)
from tests.support import assert_matches_sql, data_folder

JOBS_WITH_SQL = {
    bronze.job_bronze_ingest: bronze.LANDED_RECORDS_SQL,
    bronze.job_bronze_ingest_paged: bronze.LANDED_PAGES_SQL,
    bronze.snapshot_top_n: bronze.DAILY_SNAPSHOTS_SQL,
    bronze.bronze_summary: bronze.ENVELOPE_SUMMARY_SQL,
    bronze.bronze_field_presence: bronze.FIELD_PRESENCE_SQL,
    bronze.bronze_coercion_report: bronze.COERCION_REPORT_SQL,
    silver.job_silver_transform: silver.VALIDATED_SILVER_SQL,
    silver.silver_clean: silver.CLEANED_RECORDS_SQL,
    silver.silver_batch_checks: silver.BATCH_CHECKS_SQL,
    silver.silver_dropped_records: silver.DROPPED_RECORDS_SQL,
    silver.silver_gate_report: silver.GATE_REPORT_SQL,
    silver.silver_profile: silver.COLUMN_PROFILE_SQL,
    silver.silver_price_describe: silver.PRICE_SUMMARY_SQL,
    silver.silver_head: silver.FIRST_ROWS_SQL,
    gold.job_gold_model: gold.CHECKED_FACTS_SQL,
    gold.gold_dim_crypto: gold.COIN_DIMENSION_SQL,
    gold.gold_dim_date: gold.DATE_DIMENSION_SQL,
    gold.fact_prices: gold.PRICE_FACTS_SQL,
    gold.gold_referential_integrity: gold.ORPHAN_FACTS_SQL,
    warehouse.job_warehouse_load: warehouse.FACTS_UNDER_RUN_KEYS_SQL,
    warehouse.job_warehouse_load_stable_keys: warehouse.FACTS_UNDER_STABLE_KEYS_SQL,
    warehouse.job_warehouse_load_late_rows: warehouse.FACTS_WITH_LATE_ROWS_SQL,
    warehouse.job_warehouse_reload_dates: warehouse.FACTS_AFTER_RELOAD_SQL,
    warehouse.skip_loaded_dates: warehouse.FACTS_ON_OPEN_DATES_SQL,
    warehouse.merge_dim_crypto: warehouse.MERGED_COINS_SQL,
    warehouse.merge_dim_date: warehouse.MERGED_DATES_SQL,
    warehouse.dim_crypto_upsert: warehouse.UPSERTED_COINS_SQL,
    warehouse.fact_mapping_restate: warehouse.RESTATED_FACTS_SQL,
    runs.job_end_to_end: runs.FACTS_FROM_FEED_SQL,
    runs.job_backfill_from_bronze: runs.BACKFILLED_FACTS_SQL,
    runs.job_record_lineage: runs.RECORD_OUTCOMES_SQL,
    runs.job_rerun_corrected_days: runs.STATE_AFTER_CORRECTIONS_SQL,
    runs.stream_incremental_load: runs.STREAMED_FACTS_SQL,
    audits.warehouse_load_check: audits.LOAD_CHECK_SQL,
    audits.warehouse_constraint_audit: audits.CONSTRAINT_VIOLATIONS_SQL,
    audits.table_row_counts: audits.ROW_COUNTS_SQL,
    audits.late_fact_loss_audit: audits.LATE_FACT_LOSSES_SQL,
    audits.filled_value_audit: audits.FILLED_VALUES_SQL,
    audits.load_reconciliation: audits.RECONCILIATION_SQL,
    audits.key_drift_audit: audits.KEY_DRIFT_SQL,
    audits.lake_layer_coverage: audits.LAYER_COVERAGE_SQL,
    dashboards.star_join_extract: dashboards.WIDE_FACTS_SQL,
    dashboards.kpi_totals: dashboards.KPI_TOTALS_SQL,
    dashboards.coins_by_category: dashboards.COINS_BY_CATEGORY_SQL,
    dashboards.coins_by_platform: dashboards.COINS_BY_PLATFORM_SQL,
    dashboards.price_evolution: dashboards.PRICE_EVOLUTION_SQL,
    dashboards.price_evolution_selected: dashboards.MAPPED_PRICE_EVOLUTION_SQL,
    dashboards.top_market_cap: dashboards.MARKET_CAP_RANKING_SQL,
    dashboards.top_current_price: dashboards.PRICE_RANKING_SQL,
    dashboards.volatility_by_coin: dashboards.RANGE_RANKING_SQL,
    dashboards.dashboard_cross_filter: dashboards.MARKET_DASHBOARD_SQL,
    dashboards.dashboard_detail_drilldown: dashboards.DETAIL_DASHBOARD_SQL,
    market.top_ten_by_rank: market.BEST_RANKED_SQL,
    market.market_cap_rerank: market.CAP_RANKS_SQL,
    market.top_fifty_entries_exits: market.ENTRIES_AND_EXITS_SQL,
    market.category_dominance_daily: market.CATEGORY_DOMINANCE_SQL,
    market.category_platform_rollup: market.MONTHLY_ROLLUP_SQL,
    market.daily_top_movers: market.TOP_MOVERS_SQL,
    market.market_cap_index: market.CAP_WEIGHTED_INDEX_SQL,
    market.capped_index_weights: market.CAPPED_WEIGHTS_SQL,
    market.top_fifty_return_correlation: market.LEADER_CORRELATIONS_SQL,
    coins.coin_history_gaps: coins.HISTORY_GAPS_SQL,
    coins.latest_market_board: coins.LATEST_BOARD_SQL,
    coins.weekly_price_bars: coins.WEEKLY_BARS_SQL,
    coins.rolling_price_stats: coins.ROLLING_STATS_SQL,
    coins.coin_max_drawdown: coins.MAX_DRAWDOWNS_SQL,
    coins.price_ema_trend: coins.EXPONENTIAL_AVERAGES_SQL,
    coins.coin_attribute_history: coins.ATTRIBUTE_HISTORY_SQL,
    coins.unmapped_coin_worklist: coins.UNMAPPED_COINS_SQL,
    coins.coin_identity_groups: coins.IDENTITY_GROUPS_SQL,
    feed.feed_freshness: feed.FRESHNESS_SQL,
    feed.quote_change_24h_check: feed.REPORTED_CHANGE_SQL,
    live.stream_quote_dedupe: live.QUOTE_UPDATES_SQL,
    live.stream_latest_quote: live.LATEST_QUOTES_SQL,
    live.stream_hourly_candles: live.HOURLY_CANDLES_SQL,
    live.stream_sliding_24h_range: live.SLIDING_RANGES_SQL,
    live.stream_feed_outages: live.FEED_OUTAGES_SQL,
    live.stream_price_jump_alerts: live.PRICE_JUMPS_SQL,
    live.stream_dashboard_totals: live.NAME_TOTALS_SQL,
    models.coin_market_beta: models.MARKET_BETAS_SQL,
}
JOBS_WITHOUT_SQL = [
    bronze.bronze_read,
    warehouse.warehouse_key_repair,
    estimates.approx_price_quantiles,
    estimates.approx_most_quoted_coins,
    estimates.approx_distinct_coin_names,
    estimates.approx_lookalike_coins,
    models.coin_category_classifier,
    models.coin_behaviour_clusters,
    models.next_day_range_forecast,
    models.market_return_factors,
    models.quote_anomaly_scores,
]


@pytest.fixture(scope="module", params=["regular", "odd", "empty"])
def folder(request):
    if request.param == "regular":
        return data_folder("sf0.01")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, folder).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", JOBS_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(results, folder, query):
    assert_matches_sql(results[query].result(), folder, JOBS_WITH_SQL[query])


def test_run_log_matches_its_sql_and_has_reasons_only_for_failures(spark, folder):
    log = runs.job_run_status(spark, folder)
    assert_matches_sql(log.drop("reason"), folder, runs.STAGE_STATUS_SQL)
    assert all(bool(row.reason) == (row.status == "failed") for row in log.collect())


@pytest.mark.parametrize("query", JOBS_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_handles_empty_and_edge_case_input(
    spark, empty_folder, odd_folder, query
):
    empty_df = query(spark, empty_folder)
    edge_case_df = query(spark, odd_folder)
    assert empty_df.collect() == []
    assert edge_case_df.toArrow().column_names == empty_df.columns
    assert edge_case_df.dtypes == empty_df.dtypes
