"""DuckDB SQL expressions and CTEs shared by the ``*_SQL`` statements."""


def parse_number(expr: str) -> str:
    pattern = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses an ISO-8601 string into a timezone-naive UTC timestamp."""
    naive_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d:\d\d)')
        THEN {to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")} END"""


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def date_key(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m%d')::BIGINT"


def date_from_key(key_expr: str) -> str:
    return f"strptime({key_expr}::VARCHAR, '%Y%m%d')::DATE"


def normalize_symbol(expr: str) -> str:
    whitespace = r"[\p{Z}\x09-\x0d\x85]+"
    return f"upper(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def finite_or_default(expr: str, default: str = "0") -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE {default} END"


def date_spine(relation: str) -> str:
    """Build a query listing every date from a relation's earliest to latest ``run_date``."""
    return f"""SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE
        AS run_date FROM {relation}"""


FILLED_MEASURES = f"""
    {finite_or_default("current_price")} AS current_price,
    {finite_or_default("high_24h", finite_or_default("current_price"))} AS high_24h,
    {finite_or_default("low_24h", finite_or_default("current_price"))} AS low_24h,
    {finite_or_default("price_change_24h")} AS price_change_24h,
    {finite_or_default("price_change_pct_24h")} AS price_change_pct_24h,
    {finite_or_default("total_volume")} AS total_volume,
    {finite_or_default("market_cap")} AS market_cap,
    market_cap_rank"""

COIN_IS_VALID = """coalesce(
    length(coin_id) <= 100 AND length(name) <= 100 AND length(symbol) <= 20, false)"""

ENVELOPES = r"""
envelopes AS (
    SELECT *,
        try_strptime(regexp_extract(object_key, '^\d{4}/\d\d/\d\d/'), '%Y/%m/%d/')::DATE AS run_date,
        envelope_id = max(envelope_id) OVER (PARTITION BY object_key) AS is_current,
        envelope_id = min(envelope_id) OVER (PARTITION BY object_key) AS is_original,
        CASE WHEN json_valid(body) THEN body END::JSON AS doc,
        CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS data
    FROM bronze_envelopes)"""

RAW_RECORDS = f"""{ENVELOPES},
documents AS (SELECT * FROM envelopes WHERE is_current AND run_date IS NOT NULL),
records AS (
    SELECT run_date, envelope_id, generate_subscripts(data, 1) - 1 AS record_index, unnest(data) AS r
    FROM documents)"""

REQUIRED_FIELDS = """[
    'id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume',
    'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'last_updated']"""

DAILY_RANKING = f"""
fetched AS (SELECT *, {to_utc("fetched_at")}::DATE AS run_date FROM market_quotes),
last_quotes AS (
    SELECT * FROM fetched WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY fetched_at DESC, quote_id DESC) = 1),
ranking AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_date
        ORDER BY CASE WHEN NOT isnan(market_cap) THEN market_cap END DESC NULLS LAST, id) - 1 AS pos
    FROM last_quotes)"""

VALID_QUOTES = f"""
timed AS (SELECT DISTINCT *, {parse_timestamp("last_updated")} AS updated_at FROM market_quotes),
usable AS (
    SELECT * FROM timed
    WHERE id IS NOT NULL AND isfinite(current_price) AND current_price > 0
        AND updated_at IS NOT NULL)"""

NAMED_FACTS = """
named AS (
    SELECT * FROM fact_crypto_prices
    JOIN (SELECT DISTINCT crypto_key, name FROM dim_crypto) USING (crypto_key))"""

PRICED_DAYS = """
priced AS (
    SELECT f.*, full_date FROM fact_crypto_prices f JOIN dim_date USING (date_key)
    WHERE current_price > 0)"""


def build_cleaning_ctes(documents: str) -> str:
    """Build CTEs that clean an ``envelopes``-shaped relation; ``kept`` holds the complete records."""
    return f"""
    listed AS (
        SELECT run_date, object_key, generate_subscripts(data, 1) AS place, unnest(data) AS r
        FROM {documents}),
    typed AS (
        SELECT run_date,
            row_number() OVER (PARTITION BY run_date ORDER BY object_key, place) - 1 AS pos,
            r->>'id' AS coin_id, {normalize_symbol("(r->>'symbol')")} AS symbol, r->>'name' AS name,
            {parse_number("(r->>'current_price')")} AS current_price,
            {parse_number("(r->>'market_cap')")} AS market_cap,
            TRY_CAST(trunc({parse_number("(r->>'market_cap_rank')")}) AS BIGINT) AS market_cap_rank,
            {parse_number("(r->>'total_volume')")} AS total_volume,
            {parse_number("(r->>'high_24h')")} AS high_24h,
            {parse_number("(r->>'low_24h')")} AS low_24h,
            {parse_number("(r->>'price_change_24h')")} AS price_change_24h,
            {parse_number("(r->>'price_change_percentage_24h')")} AS price_change_pct_24h,
            {parse_timestamp("(r->>'last_updated')")} AS collected_at,
            coalesce(r->>'last_updated', '') AS time_text
        FROM listed),
    kept AS (
        SELECT * FROM typed
        WHERE coin_id IS NOT NULL AND current_price IS NOT NULL AND market_cap IS NOT NULL)"""


def build_silver_query(documents: str) -> str:
    """Build a query for the Silver rows of the daily batches that pass validation."""
    return f"""
    WITH {build_cleaning_ctes(documents)},
    passing AS (
        SELECT run_date FROM {documents} GROUP BY run_date HAVING bool_and(data IS NOT NULL)
        INTERSECT
        SELECT run_date FROM listed GROUP BY run_date
        HAVING list_has_all(flatten(list(json_keys(r))), {REQUIRED_FIELDS})
        INTERSECT
        SELECT run_date FROM kept GROUP BY run_date
        HAVING count(*) = count(DISTINCT coin_id) AND min(current_price) > 0 AND min(market_cap) >= 0
            AND count(*) = count(market_cap_rank)
            AND bool_and(collected_at IS NOT NULL OR time_text = ''))
    SELECT * EXCLUDE (time_text) FROM kept SEMI JOIN passing USING (run_date)"""


def build_gold_query(silver: str) -> str:
    """Build a query adding date, category and platform keys to Silver batches valid for Gold."""
    return f"""
    WITH keyed AS (
        SELECT s.*, {date_key("collected_at")} AS date_key,
            coalesce(m.category_key, 8) AS category_key, coalesce(m.platform_key, 9) AS platform_key
        FROM {silver} s LEFT JOIN coin_mapping m USING (coin_id))
    SELECT * FROM keyed WHERE run_date NOT IN (
        SELECT run_date FROM keyed
        WHERE date_key IS NULL OR market_cap_rank IS NULL
            OR category_key NOT IN (SELECT category_key FROM dim_category)
            OR platform_key NOT IN (SELECT platform_key FROM dim_platform))"""


def build_new_facts_query(gold: str, existing_facts: str = "fact_crypto_prices") -> str:
    """Build a query for the facts to insert from ``build_gold_query`` rows, skipping loaded dates."""
    return f"""
    WITH accepted AS (
        SELECT * FROM {gold} QUALIFY bool_and({COIN_IS_VALID}) OVER (PARTITION BY run_date))
    SELECT run_date, coin_id, date_key, category_key, platform_key, {FILLED_MEASURES}
    FROM accepted WHERE date_key NOT IN (SELECT date_key FROM {existing_facts})
    QUALIFY run_date = min(run_date) OVER (PARTITION BY date_key)"""


BACKFILL = f"""{ENVELOPES},
documents AS (SELECT * FROM envelopes WHERE is_current AND run_date IS NOT NULL),
silver AS ({build_silver_query("documents")}),
gold AS ({build_gold_query("silver")}),
added AS ({build_new_facts_query("gold")})"""
