import math
from datetime import date, datetime

from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions import facts, numbers, times
from market_lake.functions.text import normalize_symbol
from market_lake.sources.tables import create_small_dataframe
from tests.builders import make_fact, table
from tests.support import collect_rows


def evaluate_column_function(
    spark, column_fn, cases: dict, data_type=schemas.STRING
) -> dict:
    input_df = create_small_dataframe(
        spark, [(value,) for value in cases], schemas.columns(value=data_type)
    )
    return dict(
        collect_rows(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_parse_number_accepts_only_standard_formats(spark):
    cases = {
        " 2 ": 2.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "7.": 7.0,
        "+INF": math.inf,
        "1e400": math.inf,
    }
    cases |= {"-infinity": -math.inf}
    cases |= dict.fromkeys(
        [None, "", "abc", "NaN", "1d", "1f", "0x1p3", "1,000", "true", "٣", "."]
    )
    assert evaluate_column_function(spark, numbers.parse_number, cases) == cases


def test_parse_whole_number_truncates_and_preserves_integer_precision(spark):
    cases = {
        "4.9": 4,
        "-4.9": -4,
        " 3 ": 3,
        "1e1": 10,
        "9007199254740993": 9007199254740993,
    }
    cases |= dict.fromkeys(["inf", "1e30", "9" * 25, "x"])
    assert evaluate_column_function(spark, numbers.parse_whole_number, cases) == cases


def test_rounds_to_significant_digits_across_magnitudes(spark):
    cases = {
        0.1 + 0.2: 0.3,
        123456789012.0: 123456789000.0,
        -1.0000000001e-20: -1e-20,
        0.0: 0.0,
    }
    rounded = evaluate_column_function(
        spark,
        lambda v: numbers.round_to_significant_digits(v, 9),
        cases,
        schemas.DOUBLE,
    )
    assert rounded == cases


def test_normalize_symbol_trims_whitespace_and_uppercases(spark):
    cases = {
        "\t btc\n": "BTC",
        "\xa0жé　": "ЖÉ",
        " a  b ": "A  B",
        "  ": "",
        None: None,
    }
    assert evaluate_column_function(spark, normalize_symbol, cases) == cases


def test_parse_instant_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2025-01-15T23:30:00.123-02:00": datetime(2025, 1, 16, 1, 30, 0, 123000),
        "2025-01-15T10:00:00.123456789Z": datetime(2025, 1, 15, 10, 0, 0, 123456),
        "2025-01-15T10:00:00+0530": datetime(2025, 1, 15, 4, 30),
        "2025-01-15 10:00:01,5": datetime(2025, 1, 15, 10, 0, 1, 500000),
        "2025-01-15T10:20+01": datetime(2025, 1, 15, 9, 20),
        "20250115T102030Z": datetime(2025, 1, 15, 10, 20, 30),
        "2025-01-15": datetime(2025, 1, 15),
    }
    cases |= dict.fromkeys(
        [None, "", "now", "2025", "10:00:00", "2025-02-30", "2025-01-15T25:00"]
    )
    assert evaluate_column_function(spark, times.parse_instant, cases) == cases


def test_utc_day_rolls_over_at_midnight_before_and_after_epoch(spark):
    cases = {
        "2025-01-15T23:59:59.999999Z": date(2025, 1, 15),
        "2025-01-16T00:00:00Z": date(2025, 1, 16),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert (
        evaluate_column_function(
            spark, lambda text: times.utc_day(times.parse_instant(text)), cases
        )
        == cases
    )


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    expected = [
        (20210103, date(2021, 1, 3), 2021, 1, 1, "January", 53, 3, "Sunday", True),
        (20240229, date(2024, 2, 29), 2024, 1, 2, "February", 9, 29, "Thursday", False),
        (20241230, date(2024, 12, 30), 2024, 4, 12, "December", 1, 30, "Monday", False),
        (20250118, date(2025, 1, 18), 2025, 1, 1, "January", 3, 18, "Saturday", True),
    ]
    keys_df = create_small_dataframe(
        spark, [row[:1] for row in expected], schemas.columns(key=schemas.LONG)
    )
    assert (
        collect_rows(
            keys_df.select(times.calendar_attributes(times.date_from_key(keys_df.key)))
        )
        == expected
    )


def test_day_of_object_key_requires_valid_date_prefix(spark):
    cases = {"2025/01/04/raw.json": date(2025, 1, 4)}
    cases |= dict.fromkeys(
        ["2025/02/30/raw.json", "2025/01/04", "x/2025/01/04/raw.json", ""]
    )
    assert evaluate_column_function(spark, times.day_of_object_key, cases) == cases


def test_fact_id_uses_64_bits_and_is_null_on_overflow(spark):
    schema = schemas.columns(crypto_key=schemas.LONG, date_key=schemas.LONG)
    keys_df = create_small_dataframe(
        spark, [(22, 20250115), (10**11, 20250115)], schema
    )
    assert collect_rows(keys_df.select(facts.fact_id())) == [(2220250115,), (None,)]


def test_high_and_low_fall_back_to_imputed_price(spark):
    rows = [
        make_fact(
            1,
            1,
            current_price=5.0,
            high_24h=None,
            low_24h=math.nan,
            total_volume=-math.inf,
        ),
        make_fact(2, 1, current_price=math.inf, high_24h=None, market_cap_rank=None),
    ]
    imputed_df = table(spark, "gold_facts", rows).withColumns(facts.imputed_measures())
    actual_df = imputed_df.select(
        "current_price", "high_24h", "low_24h", "total_volume", "market_cap_rank"
    )
    assert collect_rows(actual_df) == [
        (5.0, 5.0, 5.0, 0.0, 1),
        (0.0, 0.0, 1.0, 10.0, 0),
    ]
