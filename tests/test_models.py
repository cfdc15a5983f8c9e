"""Validate models against held-out data, exact matrix decompositions and injected anomalies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from market_lake.models.anomalies import score_quotes
from market_lake.models.behaviour import cluster_by_behaviour, predict_categories
from market_lake.models.factors import market_betas, return_factors
from market_lake.models.forecast import forecast_ranges
from market_lake.queries import models
from market_lake.schemas import FACT_TABLE
from market_lake.seeds import create_default_seeds
from market_lake.sources.tables import read_tables
from tests.builders import make_timestamp, make_coin, day, make_fact, make_quote, table
from tests.odd_tables import make_date_row
from tests.support import assert_same_rows, data_folder, run_duckdb_query, collect_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_classifier_beats_majority_class_baseline_on_test_set(spark):
    coins = to_pandas(models.coin_category_classifier(spark, data_folder("sf0.1")))
    train, test = (coins[coins.split == split] for split in ("train", "test"))
    baseline_accuracy = (test.label == train.label.mode()[0]).mean()
    assert len(test) >= 100
    assert (test.label == test.predicted_category_key).mean() >= baseline_accuracy + 0.3
    assert set(coins.predicted_category_key) <= set(train.label)


def test_classifier_does_not_leak_test_labels(spark):
    table_names = (FACT_TABLE, "dim_crypto", "coin_mapping", "dim_category")
    facts_df, coins_df, mapping_df, categories_df = read_tables(
        spark, data_folder("sf0.01"), *table_names
    )
    train_mapping_df = mapping_df.join(
        coins_df.where("crypto_key % 5 = 0"), "coin_id", "left_anti"
    )
    all_labels_df, train_only_df = (
        predict_categories(facts_df, coins_df, m, categories_df)
        for m in (mapping_df, train_mapping_df)
    )
    assert_same_rows(
        all_labels_df.drop("split", "label"), train_only_df.drop("split", "label")
    )


@pytest.mark.parametrize(("category_of_a", "predicted"), [(3, 3), (99, None)])
def test_classifier_handles_zero_or_one_training_label(spark, category_of_a, predicted):
    mapping = [
        make_coin(0, "a", category_key=category_of_a),
        make_coin(0, "held-out", category_key=4),
    ]
    result_df = predict_categories(
        table(
            spark,
            FACT_TABLE,
            [make_fact(1, 1), make_fact(5, 1), make_fact(6, 1, market_cap=0.0)],
        ),
        table(
            spark,
            "dim_crypto",
            [make_coin(1, "a"), make_coin(5, "held-out"), make_coin(6, "no-cap")],
        ),
        table(spark, "coin_mapping", mapping),
        create_default_seeds(spark).categories,
    )
    split = "train" if predicted else "unlabelled"
    assert_same_rows(
        result_df,
        [("a", split, predicted, predicted), ("held-out", "test", 4, predicted)],
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clustering_converges_with_low_inertia(spark, size):
    result_df = models.coin_behaviour_clusters(spark, data_folder(size))
    assert_same_rows(
        result_df.drop("cluster"),
        run_duckdb_query(data_folder(size), models.CLUSTERING_FEATURES_SQL),
    )

    coins = to_pandas(result_df)
    features = coins[["price_level", "relative_range", "turnover"]].to_numpy()
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[coins.cluster == cluster].mean(0) for cluster in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == coins.cluster).mean() >= 0.95
    assert ((features - centroids[coins.cluster]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "prices", [[1.0], [1.0, 1.0, 1.0], [1.0, 2.0], [1.0] * 30 + [2.0, 3.0]]
)
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, prices):
    rows = [make_fact(key, 1, current_price=price) for key, price in enumerate(prices)]
    clusters_df = cluster_by_behaviour(table(spark, FACT_TABLE, rows))
    assert len({row.cluster for row in clusters_df.collect()}) == len(set(prices))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_day_baseline(spark, size):
    backtest = forecast_ranges(
        *read_tables(spark, data_folder(size), FACT_TABLE, "dim_date")
    )
    observed = run_duckdb_query(data_folder(size), models.TEST_PERIOD_RANGES_SQL)
    assert_same_rows(backtest.forecasts.drop("predicted"), observed)
    forecasts = to_pandas(backtest.forecasts)
    assert np.isfinite(forecasts.predicted).all()
    assert backtest.error == pytest.approx(
        (forecasts.predicted - forecasts.actual).abs().mean()
    )
    assert backtest.error <= 0.9 * backtest.baseline_error


def test_forecast_does_not_leak_test_period_data(spark):
    facts_df, dates_df = read_tables(
        spark, data_folder("sf0.01"), FACT_TABLE, "dim_date"
    )
    original_forecasts_df = forecast_ranges(facts_df, dates_df).forecasts
    test_start_date = original_forecasts_df.agg(F.min("full_date")).first()[0]
    multiplier = F.when(
        F.col("date_key") >= int(f"{test_start_date:%Y%m%d}"), 1.5
    ).otherwise(1.0)
    perturbed_df = facts_df.withColumns(
        {n: F.col(n) * multiplier for n in ("high_24h", "price_change_pct_24h")}
    )

    def get_first_day_forecasts(df):
        return df.where(F.col("full_date") == str(test_start_date)).select(
            "crypto_key", "predicted"
        )

    assert_same_rows(
        get_first_day_forecasts(forecast_ranges(perturbed_df, dates_df).forecasts),
        get_first_day_forecasts(original_forecasts_df),
    )


def test_forecast_fits_small_training_sets_without_capping_predictions(spark):
    def run_backtest(num_days: int):
        # The daily range alternates between 200% and 800% of the price.
        facts = [
            make_fact(1, day_num, current_price=1.0, high_24h=3.0 + 6 * (day_num % 2))
            for day_num in range(num_days)
        ]
        dates = [make_date_row(day(day_num)) for day_num in range(num_days)]
        return forecast_ranges(
            table(spark, FACT_TABLE, facts), table(spark, "dim_date", dates)
        )

    untrained, trained_49, trained_50 = map(run_backtest, (15, 64, 65))
    assert [
        backtest.training_rows for backtest in (untrained, trained_49, trained_50)
    ] == [0, 49, 50]
    assert (
        trained_49.error == pytest.approx(trained_50.error, rel=0.1)
        and trained_49.error < 0.1 * untrained.error
    )
    assert to_pandas(trained_49.forecasts).predicted.max() > 7


def test_coin_with_two_quotes_is_scored_against_own_baseline(spark):
    normal_range = {"high_24h": 2.1, "low_24h": 1.9}
    overrides_by_reason = {
        "price_off_own_level": {
            "current_price": 200.0,
            "high_24h": 210.0,
            "low_24h": 190.0,
        },
        "volume_off_own_level": {**normal_range, "total_volume": 1e6},
        "range_off_own_level": {"high_24h": 20.0, "low_24h": 0.2},
    }
    rows = [make_quote(n, "steady", 5, **normal_range) for n in range(100)]
    for n, (reason, overrides) in enumerate(overrides_by_reason.items()):
        rows += [
            make_quote(100 + n, reason, 5, **normal_range),
            make_quote(200 + n, reason, 5, **overrides),
        ]

    flagged_df = score_quotes(table(spark, "market_quotes", rows)).where("is_anomaly")

    expected = [(reason, reason, 2) for reason in overrides_by_reason] * 2
    assert_same_rows(flagged_df.select("id", "reason", "level_quotes"), expected)


def test_betas_are_null_when_market_return_is_constant(spark):
    rows = [
        make_fact(
            key, day_num, price_change_pct_24h=0.1, market_cap=0.7 * day_num + key
        )
        for key in (1, 2)
        for day_num in range(1, 13)
    ]
    betas_df = market_betas(table(spark, FACT_TABLE, rows))
    assert_same_rows(betas_df, [(1, 12, None, None, None), (2, 12, None, None, None)])


@pytest.mark.parametrize("source", ["sf0.001", "sf0.01", "odd"])
def test_factors_match_numpy_svd(spark, odd_folder, source):
    folder = odd_folder if source == "odd" else data_folder(source)
    returns = run_duckdb_query(folder, "FROM fact_crypto_prices").to_pandas()
    returns = returns.pivot(
        index="crypto_key", columns="date_key", values="price_change_pct_24h"
    )
    returns = returns.fillna(0)
    _, singular_values, principal_axes = np.linalg.svd(
        returns - returns.mean(), full_matrices=False
    )

    result = to_pandas(models.market_return_factors(spark, folder)).sort_values(
        "date_key"
    )

    for component in range(3):
        rows = result[result.component == component + 1]
        sign = np.sign(rows.loading @ principal_axes[component])
        assert list(rows.date_key) == list(returns.columns)
        np.testing.assert_allclose(
            sign * rows.loading, principal_axes[component], atol=1e-6
        )
        np.testing.assert_allclose(
            rows.variance_share,
            singular_values[component] ** 2 / (singular_values**2).sum(),
        )


@pytest.mark.parametrize(("keys", "days", "rows"), [(3, 5, 0), (5, 2, 0), (4, 3, 9)])
def test_factors_require_at_least_four_keys_and_three_dates(spark, keys, days, rows):
    facts_df = table(
        spark,
        FACT_TABLE,
        [make_fact(key, day_num) for key in range(keys) for day_num in range(days)],
    )
    assert return_factors(facts_df).count() == rows


def test_flags_injected_anomalies_without_false_positives(spark):
    rng = np.random.default_rng(4)

    def make_valid_quote(
        quote_id: int, coin_id: str | None, base_price: float = 1.0
    ) -> dict:
        volatility = 0.0005 if coin_id == "pegged" else 0.06
        price = base_price * math.exp(volatility * rng.normal())
        measures = {
            "current_price": price,
            "market_cap": price * 1e6,
            "circulating_supply": 1e6,
            "high_24h": price * (1 + volatility * rng.uniform(0.5, 1)),
            "low_24h": price * (1 - volatility * rng.uniform(0.5, 1)),
            "total_volume": 1e4 * math.exp(0.3 * rng.normal()),
            "price_change_24h": price - price / 1.02,
            "price_change_percentage_24h": 2.0,
        }
        return make_quote(quote_id, coin_id, 5, **measures)

    anomalies = {
        "price_off_own_level": make_valid_quote(-1, "pegged", base_price=1.05),
        "volume_off_own_level": make_valid_quote(-2, "wild") | {"total_volume": 1e8},
        "cap_off_supply": make_valid_quote(-3, None) | {"market_cap": 1e9},
        "high_below_low": make_valid_quote(-4, "wild")
        | {"high_24h": 0.9, "low_24h": 1.1},
        "price_outside_range": make_valid_quote(-5, "wild")
        | {"high_24h": 0.55, "low_24h": 0.5},
        "change_off_percentage": make_valid_quote(-6, "wild")
        | {"price_change_percentage_24h": -30.0},
        "quote_age": make_valid_quote(-7, "wild")
        | {"last_updated": make_timestamp(2).isoformat()},
        "dated_ahead": make_valid_quote(-8, "wild")
        | {"last_updated": make_timestamp(5, 11.2).isoformat()},
        "non_finite_values": make_valid_quote(-9, "wild") | {"current_price": math.inf},
    }
    valid_quotes = [
        make_valid_quote(n, ["pegged", "wild", "wild", f"rare-{n}", None][n % 5])
        for n in range(600)
    ]

    scores_df = score_quotes(
        table(
            spark,
            "market_quotes",
            [*valid_quotes, *valid_quotes[:9], *anomalies.values()],
        )
    )

    reasons_by_quote_id = dict(
        collect_rows(scores_df.where("is_anomaly").select("quote_id", "reason"))
    )
    assert reasons_by_quote_id == {
        row["quote_id"]: reason for reason, row in anomalies.items()
    }
    assert scores_df.count() == len(valid_quotes) + len(anomalies)
    assert np.isfinite(to_pandas(scores_df).score).all()
