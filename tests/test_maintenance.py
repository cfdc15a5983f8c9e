import pytest
from pyspark.sql import functions as F

from market_lake.operators.integrity import audit_constraints
from market_lake.operators.key_repair import attribute_facts
from market_lake.plans.load import LoadMode, load_warehouse
from market_lake.plans.maintenance import (
    repair_keys,
    restate_fact_mapping,
    upsert_coins,
)
from market_lake.queries import inputs
from market_lake.schemas import FACT_TABLE, MEASURES
from market_lake.sources.partitioned import PartitionedTable
from market_lake.star import Star
from tests.builders import (
    make_coin,
    data_files,
    make_fact,
    gold_runs,
    make_silver_row,
    table,
)
from tests.support import assert_same_rows, data_folder, collect_rows


def star(spark, coins: list[dict], facts: list[dict]) -> Star:
    rows_by_table = {"dim_crypto": coins, FACT_TABLE: facts}
    return Star.read(lambda name: table(spark, name, rows_by_table.get(name, [])))


def make_fact_history(
    crypto_key: int, days: range, supply: float, price: float = 2.0, **overrides
) -> list[dict]:
    return [
        make_fact(
            crypto_key,
            day_num,
            current_price=price,
            market_cap=price * supply,
            **overrides,
        )
        for day_num in days
    ]


@pytest.fixture
def mapping(spark):
    return table(
        spark, "coin_mapping", [{"coin_id": "a", "category_key": 1, "platform_key": 2}]
    )


@pytest.fixture
def filled(spark, new_warehouse):
    model = star(
        spark,
        [make_coin(1, "a"), make_coin(5, "b")],
        [make_fact(1, 1), make_fact(5, 1), make_fact(5, 2)],
    )
    return new_warehouse({"dim_crypto": model.coins, FACT_TABLE: model.facts}).create()


def test_upsert_updates_and_inserts_idempotently(spark, filled, mapping):
    rows = [
        make_silver_row("a", 1, 0, name="Renamed"),
        make_silver_row("a", 2, 0, name=None),
    ]
    silver_df = table(spark, "silver_quotes", [*rows, make_silver_row("c", 2, 1)])

    upsert_coins(filled, silver_df, mapping)
    files_before_rerun = data_files(filled.location)
    rerun_df = upsert_coins(filled, silver_df, mapping)

    coins_df = filled.table("dim_crypto").select("crypto_key", "name", "category_key")
    assert_same_rows(coins_df, [(1, "Renamed", 1), (5, "Coin b", 8), (6, "Coin c", 8)])
    assert {row.action for row in rerun_df.collect()} == {"kept"}
    assert data_files(filled.location) == files_before_rerun


def test_restatement_rewrites_only_changed_partitions(filled, mapping):
    unchanged_partition_files = data_files(
        f"{filled.location}/{FACT_TABLE}/date_key=20250102"
    )

    assert restate_fact_mapping(filled, mapping).count() == 1
    assert restate_fact_mapping(filled, mapping).count() == 0

    facts_df = filled.table(FACT_TABLE).select(
        "fact_id", "category_key", "platform_key", "market_cap"
    )
    assert_same_rows(
        facts_df,
        [(120250101, 1, 2, 100.0), (520250101, 8, 9, 100.0), (520250102, 8, 9, 100.0)],
    )
    assert (
        data_files(f"{filled.location}/{FACT_TABLE}/date_key=20250102")
        == unchanged_partition_files
    )


def test_interrupted_rewrite_is_recovered_on_open(filled, mapping, monkeypatch):
    replace_partitions = PartitionedTable.replace_partitions

    def fail_after_partial_write(self, df, clustered=False):
        replace_partitions(self, df.limit(1), clustered)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_after_partial_write)
        restate_fact_mapping(filled, mapping)

    facts_df = filled.create().table(FACT_TABLE).select("fact_id", "category_key")
    assert_same_rows(facts_df, [(120250101, 1), (520250101, 8), (520250102, 8)])


def test_repair_corrects_warehouse_loaded_with_run_keys(spark, new_warehouse):
    ranked_coins_by_day = {1: "abc", 2: "bac", 3: "cdb", 4: "eda"}
    runs = {
        day_num: [
            {"coin": coin_id, "market_cap": 100.0 * ord(coin_id) + day_num}
            for coin_id in coin_ids
        ]
        for day_num, coin_ids in ranked_coins_by_day.items()
    }
    gold = gold_runs(spark, runs)
    corrupted = new_warehouse().create()
    reference = new_warehouse().create()
    load_warehouse(gold, corrupted, mode=LoadMode.RUN_KEYS)
    load_warehouse(gold, reference)
    repaired = new_warehouse()

    repair_keys(corrupted.star(), gold, repaired)

    def get_facts_with_coin_id(model: Star):
        return model.facts.join(model.coins, "crypto_key").select(
            "coin_id", "date_key", *MEASURES
        )

    assert_same_rows(
        get_facts_with_coin_id(repaired.star()),
        get_facts_with_coin_id(reference.star()),
    )


def test_repair_resolves_key_collisions_using_best_available_evidence(
    spark, new_warehouse
):
    coins = [
        *(make_coin(1, "z-gone"), make_coin(1, "a-still-trading")),
        *(make_coin(2, "z-mapped", category_key=3), make_coin(2, "a-unmapped")),
        *(make_coin(3, "twin-1"), make_coin(3, "twin-2")),
        *(make_coin(4, "trades", category_key=3), make_coin(4, "never-trades")),
        *(
            make_coin(5, "known", category_key=3),
            make_coin(5, "remapped", category_key=4),
        ),
    ]
    bad_tick = make_fact(1, 3, current_price=2e6, market_cap=200.0)
    facts = [
        *make_fact_history(1, range(1, 3), 100),
        bad_tick,
        *make_fact_history(1, range(4, 7), 100),
        *make_fact_history(1, range(7, 10), 130),
        *make_fact_history(2, range(1, 4), 0, price=900.0, category_key=3),
        *make_fact_history(2, range(20, 22), 5),
        *make_fact_history(3, range(1, 3), 10),
        *make_fact_history(3, range(8, 11), 20),
        *make_fact_history(4, range(1, 5), 10, category_key=3),
        *make_fact_history(5, range(1, 3), 10, category_key=3),
        *make_fact_history(5, range(8, 9), 20),
        make_fact(40, 1),
    ]
    gold = gold_runs(spark, {30: [{"coin": "a-still-trading", "market_cap": 262.0}]})
    repaired = new_warehouse()

    assignments_df = repair_keys(star(spark, coins, facts), gold, repaired)

    assert_same_rows(
        assignments_df.groupBy("coin_id", "crypto_key", "evidence").count(),
        [
            ("z-gone", 1, "first_seen", 6),
            ("a-still-trading", 41, "supply", 3),
            ("z-mapped", 2, "first_seen", 3),
            ("a-unmapped", 42, "first_seen", 2),
            ("twin-1", 3, "guess", 2),
            ("twin-2", 45, "guess", 3),
            ("trades", 4, "first_seen", 4),
            ("known", 5, "first_seen", 2),
            ("remapped", 44, "elimination", 1),
            (None, 40, "orphan", 1),
        ],
    )
    assert repaired.table("dim_crypto").select("crypto_key").distinct().count() == len(
        coins
    )


def test_repair_keeps_facts_unique_per_key_and_date(spark, new_warehouse):
    model = star(
        spark,
        [make_coin(1, "a"), make_coin(2, "b")],
        [make_fact(1, 1, market_cap=7.0), make_fact(2, 1)],
    )
    assignments_df = repair_keys(
        model, gold_runs(spark, {1: [{"coin": "a"}]}), new_warehouse()
    )
    actual_df = assignments_df.select(
        "old_crypto_key", "crypto_key", "coin_id", "evidence"
    )
    assert_same_rows(actual_df, [(2, 1, "a", "gold_run"), (1, -1, None, "displaced")])


def test_repair_preserves_all_facts_and_produces_unique_keys(spark, new_warehouse):
    folder = data_folder("sf0.01")
    repaired = new_warehouse()
    corrupted = inputs.read_warehouse_tables(spark, folder)

    repair_keys(corrupted, inputs.gold_runs(spark, folder), repaired)

    key_columns = ("fact_id", "crypto_key")
    assert_same_rows(
        repaired.table(FACT_TABLE).drop(*key_columns),
        corrupted.facts.drop(*key_columns),
    )
    assert not collect_rows(
        audit_constraints(repaired.star()).filter("rule = 'unique' AND violations > 0")
    )
    with pytest.raises(FileExistsError):
        repair_keys(corrupted, inputs.gold_runs(spark, folder), repaired)


def test_attribution_recovers_true_coins_after_injected_key_collisions(spark):
    folder = data_folder("sf0.1")
    model = inputs.read_warehouse_tables(spark, folder)
    gold = inputs.gold_runs(spark, folder)
    unique_key_coins_df = model.coins.join(
        model.coins.groupBy("crypto_key").count().filter("count = 1"), "crypto_key"
    )
    ground_truth_df = model.facts.join(
        unique_key_coins_df.select("crypto_key", F.col("coin_id").alias("true_coin")),
        "crypto_key",
    )
    date_ranges = sorted(
        collect_rows(
            ground_truth_df.groupBy("crypto_key").agg(
                F.min("date_key"), F.max("date_key")
            )
        )
    )

    # Each new coin reuses the key of an inactive coin, as happens with positional keys.
    key_mapping = {}
    for new_key, first_date, _ in date_ranges:
        inactive_keys = [
            key
            for key, _, last_date in date_ranges
            if last_date < first_date and key not in key_mapping
        ]
        if inactive_keys and new_key not in key_mapping:
            key_mapping |= {
                new_key: inactive_keys[0],
                inactive_keys[0]: inactive_keys[0],
            }
    key_mapping_df = spark.createDataFrame(
        list(key_mapping.items()), "crypto_key long, shared long"
    )

    def remap_keys(df):
        return (
            df.join(key_mapping_df, "crypto_key")
            .withColumn("crypto_key", F.col("shared"))
            .select(df.columns)
        )

    attributed_df = attribute_facts(
        remap_keys(model.facts), remap_keys(model.coins), gold.facts, gold.coins
    )
    comparison_df = attributed_df.join(
        ground_truth_df.select("fact_id", "true_coin"), "fact_id"
    )
    fact_count, correct_count = comparison_df.agg(
        F.count("*"), F.count_if(F.col("coin_id") == F.col("true_coin"))
    ).first()
    print(
        f"{correct_count} of {fact_count} facts of {len(key_mapping)} coins went to their true coin"
    )
    assert len(key_mapping) > 200 and correct_count > 0.9 * fact_count
