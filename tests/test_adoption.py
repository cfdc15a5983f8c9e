"""Test adopting an existing lake of pandas-written Parquet files partitioned by YYYY/MM/DD."""

from pathlib import Path

import pandas as pd
import pytest

from market_lake.plans.pipeline import Pipeline
from market_lake.schemas import CLEAN_QUOTE, MODEL
from market_lake.seeds import create_default_seeds
from market_lake.sources.dated import DatedLake, dated_file_path
from tests.builders import make_timestamp, data_files, day, gold_runs, make_silver_row
from tests.support import assert_same_rows


def write(
    pandas_df: pd.DataFrame, folder: str, day_number: int, table_name: str
) -> None:
    path = Path(dated_file_path(folder, day(day_number), table_name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pandas_df.to_parquet(path, row_group_size=1)


@pytest.fixture
def existing(spark, tmp_path):
    """Build a lake with Silver and Gold on day 1, only Silver on days 2 and 3, and partial Gold on day 4."""
    lake = DatedLake(spark, str(tmp_path / "old/silver"), str(tmp_path / "old/gold"))
    silver_rows_by_day = {
        1: [make_silver_row("superseded", 1, 0)],
        2: [
            make_silver_row("c", 2, 0, market_cap=7),
            make_silver_row("b", 2, 1, market_cap=6),
        ],
        3: [make_silver_row("b", 3, 0, market_cap=5.5, market_cap_rank=1.0)],
    }
    for day_number, rows in silver_rows_by_day.items():
        pandas_df = pd.DataFrame(rows)[CLEAN_QUOTE.names].astype(
            {"collected_at": "datetime64[ns, UTC]"}
        )
        write(pandas_df, lake.silver_folder, day_number, "clean")
    gold = gold_runs(spark, {1: [{"coin": "a"}]})
    for table_name, spec in MODEL.items():
        pandas_df = (
            gold.table(table_name).select(spec.schema.names).toArrow().to_pandas()
        )
        for day_number in (1,) if table_name == "dim_date" else (1, 4):
            write(pandas_df, lake.gold_folder, day_number, table_name)
    return lake


def test_reads_files_with_inferred_types_as_silver(existing):
    silver_df = existing.silver([day(2), day(3), day(9)]).select(
        "run_date", "pos", "market_cap", "collected_at"
    )
    assert_same_rows(
        silver_df,
        [
            (day(2), 0, 7.0, make_timestamp(2)),
            (day(2), 1, 6.0, make_timestamp(2)),
            (day(3), 0, 5.5, make_timestamp(3)),
        ],
    )


def test_adopt_loads_existing_and_new_gold_runs_idempotently_and_preserves_source_files(
    spark, existing, lake, warehouse, tmp_path
):
    pipeline = Pipeline(lake, warehouse, create_default_seeds(spark))
    run_dates = [day(n) for n in range(1, 5)]
    original_files = data_files(tmp_path / "old")

    load_only_result = pipeline.adopt(existing, run_dates[:2], ["load"], check=False)
    full_result = pipeline.adopt(existing, run_dates, check=False)
    rerun_result = pipeline.adopt(existing, run_dates[:3], ["load"])

    assert [(o.rows_written, o.reason) for o in load_only_result.outcomes] == [
        (1, None),
        (0, "missing: no Gold run"),
    ]
    assert [(o.run_date, o.stage, o.reason) for o in full_result.failures] == [
        (day(4), "gold", "missing: no Silver rows")
    ]
    assert {outcome.rows_written for outcome in rerun_result.outcomes} == {0}
    assert_same_rows(
        warehouse.loaded_facts().select("coin_id", "run_key", "fact_id"),
        [
            ("a", 1, 120250101),
            ("c", 1, 220250102),
            ("b", 2, 320250102),
            ("b", 1, 320250103),
        ],
    )
    assert data_files(tmp_path / "old") == original_files
