import uuid

import pytest

from market_lake.session import build_session
from market_lake.sources.lake import Lake
from market_lake.sources.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession configured to expose bugs: non-UTC time zone and no AQE partition coalescing."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def new_warehouse(spark, tmp_path):
    def make_warehouse(starting_rows=None) -> Warehouse:
        name = f"warehouse_{uuid.uuid4().hex}"
        return Warehouse(spark, name, str(tmp_path / name), starting_rows or {})

    return make_warehouse


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse().create()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
