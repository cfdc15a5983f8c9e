"""The warehouse: five Parquet tables in a Spark catalog namespace. Assumes a single writer."""

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_lake import schemas
from market_lake.schemas import DATE, FACT_TABLE, LONG, MODEL, SMALL_DIMENSIONS, STRING
from market_lake.session import run_concurrently
from market_lake.sources import files
from market_lake.sources.partitioned import PartitionedTable
from market_lake.sources.staging import StagingArea
from market_lake.star import Star

# Lineage columns stored with every loaded fact (null on the warehouse's initial rows): the quoted coin,
# the source run, the fact's key in that run, and the number of facts that run loaded for its date. A
# date partition with fewer facts than that indicates an interrupted write.
LINEAGE = schemas.columns(coin_id=STRING, run_date=DATE, run_key=LONG, batch_size=LONG)
STORED_FACT = schemas.concat_schemas(
    StructType([column for column in schemas.FACT if column.name != "date_key"]),
    LINEAGE,
    schemas.columns(date_key=LONG),
)


@dataclass(frozen=True)
class Warehouse:
    """Catalog-backed star schema.

    ``starting_rows`` maps table names to initial data, written only if the table is not yet in storage.
    """

    spark: SparkSession
    namespace: str
    location: str
    starting_rows: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace: {self.namespace!r}")

    def create(self) -> "Warehouse":
        """Create the namespace and any missing tables, and recover from interrupted writes."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_string(self._path())}"
        )
        self._check_location()
        run_concurrently(self.spark, *(partial(self._open, name) for name in MODEL))
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name)).select(MODEL[name].schema.names)

    def star(self) -> Star:
        return Star.read(self.table)

    def facts_with_lineage(self, date_keys: Iterable[int] | None = None) -> DataFrame:
        facts = self.spark.table(self._qualified(FACT_TABLE))
        return (
            facts
            if date_keys is None
            else facts.filter(F.col("date_key").isin(set(date_keys)))
        )

    def loaded_facts(self) -> DataFrame:
        """Return the facts added by loads, including their ``coin_id`` and ``run_date``."""
        return self.facts_with_lineage().filter(F.col("run_date").isNotNull())

    def stream_facts(self) -> DataFrame:
        """Read the fact table as a stream. Rewritten date partitions are redelivered from their new files."""
        reader = self.spark.readStream.schema(STORED_FACT).option(
            "ignoreMissingFiles", "true"
        )
        return reader.parquet(self._path(FACT_TABLE)).select(schemas.FACT.names)

    def append(self, name: str, df: DataFrame) -> None:
        _prepare_for_write(name, df).write.insertInto(self._qualified(name))
        self.spark.catalog.refreshTable(self._qualified(name))

    def replace_fact_dates(self, facts: DataFrame) -> None:
        """Overwrite the date partitions present in ``facts`` and leave all others untouched."""
        self._rewrite(FACT_TABLE, facts)

    def replace_dimension(self, name: str, df: DataFrame) -> None:
        self._rewrite(name, df)

    def _rewrite(self, name: str, df: DataFrame) -> None:
        """Stage the rows, then copy them in. If the job fails after staging, ``create`` completes the copy."""
        self._staging(name).stage(_prepare_for_write(name, df), "rewrite")
        self._finish_rewrite(name)

    def _finish_rewrite(self, name: str) -> None:
        staging = self._staging(name)
        if name == FACT_TABLE:
            fact_table = PartitionedTable(
                self.spark, self._path(name), STORED_FACT, ("date_key",)
            )
            fact_table.replace_partitions(staging.rows(), clustered=True)
            self._register_fact_dates()
        else:
            staging.rows().write.insertInto(self._qualified(name), overwrite=True)
        self.spark.catalog.refreshTable(self._qualified(name))
        staging.release()

    def _check_location(self) -> None:
        """Raise if the namespace's tables are stored elsewhere, as writes would be split across locations."""
        table = self._qualified(FACT_TABLE)
        if self.spark.catalog.tableExists(table):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
            table_location = next(
                row.data_type for row in details if row.col_name == "Location"
            )
            if files.qualify_path(self.spark, table_location) != self._path(FACT_TABLE):
                raise ValueError(
                    f"{table} is stored at {table_location}, not under {self.location}"
                )

    def _open(self, name: str) -> None:
        path = self._path(name)
        is_partitioned = name == FACT_TABLE
        if name in self.starting_rows and not files.exists(self.spark, path):
            # Write to a temporary path and rename, so that the table is created atomically.
            temp_path = self._path(f"_draft_{uuid.uuid4().hex}")
            partition_cols = ["date_key"] if is_partitioned else None
            _prepare_for_write(name, self.starting_rows[name]).write.parquet(
                temp_path, partitionBy=partition_cols
            )
            files.rename(self.spark, temp_path, path)
        files.make_folder(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} ({_stored_schema(name).toDDL()}) "
            f"USING parquet {'PARTITIONED BY (date_key)' if is_partitioned else ''} "
            f"LOCATION {_quote_sql_string(path)}"
        )
        if self._staging(name).label():
            self._finish_rewrite(name)
        elif is_partitioned:
            self._register_fact_dates()
        self.spark.catalog.refreshTable(self._qualified(name))

    def _register_fact_dates(self) -> None:
        """Register date partitions missing from the catalog. ``recoverPartitions`` would list every file."""
        table = self._qualified(FACT_TABLE)
        registered = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        unregistered = (
            set(files.list_folder(self.spark, self._path(FACT_TABLE))) - registered
        )
        if specs := [
            f"PARTITION ({name})"
            for name in unregistered
            if re.fullmatch(r"date_key=\d+", name)
        ]:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")

    def _staging(self, name: str) -> StagingArea:
        return StagingArea(
            self.spark, self._path(f"staging/{name}"), _stored_schema(name)
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.namespace}`.{name}"

    def _path(self, name: str = "") -> str:
        return files.qualify_path(self.spark, f"{self.location}/{name}")


def _stored_schema(name: str) -> StructType:
    return STORED_FACT if name == FACT_TABLE else MODEL[name].schema


def _prepare_for_write(name: str, df: DataFrame) -> DataFrame:
    """Select the columns in storage order and rebalance the rows into evenly sized files."""
    if name in SMALL_DIMENSIONS:
        return df.select(MODEL[name].schema.names).coalesce(1)
    if name != FACT_TABLE:
        return df.select(MODEL[name].schema.names).hint("rebalance")
    missing_cols = [column for column in LINEAGE if column.name not in df.columns]
    df = df.withColumns(
        {column.name: F.lit(None).cast(column.dataType) for column in missing_cols}
    )
    return df.select(STORED_FACT.names).hint("rebalance", "date_key")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
