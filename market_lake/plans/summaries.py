"""Pre-aggregated daily sketches that serve the distinct-name sheets for any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.analytics import sketches
from market_lake.sources.partitioned import PartitionedTable
from market_lake.sources.scratch import materialize
from market_lake.star import Star


class NameSketches:
    """One sketch per day, category and platform. Partitioned by month because daily data is tiny."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.concat_schemas(
            sketches.NAME_SKETCHES, schemas.columns(month_key=schemas.LONG)
        )
        self.table = PartitionedTable(spark, path, schema, ("month_key",))

    def store(self, model: Star) -> None:
        """Build and overwrite the sketches for the model's fact dates, preserving all other dates."""
        new_df = sketches.daily_name_sketches(model)
        new_df = materialize(
            new_df.withColumn("month_key", F.floor(F.col("date_key") / 100))
        )
        month_keys = [
            row.month_key for row in new_df.select("month_key").distinct().collect()
        ]
        unchanged_df = self.table.read(month_keys).join(new_df, "date_key", "left_anti")
        self.table.replace_partitions(new_df.unionByName(unchanged_df))

    def distinct_names(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        return sketches.distinct_names(self.table.read(), start_date, end_date)
