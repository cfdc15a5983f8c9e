"""Raw JSON documents in ``YYYY/MM/DD`` folders, one file per document."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.times import day_of_object_key
from market_lake.sources import files
from market_lake.sources.tables import create_small_dataframe
from market_lake.sources.unfinished import UnfinishedDays

_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "raw*.json",
}


@dataclass(frozen=True)
class DocumentFolder:
    """Bronze document store. Reads use the envelope table's schema, with one version per object key."""

    spark: SparkSession
    path: str

    def location(self, day: date) -> str:
        return f"{self.path}/{day.isoformat().replace('-', '/')}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the documents for the given days (all by default), with their ``run_date``."""
        existing_paths = self._stored_folders(days)
        if not existing_paths:
            return create_small_dataframe(
                self.spark, [], schemas.with_run_date(schemas.ENVELOPES)
            )
        files_df = (
            self.spark.read.format("text").options(**_READ_OPTIONS).load(existing_paths)
        )
        return UnfinishedDays(self.spark, self.path).hide(_files_to_documents(files_df))

    def read_existing(self, day: date) -> DataFrame:
        """Read one day, raising ``FileNotFoundError`` if its folder does not exist."""
        if not files.exists(self.spark, self.location(day)):
            raise FileNotFoundError(self.location(day))
        return self.read([day])

    def unfinished_days(self) -> set[date]:
        """Return the days whose overwrite is in progress or was interrupted."""
        return UnfinishedDays(self.spark, self.path).days()

    def stream(self) -> DataFrame:
        """Read the folder as a stream. Spark processes each key once, so replaced files are not reread.

        Pages from pending days are included; consumers can use ``folder`` to find the pending-days marker.
        """
        reader = self.spark.readStream.format("text").options(
            **_READ_OPTIONS, ignoreMissingFiles="true"
        )
        return _files_to_documents(reader.load(self.path)).withColumn(
            "folder", F.lit(self.path)
        )

    def replace_days(self, documents: DataFrame) -> dict[date, int]:
        """Overwrite whole days with documents (``run_date``, ``object_key``, ``body``, ``record_count``).

        All documents are staged first, so a failure during staging leaves every day unchanged. Each
        day's folder is then renamed into place. Raw data cannot be fetched again, so the previous folder
        is archived under ``<path>.replaced``. Returns the number of records written per day.
        """
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_path, archive_path = (
            f"{self.path.rstrip('/')}.{suffix}" for suffix in ("staging", "replaced")
        )
        file_name = F.substring_index("object_key", "/", -1)
        staged_key = F.concat(
            F.col("run_date").cast("string"), F.lit(f".{write_id}/"), file_name
        )
        staging_df = documents.select(
            "run_date",
            staged_key.alias("object_key"),
            F.col("record_count").cast("long"),
            "body",
        )
        writer = _make_file_writer(files.qualify_path(self.spark, staging_path))
        written_df = staging_df.mapInArrow(
            writer, "run_date date, object_key string, record_count long"
        )
        record_counts = dict(
            written_df.groupBy("run_date").sum("record_count").collect()
        )

        with UnfinishedDays(self.spark, self.path).writing(
            record_counts
        ) as completed_days:
            for day in record_counts:
                if files.exists(self.spark, self.location(day)):
                    files.rename(
                        self.spark,
                        self.location(day),
                        f"{archive_path}/{day}.{write_id}",
                    )
                files.rename(
                    self.spark, f"{staging_path}/{day}.{write_id}", self.location(day)
                )
            completed_days.update(record_counts)
        return record_counts

    def _stored_folders(self, days: Iterable[date] | None) -> list[str]:
        requested_paths = [self.path] if days is None else map(self.location, days)
        return files.filter_existing_paths(self.spark, self.path, requested_paths)


def _files_to_documents(files_df: DataFrame) -> DataFrame:
    object_key = F.substring_index("_metadata.file_path", "/", -4)
    landed_at = F.col("_metadata.file_modification_time")
    return files_df.select(
        day_of_object_key(object_key).alias("run_date"),
        F.unix_micros(landed_at).alias("envelope_id"),
        object_key.alias("object_key"),
        landed_at.alias("landed_at"),
        F.col("value").alias("body"),
    ).filter(F.col("run_date").isNotNull())


def _make_file_writer(root_uri: str):
    """Return a ``mapInArrow`` function that writes each body to its exact object key.

    Spark's built-in writers cannot control file names. Each file is written to a temporary path and
    renamed once complete, so failed or retried tasks are safe. The function references nothing in
    this package, so executors do not need it installed.
    """
    arrow_uri = quote(root_uri.replace("s3a://", "s3://", 1), safe=":/@")

    def write_batches(batches: Iterator) -> Iterator:
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(arrow_uri)
        created_folders = set()
        for batch in batches:
            for key, body in zip(
                batch["object_key"].to_pylist(), batch["body"], strict=True
            ):
                folder, _, name = f"{root}/{key}".rpartition("/")
                if folder not in created_folders:
                    file_system.create_dir(folder)
                    created_folders.add(folder)
                temp_path = f"{folder}/_{uuid.uuid4().hex}.tmp"
                with file_system.open_output_stream(temp_path) as output:
                    output.write(body.as_buffer())
                file_system.move(temp_path, f"{folder}/{name}")
            yield batch.drop_columns("body")

    return write_batches
