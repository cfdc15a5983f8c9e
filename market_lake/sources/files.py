"""File system helpers for the storage layer that work on any configured Hadoop file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()


def filter_existing_paths(
    spark: SparkSession, root: str, paths: Iterable[str]
) -> list[str]:
    """Return the given paths under ``root`` that exist, deduplicated and sorted."""
    file_system = _resolve_hadoop_path(spark, root)[0]
    path_class = _path_class(spark)
    return [path for path in sorted(set(paths)) if file_system.exists(path_class(path))]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    file_system, target = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in file_system.listStatus(target)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (with scheme and authority), as Spark's readers resolve it."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, target = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(target)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, target = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target
    ):
        raise OSError(f"Could not rename {source} to {destination}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    file_system, target = _resolve_hadoop_path(spark, path)
    output = file_system.create(target, True)
    try:
        output.write(bytearray(text.encode()))
    finally:
        output.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a small marker file, or an empty string if it does not exist."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        return ""
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Read the Parquet schema string from a file's footer without running a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _path_class(spark)(path)
    )
    return footer.getFileMetaData().getSchema().toString()


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    target = _path_class(spark)(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
