"""Thin wrappers around the Hadoop FileSystem API, which works on any storage Spark supports."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, or [] if it does not exist."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def create_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small file, failing if it exists."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, False)
    stream.write(text.encode())
    stream.close()


def write_file_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small file atomically, so readers never see a partial write."""
    folder, name = posixpath.split(location)
    temp_location = f"{folder}/.{name}-{uuid.uuid4().hex}"
    create_file(spark, temp_location, text)
    (file_system, temp_path), (_, path) = _resolve_path(
        spark, temp_location
    ), _resolve_path(spark, location)
    if not file_system.rename(temp_path, path):
        # Only the local file system overwrites on rename by default; others need OVERWRITE.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, path, options)


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def parquet_columns(spark: SparkSession, location: str) -> list[str]:
    """Read the column names from a Parquet file's footer without running a Spark job."""
    parquet, (file_system, path) = spark._jvm.org.apache.parquet.hadoop, _resolve_path(
        spark, location
    )
    file = parquet.util.HadoopInputFile.fromPath(path, file_system.getConf())
    reader = parquet.ParquetFileReader.open(file)
    try:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields()
        ]
    finally:
        reader.close()


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass Hadoop's local checksum files, which cannot be renamed atomically with their data.
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, path
