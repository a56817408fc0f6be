"""Versioned storage with atomic commits, so readers never see missing or partial results."""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadtrail.storage import files

COMMIT_MARKER = "_COMMITTED"
POINTER_FILE = "LATEST"
VERSION_DIR_GLOB = "v[0-9]*-*"


@dataclass(frozen=True)
class Version:
    """A version folder, named like ``v00000012-batch-7``."""

    path: str

    @property
    def number(self) -> int:
        return int(posixpath.basename(self.path).partition("-")[0].removeprefix("v"))


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered, immutable versions, each visible only once committed.

    The ``LATEST`` file points to the latest committed version. Supports a single writer and any
    number of concurrent readers.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = files.glob_paths(
            self.spark, self.path, f"{VERSION_DIR_GLOB}/{COMMIT_MARKER}"
        )
        return [Version(posixpath.dirname(marker)) for marker in markers]

    def current(self) -> Version | None:
        """Return the current version, if any, using the pointer file to avoid a listing."""
        pointer = f"{self.path}/{POINTER_FILE}"
        if files.exists(self.spark, pointer):
            return Version(f"{self.path}/{files.read_file(self.spark, pointer)}")
        return next(reversed(self.versions()), None)

    def latest(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return version

    @contextmanager
    def new_version(self, label: str) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        current = self.current()
        numbers = itertools.count(current.number + 1 if current else 1)
        targets = (f"{self.path}/v{number:08d}-{label}" for number in numbers)
        target = next(
            target for target in targets if not files.exists(self.spark, target)
        )
        yield target
        files.create_file(self.spark, f"{target}/{COMMIT_MARKER}")
        files.write_file_atomic(
            self.spark, f"{self.path}/{POINTER_FILE}", posixpath.basename(target)
        )


class PublishedTable(VersionedFolder):
    """A Parquet table that is fully overwritten by each write."""

    def replace(self, df: DataFrame) -> None:
        with self.new_version("table") as target:
            df.write.parquet(target)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.latest().path)


@dataclass(frozen=True)
class PublishedPartitions(VersionedFolder):
    """A partitioned Parquet table where each write overwrites only the partitions it contains."""

    partition_by: Sequence[str]

    def replace(self, df: DataFrame) -> None:
        with self.new_version("partitions") as target:
            df.write.partitionBy(*self.partition_by).parquet(target)

    def read(self) -> DataFrame:
        """Read each partition from the latest version that contains it."""
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        seen: set[str] = set()
        table = None
        for version in reversed(self.versions()):
            partition_paths = files.glob_paths(self.spark, version.path, pattern)
            unseen = {
                folder.removeprefix(version.path) for folder in partition_paths
            } - seen
            if unseen:
                seen |= unseen
                folders = [version.path + partition for partition in sorted(unseen)]
                df = self.spark.read.option("basePath", version.path).parquet(*folders)
                table = df if table is None else table.unionByName(df, True)
        if table is None:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return table
