"""An append-only table whose cost per append does not grow with the number of appends.

Each append commits a version with a folder for every partition that it touches. A manifest in
the latest version lists the folders that make up each partition. A partition that accumulates
too many is compacted without rewriting the others.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leadtrail.session import default_options
from leadtrail.storage import files
from leadtrail.storage.versions import Version, VersionedFolder

MANIFEST = "_manifest.json"
SNAPSHOT_LABEL = "snapshot"
# A stream replays only its last batch, so this is far more than idempotency requires.
MAX_RETAINED_LABELS = 100
DEFAULT_PARTITION = "all"
# With one open file writer per partition, a task can skip the sort before writing.
UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Manifest:
    """The versions that make up each partition, and the labels of recent commits."""

    parts: dict[str, list[str]] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class ChangeLog(VersionedFolder):
    """An append-only log of rows with the given DDL ``schema``.

    An append may carry a label, such as its batch ID, which makes it idempotent: it is skipped
    if a recent commit has the same label.
    """

    schema: str
    changes_per_snapshot: int = field(default=24, kw_only=True)

    def read(self) -> DataFrame:
        manifest = self.manifest()
        return self._stored_rows(manifest, manifest.parts).drop("_version")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        manifest = self.manifest()
        if label in manifest.labels:
            return
        limit = self.changes_per_snapshot
        if to_compact := [
            part for part, versions in manifest.parts.items() if len(versions) >= limit
        ]:
            unchanged = {
                part: versions
                for part, versions in manifest.parts.items()
                if part not in to_compact
            }
            compacted = self._compacted(self._stored_rows(manifest, to_compact))
            manifest = self._write(
                compacted, SNAPSHOT_LABEL, Manifest(unchanged, manifest.labels)
            )
        self._write(df, label or "changes", manifest)

    def holds(self, label: str) -> bool:
        return label in self.manifest().labels

    def last_change_has_rows(self) -> bool:
        latest_version = posixpath.basename(self.latest().path)
        return any(
            latest_version in versions for versions in self.manifest().parts.values()
        )

    def manifest(self) -> Manifest:
        version = self.current()
        if version is None:
            return Manifest()
        return Manifest(
            **json.loads(files.read_file(self.spark, f"{version.path}/{MANIFEST}"))
        )

    def _part(self) -> Column:
        return lit(DEFAULT_PARTITION)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _compacted(self, stored: DataFrame) -> DataFrame:
        return stored

    def _write(self, df: DataFrame, label: str, manifest: Manifest) -> Manifest:
        with self.new_version(label) as target:
            metadata_columns = {
                "_version": lit(Version(target).number),
                "_part": self._part(),
            }
            self._arranged(df.withColumns(metadata_columns)).write.partitionBy(
                "_part"
            ).parquet(target)
            parts = dict(manifest.parts)
            for folder in files.glob_paths(self.spark, target, "_part=*"):
                part = folder.rpartition("=")[2]
                parts[part] = [*parts.get(part, []), posixpath.basename(target)]
            new_manifest = Manifest(
                parts, [*manifest.labels, label][-MAX_RETAINED_LABELS:]
            )
            files.create_file(
                self.spark, f"{target}/{MANIFEST}", json.dumps(asdict(new_manifest))
            )
        return new_manifest

    def _stored_rows(self, manifest: Manifest, parts: Iterable[str]) -> DataFrame:
        folders = [
            f"{self.path}/{version}/_part={part}"
            for part in parts
            for version in manifest.parts.get(part, [])
        ]
        stored = self.spark.read.schema(self._stored_schema()).parquet(*folders)
        # limit(0) tells the optimizer that a new table is empty, so it can skip lookups against it.
        return stored if folders else stored.limit(0)

    def _stored_schema(self) -> str:
        return f"{self.schema}, _version int"


class KindPartitionedLog(ChangeLog):
    """A change log partitioned by a low-cardinality ``kind``, so reads prune the other kinds."""

    def read_kind(self, kind: str) -> DataFrame:
        # A log created as a plain ChangeLog has rows of every kind in the default partition.
        stored = self._stored_rows(self.manifest(), [kind, DEFAULT_PARTITION])
        return stored.where(col("kind") == kind).drop("_version")

    def _part(self) -> Column:
        return col("kind")

    def _write(self, df: DataFrame, label: str, manifest: Manifest) -> Manifest:
        with default_options(df.sparkSession, UNSORTED_WRITE_OPTIONS):
            return super()._write(df, label, manifest)
