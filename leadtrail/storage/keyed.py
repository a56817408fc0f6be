"""A merge-on-read table that supports upserts and deletes by key.

Plain Parquet has no MERGE, and rewriting a table for every hourly load would cost far more than
the load itself. Instead, each write reads only the affected partitions and appends only the
changed rows, and readers take the latest row for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    to_date,
    xxhash64,
)

from leadtrail.functions.times import month_start
from leadtrail.operators.joins import broadcast_if_small, union_all
from leadtrail.scratch import materialize
from leadtrail.storage.changes import ChangeLog, Manifest


@dataclass(frozen=True)
class KeyedTable(ChangeLog):
    """A table with one row per ``key``.

    If ``dated_by`` names a date or timestamp key column, the table is partitioned by its month.
    Otherwise it is hash-partitioned into ``buckets`` on the first key column. Files are sorted by
    the same column, so lookups also skip data outside their range. Neither setting may change
    once data has been written.
    """

    key: Sequence[str]
    dated_by: str | None = None
    buckets: int = 16

    def read(self) -> DataFrame:
        manifest = self.manifest()
        return self._newest_rows(self._stored_rows(manifest, manifest.parts))

    def matching(self, keys: DataFrame, since: date | None = None) -> DataFrame:
        """Return the rows that match a row of ``keys``, whose columns are a subset of the key.

        ``keys`` must include the partitioning column unless ``since`` is given, in which case
        all rows dated on or after that day are searched.
        """
        manifest = self.manifest()
        if not manifest.parts:
            return self.read()
        keys = materialize(keys.distinct())
        stored = self._since(manifest, since) if since else self._around(manifest, keys)
        lookup = broadcast_if_small(keys).toDF(
            *(f"_wanted_{column}" for column in keys.columns)
        )
        join_on = [
            col(column).eqNullSafe(col(f"_wanted_{column}")) for column in keys.columns
        ]
        return self._newest_rows(stored.join(lookup, join_on, "left_semi"))

    def upsert(
        self, df: DataFrame, label: str | None = None, keep: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Delete keys whose row fails ``keep``."""
        is_live = lit(True) if keep is None else keep.eqNullSafe(True)
        self.append(df.withColumn("_is_live", is_live), label)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Insert new keys and update changed ones. ``combine`` reduces each key's rows to one."""
        incoming = materialize(combine(df))
        existing = materialize(self.matching(incoming.select(*self.key)))
        merged = combine(union_all([existing, incoming])).select(*existing.columns)
        self.upsert(merged.subtract(existing), label)

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame,
        label: str | None = None,
        since: date | None = None,
    ) -> None:
        """Upsert ``df`` and delete all other rows that match ``keys`` (see ``matching``)."""
        tombstones = self.matching(keys, since).select(
            *self.key, lit(False).alias("_is_live")
        )
        self.append(
            union_all([df.withColumn("_is_live", lit(True)), tombstones]), label
        )

    def _around(self, manifest: Manifest, keys: DataFrame) -> DataFrame:
        range_col = to_date(self.dated_by) if self.dated_by else col(self.key[0])
        parts, lower, upper = keys.agg(
            collect_set(self._part()), F.min(range_col), F.max(range_col)
        ).first()
        in_range = range_col.between(lower, upper) | isnull(
            self.dated_by or self.key[0]
        )
        return self._stored_rows(manifest, parts).where(in_range)

    def _since(self, manifest: Manifest, day: date) -> DataFrame:
        parts = [
            month for month in manifest.parts if month >= day.replace(day=1).isoformat()
        ]
        return self._stored_rows(manifest, parts).where(to_date(self.dated_by) >= day)

    def _part(self) -> Column:
        if self.dated_by:
            return coalesce(month_start(self.dated_by).cast("string"), lit("undated"))
        return pmod(xxhash64(self.key[0]), self.buckets).cast("string")

    def _arranged(self, df: DataFrame) -> DataFrame:
        sort_columns = sorted(self.key, key=lambda column: column != self.dated_by)
        return df.hint("rebalance", "_part").sortWithinPartitions(
            "_part", *sort_columns
        )

    def _compacted(self, stored: DataFrame) -> DataFrame:
        return self._newest_rows(stored).withColumn("_is_live", lit(True))

    def _stored_schema(self) -> str:
        return f"{super()._stored_schema()}, _is_live boolean"

    def _newest_rows(self, stored: DataFrame) -> DataFrame:
        columns = [column for column in stored.columns if not column.startswith("_")]
        values = struct(
            *(column for column in columns if column not in self.key), "_is_live"
        )
        latest = max_by(values, struct("_version", "_is_live")).alias("_newest")
        current = stored.groupBy(*self.key).agg(latest).select(*self.key, "_newest.*")
        return current.where("_is_live").select(*columns)
