"""Shared streaming logic: startup, checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from leadtrail.errors import InvalidSettingsError
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.session import default_options
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import StreamingFeeds
from leadtrail.storage import files
from leadtrail.storage.keyed import KeyedTable
from leadtrail.storage.versions import PublishedTable

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A table in ``folder`` that is updated from streaming ``feeds`` (see ``Feeds.arriving_in``).

    The folder also holds the stream's checkpoint. A restarted job resumes from that checkpoint,
    and a replayed batch is detected by its label.
    """

    def __init__(
        self, feeds: StreamingFeeds, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = feeds.spark
        self.feeds = feeds
        self.folder = folder
        self.settings = settings
        self.plan = ReportPlan(feeds, settings)

    @property
    @abstractmethod
    def table(self) -> KeyedTable | PublishedTable:
        """The target table that stores the result."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream of new or updated rows."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of ``changes``. Must be idempotent for a given label."""

    def read(self) -> DataFrame:
        """Return the result as of the last applied batch."""
        return self.table.read()

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], dated_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, dated_by)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``5 minutes``) or ``availableNow``."""
        self._claim_folder()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_batch)
        )
        with default_options(self.spark, STATE_OPTIONS):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _claim_folder(self) -> None:
        """Refuse to resume under other settings, which the rows seen so far did not pass."""
        marker = f"_settings-{self.settings.fingerprint}"
        existing_markers = files.glob_paths(self.spark, self.folder, "_settings-*")
        if not existing_markers:
            files.create_file(self.spark, f"{self.folder}/{marker}")
        elif not existing_markers[0].endswith(marker):
            raise InvalidSettingsError(f"{self.folder} was begun with other settings")

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.feeds.check_files(self._delivered_files())
        # Materialize the batch so the state store is updated once, however often the batch is read.
        self.apply(materialize(batch), f"batch-{batch_id}")

    def _delivered_files(self) -> Iterator[str]:
        """Yield the files in each feed's latest batch. Spark lists them only in its checkpoint."""
        for source in files.glob_paths(
            self.spark, f"{self.folder}/checkpoint/sources", "*"
        ):
            log_paths = files.glob_paths(self.spark, source, "[0-9]*")
            logs = {
                int(PurePosixPath(log_path).stem): log_path for log_path in log_paths
            }
            latest_batch_id = max(logs, default=None)
            lines = (
                files.read_file(self.spark, logs[latest_batch_id]).splitlines()
                if logs
                else []
            )
            for entry in map(json.loads, lines[1:]):
                if entry["batchId"] == latest_batch_id:
                    yield from files.glob_paths(self.spark, unquote(entry["path"]), "")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. ``current_timestamp`` is the batch timestamp, which stays
    the same on replay.
    """
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
