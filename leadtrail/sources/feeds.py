"""Access to input tables backed by files, catalogs or streams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadtrail.errors import MissingTableError
from leadtrail.functions.event_times import LOCALLY_DATED_FEEDS, TIME_COLUMNS
from leadtrail.operators.filters import filter_date_range, filter_local_date_range
from leadtrail.settings import DateRanges, Dates
from leadtrail.sources.schemas import SCHEMAS, conform_to_schema, require_columns
from leadtrail.storage import files

FEEDS = tuple(TIME_COLUMNS)
# The partition column of a landed feed.
EVENT_DATE = "event_date"
# Maximum shift in a row's date, in days, if the feed was landed in a different time zone.
MAX_ZONE_DAYS = 2


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir}/{table}.parquet"


class Feeds:
    """Input tables by name, each opened lazily and validated against its schema."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Feeds:
        """Open ``source``. In a directory, each table is a ``<table>.parquet`` file or folder."""
        if isinstance(source, Feeds):
            return source
        return cls(spark, lambda table: spark.read.parquet(table_path(source, table)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, table_names: Mapping[str, str]) -> Feeds:
        """Open catalog tables or views; ``table_names`` overrides their default names."""
        return cls(spark, lambda table: spark.table(table_names.get(table, table)))

    @classmethod
    def empty(cls, spark: SparkSession) -> Feeds:
        """Return empty tables with the declared schemas."""
        return cls(spark, lambda table: spark.range(0).to(SCHEMAS[table]))

    def arriving_in(
        self, inbox: str, max_bytes_per_batch: int | None = None
    ) -> StreamingFeeds:
        """Stream each feed from the files in ``<inbox>/<feed>``, reusing the same lookup tables."""
        return StreamingFeeds(self, inbox, max_bytes_per_batch)

    def __getitem__(self, table: str) -> DataFrame:
        return conform_to_schema(self._as_stored(table), table)

    def dated(self, feed: str, dates: Dates, time_zone: str) -> DataFrame:
        """Filter ``feed`` to the given report dates, with partition pruning for landed feeds."""
        df = self._as_stored(feed)
        if EVENT_DATE in df.columns:
            margin = MAX_ZONE_DAYS if feed in LOCALLY_DATED_FEEDS else 0
            partition_dates = DateRanges(
                tuple(span.widened(margin) for span in dates.ranges)
            )
            df = filter_date_range(df, EVENT_DATE, partition_dates)
        df = conform_to_schema(df, feed)
        if feed in LOCALLY_DATED_FEEDS:
            return filter_local_date_range(df, TIME_COLUMNS[feed], dates, time_zone)
        return filter_date_range(df, TIME_COLUMNS[feed][0], dates)

    def _as_stored(self, table: str) -> DataFrame:
        if table not in self._opened:
            try:
                self._opened[table] = self._open_table(table)
            except AnalysisException as error:
                raise MissingTableError(f"{table} cannot be read: {error}") from error
        return self._opened[table]


class StreamingFeeds(Feeds):
    """Feeds read as file streams, with static lookup tables from ``lookups``."""

    def __init__(
        self, lookups: Feeds, inbox: str, max_bytes_per_batch: int | None
    ) -> None:
        super().__init__(lookups.spark, self._open_stream)
        self._lookups = lookups
        self._inbox = inbox
        self._max_bytes = max_bytes_per_batch

    def check_files(self, paths: Iterable[str]) -> None:
        """Raise if an input file is missing columns, which the stream would fill with nulls."""
        feed_dirs = {
            feed: files.glob_paths(self.spark, self._inbox, feed) for feed in FEEDS
        }
        for path in paths:
            for feed, matches in feed_dirs.items():
                if matches and path.startswith(f"{matches[0]}/"):
                    require_columns(files.parquet_columns(self.spark, path), feed, path)

    def _open_stream(self, table: str) -> DataFrame:
        if table not in FEEDS:
            return self._lookups[table]
        files.create_folder(self.spark, f"{self._inbox}/{table}")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self._max_bytes:
            reader = reader.option("maxBytesPerTrigger", self._max_bytes)
        # By default, Spark skips files more than a week older than the latest file it has seen.
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        return reader.parquet(f"{self._inbox}/{table}")


# A job's input: a directory of input tables, or an existing Feeds instance.
Source = str | Feeds
