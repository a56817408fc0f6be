"""Landing of raw feeds, partitioned by report date so reports can prune to their window."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, lit, to_date

from leadtrail.functions.event_times import event_date
from leadtrail.operators.joins import union_all
from leadtrail.scratch import new_scratch_dir
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import EVENT_DATE, FEEDS, Feeds, Source, table_path
from leadtrail.storage.appends import append_missing

# A row is late if it was loaded more than this many days after its event date.
ON_TIME_DAYS = 2


def source_landing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the five feeds and return volume, lateness and freshness metrics per date partition."""
    output_dir = output_dir or new_scratch_dir(spark, "landing")
    landed = land_feeds(Feeds.open(spark, source), output_dir, settings)
    load_delay_days = datediff(to_date("loaded_at"), EVENT_DATE)
    return (
        union_all(
            df.select(lit(feed).alias("source_table"), EVENT_DATE, "loaded_at")
            for feed, df in landed.items()
        )
        .groupBy("source_table", EVENT_DATE)
        .agg(
            count("*").alias("row_count"),
            count_if(load_delay_days > ON_TIME_DAYS).alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def land_feeds(
    feeds: Feeds, output_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    """Append each feed to its date-partitioned table and return the stored tables.

    Rows without a date go to the null partition. Nothing is written unless every feed has its
    declared columns. Feeds are written concurrently so small ones do not leave executors idle.
    """
    with_event_date = {
        feed: feeds[feed].withColumn(EVENT_DATE, event_date(feed, settings.local_zone))
        for feed in FEEDS
    }

    def land_feed(feed: str) -> DataFrame:
        return append_missing(
            with_event_date[feed], table_path(output_dir, feed), [EVENT_DATE]
        )

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        with_session = inheritable_thread_target(feeds.spark)
        futures = {feed: pool.submit(with_session(land_feed), feed) for feed in FEEDS}
    return {feed: future.result() for feed, future in futures.items()}
