"""Incremental merges of feeds into persisted tables.

Each table keeps the maximum or minimum values per key, so the result is the same regardless of
how loads are batched, ordered or replayed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from leadtrail.functions.times import hour_start, time_literal
from leadtrail.operators.delivery import (
    DELIVERY_KEY,
    current_delivery,
    delivery_versions,
)
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import broadcast_if_small, union_all
from leadtrail.operators.touches import TOUCH_FEEDS
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize, new_scratch_dir
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source
from leadtrail.storage.appends import append_missing
from leadtrail.storage.keyed import KeyedTable

# Number of loads to split a backlog into. Each is committed before the next begins.
BACKLOG_LOADS = 3
HOUR = timedelta(hours=1)
PROSPECT_DETAILS = (
    "prospect_email",
    "phone",
    "lead_owner",
    "current_stage",
    "mx_course_enrolled",
)


def ad_delivery_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest delivery metrics per ad and day, and return the updated table."""
    table = CurrentDelivery(spark, output_dir or new_scratch_dir(spark, "delivery"))
    table.catch_up(Feeds.open(spark, source)["ads"])
    return table.read()


def prospect_snapshot_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each prospect's latest attributes into the snapshot, and return the updated table."""
    table = ProspectSnapshot(spark, output_dir or new_scratch_dir(spark, "prospects"))
    table.catch_up(Feeds.open(spark, source)["crm"])
    return table.read()


def lead_ledger_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new touches into the all-time ledger of leads per ad key, and return the ledger."""
    table = LeadLedger(spark, output_dir or new_scratch_dir(spark, "ledger"))
    plan = ReportPlan.open(spark, source, settings)
    table.catch_up(
        plan.touch_history, union_all(plan.feeds[feed] for feed in TOUCH_FEEDS)
    )
    return table.read()


def split_loads(df: DataFrame, count: int = BACKLOG_LOADS) -> Iterator[DataFrame]:
    """Split ``df`` into ``count`` loads covering equal ``loaded_at`` intervals."""
    min_ts, max_ts = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if min_ts is None:
        return
    for load_number in range(1, count + 1):
        end_ts = max_ts - (max_ts - min_ts) * (count - load_number) / count
        in_load = col("loaded_at") <= time_literal(end_ts)
        yield df.where(in_load)
        df = df.where(~in_load)


class MergedTable(ABC):
    """A table persisted in ``folder`` that tracks which hourly loads have been merged."""

    table: KeyedTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.quarantine = f"{folder}/quarantine"
        schema = "loaded_at timestamp_ntz, count bigint"
        self.absorbed = KeyedTable(
            spark, f"{folder}/loads", schema, ["loaded_at"], "loaded_at"
        )

    @abstractmethod
    def apply(self, load: DataFrame) -> None:
        """Merge one load into the table idempotently: replaying it writes no rows."""

    def read(self) -> DataFrame:
        return self.table.read()

    def catch_up(self, df: DataFrame, feed: DataFrame | None = None) -> None:
        """Merge the rows of ``df`` for every hour that is new or has gained rows, however old.

        Hourly row counts come from ``feed``, the upstream source of ``df``, if given. When no
        hours are pending, only the ``loaded_at`` column is scanned.
        """
        hour = hour_start("loaded_at")
        hourly_counts = (
            (df if feed is None else feed).groupBy(hour.alias("loaded_at")).count()
        )
        for load_hours in split_loads(
            materialize(hourly_counts.subtract(self.absorbed.read()))
        ):
            min_ts, max_ts = load_hours.agg(
                F.min("loaded_at"), F.max("loaded_at")
            ).first()
            if min_ts is None:
                continue
            in_range = col("loaded_at").between(
                time_literal(min_ts), time_literal(max_ts) + HOUR
            )
            pending_hours = broadcast_if_small(
                load_hours.select(col("loaded_at").alias("due"))
            )
            self.apply(
                df.where(in_range).join(pending_hours, hour == col("due"), "left_semi")
            )
            self.absorbed.upsert(load_hours)


class CurrentDelivery(MergedTable):
    """One row per ad and day, holding the latest version received from the platform."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            schema="""
                ad_id string, delivery_date date, ad_name string, campaign_name string,
                cost decimal(18,2), impressions bigint, outbound_clicks bigint,
                loaded_at timestamp_ntz, first_loaded_at timestamp_ntz
            """,
            key=DELIVERY_KEY,
            dated_by="delivery_date",
        )

    def apply(self, ads: DataFrame) -> None:
        reject_reason = when(isnull("ad_id"), "no_ad_id").otherwise("no_date")
        invalid_df = ads.where("ad_id IS NULL OR date IS NULL").withColumn(
            "reason", reject_reason
        )
        append_missing(materialize(invalid_df), self.quarantine)
        self.table.merge(delivery_versions(ads), current_delivery)


class ProspectSnapshot(MergedTable):
    """One row per prospect, with the latest non-null value of each attribute.

    Each value is stored with the timestamps of its source row, so late-arriving rows can be
    compared against it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        detail_type = "struct<modified_on: timestamp_ntz, loaded_at: timestamp_ntz, value: string>"
        detail_fields = ", ".join(f"{name} {detail_type}" for name in PROSPECT_DETAILS)
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            schema=f"""
                prospect_id string, {detail_fields},
                first_activity_at timestamp_ntz, last_activity_at timestamp_ntz
            """,
            key=["prospect_id"],
        )

    def apply(self, crm: DataFrame) -> None:
        invalid_df = crm.where(isnull("prospect_id")).withColumn(
            "reason", lit("no_prospect")
        )
        append_missing(materialize(invalid_df), self.quarantine)
        detail_cols = [
            when(
                isnotnull(name),
                struct("modified_on", "loaded_at", col(name).alias("value")),
            ).alias(name)
            for name in PROSPECT_DETAILS
        ]
        snapshots = filter_not_null(crm, "prospect_id").select(
            "prospect_id",
            *detail_cols,
            col("modified_on").alias("first_activity_at"),
            col("modified_on").alias("last_activity_at"),
        )
        self.table.merge(snapshots, self._combine)

    def read(self) -> DataFrame:
        value_cols = {name: col(name)["value"] for name in PROSPECT_DETAILS}
        return self.table.read().withColumns(value_cols)

    @staticmethod
    def _combine(snapshots: DataFrame) -> DataFrame:
        return snapshots.groupBy("prospect_id").agg(
            *(F.max(name).alias(name) for name in PROSPECT_DETAILS),
            F.min("first_activity_at").alias("first_activity_at"),
            F.max("last_activity_at").alias("last_activity_at"),
        )


class LeadLedger(MergedTable):
    """One row per ad key and email, with its first and last paid touch and qualification flag."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            schema="""
                ad_key string, email string, first_touch_at timestamp_ntz,
                last_touch_at timestamp_ntz, first_channel string, is_qualified int
            """,
            key=["email", "ad_key"],
        )

    def apply(self, touches: DataFrame) -> None:
        entries = filter_not_null(touches, "ad_key", "email").select(
            "ad_key",
            "email",
            col("touched_at").alias("first_touch_at"),
            col("touched_at").alias("last_touch_at"),
            col("channel").alias("first_channel"),
            "is_qualified",
        )
        self.table.merge(entries, self._combine)

    @staticmethod
    def _combine(entries: DataFrame) -> DataFrame:
        first_touch = F.min(struct("first_touch_at", "first_channel"))
        return entries.groupBy("email", "ad_key").agg(
            first_touch["first_touch_at"].alias("first_touch_at"),
            F.max("last_touch_at").alias("last_touch_at"),
            first_touch["first_channel"].alias("first_channel"),
            F.max("is_qualified").alias("is_qualified"),
        )
