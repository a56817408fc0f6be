"""Live spend per campaign."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leadtrail.functions.numbers import null_to_zero, sum_money
from leadtrail.loads.merges import CurrentDelivery
from leadtrail.operators.delivery import current_delivery, delivery_versions
from leadtrail.storage.keyed import KeyedTable
from leadtrail.streaming.live_table import LiveTable


class LiveCampaignSpend(LiveTable):
    """Delivery metrics per campaign and day, using only the current record per ad and day.

    A restated row may move to another campaign, so totals for the days affected by a batch are
    recomputed from the stored current rows.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            campaign_name string, delivery_date date,
            ads bigint, spend decimal(18,2), impressions bigint, link_clicks bigint
        """
        key = ["campaign_name", "delivery_date"]
        return self.keyed_table("totals", schema, key, "delivery_date")

    def changes(self) -> DataFrame:
        return current_delivery(delivery_versions(self.feeds["ads"]))

    def apply(self, batch: DataFrame, label: str) -> None:
        delivery_table = CurrentDelivery(self.spark, f"{self.folder}/delivery").table
        delivery_table.upsert(batch, label)
        affected_dates = batch.select("delivery_date")
        totals = (
            delivery_table.matching(affected_dates)
            .groupBy(*self.table.key)
            .agg(
                count("*").alias("ads"),
                sum_money("cost").alias("spend"),
                F.sum("impressions").alias("impressions"),
                null_to_zero(F.sum("outbound_clicks")).alias("link_clicks"),
            )
        )
        self.table.replace(affected_dates, totals, label)
