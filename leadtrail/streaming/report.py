"""The ad report, refreshed as source files arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leadtrail.operators.enrollments import sales_in_window
from leadtrail.operators.joins import union_all
from leadtrail.operators.report import format_report
from leadtrail.plans.report_plan import TOUCH_COLUMNS, ReportInputs
from leadtrail.storage.changes import KindPartitionedLog
from leadtrail.storage.versions import PublishedTable
from leadtrail.streaming.live_table import LiveTable


class LiveReport(LiveTable):
    """The report for the configured window, computed over all rows ingested so far.

    A late row can retract a sale, reattribute it to another ad or renumber every row, so the
    report cannot be updated incrementally. Instead, each file is read and cleaned once, the rows
    relevant to the window are staged, and the report is rebuilt from them whenever more arrive.
    """

    @cached_property
    def kept_rows(self) -> KindPartitionedLog:
        return KindPartitionedLog(
            self.spark, f"{self.folder}/rows", self.changes().schema.toDDL()
        )

    @cached_property
    def table(self) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/report")

    def changes(self) -> DataFrame:
        streams = {
            "delivery": self.plan.delivery,
            "touch": self.plan.touches.select(*TOUCH_COLUMNS),
            "enrollment": self.plan.enrollment_rows,
            "activity": self.plan.activity,
        }
        return union_all(
            df.withColumn("kind", lit(kind)) for kind, df in streams.items()
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        staging = self.kept_rows
        staging.append(batch, label)
        if not staging.last_change_has_rows() and self.table.current():
            return
        inputs = ReportInputs(
            delivery=staging.read_kind("delivery"),
            touches=staging.read_kind("touch"),
            sales=sales_in_window(
                staging.read_kind("enrollment"), self.plan.dates, self.settings
            ),
            activity=staging.read_kind("activity"),
        )
        self.table.replace(
            format_report(self.plan.outcome_counts(inputs), self.settings)
        )

    def read(self) -> DataFrame:
        return self.table.read().orderBy("row_no")

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.feeds.check_files(self._delivered_files())
        # No need to materialize: the stream is stateless and the batch is read only to stage it.
        self.apply(batch, f"batch-{batch_id}")
