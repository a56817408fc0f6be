"""Ad attribution and sales-funnel analytics on Spark."""

from leadtrail.settings import DEFAULTS, DateRange, ReportWindow, Settings

__all__ = ["DEFAULTS", "DateRange", "ReportWindow", "Settings"]
