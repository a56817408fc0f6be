"""Forecast daily leads per ad key from planned spend."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, dayname, greatest, lit, ln

from leadtrail.analytics.trends import compute_daily_metrics
from leadtrail.functions.numbers import flag
from leadtrail.functions.times import date_literal
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

# Shrinkage prior: at this many expected leads, a key's history and the baseline have equal weight.
PRIOR_LEADS = 5.0
PLACES = 6


def lead_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return predicted and actual leads for dates on or after ``settings.forecast_from``.

    The model is trained on earlier dates. For forecast dates, it uses only ad key, date and spend.
    """
    daily_metrics = compute_daily_metrics(ReportPlan.open(spark, source, settings))
    active_days = materialize(daily_metrics.where("spend > 0").drop("new_leads"))
    is_training = col("report_date") < date_literal(settings.forecast_from)
    return predict_leads(
        active_days.where(is_training), active_days.where(~is_training)
    )


def predict_leads(history: DataFrame, planned: DataFrame) -> DataFrame:
    """Add ``predicted_leads`` to ``planned`` rows of ``ad_key``, ``report_date`` and ``spend``.

    A Poisson regression on log spend and a weekend flag provides the baseline for all keys. Each
    key's forecast is then scaled by its actual-to-expected ratio in ``history``, shrunk toward 1.
    """
    # Aggregate days with identical features into one weighted example to speed up each iteration.
    training_df = materialize(
        history.withColumns(_feature_columns())
        .groupBy(*_feature_columns())
        .agg(avg("leads").alias("leads"), count("*").alias("days"))
    )
    if training_df.where("leads > 0").isEmpty():
        return planned.withColumn("predicted_leads", lit(1 / (history.count() + 1)))
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="leads",
        weightCol="days",
        predictionCol="usual",
        regParam=1e-6,
    )
    assembler = VectorAssembler(
        inputCols=list(_feature_columns()), outputCol="features"
    )
    baseline_model = Pipeline(stages=[assembler, regression]).fit(training_df)
    key_multipliers = (
        baseline_model.transform(history.withColumns(_feature_columns()))
        .groupBy("ad_key")
        .agg(
            ((F.sum("leads") + PRIOR_LEADS) / (F.sum("usual") + PRIOR_LEADS)).alias(
                "strength"
            )
        )
    )
    # Round off floating-point noise that depends on task completion order.
    prediction = F.round(col("usual") * coalesce("strength", lit(1)), PLACES)
    return (
        baseline_model.transform(planned.withColumns(_feature_columns()))
        .join(key_multipliers, "ad_key", "left")
        .withColumn("predicted_leads", greatest(prediction, lit(10**-PLACES)))
        .select(*planned.columns, "predicted_leads")
    )


def _feature_columns() -> dict[str, Column]:
    is_weekend = flag(dayname("report_date").isin("Sat", "Sun"))
    return {"log_spend": F.round(ln("spend"), 2), "is_weekend": is_weekend}
