"""K-means clustering of ads into four segments by CPM and click-through rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    ln,
    stddev_pop,
    struct,
)

from leadtrail.errors import NotConvergedError
from leadtrail.functions.numbers import flag
from leadtrail.operators.filters import filter_not_null
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source

SEGMENTS = 4
# K-means has converged when at most this fraction of ads would change segment.
CONVERGENCE_THRESHOLD = 0.01
MAX_PASSES = 200


def ad_segments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's cost per thousand impressions, click-through rate and segment."""
    ads = materialize(
        filter_not_null(Feeds.open(spark, source)["ads"], "ad_id")
        .groupBy("ad_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cost", "impressions", "outbound_clicks")
            )
        )
        .where("cost > 0 AND impressions > 0 AND outbound_clicks > 0")
        .selectExpr(
            "ad_id",
            "CAST(1000 * cost AS DOUBLE) / impressions AS cpm",
            "100 * outbound_clicks / impressions AS ctr",
        )
    )
    x, y = (_standardize(ads, ln(name)) for name in ("cpm", "ctr"))
    points = ads.withColumns({"x": x, "y": y})
    return points.select(*ads.columns, fit_kmeans(points).alias("segment"))


def fit_kmeans(points: DataFrame) -> Column:
    """Run Lloyd's k-means on ``x`` and ``y`` and return an expression for a point's segment.

    Initializing from the four quadrants instead of random points makes the result deterministic
    and never worse than the quadrant split. Each iteration is one aggregation that collects at
    most four rows.
    """
    segment = 2 * flag(col("x") >= 0) + flag(col("y") >= 0)
    previous_segment = None
    for _ in range(MAX_PASSES):
        is_reassigned = (
            lit(True) if previous_segment is None else segment != previous_segment
        )
        clusters = sorted(
            points.groupBy(segment.alias("segment"))
            .agg(
                struct(
                    _deterministic_mean(col("x")), _deterministic_mean(col("y"))
                ).alias("centre"),
                F.min(struct("x", "y")).alias("lowest"),
                F.max(struct("x", "y")).alias("highest"),
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if not clusters:
            return segment
        reassigned_fraction = sum(row.moved for row in clusters) / sum(
            row.size for row in clusters
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return previous_segment
        # Reinitialize each empty cluster from an extreme point of another cluster.
        fallback_centroids = [
            row.highest for row in clusters if row.lowest != row.highest
        ]
        centroids = ([row.centre for row in clusters] + fallback_centroids)[:SEGMENTS]
        previous_segment = segment if len(centroids) == len(clusters) else None
        segment = _nearest_centroid(centroids)
    raise NotConvergedError(f"the segments still move after {MAX_PASSES} passes")


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    distances = array(*(hypot(col("x") - x, col("y") - y) for x, y in centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _standardize(df: DataFrame, value: Column) -> Column:
    """Scale ``value`` to mean 0 and variance 1 over ``df``, or return 0 if it is constant."""
    mean, stddev = df.agg(
        _deterministic_mean(value), F.round(stddev_pop(value), 10)
    ).first()
    return (value - mean) / stddev if stddev else lit(0.0)


def _deterministic_mean(value: Column) -> Column:
    """Average as decimals instead of floats so that the result does not depend on row order."""
    return avg(value.cast("decimal(24,14)")).cast("double")
