"""Single-credit attribution: each enrollment is attributed to one ad key.

A sale matches a touch in one of three tiers: by primary email, by alternate email, or by phone
when the touch's email differs from both. That last comparison is null-safe, so a touch with a
null email matches only sales that have an alternate email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    to_json,
    when,
)

from leadtrail.functions.ordering import sort_key
from leadtrail.functions.text import blank_to_null, email_join_key, phone_join_key
from leadtrail.functions.times import month_lag
from leadtrail.operators.filters import filter_non_empty, filter_not_null
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.operators.ranking import first_per_key
from leadtrail.operators.reach import ReachIndex
from leadtrail.operators.touches import explode_touch_contacts
from leadtrail.scratch import materialize
from leadtrail.settings import Settings

PHONE_TIER = 3


def sale_contacts(sales: DataFrame) -> DataFrame:
    """Explode each sale into one row per available match ``tier``, with ``contact`` as join key."""
    contacts = array(
        email_join_key("email"),
        email_join_key(nullif(blank_to_null("alt_email"), "email")),
        phone_join_key(blank_to_null("phone")),
    )
    exploded = sales.select("*", posexplode(contacts).alias("tier", "contact"))
    return filter_not_null(exploded, "contact").withColumn("tier", col("tier") + 1)


def conversion_candidates(sales: DataFrame, touches: DataFrame) -> DataFrame:
    """Count the touches that match each sale, per tier and ad key.

    Touches are pre-aggregated by contact before the join to sales. A phone's count includes
    touches with the sale's own emails, so those are looked up separately and subtracted.
    """

    def phone_email_key(email_column: str) -> Column:
        return to_json(array("phone", email_column))

    deductions = filter_non_empty(touches, "phone").withColumn(
        "contact", phone_email_key("email")
    )
    signed_touches = [
        explode_touch_contacts(touches).withColumn("touches", lit(1)),
        deductions.withColumn("touches", lit(-1)),
    ]
    total_touches = F.sum("touches").alias("touches")
    counts = materialize(
        union_all(signed_touches).groupBy("contact", "ad_key").agg(total_touches)
    )

    phone_keys = array_distinct(
        array("contact", *map(phone_email_key, ["email", "alt_email"]))
    )
    join_keys = when(col("tier") == PHONE_TIER, phone_keys).otherwise(array("contact"))
    return (
        ReachIndex(counts, "contact", ["ad_key"])
        .join(sale_contacts(sales).withColumn("contact", explode(join_keys)))
        .groupBy("email", "tier", "ad_key", "product", "sale_date", "lead_created_on")
        .agg(total_touches)
        .where("touches > 0")
    )


def attribute_conversions(
    sales: DataFrame, touches: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Attribute each sale to the candidate with the lowest tier, then the smallest ad key.

    To avoid enumerating candidates, each contact is pre-aggregated to its smallest ad key. The
    phone tier applies only when no touch has either of the sale's emails. It then only needs to
    exclude touches where the email and the sale's alternate are both null or both blank, so three
    minimums per contact cover every sale.
    """
    ad_sort_key = sort_key("ad_key")
    email = col("email")
    alt_email = col("alt_email")
    min_ad_keys = (
        explode_touch_contacts(touches)
        .groupBy("contact", *by)
        .agg(
            F.min(ad_sort_key).alias("of_all"),
            F.min(when(email.isNotNull(), ad_sort_key)).alias("unless_missing"),
            F.min(when(~email.eqNullSafe(""), ad_sort_key)).alias("unless_blank"),
        )
    )
    best_key = (
        when((col("tier") != PHONE_TIER) | (alt_email != ""), col("of_all"))
        .when(alt_email.isNull(), col("unless_missing"))
        .otherwise(col("unless_blank"))
    )
    candidates = (
        lookup_join(sale_contacts(sales), min_ad_keys, [*by, "contact"])
        .where(best_key.isNotNull())
        .withColumns(
            {
                "ad_key": best_key["ad_key"],
                "month_lag": month_lag("lead_created_on", "sale_date"),
            }
        )
    )
    return first_per_key(
        candidates,
        ["email", *by],
        "tier",
        "ad_key",
        "product",
        "sale_date",
        "month_lag",
    )


def in_reported_cohort(settings: Settings) -> Column:
    """Check whether an attributed sale's lead is recent enough to count as a conversion."""
    return col("month_lag").isin(*settings.cohort_lags)


def count_cohort_conversions(
    attributed_sales: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count sales per ad key for each reported cohort (product and month lag)."""
    counts = [
        count_if((col("product") == product) & (col("month_lag") == lag)).alias(name)
        for name, (product, lag) in settings.cohorts.items()
    ]
    return (
        filter_not_null(attributed_sales, "ad_key").groupBy(*by, "ad_key").agg(*counts)
    )


def total_conversions(counts: DataFrame, settings: Settings) -> DataFrame:
    """Add ``conversions``, the sum of the cohort columns."""
    return counts.withColumn("conversions", sum(map(col, settings.cohorts)))
