"""Resolve identities transitively through shared contacts, beyond the report's direct matching."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from leadtrail.functions.ordering import sort_key
from leadtrail.functions.text import (
    email_join_key,
    phone_join_key,
    valid_email,
    valid_phone,
)
from leadtrail.functions.times import date_literal
from leadtrail.operators.components import connected_components
from leadtrail.operators.enrollments import prospect_dates
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

# Identifiers with more neighbours than this are treated as placeholders, not real people.
MAX_NEIGHBOURS = 20


def identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map every email (``e:``), phone (``p:``) and prospect (``c:``) to a person ID."""
    return resolve_people(ReportPlan.open(spark, source, settings))


def duplicate_prospects(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Find duplicate CRM prospects and select each person's oldest record as the merge survivor.

    ``enrolled_records`` above 1 indicates a double-counted sale. Pass a precomputed
    ``identity_clusters`` result as ``clusters`` to skip identity resolution.
    """
    plan = ReportPlan.open(spark, source, settings)
    clusters = resolve_people(plan) if clusters is None else clusters
    prospects = materialize(
        prospect_dates(plan.feeds["crm"])
        .withColumn("contact_id", prospect_identifier("prospect_id"))
        .join(clusters, "contact_id")
        .select("person_id", "prospect_id", "created_at", "enrolled_at")
    )
    groups = prospects.groupBy("person_id").agg(
        F.min(sort_key("created_at", "prospect_id"))["prospect_id"].alias(
            "survivor_id"
        ),
        count("*").alias("group_size"),
        count("enrolled_at").alias("enrolled_records"),
    )
    return lookup_join(prospects, groups.where("group_size > 1"), ["person_id"]).select(
        "prospect_id", "survivor_id", "created_at", "group_size", "enrolled_records"
    )


def person_level_leads(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Count leads per ad key, deduplicated by person.

    ``new_people`` counts those with no paid touch before the window.
    ``clusters`` accepts a precomputed ``identity_clusters`` result.
    """
    plan = ReportPlan.open(spark, source, settings)
    clusters = resolve_people(plan) if clusters is None else clusters
    people = materialize(
        clusters.where("NOT is_placeholder").select("contact_id", "person_id")
    )
    touches = plan.touch_history.where(
        col("touch_date") <= date_literal(plan.dates.to_date)
    )
    identifiers = {
        "email": email_identifier("raw_email"),
        "phone": phone_identifier("raw_phone", settings),
    }
    for id_type, identifier in identifiers.items():
        lookup = people.toDF(f"{id_type}_id", f"person_by_{id_type}")
        touches = touches.withColumn(f"{id_type}_id", identifier)
        touches = lookup_join(touches, lookup, [f"{id_type}_id"], "left")
    touches = materialize(
        touches.select(
            coalesce("person_by_email", "person_by_phone").alias("person_id"),
            (col("touch_date") < date_literal(plan.dates.from_date)).alias(
                "is_earlier"
            ),
            "ad_key",
            "is_qualified",
        )
    )

    prior_people = (
        touches.where("is_earlier").select("person_id", "is_earlier").distinct()
    )
    people_in_window = (
        filter_not_null(touches.where("NOT is_earlier"), "person_id")
        .groupBy("ad_key", "person_id")
        .agg(F.max("is_qualified").alias("is_qualified"))
    )
    person_counts = (
        lookup_join(people_in_window, prior_people, ["person_id"], "left")
        .groupBy("ad_key")
        .agg(
            count("*").alias("people"),
            F.sum("is_qualified").alias("qualified_people"),
            count_if(isnull("is_earlier")).alias("new_people"),
        )
    )
    lead_counts = plan.lead_metrics.select("ad_key", "leads_captured")
    return lead_counts.join(person_counts, "ad_key", "left").fillna(0)


def email_identifier(raw_email: str) -> Column:
    return email_join_key(valid_email(raw_email))


def phone_identifier(raw_phone: str, settings: Settings) -> Column:
    return phone_join_key(valid_phone(raw_phone, settings.phone_length))


def prospect_identifier(prospect_id: str) -> Column:
    return concat(lit("c:"), prospect_id)


def resolve_people(plan: ReportPlan) -> DataFrame:
    """Cluster identifiers into connected components, linking those that appear on the same row.

    Each cluster's ``person_id`` is its smallest identifier. Placeholders remain singletons.
    """
    identifier_edges = materialize(_build_identifier_edges(plan))
    identifiers = (
        identifier_edges.select(explode(array("a", "b")).alias("contact_id"), "b")
        .where(isnotnull("contact_id"))
        .groupBy("contact_id")
        .agg((count("b") > MAX_NEIGHBOURS).alias("is_placeholder"))
    )
    # The graph uses numeric node IDs. Materialize them so they stay stable across task retries.
    nodes = materialize(identifiers.withColumn("node", monotonically_increasing_id()))

    edges = identifier_edges
    linkable_nodes = nodes.where("NOT is_placeholder").select("contact_id", "node")
    for endpoint in "ab":
        edges = lookup_join(
            edges, linkable_nodes.toDF(endpoint, f"node_{endpoint}"), [endpoint]
        )
    components = connected_components(edges.select("node_a", "node_b").toDF("a", "b"))

    members = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("contact_id").alias("person_id"), count("*").alias("cluster_size")
    )
    resolved = lookup_join(members, clusters, ["component"])
    return resolved.select("contact_id", "person_id", "cluster_size", "is_placeholder")


def _build_identifier_edges(plan: ReportPlan) -> DataFrame:
    """Return distinct same-row identifier pairs ``a < b``; ``b`` is null if a row has only one."""
    crm = plan.feeds["crm"].selectExpr(
        "prospect_id",
        "mx_alternate_email_id",
        "prospect_email AS raw_email",
        "phone AS raw_phone",
    )
    identifiers = array(
        prospect_identifier("prospect_id"),
        email_identifier("raw_email"),
        email_identifier("mx_alternate_email_id"),
        phone_identifier("raw_phone", plan.settings),
    )
    pairs = [
        struct(get("ids", i).alias("a"), get("ids", j).alias("b"))
        for i, j in combinations(range(4), 2)
    ]
    return (
        # Deduplicate before cleaning, since the CRM log repeats a prospect's contacts on every row.
        union_all([crm.distinct(), plan.touch_log.select("raw_email", "raw_phone")])
        .select(sort_array(array_distinct(array_compact(identifiers))).alias("ids"))
        .select("ids", inline(array(*pairs)))
        .where("b IS NOT NULL OR (a IS NOT NULL AND size(ids) = 1)")
        .select("a", "b")
        .distinct()
    )
