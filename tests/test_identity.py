"""Test identity resolution on small synthetic datasets."""

from __future__ import annotations

from leadtrail.identity.clusters import MAX_NEIGHBOURS, duplicate_prospects
from tests.compare import create_df, collect_sorted


def test_links_prospects_transitively_and_ignores_placeholders(spark, tables):
    def build_prospects_with_phone(phone, count):
        return [
            {"prospect_id": f"{phone[0]}-{n:02d}", "phone": phone} for n in range(count)
        ]

    data_dir = tables(
        crm=[
            {"prospect_id": "new", "prospect_email": "A@x", "lead_created_on": None},
            {"prospect_id": "old", "mx_alternate_email_id": " b@x"},
            *build_prospects_with_phone("1111111111", MAX_NEIGHBOURS),
            *build_prospects_with_phone("2222222222", MAX_NEIGHBOURS + 1),
            *build_prospects_with_phone("333", 2),
        ],
        signups=[{"email": "a@x", "phone": "55500-00001"}],
        inbound=[{"email": "b@x", "phone_number": "+1 5550000001"}],
    )
    actual = collect_sorted(
        duplicate_prospects(spark, data_dir), "prospect_id", "survivor_id", "group_size"
    )
    shared_phone_cluster = [
        (f"1-{n:02d}", "1-00", MAX_NEIGHBOURS) for n in range(MAX_NEIGHBOURS)
    ]
    assert actual == [*shared_phone_cluster, ("new", "old", 2), ("old", "old", 2)]


def test_reuses_precomputed_clusters(spark, tables):
    data_dir = tables(crm=[{"prospect_id": prospect_id} for prospect_id in "abc"])
    clusters_df = create_df(
        spark, "contact_id string, person_id string", [("c:a", "one"), ("c:b", "one")]
    )
    actual_df = duplicate_prospects(spark, data_dir, clusters=clusters_df)
    assert collect_sorted(actual_df, "prospect_id", "survivor_id") == [
        ("a", "a"),
        ("b", "a"),
    ]
