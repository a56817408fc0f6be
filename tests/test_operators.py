"""Test skew-safe operators against Python reference results on synthetic data with a hot key."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from leadtrail.analytics import audiences
from leadtrail.operators import reach
from leadtrail.operators.components import connected_components
from leadtrail.operators.joins import SLICE_DAY, assign_slices
from leadtrail.operators.medians import exact_median
from leadtrail.operators.ranking import number_rows
from leadtrail.operators.similarity import (
    SMALL_GROUP_THRESHOLD,
    candidate_pairs,
    fuzzy_match,
)
from leadtrail.operators.timeline import (
    MAX_ARRAY_EVENTS,
    Timeline,
    as_of_join,
    nearest_join,
)
from tests.compare import (
    edit_distance,
    create_df,
    sort_rows,
    collect_sorted,
    session_options,
)

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def keyed_timestamps(rng: random.Random, count: int) -> list[tuple[str, datetime]]:
    """Generate (key, timestamp) pairs spanning the epoch, with both dense and empty time blocks."""
    start = datetime(1969, 12, 31, 23, 30)
    return [
        (rng.choice("aaaabcd"), start + timedelta(minutes=int(rng.expovariate(1 / 90))))
        for _ in range(count)
    ]


def test_timeline_matches_window_function_semantics(spark):
    rng = random.Random(1)
    rows = sorted((*event, tie) for tie, event in enumerate(keyed_timestamps(rng, 300)))
    events_df = create_df(
        spark, "key string, at timestamp_ntz, tie int", rows
    ).withColumn("rare", when(col("tie") % 17 == 0, col("tie")))
    timeline = (
        Timeline.forwards(events_df, ["key"], "at", "tie")
        .with_number("number")
        .with_previous("previous", "tie")
        .with_next("next", "tie")
        .with_last_known("known", "rare")
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        ties = [None, *(row[2] for row in group), None]
        last_known = None
        for row_number, tie in enumerate(ties[1:-1], start=1):
            last_known = tie if tie % 17 == 0 else last_known
            expected.append(
                (
                    tie,
                    row_number,
                    ties[row_number - 1],
                    ties[row_number + 1],
                    last_known,
                )
            )
    assert collect_sorted(
        timeline.rows, "tie", "number", "previous", "next", "known"
    ) == sorted(expected)
    fused = Timeline.forwards(events_df, ["key"], "at", "tie").with_number_and_next(
        "n", "next", "tie"
    )
    assert collect_sorted(fused.rows, "tie", "n", "next") == collect_sorted(
        timeline.rows, "tie", "number", "next"
    )


def test_as_of_join_matches_latest_event_and_breaks_ties(spark):
    rng = random.Random(2)
    rows = [
        *keyed_timestamps(rng, 60),
        (None, datetime(1971, 1, 1)),
        ("a", None),
        ("z", datetime.max),
    ]
    events = [
        (*event, rng.choice([1, 2, None])) for event in keyed_timestamps(rng, 150)
    ]
    joined_df = as_of_join(
        create_df(spark, "key string, at timestamp_ntz", rows),
        create_df(spark, "key string, seen timestamp_ntz, tie int", events),
        ["key"],
        "at",
        ["seen", "tie"],
    )

    def find_latest_event(key, ts):
        candidates = [
            event[1:] for event in events if event[0] == key and ts and event[1] <= ts
        ]
        return max(
            candidates,
            key=lambda event: (event[0], -(event[1] or 9)),
            default=(None, None),
        )

    assert collect_sorted(joined_df) == sort_rows(
        (*row, *find_latest_event(*row)) for row in rows
    )


def test_nearest_join_searches_both_directions_and_prefers_earlier_on_ties(spark):
    rng = random.Random(5)
    rows = [*keyed_timestamps(rng, 60), ("z", datetime(1970, 1, 1))]
    events = keyed_timestamps(rng, 80)
    joined_df = nearest_join(
        create_df(spark, "key string, at timestamp_ntz", rows),
        create_df(spark, "key string, seen timestamp_ntz", events),
        ["key"],
        "at",
        ["seen"],
    )

    def find_nearest_timestamp(key, ts):
        timestamps = [event_ts for event_key, event_ts in events if event_key == key]
        return min(
            timestamps,
            key=lambda event_ts: (abs(event_ts - ts), event_ts),
            default=None,
        )

    assert collect_sorted(joined_df) == sort_rows(
        (*row, find_nearest_timestamp(*row)) for row in rows
    )


def test_nearest_join_is_consistent_across_hot_key_threshold(spark):
    rng = random.Random(7)

    def random_timestamp():
        return datetime(2024, 1, 1, rng.randrange(24), rng.choice([0, 30]))

    event_counts = {
        "none": 0,
        "one": 1,
        "quiet": MAX_ARRAY_EVENTS,
        "busy": MAX_ARRAY_EVENTS + 1,
        None: 2 * MAX_ARRAY_EVENTS,
    }
    keys = [key for key, count in event_counts.items() for _ in range(count)]
    events = [(key, random_timestamp(), rng.choice([1, 2, None])) for key in keys]
    rows = [
        (ts, key)
        for key in event_counts
        for ts in [None, *(random_timestamp() for _ in range(40))]
    ]
    joined_df = nearest_join(
        create_df(spark, "at timestamp_ntz, key string", rows),
        create_df(spark, "key string, seen timestamp_ntz, tie int", events),
        ["key"],
        "at",
        ["seen", "tie"],
    )

    def find_nearest_event(ts, key):
        candidates = [event[1:] for event in events if key and ts and event[0] == key]
        return min(
            candidates,
            key=lambda e: (abs(e[0] - ts), e[0], e[1] or 9),
            default=(None, None),
        )

    assert collect_sorted(joined_df) == sort_rows(
        (*row, *find_nearest_event(*row)) for row in rows
    )


def test_assign_slices_groups_days_by_window_membership(spark):
    day_ranges = [(1, 8), (1, 3), (3, 5), (7, 7), (11, 12)]
    bounds = [(date(2024, 1, start), date(2024, 1, end)) for start, end in day_ranges]
    windows_df = create_df(spark, "from_date date, to_date date", bounds)
    days = [(date(2024, 1, day),) for day in (2, *range(1, 14))]
    sliced_df = assign_slices(
        create_df(spark, "day date", [*days, (None,)]), "day", windows_df
    )
    slices = defaultdict(list)
    for slice_start, day in collect_sorted(sliced_df, SLICE_DAY, "day"):
        slices[slice_start.day].append(day.day)
    assert slices == {1: [1, 2, 2], 3: [3], 4: [4, 5], 6: [6, 8], 7: [7], 11: [11, 12]}


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).selectExpr("IF(id < 900, 0, id % 3) AS report", "id")
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, [desc("id")], "number", by=["report"])
        actual = collect_sorted(numbered_df, "report", "number", "id")
    reports = groupby(collect_sorted(df), key=lambda row: row[0])
    assert actual == [
        (report, row_number, row[1])
        for report, group in reports
        for row_number, row in enumerate(reversed(list(group)), start=1)
    ]


@few_examples
@given(st.lists(st.lists(st.floats(-1e6, 1e6), min_size=1), min_size=8, max_size=20))
@example(
    [
        [1.0],
        [1.0, 9.0],
        [2.0] * 9 + [3.0],
        [5.0, 5.00001, 5.00002, 5.00003],
        [0.0, 0.0, 7.0],
    ]
)
def test_exact_median(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    medians_df = exact_median(
        create_df(spark, "key int, x double", rows), ["key"], "x", "median"
    )
    assert [median for _, median in collect_sorted(medians_df)] == list(
        map(statistics.median, groups)
    )


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", chain + star + ring)
    )
    for node, component in collect_sorted(labels_df, "node", "component"):
        nodes_by_component[component].append(node)
    expected = [range(301), range(1000, 1200), range(2000, 2003), [3000]]
    assert sorted(nodes_by_component.values()) == list(map(list, expected))


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_match_finds_all_pairs_for_short_and_long_strings(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab\N{LATIN SMALL LETTER E WITH ACUTE}\N{ROCKET}"

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, rng.randint(0, len(text)), max(len(text) - 1, 0)])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 3, 4, 5, 9, 17, 30, *range(127, 131), 200] * 2
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    references |= {f"{i}-shares-a-long-ending" for i in range(70)}
    references |= {f"shares-a-long-beginning-{i}" for i in range(70)}
    references |= {"".join(rng.choices("ab", k=rng.randint(4, 9))) for _ in range(150)}
    probes = {add_typos(text) for text in sorted(references) for _ in range(2)}
    matches_df = fuzzy_match(
        *(
            create_df(spark, "text string", [(text,) for text in texts])
            for texts in (probes, references)
        ),
        max_edits,
    )
    distances = (
        (a, b, edit_distance(a, b, max_edits)) for a in probes for b in references
    )
    assert collect_sorted(matches_df) == sorted(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_candidate_pairs_are_bounded_for_long_common_prefix(spark):
    name_expr = "concat(repeat('a shared beginning ', 10), md5(string(id DIV 2)))"
    texts_df = spark.range(4000).selectExpr(
        "id", "id % 2 = 0 AS is_known", f"{name_expr} AS text"
    )
    assert (
        2000
        <= candidate_pairs(texts_df, max_edits=2).count()
        < 2000 * SMALL_GROUP_THRESHOLD
    )


def test_candidate_pairs_exclude_strings_sharing_only_a_substring(spark):
    rows = [(digit, True, f"55500{str(digit) * 5}") for digit in range(10)]
    rows.append((10, False, "5550033338"))
    texts_df = create_df(spark, "id long, is_known boolean, text string", rows)
    assert collect_sorted(candidate_pairs(texts_df, max_edits=1)) == [(10, 3)]


def test_reach_counts_each_member_once_per_target(spark):
    rng = random.Random(3)
    hub_targets = {
        f"h{n}": rng.sample([None, *range(60)], 45 if n < 3 else 3) for n in range(12)
    }
    member_hubs = {
        member: rng.choices(sorted(hub_targets), k=3) for member in range(80)
    }
    links = [(hub, target) for hub in hub_targets for target in hub_targets[hub]]
    memberships = [
        (member, hub, member % 5)
        for member in member_hubs
        for hub in member_hubs[member]
    ]
    reach_index = reach.ReachIndex(
        create_df(spark, "hub string, target int", links), "hub", ["target"]
    )
    members_df = create_df(spark, "member int, hub string, weight int", memberships)

    expected = Counter()
    for member, hubs in member_hubs.items():
        expected.update(
            {target: member % 5 for hub in hubs for target in hub_targets[hub]}
        )
    assert reach_index.wide_hubs.count() == 3
    assert dict(
        collect_sorted(reach_index.totals(members_df, "member", ["weight"]))
    ) == dict(expected)
    assert collect_sorted(
        reach_index.join(members_df), "member", "target"
    ) == sort_rows(
        (member, target)
        for member, hub, _ in memberships
        for target in hub_targets[hub]
    )


def test_audience_overlap_is_exact_with_multiple_placeholder_emails(spark, monkeypatch):
    monkeypatch.setattr(audiences, "KEYS_PER_SLICE", 4)
    rng = random.Random(4)
    emails = {
        f"k{key:02d}": {
            f"e{int(rng.expovariate(1 / 8))}" for _ in range(rng.randint(1, 7))
        }
        for key in range(60)
    }
    touches = [(key, email) for key in emails for email in emails[key]] * 2
    overlaps_df = audiences.find_overlapping_audiences(
        create_df(spark, "ad_key string, email string", touches)
    )
    overlap_counts = (
        (a, b, len(emails[a] & emails[b])) for a, b in combinations(emails, 2)
    )
    assert collect_sorted(overlaps_df, "key_a", "key_b", "shared") == [
        pair for pair in overlap_counts if pair[2] > 1
    ]
