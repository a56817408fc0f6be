from __future__ import annotations

import random
from itertools import combinations

import pytest

from leadtrail.llm.near_duplicates import (
    LshConfig,
    _find_prefix_candidates,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_conflicting_columns,
    make_documents_with_ids,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in range(len(texts))
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base, boilerplate, window_source, threshold_doc = (
        random_words(rng, length) for length in (120, 60, 700, 104)
    )
    word_lists = [
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)),
        *(boilerplate + random_words(rng, rng.randint(5, 40)) for _ in range(120)),
        *(window_source[start : start + 100] for start in range(0, 600, 10)),
        *(random_words(rng, rng.randint(1, 60), vocabulary=2) for _ in range(100)),
        # The prefix is exactly at the Jaccard threshold; the suffix is one shingle below it.
        threshold_doc,
        threshold_doc[:79],
        threshold_doc[26:],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nÉ",
        "a B É",
        "a b é",
    ]
    rng.shuffle(texts)
    assert collect_sorted(
        cluster_near_duplicates(make_documents(spark, texts))
    ) == brute_force(texts)


def test_handles_large_clusters_and_long_texts(spark):
    rng = random.Random(2)
    base = random_words(rng, 150)
    long_doc = random_words(rng, 200_000)
    word_lists = [
        long_doc,
        long_doc[:160_000],
        long_doc[:100_000] + random_words(rng, 100_000),
    ]
    word_lists += [base] * 1000 + [
        apply_random_edits(rng, base, 1) for _ in range(1000)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, list(map(" ".join, word_lists)))
    )
    assert collect_sorted(clusters_df.groupBy("component_id").count()) == [
        (0, 2),
        (2, 1),
        (3, 2000),
    ]


def test_no_candidate_pairs_for_shared_boilerplate_or_same_component(spark):
    common = list(range(60))
    singletons = [
        (node, node, common + [1000 * node + i for i in range(12)])
        for node in range(1, 400)
    ]
    clustered = [
        (node, 400, [-i for i in common] + [1000 * node]) for node in range(400, 800)
    ]
    shingles_df = create_df(
        spark, "node long, component long, shingles array<long>", singletons + clustered
    )
    assert _find_prefix_candidates(shingles_df, LshConfig()).isEmpty()


def test_keeps_one_unchanged_row_per_cluster(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(random_words(rng, 60)) for _ in range(4))
    expected = [(None, c), (1, a), (2, d), (3, b), (4, None), (5, "")]
    rows = [(1, a), (2, a + " more"), (None, b), *expected]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "component", "row_key", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected
    assert_columns_preserved(deduplicated_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_default_lsh_config_has_low_false_negative_rate_at_threshold():
    assert LshConfig().miss_probability(0.75) < 4e-6
    with pytest.raises(ValueError):
        LshConfig(min_percent=0)
