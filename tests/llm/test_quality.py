from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

from leadtrail.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.compare import explain_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_conflicting_columns,
    make_documents_with_ids,
    words_of,
)


def brute_force(text: str | None, window: int) -> dict:
    words = words_of(text)
    ngrams = [
        tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(window)
    }
    suffixes = sorted(words[pos:] for pos in range(len(words)))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeated_positions),
        "longest_repeat": max(
            map(len, map(os.path.commonprefix, pairwise(suffixes))), default=0
        ),
        "covered": sorted(repeated_positions),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é# ", "😀\n", "a\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 7)], k=length))
        for length in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    for window in (1, 8):
        for row in evaluate_quality(
            make_documents(spark, texts), QualityRules(window)
        ).collect():
            repeated_positions = [
                pos for span in row.repeat_spans for pos in range(*span)
            ]
            actual = {**row.asDict(), "covered": repeated_positions}
            assert brute_force(row.text, window).items() <= actual.items()
            assert all(a.end < b.start for a, b in pairwise(row.repeat_spans))


def test_quality_thresholds_at_boundary_values(spark):
    def make_text(num_unique: int, num_repeated: int, width: int = 4) -> str:
        passage = [f"r{i}".ljust(width, "_") for i in range(num_repeated)]
        return " ".join([*passage, *(f"{i:04}" for i in range(num_unique)), *passage])

    cases = {
        make_text(19, 0): (True, False),
        make_text(20, 0): (False, True),
        make_text(70, 15, width=2): (False, True),
        make_text(69, 15, width=2): (True, False),
        make_text(60, 10): (False, True),
        make_text(59, 10): (False, False),
        make_text(6, 7): (False, True),
        make_text(2000, 200): (False, True),
        make_text(2000, 201): (False, False),
    }
    quality_rows = evaluate_quality(make_documents(spark, list(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in quality_rows} == cases


def test_long_texts_are_not_truncated(spark):
    words = random_words(random.Random(2), 300_000)
    quality_df = evaluate_quality(
        make_documents(spark, [" ".join(words + words[:9]), "la " * 200_000])
    )
    assert collect_sorted(
        quality_df, "doc_id", "n_repeat_words", "longest_repeat", "kept"
    ) == [
        (0, 18, 9, True),
        (1, 200_000, 199_999, False),
    ]


def test_evaluates_rows_independently_and_preserves_columns(spark):
    clean_text = " ".join(random_words(random.Random(3), 30))
    docs_df = make_documents_with_ids(
        spark,
        [(1, clean_text), (1, clean_text), (None, clean_text), (2, None), (3, "")],
    )
    docs_df = with_conflicting_columns(docs_df, "KEPT", "found")
    quality_df = evaluate_quality(docs_df)
    assert collect_sorted(quality_df, "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    assert "Exchange" not in explain_plan(quality_df)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "KEPT") == [
        (None, "KEPT"),
        (1, "KEPT"),
        (1, "KEPT"),
    ]
    assert_columns_preserved(filtered_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
