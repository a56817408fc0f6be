"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtrail.llm.secret_scan import (
    BLOCK_CHARS,
    GENERIC_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from leadtrail.llm.trigrams import (
    BLOCK_BYTES,
    MATCH_ALL,
    AllOf,
    Query,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)
from tests.compare import explain_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX_KEY = "0123456789ab" * 2
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)

ATOMS = st.sampled_from(
    ["a", "b", "ab", "abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "{}{}",
                "(?:{}|{})",
                "(?:{})?{}",
                "{}(?:{})+",
                "(?:{})*{}",
                "(?i:{}){}",
            ]
            + ["{}(?:{}){{2}}", "(?:{}){{4}}{}", "(?:{}){{1,2}}{}", "(?:{}){{2,6}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def matches_query(query: Query, text: str) -> bool:
    if isinstance(query, frozenset):
        return any(trigram in text for trigram in query)
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def brute_force(text: str | None) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(group), kind, match.end(), match.start())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@given(PATTERNS, st.randoms(use_true_random=True))
@settings(deadline=None, max_examples=300)
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    for _ in range(100):
        text = "".join(rng.choices(["a", "b", "ab", "abc", "cab", "AB", "é", " "], k=6))
        assert all(
            matches_query(query, match[0])
            for match in re.finditer(pattern, text, re.ASCII)
        )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", r"\p{L}abc", "[a[b]]cde"]
)
def test_rules_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_postings_search_returns_candidates_per_rule(spark):
    texts = ["plain", "a ToKeN of", "oke tok ken", "tok oke", ACCESS_KEY]
    texts += ["é" * (BLOCK_BYTES // 2 - 3) + "." * shift + "AKIA" for shift in range(8)]
    queries = {
        rule.kind: build_trigram_query(rule.pattern)
        for rule in RULES
        if rule.kind != "hex"
    }
    assert MATCH_ALL not in queries.values()
    candidates_df = search_postings(
        build_trigram_postings(make_documents(spark, texts)), queries
    )
    expected = [
        (1, ["assign"]),
        (2, ["assign"]),
        *((doc_id, ["access"]) for doc_id in range(4, 13)),
    ]
    assert collect_sorted(candidates_df) == expected


def test_only_candidates_are_verified(spark):
    docs_df = make_documents(spark, [f"{ACCESS_KEY} {HEX_KEY}"] * 2)
    secrets_df = find_secrets(
        docs_df, postings=build_trigram_postings(docs_df.where("doc_id = 0")).distinct()
    )
    assert collect_sorted(secrets_df, "doc_id", "secrets.kind") == [
        (0, ["access", "hex"]),
        (1, ["hex"]),
    ]
    assert "Python" not in explain_plan(secrets_df)


def test_spans_match_full_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "API_KEY",
        "apikey",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
    ]
    fragments += [
        "abc",
        "12ab",
        "AKIA",
        "EXAMPLE0",
        HEX_KEY[:12],
        HEX_KEY[:11],
        " ",
        "\n",
        "😀",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY[1:],
        "token=token: abcdefg",
    ]
    texts += ["é " * 500_000 + ACCESS_KEY, f"token={HEX_KEY} é " * 5000]
    actual = collect_sorted(
        find_secrets(make_documents(spark, texts), GENERIC_RULES), "doc_id", "secrets"
    )
    assert [spans for _, spans in actual] == list(map(brute_force, texts))


def test_redaction_masks_only_secrets(spark):
    key_block = "-----BEGIN RSA PRIVATE KEY-----\n{}-----END RSA PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX_KEY}" é': '😀 token = "#" é',
        f"{ACCESS_KEY}{HEX_KEY}, {HEX_KEY}": "#, #",
        f"secret=x{HEX_KEY}x{HEX_KEY}x.\n": "secret=#\n",
        f"see ghp_{'X' * 36} or xoxb-{'7' * 12}": "see # or #",
        "db://user:hunter2@example.com": "db://user:#@example.com",
        key_block.format("QUJD" * 10 + "\n"): key_block.format("#"),
        f"{'😀é' * 300} {HEX_KEY}\r\n" * 600: f"{'😀é' * 300} #\r\n" * 600,
        "." * (BLOCK_CHARS - len(HEX_KEY))
        + HEX_KEY: "." * (BLOCK_CHARS - len(HEX_KEY))
        + "#",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(make_documents(spark, list(cases)), mark="#")
    assert collect_sorted(redacted_df) == list(enumerate(cases.values()))


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [
        (1, ACCESS_KEY),
        (1, ACCESS_KEY),
        (1, "clean"),
        (None, ACCESS_KEY),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "secrets", "meets", "trigram"
    )
    redacted_df = redact_secrets(docs_df, mark="#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(None, None), (None, "#"), (1, "#"), (1, "#"), (1, "clean")]
    assert collect_sorted(redacted_df, "doc_id", "text") == expected
    assert_columns_preserved(redacted_df.collect())
    assert (
        find_secrets(docs_df, [Rule("digit", r"\d")]).where("size(secrets) = 2").count()
        == 3
    )
    assert find_secrets(make_documents(spark, [])).collect() == []
