"""Test the jobs against the sample tables using their production settings."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from leadtrail.definitions import build_definition_sql
from leadtrail.llm import queries
from leadtrail.llm.tokenization import DEFAULT_MODEL
from tests.compare import assert_matches_sql, collect_sorted
from tests.llm import test_quality, test_secret_scan
from tests.llm.corpus import make_documents, words_of
from tests.llm.test_sharding import assert_balanced_shards


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize(
    "name", ["archived_pages", "near_duplicates", "repeated_passages"]
)
def test_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert assert_matches_sql(result_df, sample_dir, build_definition_sql(name))


def test_document_quality(spark, sample_dir, docs):
    rows = sorted(queries.document_quality(spark, sample_dir).collect())
    for row, doc in zip(rows, docs, strict=True):
        expected = test_quality.brute_force(doc["text"], 8)
        assert all(
            row[name] == expected[name] for name in expected.keys() - {"covered"}
        )
        assert row.kept or row.n_words < 20 or row.n_repeat_words


def test_secret_spans(spark, sample_dir, docs):
    rows = sorted(queries.secret_spans(spark, sample_dir).collect())
    assert any(row.spans for row in rows)
    for row, doc in zip(rows, docs, strict=True):
        spans = sorted(
            test_secret_scan.brute_force(doc["text"]), key=lambda span: span[3]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for _, kind, end, start in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[:-1] == (doc["doc_id"], *counts, digest, serialized_spans)


def test_secret_spans_cover_full_match_and_are_sorted_by_start(spark, tmp_path):
    # Fake credentials, used only for this test.
    texts = [
        f"😀 Token = '{test_secret_scan.HEX_KEY}'",
        f"db://{'a' * 24}:hunter2@host",
    ]
    texts += ["token=short", None]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    def hash_spans(spans: str) -> str:
        return hashlib.sha256(spans.encode()).hexdigest()

    assignment_spans = "assign:2:35,hex:11:35"
    url_spans = "url_password:2:37,hex:5:29"
    assert collect_sorted(queries.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 1, hash_spans(assignment_spans), assignment_spans, assignment_spans),
        (1, 0, 0, 1, hash_spans("hex:5:29"), url_spans, "hex:5:29,url_password:2:37"),
        (2, 0, 0, 0, hash_spans(""), "", ""),
        (3, 0, 0, 0, hash_spans(""), "", ""),
    ]


def test_document_licenses(spark, sample_dir, docs):
    rows = sorted(queries.document_licenses(spark, sample_dir).collect())
    has_notice = [
        "Released under the MIT License." in doc["text"].split("\n") for doc in docs
    ]
    assert any(has_notice)
    assert all(
        "MIT" in row.notices
        for row, has_mit in zip(rows, has_notice, strict=True)
        if has_mit
    )


def test_source_mix(spark, sample_dir, docs):
    rows = sorted(queries.source_mix(spark, sample_dir).collect())
    assert [row.size for row in rows] == [len(words_of(doc["text"])) for doc in docs]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_document_shards(spark, sample_dir, docs):
    rows = sorted(queries.document_shards(spark, sample_dir).collect())
    assert [row.size for row in rows] == [len(doc["text"].encode()) + 1 for doc in docs]
    assert Counter((row.law, row.grown_shard) for row in rows) == {
        ("rows", None): len(docs)
    }
    assert_balanced_shards(rows, 16)


def test_document_tokens(spark, sample_dir, docs):
    reference_tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    rows = sorted(queries.document_tokens(spark, sample_dir).collect())
    assert [row.token_ids for row in rows] == reference_tokenizer.encode(
        [doc["text"] for doc in docs]
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_embedding_neighbours(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[q], ids[v]) for q in query_indices for v in np.argsort(-scores[q])[:20]
    }
    neighbours = queries.embedding_neighbours(spark, sample_dir).collect()
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
