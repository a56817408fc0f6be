from __future__ import annotations

import random

import pytest

import corpus_pipeline
from leadtrail.llm.tokenization import decode, load_vocabulary
from tests.compare import create_df, collect_sorted
from tests.llm.corpus import random_words, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    clean_text, other_text, secret_prefix, long_text = (
        " ".join(random_words(rng, size)) for size in (80, 80, 80, 30_000)
    )
    rows = [
        (1, clean_text, "en", "a", 1),
        (1, clean_text, "en", "a", 1),
        (2, f"{clean_text} again", "en", "b", 1),
        (None, other_text, None, None, None),
        # Fake password, used only for this test.
        (3, f"{secret_prefix} password=hunter22", "en", "a", 1),
        (4, "buy now " * 50, "en", "a", 1),
        (5, None, "en", "a", 1),
        (6, "", "en", "a", 0),
        (7, long_text, "en", "b", 1),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "kept", "size", "token_ids"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    *stage_dfs, _ = (
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("out/*"))
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [
        [doc_id for (doc_id,) in collect_sorted(df, "doc_id")] for df in stage_dfs
    ] == [
        [None, 1, 1, 2, 3, 7],
        [None, 1, 3, 7],
        [None, 1, 3, 7],
        [None, None, 1, 1, 3, 3, 7],
    ]
    assert collect_sorted(stage_dfs[2], "doc_id", "n_chars") == [
        (None, None),
        (1, 1),
        (3, 3),
        (7, 1),
    ]
    decoded_rows = collect_sorted(
        decode(tokens_df, load_vocabulary()), "doc_id", "decoded"
    )
    assert decoded_rows == collect_sorted(stage_dfs[3], "doc_id", "text")
    assert (3, f"{secret_prefix} password=[REDACTED]") in decoded_rows


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1]),
        ("near_dedup", [None, 1, 2, 2]),
        ("secret_redaction", [None, 1, 1, 2, 2]),
        ("source_mixing", [1, 1]),
        ("tokenization", [None, 1, 1, 2, 2]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    rows = [
        (1, " ".join(random_words(random.Random(2), 40)), None, None, None),
        (2, "", "", "", 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, *rows, (None,) * 5])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert [row[0] for row in collect_sorted(result_df)] == ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
