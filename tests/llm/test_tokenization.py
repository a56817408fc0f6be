from __future__ import annotations

import math
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from leadtrail.llm.pieces import PieceAutomaton
from leadtrail.llm.tokenization import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.compare import create_df, explain_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def mixed_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        *"aeinst.\n\té語🦩𝒳0",
        " ",
        " ",
        "   ",
        "the",
        "tion",
        "ing",
        "<s>",
        "über",
        "====",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        " " * 50,
        "a" * 99,
        "The quick brown fox doesn't jump.",
    ]


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=10)),
)
@settings(deadline=None)
def test_viterbi_finds_optimal_segmentation(scores, words):
    scores = {**scores, "a": -4, "b": -5}

    def compute_best_score(suffix: str) -> float:
        candidates = (
            s + compute_best_score(suffix[len(p) :])
            for p, s in scores.items()
            if suffix.startswith(p)
        )
        return max(candidates, default=-math.inf) if suffix else 0

    for word, pieces in zip(words, PieceAutomaton(scores, merges=False).segment(words)):
        assert "".join(pieces) == word
        assert sum(scores[piece] for piece in pieces) == compute_best_score(word)


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, vocabulary):
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    texts = [*mixed_texts(), "long text " * 200_000, "unbroken" * 10_000]
    encoded_df = encode(make_documents(spark, texts), vocabulary)
    assert "Exchange" not in explain_plan(encoded_df)
    for row in decode(encoded_df, vocabulary).collect():
        assert row.token_ids == (
            None if row.text is None else reference_tokenizer.encode(row.text)
        )
        assert row.decoded == row.text


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_encoding_matches_sentencepiece(spark, model, tmp_path, byte_fallback):
    unigram = ModelProto.FromString(model)
    rng = random.Random(2)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.trainer_spec.byte_fallback = byte_fallback
    unigram.normalizer_spec.remove_extra_whitespaces = True
    if not byte_fallback:
        del unigram.pieces[3:259]
    for piece in unigram.pieces:
        piece.score = -rng.randrange(1024, 8192) / 512
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram.SerializeToString())
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    for row in encode(
        make_documents(spark, mixed_texts()), load_vocabulary(str(path))
    ).collect():
        assert row.token_ids == (
            None if row.text is None else reference_tokenizer.encode(row.text)
        )


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    sequences = [None, [], [1, word_id, 2], [word_id, None, -1, 10**6], [lead_byte_id]]
    tokens_df = create_df(
        spark, "n int, token_ids array<int>", list(enumerate(sequences))
    )
    decoded_texts = [
        text
        for _, text in collect_sorted(decode(tokens_df, vocabulary), "n", "decoded")
    ]
    assert decoded_texts == [None, "", "the", "the ⁇  ⁇  ⁇ ", "�"]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, vocabulary):
    docs_df = make_documents_with_ids(
        spark, [(1, "a the"), (1, "a the"), (None, "a▁the")]
    )
    rows = encode(with_conflicting_columns(docs_df, "token_ids"), vocabulary).collect()
    assert [row.token_ids for row in rows] == [
        [vocabulary.ids[" a"], vocabulary.ids[" the"]]
    ] * 3
    assert_columns_preserved(rows)
    assert (
        decode(encode(make_documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
