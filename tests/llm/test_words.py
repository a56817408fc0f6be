from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtrail.llm.words import WordBatch, normalize_whitespace, word_count
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words_of

TEXTS = st.lists(
    st.none() | st.text("aaaab\x00é😀  \t\n\x0b\r", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_and_document_boundaries(texts):
    batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    assert batch.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    word_lists = map(words_of, texts)
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in word_lists
        for i in range(len(words))
    ]
    hashes = WordBatch(pa.array(texts, pa.string())).gram_hashes(ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_column_expressions_use_consistent_word_boundaries(spark):
    result_df = make_documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count("text"), normalize_whitespace("text")
    )
    word_lists = enumerate(map(words_of, EDGE_CASE_TEXTS))
    assert collect_sorted(result_df) == [
        (doc_id, len(words), " ".join(words)) for doc_id, words in word_lists
    ]
