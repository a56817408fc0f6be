"""Quality filters that reject short and repetitive documents, using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    lit,
    regexp_count,
    split,
)

from leadtrail.llm.frames import limit_arrow_batch_size, pack_rows, unpack_rows
from leadtrail.llm.words import (
    WORD,
    WordBatch,
    lengths_to_offsets,
    text_or_empty,
    merge_spans,
)

SYMBOL = r"[#*$%&|<>]"
REPETITION_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long, "
    "repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length and repetition.

    A repeat is a sequence of ``repeat_words`` or more words that occurs at least twice in a text.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_repeat_char_percent: int = 25
    max_longest_repeat: int = 200

    def __post_init__(self) -> None:
        if self.repeat_words < 1:
            raise ValueError("a repeat has at least one word")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document.

    - ``n_words``, ``word_chars``: the number of words and of code points in those words.
    - ``repeat_spans``: the union of all occurrences of maximal repeats, as half-open word ranges.
      They cover ``n_repeat_words`` words and ``repeat_chars`` code points.
    - ``longest_repeat``: the length of the longest word sequence occurring twice, overlaps allowed.
    - ``n_symbols``, ``n_dup_lines``: the number of markup characters and of lines that contain a
      word and duplicate an earlier line. Both are reported but not used for filtering.
    - ``base_failed``: the document has too few words, or too many of its words are in repeats.
    - ``kept``: it passes the base checks and the repeated-character and longest-repeat limits.

    Each row is evaluated independently and in full, without a shuffle, so duplicate rows get
    identical results and empty input returns no rows. Null or blank texts have all-zero metrics and
    are rejected. Other columns pass through, unless an output column has the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(REPETITION_SCHEMA)
    def repetition_udf(texts: pa.Array) -> pa.Array:
        return _measure_repetition(WordBatch(texts), rules.repeat_words)

    text = text_or_empty(text_col)
    metrics = pack_rows(
        docs,
        found=repetition_udf(text),
        n_symbols=regexp_count(text, lit(SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text),
    ).select("row", "found.*", "n_symbols", "n_dup_lines")
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * col("n_words")
    )
    within_limits = (col("longest_repeat") <= rules.max_longest_repeat) & (
        100 * col("repeat_chars") <= rules.max_repeat_char_percent * col("word_chars")
    )
    passes_rules = ~base_failed & within_limits
    evaluated = metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})
    return unpack_rows(evaluated, *evaluated.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return unpack_rows(
        evaluate_quality(pack_rows(docs, text=col(text_col)), rules).where("kept")
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return (F.size(lines) - F.size(array_distinct(lines))).cast("long")


def _measure_repetition(words: WordBatch, repeat_words: int) -> pa.StructArray:
    strings = words.strings()
    doc_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    # Give each document a disjoint symbol range, so one suffix sort covers the whole batch.
    symbols = doc_idx * len(words) + strings.dictionary_encode().indices.to_numpy()
    repeat_lens = _compute_repeat_lengths(symbols)

    # A repeat is maximal unless it is contained in the repeat starting one word earlier.
    starts = np.flatnonzero(
        (repeat_lens >= repeat_words) & (np.diff(repeat_lens, prepend=0) >= 0)
    )
    # Offset positions by document index, so spans from adjacent documents are never merged.
    shifted_starts = starts + doc_idx[starts]
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = merge_spans(shifted_starts, shifted_starts + repeat_lens[starts])
    span_bounds = np.searchsorted(starts, doc_offsets)
    span_doc_idx = np.repeat(np.arange(len(words.counts)), np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[span_doc_idx], ends - doc_offsets[span_doc_idx]],
        ["start", "end"],
    )

    char_offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    span_chars = char_offsets[ends - span_doc_idx] - char_offsets[starts - span_doc_idx]
    longest_repeat = np.zeros(len(words.counts), np.int64)
    np.maximum.at(longest_repeat, doc_idx, repeat_lens)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_repeat_words": np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
        "repeat_chars": np.diff(lengths_to_offsets(span_chars)[span_bounds]),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
    return pa.record_batch(metrics).to_struct_array()


def _compute_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated sequence starting at each position.

    This is the depth of the innermost longest common prefix (LCP) interval containing the suffix,
    i.e. the larger of its LCPs with its two neighbours in the suffix array.
    """
    suffixes, ranks = _build_suffix_array(symbols)
    lcp = np.zeros(len(symbols) + 1, np.int64)
    match_idx = np.flatnonzero(symbols[suffixes[:-1]] == symbols[suffixes[1:]])
    left = suffixes[match_idx]
    right = suffixes[match_idx + 1]
    prefix_len = np.zeros(len(match_idx), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        prefix_len += (rank[left + prefix_len] == rank[right + prefix_len]) * 2**level
    lcp[match_idx + 1] = prefix_len
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks for prefix lengths 1, 2, 4, ...

    Uses prefix doubling. As in Larsson-Sadakane, each pass sorts only suffixes that are still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, ranks = np.zeros(size + 1, np.int32), []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = rank.copy()
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        starts = suffixes[tied]
        keys = rank[starts].astype(np.int64) << 32 | rank[starts + 2 ** len(ranks)]
        ranks.append(rank)
    return suffixes, ranks
