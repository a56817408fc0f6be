"""Words, meaning runs of anything but ASCII white space: as columns, and as arrays in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_replace, trim

WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count(column: str) -> Column:
    return regexp_count(text_or_empty(column), lit(WORD)).cast("long")


def normalize_whitespace(column: str) -> Column:
    """The text's words, joined by one space each."""
    return trim(
        regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


class WordBatch:
    """The words of a batch of texts, numbered through the batch. A null text has none."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = text_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues[1:]) + 1
        # Text i has the words from bounds[i] up to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def remaining(self) -> np.ndarray:
        """How many words its text has from each word on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def strings(self) -> pa.Array:
        return string_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its blocks of eight bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        blocks = (self.ends - self.starts + 7) >> 3
        first = lengths_to_offsets(blocks)
        at = np.repeat(self.starts - 8 * first[:-1], blocks) + np.arange(
            0, 8 * first[-1], 8
        )
        left = (np.repeat(self.ends, blocks) - at).view(np.uint64)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        values = np.ndarray(len(self.data), "<u8", padded, strides=1)[at]
        values <<= (8 - np.minimum(left, 8)) << 3
        return np.add.reduceat(mix64(values + left * GOLDEN_GAMMA), first[:-1])

    def gram_hashes(self, length: int) -> np.ndarray:
        """A 64-bit hash of the ``length`` words from each word on, or fewer at a text's end."""
        hashes = self.hashes()
        remaining = self.remaining()
        grams = hashes.copy()
        for step in range(1, length):
            grams ^= grams >> 29
            grams *= FIRST_MULTIPLIER
            np.add(
                grams[:-step],
                hashes[step:],
                out=grams[:-step],
                where=remaining[:-step] > step,
            )
        return mix64(grams)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge half-open spans, given in the order of their starts, where they overlap or touch."""
    reach = np.maximum.accumulate(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > reach[:-1]
    return starts[apart[:-1]], reach[apart[1:]]
