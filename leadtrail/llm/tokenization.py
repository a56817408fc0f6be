"""SentencePiece encoding and decoding of a corpus.

Text is split into *chunks*, mostly words, between any two bytes that are never adjacent in a piece.
Each task can then tokenize a distinct chunk once and assemble the token IDs of each text in Arrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from leadtrail.llm.frames import limit_arrow_batch_size
from leadtrail.llm.pieces import PieceAutomaton
from leadtrail.llm.words import lengths_to_offsets, string_array, text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
CACHED_CHUNKS = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Model data needed for encoding and decoding. Pieces use plain spaces instead of U+2581."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool
    # The serialized model, if it has normalization rules to apply before tokenization.
    normalizer: bytes | None


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a unigram or BPE model file. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    ids, scores, surfaces, byte_ids = {}, {}, [], {}
    for token_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(SPACE_MARK, " ")
        if entry.type == entry.NORMAL:
            ids[piece], scores[piece] = token_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == entry.BYTE:
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif entry.type in (entry.CONTROL, entry.UNKNOWN):
            surfaces.append(
                UNKNOWN_TEXT.encode() if entry.type == entry.UNKNOWN else b""
            )
        else:
            raise ValueError(
                f"cannot use {entry.piece!r}, a user-defined or unused piece"
            )
    model_type = model.trainer_spec.model_type
    normalizer_spec = model.normalizer_spec
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models have pieces to choose from")
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return Vocabulary(
        ids,
        scores,
        surfaces,
        byte_ids,
        unknown_id=model.trainer_spec.unk_id,
        merges=model_type == TrainerSpec.BPE,
        dummy_prefix=normalizer_spec.add_dummy_prefix,
        normalizer=model_bytes if needs_normalizer else None,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching SentencePiece's encoding of each full text.

    Out-of-vocabulary characters fall back to bytes, or to the unknown ID if the model has no byte
    pieces. Score ties are broken by the longest final piece. Null text yields null, and empty text
    yields an empty array. Rows are encoded independently without a shuffle, so duplicates are kept.
    Other columns are preserved, but an existing ``token_ids`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_BatchEncoder(vocabulary), batches)

    return docs.withColumn(
        "token_ids", encode_batches(make_valid_utf8(col(text_col).cast("string")))
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token IDs.

    With byte pieces and no normalization rules, the round trip is lossless except that U+2581,
    SentencePiece's space marker, decodes to a space. A null array yields null. Control IDs produce
    no text, null or out-of-range IDs are treated as unknown, and invalid UTF-8 becomes U+FFFD.
    """
    limit_arrow_batch_size(docs.sparkSession)
    surfaces = pa.array(vocabulary.surfaces)
    unknown_id = vocabulary.unknown_id
    prefix = " " if vocabulary.dummy_prefix else ""

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        pieces = pa.ListArray.from_arrays(id_lists.offsets, surfaces.take(ids))
        texts = (
            text.decode(errors="replace")
            for text in pc.binary_join(pieces, b"").to_pylist()
        )
        texts = pa.array([text.removeprefix(prefix) for text in texts], pa.string())
        return pc.if_else(id_lists.is_valid(), texts, None)

    return docs.withColumn(
        "decoded", decode_batch(col(token_ids_col).cast("array<int>"))
    )


class _BatchEncoder:
    """Encodes one task's batches, using a bounded cache of token IDs keyed by chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = PieceAutomaton(vocabulary.scores, vocabulary.merges)
        self.known: dict[str, tuple[int, ...]] = {}
        model_bytes = vocabulary.normalizer
        self.normalizer = (
            SentencePieceProcessor(model_proto=model_bytes) if model_bytes else None
        )
        self.separable = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self.separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self.separable[pair] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(self._normalize(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = string_array(data, chunk_offsets).dictionary_encode()

        id_lists = self._chunk_ids(chunks.dictionary.to_numpy(zero_copy_only=False))
        id_lists = id_lists.take(chunks.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        if not self.vocabulary.byte_ids:
            ids, offsets = self._merge_unknown(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizer is not None:
            normalized = [
                self.normalizer.normalize(text or "") for text in texts.to_pylist()
            ]
            texts = pa.array(normalized, pa.string())
        elif self.vocabulary.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _chunk_ids(self, chunks: np.ndarray) -> pa.ListArray:
        cache, piece_ids = self.known, self.vocabulary.ids
        if len(cache) > CACHED_CHUNKS:
            cache.clear()
        cache_misses = sorted(chunk for chunk in chunks if chunk not in cache)
        for chunk, pieces in zip(cache_misses, self.automaton.segment(cache_misses)):
            ids = tuple(map(piece_ids.get, pieces))
            cache[chunk] = tuple(self._with_fallback(pieces)) if None in ids else ids
        return pa.array([cache[chunk] for chunk in chunks], pa.list_(pa.int32()))

    def _with_fallback(self, pieces: list[str]) -> Iterator[int]:
        vocabulary = self.vocabulary
        for piece in pieces:
            if piece in vocabulary.ids or not vocabulary.byte_ids:
                yield vocabulary.ids.get(piece, vocabulary.unknown_id)
            else:
                yield from (vocabulary.byte_ids[byte] for byte in piece.encode())

    def _merge_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown IDs within each text into one."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.vocabulary.unknown_id) | (
            ids[1:] != ids[:-1]
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
