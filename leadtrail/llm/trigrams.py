"""Trigram inverted index and translation of regular expressions into Boolean trigram queries.

Based on Cox, "Regular expression matching with a trigram index" (2012). No Python UDFs are used.
"""

from __future__ import annotations

import operator
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    when,
)

from leadtrail.llm.frames import literal_table

BLOCK_BYTES = 4096
MAX_CLASS_SIZE = 8
MAX_CLAUSE_SIZE = 64
MASK_BITS = 63
# Nested and intersected classes, the vertical whitespace class, octal escapes and verbose mode.
JAVA_INCOMPATIBLE_SYNTAX = r"\[[^\]]*\[|\\\]|&&|\\v|\\0|\(\?[a-z]*x"


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Query, ...]


# A clause is a set of trigrams; a matching text must contain at least one of them.
Query = AllOf | AnyOf | frozenset[str]
MATCH_ALL = AllOf(())
UNKNOWN_SUFFIXES = frozenset([""])


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches ``pattern``.

    Returns ``MATCH_ALL`` if no filter can be derived.
    """
    if re.search(JAVA_INCOMPATIBLE_SYNTAX, pattern):
        return MATCH_ALL
    try:
        parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _analyze_sequence(parsed, UNKNOWN_SUFFIXES, parsed.state.flags)[0]


def build_trigram_postings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a (``trigram``, ``doc_id``) row for every three consecutive bytes of each text.

    Persist the distinct rows to reuse the index for future rules.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), col(text_col).cast("binary").alias("bytes")
    )

    def explode_substrings(df: DataFrame, length: int, step: int) -> DataFrame:
        starts = sequence(lit(1), greatest(F.length("bytes") - 2, lit(1)), lit(step))
        substring = F.substring("bytes", col("start"), length).alias("bytes")
        return df.select("*", explode(starts).alias("start")).select(
            "doc_id", substring
        )

    blocks = explode_substrings(
        texts.where(F.length("bytes") >= 3), BLOCK_BYTES + 2, BLOCK_BYTES
    )
    return explode_substrings(blocks, 3, 1).select(
        col("bytes").alias("trigram"), "doc_id"
    )


def search_postings(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any of ``queries``, with their names in ``meets``.

    Postings are filtered to the trigrams used in the queries, then intersected using bitmasks with
    one bit per clause. The masks are partially aggregated before the shuffle.
    """
    clauses = dict.fromkeys(
        clause for query in queries.values() for clause in _iter_clauses(query)
    )
    bit_positions = {
        clause: divmod(index, MASK_BITS) for index, clause in enumerate(clauses)
    }
    mask_cols = [
        f"mask_{mask_idx}" for mask_idx in range(len(clauses) // MASK_BITS + 1)
    ]
    masks_by_trigram: dict[str, list[int]] = defaultdict(lambda: [0] * len(mask_cols))
    for clause, (mask_idx, bit) in bit_positions.items():
        for trigram in clause:
            masks_by_trigram[trigram][mask_idx] |= 2**bit
    terms = literal_table(
        postings.sparkSession,
        ([trigram, *masks] for trigram, masks in sorted(masks_by_trigram.items())),
        ", ".join(["trigram string", *(f"{name} long" for name in mask_cols)]),
    ).withColumn("trigram", col("trigram").cast("binary"))

    def build_predicate(query: Query) -> Column:
        if isinstance(query, AllOf):
            return reduce(operator.and_, map(build_predicate, query.parts), lit(True))
        if isinstance(query, AnyOf):
            return reduce(operator.or_, map(build_predicate, query.parts))
        mask_idx, bit = bit_positions[query]
        return col(mask_cols[mask_idx]).bitwiseAND(2**bit) != 0

    matched_queries = array(
        *(when(build_predicate(query), name) for name, query in queries.items())
    )
    return (
        # Safe to broadcast: at most MAX_CLAUSE_SIZE terms per clause, regardless of corpus size.
        postings.join(broadcast(terms), "trigram")
        .groupBy("doc_id")
        .agg(*(bit_or(name).alias(name) for name in mask_cols))
        .select(
            "doc_id",
            array_compact(matched_queries.cast("array<string>")).alias("meets"),
        )
        .where(size("meets") > 0)
    )


def _iter_clauses(query: Query) -> Iterator[frozenset[str]]:
    if isinstance(query, frozenset):
        yield query
    else:
        for part in query.parts:
            yield from _iter_clauses(part)


def _analyze_sequence(
    nodes: Iterable, suffixes: frozenset[str], flags: int
) -> tuple[Query, frozenset[str]]:
    """Return the trigram query for a sequence of regex nodes and the updated suffix set.

    ``suffixes`` holds the possible last two characters matched before the sequence.
    """
    parts: list[Query] = []
    for opcode, value in nodes:
        query = MATCH_ALL
        if opcode is syntax.BRANCH:
            queries, branch_suffixes = zip(
                *(_analyze_sequence(branch, suffixes, flags) for branch in value[1])
            )
            query = MATCH_ALL if MATCH_ALL in queries else AnyOf(queries)
            suffixes = frozenset().union(*branch_suffixes)
        elif opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, subpattern = value
            query, suffixes = _analyze_sequence(
                subpattern, suffixes, (flags | add_flags) & ~del_flags
            )
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            query, suffixes = _analyze_repeat(*value, suffixes, flags)
        elif characters := _expand_char_class(opcode, value, flags):
            ngrams = frozenset(
                suffix + character for suffix in suffixes for character in characters
            )
            if len(ngrams) <= MAX_CLAUSE_SIZE and all(
                len(ngram) == 3 for ngram in ngrams
            ):
                query = ngrams
            suffixes = frozenset(ngram[-2:] for ngram in ngrams)
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            suffixes = UNKNOWN_SUFFIXES
        parts += query.parts if isinstance(query, AllOf) else [query]
    return AllOf(tuple(dict.fromkeys(parts))), suffixes


def _analyze_repeat(
    min_count: int,
    max_count: int,
    subpattern: Iterable,
    suffixes: frozenset[str],
    flags: int,
) -> tuple[Query, frozenset[str]]:
    unroll_count = min(min_count, 3)
    query, suffixes = _analyze_sequence(
        list(subpattern) * unroll_count, suffixes, flags
    )
    if max_count == unroll_count:
        return query, suffixes
    if max_count == unroll_count + 1:
        return query, suffixes | _analyze_sequence(subpattern, suffixes, flags)[1]
    return (
        query,
        _analyze_sequence(list(subpattern) * unroll_count, UNKNOWN_SUFFIXES, flags)[1],
    )


def _expand_char_class(opcode: object, value: object, flags: int) -> set[str]:
    """Return the characters matched by an ASCII literal or small class, otherwise an empty set."""
    code_points: list[int] = []
    for member_opcode, member in value if opcode is syntax.IN else [(opcode, value)]:
        if member_opcode is syntax.LITERAL:
            code_points.append(member)
        elif member_opcode is syntax.RANGE and member[1] - member[0] < MAX_CLASS_SIZE:
            code_points += range(member[0], member[1] + 1)
        else:
            return set()
    text = "".join(map(chr, code_points))
    characters = set(text + text.swapcase() if flags & re.IGNORECASE else text)
    return characters if text.isascii() and len(characters) <= MAX_CLASS_SIZE else set()
