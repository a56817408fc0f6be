"""Credential detection and redaction using a trigram index. No Python runs per row."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from leadtrail.llm.frames import pack_rows, unpack_rows
from leadtrail.llm.trigrams import (
    MATCH_ALL,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)
from leadtrail.operators.joins import broadcast_if_small
from leadtrail.scratch import materialize

BLOCK_CHARS = 512


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. The secret is capture group ``group``, which must end
    the match. A match whose secret is shorter than ``min_length`` is dropped, but still consumes
    its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published credential formats for common services.
VENDOR_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[\w-]{35}"),
    Rule("jwt", r"\beyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]+)",
        1,
        32,
    ),
    Rule("url_password", r"://[^\s:/@]++:([\w.~%!$&*+,;=-]++)(?=@)", 1, 4),
)
RULES = GENERIC_RULES + VENDOR_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``start``, ``kind``, ``end`` and ``match_start``.

    Positions are zero-based code point offsets with exclusive ends. Secrets are sorted by start,
    then by the order of ``rules``. Each rule runs only on documents matching its trigram query in
    ``postings`` (built from ``docs`` by default). A rule with no such query runs on all documents.

    Returns one row per input row, so empty input returns no rows. Null or empty texts have no
    secrets, and long texts are scanned in full. Rows with duplicate or null ids share postings but
    are verified independently. Other columns pass through; an existing ``secrets`` is replaced.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be a rule, and each needs a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        postings = build_trigram_postings(docs, id_col, text_col)
    candidates = broadcast_if_small(
        materialize(search_postings(postings, index_queries))
    )
    rows = pack_rows(docs, id=col(id_col))
    rows = rows.join(candidates, col("id").eqNullSafe(col("doc_id")), "left")
    content = col("row")[text_col].cast("string")

    def apply_rule(rule_idx: int, rule: Rule) -> Column:
        is_candidate = (
            array_contains("meets", rule.kind)
            if rule.kind in index_queries
            else lit(True)
        )
        has_match = coalesce(is_candidate, lit(False)) & content.rlike(rule.pattern)
        return when(has_match, _find_matches(content, rule, rule_idx)).otherwise(
            F.array()
        )

    sorted_matches = sort_array(
        concat(*(apply_rule(*entry) for entry in enumerate(rules)))
    )
    secrets = transform(sorted_matches, lambda match: match.dropFields("order"))
    return unpack_rows(rows.select("row", secrets.alias("secrets")), "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mark: str = "[REDACTED]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``mark``, keeping all rows and columns.

    Overlapping or adjacent secrets share one marker. Nulls and texts without secrets are unchanged.
    """
    scanned = find_secrets(
        pack_rows(docs, doc_id=col(id_col), text=col(text_col)), rules
    )
    original = col("row")[text_col].cast("string")
    redacted = _evaluate_once(
        col("secrets"),
        lambda secrets: when(
            F.size(secrets) > 0, _mask_secrets(original, secrets, mark)
        ),
    )
    row = col("row").withField(text_col, coalesce(redacted, original))
    return unpack_rows(scanned.select(row.alias("row")))


def _find_matches(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return the spans of the secrets that ``rule`` matches in ``text``.

    Spark does not expose match offsets, so they are a cumulative sum of match and gap lengths.
    """
    pattern = lit(rule.pattern)
    match_lens = transform(regexp_extract_all(text, pattern, 0), length)
    secret_lens = transform(regexp_extract_all(text, pattern, rule.group), length)
    strides = zip_with(
        split(text, pattern), match_lens, lambda gap, size: length(gap) + size
    )
    length_pairs = arrays_zip(match_lens.alias("match"), secret_lens.alias("secret"))

    def build_span(end: Column, lengths: Column) -> Column:
        span = struct(
            (end - lengths.secret).alias("start"),
            lit(rule_idx).alias("order"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
            (end - lengths.match).alias("match_start"),
        )
        return when(lengths.secret >= rule.min_length, span)

    return array_compact(
        zip_with(_prefix_scan(strides, operator.add), length_pairs, build_span)
    )


def _mask_secrets(text: Column, secrets: Column, mark: str) -> Column:
    gap_starts = _prefix_scan(array_prepend(secrets["end"], 0), greatest)
    gap_ends = array_append(secrets["start"], length(text))
    gaps = zip_with(gap_starts, gap_ends, lambda start, end: F.array(start, end))
    gaps = F.filter(
        gaps, lambda gap, i: (gap[0] < gap[1]) | (i == 0) | (i == F.size(secrets))
    )

    # substring() scans from the start of its input, so extract each gap from only the blocks it spans.
    def extract_gap(blocks: Column, gap: Column) -> Column:
        block_ids = sequence(floor(gap[0] / BLOCK_CHARS), floor(gap[1] / BLOCK_CHARS))
        block_text = array_join(
            transform(block_ids, lambda n: get(blocks, n.cast("int"))), ""
        )
        return substring(block_text, gap[0] % BLOCK_CHARS + 1, gap[1] - gap[0])

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    gap_texts = _evaluate_once(
        text_blocks,
        lambda blocks: transform(gaps, lambda gap: extract_gap(blocks, gap)),
    )
    return array_join(gap_texts, mark)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda v, i: when(i < stride, v).otherwise(combine(acc[i - stride], v))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(F.size(array) + 1))), array, scan_step
        )

    return _evaluate_once(values.cast("array<int>"), scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), func)[0]
