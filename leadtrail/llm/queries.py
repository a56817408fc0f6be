"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

Each job returns one compact row per input row or result, suitable for auditing a run. Call the
operators directly to get the full texts, spans and files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from leadtrail.llm.flow import Source
from leadtrail.llm.frames import read_table
from leadtrail.llm.licenses import scan_licenses
from leadtrail.llm.mixing import Mixture, plan_mix
from leadtrail.llm.near_duplicates import cluster_near_duplicates
from leadtrail.llm.neighbours import Search, find_nearest_neighbours
from leadtrail.llm.quality import evaluate_quality
from leadtrail.llm.secret_scan import GENERIC_RULES, RULES, find_secrets
from leadtrail.llm.sharding import assign_hilbert_shards
from leadtrail.llm.substrings import remove_repeated_passages
from leadtrail.llm.tokenization import decode, encode, load_vocabulary
from leadtrail.llm.warc import read_archives, write_archives
from leadtrail.llm.words import normalize_whitespace, text_or_empty, word_count
from leadtrail.scratch import materialize, new_scratch_dir

SHARDS = 16
QUERY_ID_STEP = 20


def alternating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle([3, 1, 2])))


TRAINING_MIX = Mixture(alternating_weights, budget_ratio=1.5, max_epochs=2)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files and read back the record metadata."""
    archive_dir = new_scratch_dir(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, payloads=False)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect full licence texts and line-level licence notices in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    quota = col("quotas")[0]
    return plan_mix(sizes, TRAINING_MIX, col("size")).select(
        "doc_id",
        "size",
        quota["size"].alias("source_size"),
        quota["target"].alias("target"),
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 equal shards, clustered by source, language and size.

    A null text is treated as empty, giving a size of 1 and a checksum of 0.
    """
    content = text_or_empty("text").cast("binary")
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_hilbert_shards(
        materialize(metadata),
        ["source", "lang", "size"],
        SHARDS,
        ["doc_id", "text_crc32"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches.

    A span covers the full regex match, so an assignment's span starts at the keyword. ``spans`` is
    sorted by match start; ``match_spans`` is sorted by the start of the secret within the match.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rule_order = lit([rule.kind for rule in RULES])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def sort_by_match_start(secrets: Column) -> Column:
        def add_sort_key(secret: Column) -> Column:
            rule_position = array_position(rule_order, secret.kind)
            return struct(secret.match_start, rule_position, secret.alias("secret"))

        return sort_array(transform(secrets, add_sort_key))["secret"]

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s.kind, s.match_start, s.end)
        )
        return array_join(spans, ",")

    return find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(
            format_spans(sort_by_match_start(filter_by_kind(*generic_kinds))), 256
        ).alias("base_sha256"),
        format_spans(sort_by_match_start(col("secrets"))).alias("spans"),
        format_spans(col("secrets")).alias("match_spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word sequences repeated in the corpus and summarize each cleaned document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2(normalize_whitespace("kept_text"), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(docs, window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_tokens(
    spark: SparkSession, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    vocabulary = load_vocabulary(model)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return find_nearest_neighbours(queries, vectors, Search(k=20))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    return evaluate_quality(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )
