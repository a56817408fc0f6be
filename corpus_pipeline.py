"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Each stage processes the full output of the previous stage, without truncating texts. All stages
except the last preserve their input columns, including extra columns of any name. Every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit

from leadtrail.llm.frames import read_table
from leadtrail.llm.mixing import mix_sources
from leadtrail.llm.near_duplicates import drop_near_duplicates
from leadtrail.llm.quality import drop_low_quality
from leadtrail.llm.queries import TRAINING_MIX
from leadtrail.llm.secret_scan import redact_secrets
from leadtrail.llm.tokenization import encode, load_vocabulary
from leadtrail.llm.words import text_or_empty, word_count
from leadtrail.scratch import new_scratch_dir
from leadtrail.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including those with null or blank text.

    Duplicate rows are kept or dropped together. Nulls in other columns have no effect.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and blank texts are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and adjust ``n_chars`` by the change in length. No document is dropped.

    Rows without secrets, including null texts, are unchanged. A null ``n_chars`` stays null.
    """
    text_length = length(text_or_empty("text"))
    redacted = redact_secrets(docs.withColumn("n_chars", col("n_chars") - text_length))
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to approximate each source's target word count.

    A null source is treated as a separate source. Duplicate rows are sampled identically, and
    rows without words are dropped.
    """
    return mix_sources(docs, TRAINING_MIX, word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as SentencePiece token ids. A null text yields null ids."""
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens")
    return encode(docs, load_vocabulary()).select(
        "doc_id", "lang", "source", n_tokens, "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_redaction", redact),
    ("source_mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet under ``output_dir`` (by default in the shared scratch directory),
    which the next stage reads back. This limits recomputation after an executor failure to part
    of one stage.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
