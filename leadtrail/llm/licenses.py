"""License detection by canonical digest, based on the SPDX matching guidelines. Uses no UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    when,
    xxhash64,
)

from leadtrail.llm.frames import literal_table
from leadtrail.llm.license_texts import LONG_TEXT_DIGESTS, iter_license_texts
from leadtrail.llm.words import text_or_empty
from leadtrail.operators.joins import broadcast_if_small
from leadtrail.scratch import materialize

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A line starting with "copyright" and one of these words is wrapped license text, so it is kept.
LICENSE_WORDING = (
    "notices?|holders?|owners?|laws?|licen[cs]es?|and|or|in|on|of|to|is|interest"
)
COPYRIGHT_LINE = (
    rf"(?:copyright[ :]++(?!(?:{LICENSE_WORDING})\b)|©|c\) *+(?=\d{{4}}|copyright))[^\n\r]*+"
    r"(?:[^\p{L}\p{N}]{0,20}+all rights reserved)?"
)
LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
# Matches a copyright line or list marker, after any indentation and comment characters.
IGNORED_LINE_START = rf"(?m)^[^\p{{L}}\p{{N}}©\n\r]*+(?:{COPYRIGHT_LINE}|{LIST_MARKER})"
SPACE_AND_PUNCTUATION = r"[^a-z\p{L}\p{N}&\n]+"


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Build a catalog of ``license`` and ``digest`` from ``license`` and ``text`` columns."""
    canonical = replace(_canonicalize_lines(col("text")), lit("\n"))
    return texts.where(canonical != "").select("license", _digest(canonical))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of common licenses, including their headers and notices."""
    catalog = build_license_catalog(
        literal_table(spark, iter_license_texts(), "license string, text string")
    )
    return catalog.union(
        literal_table(spark, LONG_TEXT_DIGESTS.items(), catalog.schema.toDDL())
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog from files named ``<license>.txt``, as in the SPDX license list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_license_catalog(
        files.select(name.alias("license"), col("value").alias("text"))
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256``, ``license`` and ``notices`` for each input row.

    Text is canonicalized to lowercase letters and digits, with spelling normalized and copyright
    lines and list markers removed. ``license`` is the ``catalog`` entry matching the digest of the
    full text, so a single changed word prevents a match. ``notices`` is the sorted list of
    licenses matching the digest of a complete line.

    Text that is null or empty after canonicalization gets the empty-string digest and matches
    nothing. If catalog entries share a digest, the first by name is used. Null IDs and duplicate
    rows are preserved. Empty input returns no rows, and other columns are ignored. Text is never
    truncated or shuffled.
    """
    catalog = load_builtin_licenses(docs.sparkSession) if catalog is None else catalog
    license_lookup = materialize(
        catalog.groupBy("digest").agg(F.min("license").alias("license"))
    )
    full_text = text_or_empty(text)
    canonical_docs = docs.select(
        col(doc_id).alias("doc_id"),
        xxhash64(full_text).alias("text_key"),
        _canonicalize_lines(full_text).alias("lines"),
    )
    segments = concat(array(replace("lines", lit("\n"))), split("lines", "\n"))
    digests = canonical_docs.select(
        "doc_id", "text_key", posexplode(segments).alias("line", "unit")
    ).select(
        "doc_id", "text_key", (col("line") == 0).alias("entire"), _digest(col("unit"))
    )
    is_full_text = col("entire")
    return (
        digests.join(broadcast_if_small(license_lookup), "digest", "left")
        .where(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "text_key")
        .agg(
            count_if(is_full_text).alias("copies"),
            F.min(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set(when(~is_full_text, col("license")))).alias(
                "notices"
            ),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "canonical_sha256", "license", "notices")
    )


def _canonicalize_lines(text: Column) -> Column:
    stripped = regexp_replace(lower(text), IGNORED_LINE_START, "")
    return regexp_replace(stripped, SPACE_AND_PUNCTUATION, "")


def _digest(canonical: Column) -> Column:
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        spellings = (lit(spelling.replace(" ", "")) for spelling in (variant, standard))
        canonical = replace(canonical, *spellings)
    return sha2(canonical, 256).alias("digest")
