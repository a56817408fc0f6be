"""Normalize ad names, tracking tags, emails, phone numbers and form answers.

Contacts have light and strict normalization. The report uses light for touches and funnel
contacts and strict for enrollments; using the same one for both would change which records match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

# Word delimiters in ad names and tracking tags.
WORD_SEPARATORS = r"[-_\s]+"
# ASCII whitespace, zero-width non-joiner, zero-width joiner and byte order mark.
INVISIBLE_CHARACTERS = r"[\s\x{200C}\x{200D}\x{FEFF}]"
# Characters to strip from form answer labels.
LABEL_DECORATION = r"[^a-zA-Z0-9 /]"


def normalize_ad_key(name: Column | str) -> Column:
    """Build the join key between ad names and tracking tags, normalizing case and separators."""
    return trim(lower(regexp_replace(name, WORD_SEPARATORS, " ")))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase manually entered owner, stage and campaign names."""
    return lower(trim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase, keeping inner whitespace and invisible characters (light cleaning)."""
    return normalize_name(email)


def scrub_email(email: Column | str) -> Column:
    """Lowercase and remove all whitespace and zero-width joiners (strict cleaning)."""
    return lower(regexp_replace(email, INVISIBLE_CHARACTERS, ""))


def phone_suffix(phone: Column | str, length: int) -> Column:
    """Return the last ``length`` characters, including non-digits (light cleaning)."""
    return substring(trim(phone), -length, length)


def phone_digits(phone: Column | str, length: int) -> Column:
    """Return the last ``length`` digits (strict cleaning)."""
    return substring(regexp_replace(phone, "[^0-9]", ""), -length, length)


def valid_email(email: Column | str) -> Column:
    """Return the strictly cleaned email, or null if it has no ``@``."""
    return when(contains(email, lit("@")), scrub_email(email))


def valid_phone(phone: Column | str, length: int) -> Column:
    """Return the strictly cleaned phone number, or null if it has fewer than ``length`` digits."""
    digits = phone_digits(phone, length)
    return when(F.length(digits) == length, digits)


def clean_label(answer: Column | str) -> Column:
    """Strip emoji and punctuation from a form answer, preserving case, spaces and slashes."""
    return regexp_replace(answer, LABEL_DECORATION, "")


def letters_only(answer: Column | str) -> Column:
    """Reduce an answer to lowercase ASCII letters so comparisons ignore formatting."""
    return lower(regexp_replace(answer, "[^a-zA-Z]", ""))


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown through it.

    Spark otherwise inlines the expression into every filter it pushes toward the scan,
    re-evaluating the regex on each raw row. Use this in ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def blank_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def email_join_key(email: Column | str) -> Column:
    """Prefix an email so it can share a join column with phone numbers. Preserves nulls."""
    return concat(lit("e:"), email)


def phone_join_key(phone: Column | str) -> Column:
    """Prefix a phone number so it can share a join column with emails. Preserves nulls."""
    return concat(lit("p:"), phone)
