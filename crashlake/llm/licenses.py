"""Licence detection by canonical digest lookup, using only built-in DataFrame functions.

Catalogue texts and documents are normalised the same way and joined on their SHA-256 digests. Only exact matches of the
normalised text count; there is no substring matching. Because notices are usually embedded in other text, each
paragraph and line is looked up in addition to the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from crashlake.llm.documents import row_key
from crashlake.llm.license_catalog import ALL_RIGHTS_RESERVED, known_licenses
from crashlake.session import materialize

# Catalogues with more digests than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 1_000_000
# A paragraph identifies a licence if it has at least this many letters and digits and is unique to that licence.
MIN_PARAGRAPH_LENGTH = 100

# Maps equivalent spellings in licence texts to their canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "©": "copyright",
    "https": "http",
    "licenc": "licens",
    "owner": "holder",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}©\n]*+"
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<])|(?:©|c\))[ \t]*+(?:copyright|\d{4})).*"
_LIST_NUMBER = r"\d{1,2}[.)][ \t]"


def scan_licenses(docs: DataFrame, catalog_df: DataFrame | None = None) -> DataFrame:
    """Match documents against ``catalog_df`` (``license_id``, ``text``), which defaults to the built-in catalogue.

    Matching ignores case, whitespace, punctuation, list numbers, copyright lines and spelling variants. Returns one
    row per document: ``doc_id``, ``has_license``, ``licenses`` (all matches, sorted), ``whole_text_license`` (the
    licence matching the entire document, with ties broken by smallest id) and ``canonical_sha256``.

    Null text is treated as empty and has no licence; long texts are not truncated. Null ids are preserved and
    duplicate rows are reported once. Catalogue entries with null or empty text or a null ``license_id`` are ignored.
    Empty input returns an empty DataFrame.
    """
    if catalog_df is None:
        catalog_df = known_licenses(docs.sparkSession)
    digests_df = materialize(license_digests(catalog_df))
    if digests_df.count() <= MAX_BROADCAST_DIGESTS:
        digests_df = broadcast(digests_df)

    normalized_df = docs.select(
        row_key().alias("row_key"), _normalize_lines(col("text")).alias("lines")
    )
    lines = col("lines")
    text_units = concat(
        array(_join_lines(lines)), _split_paragraphs(lines), split(lines, "\n")
    )
    units_df = normalized_df.select(
        "row_key", posexplode(text_units).alias("number", "unit")
    )
    hashed_df = units_df.select(
        "row_key",
        (col("number") == 0).alias("whole"),
        sha2("unit", 256).alias("digest"),
    )
    joined_df = hashed_df.join(digests_df, "digest", "left").filter(
        col("whole") | col("license_id").isNotNull()
    )

    results_df = joined_df.groupBy("row_key").agg(
        sort_array(collect_set("license_id")).alias("licenses"),
        F.min(when(col("whole"), col("license_id"))).alias("whole_text_license"),
        F.min(when(col("whole"), col("digest"))).alias("canonical_sha256"),
    )
    has_license = (size("licenses") > 0).alias("has_license")
    return results_df.select(
        "row_key.doc_id",
        has_license,
        "licenses",
        "whole_text_license",
        "canonical_sha256",
    )


def license_digests(catalog_df: DataFrame) -> DataFrame:
    """Return ``digest`` and ``license_id`` for each catalogue text and each paragraph unique to one licence."""
    valid_df = catalog_df.filter(col("license_id").isNotNull())
    normalized_df = valid_df.select(
        "license_id", _normalize_lines(col("text")).alias("lines")
    )
    text_variants = array(_join_lines(col("lines")), replace("lines", lit("\n")))
    full_texts_df = normalized_df.select(
        explode(text_variants).alias("unit"), "license_id"
    ).filter(col("unit") != "")
    paragraphs_df = normalized_df.select(
        explode(_split_paragraphs(col("lines"))).alias("unit"), "license_id"
    )
    unique_paragraphs_df = (
        paragraphs_df.filter(length("unit") >= MIN_PARAGRAPH_LENGTH)
        .groupBy("unit")
        .agg(F.min("license_id").alias("license_id"), F.max("license_id").alias("last"))
        .filter(col("license_id") == col("last"))
    )
    return (
        full_texts_df.union(unique_paragraphs_df.drop("last"))
        .select(sha2("unit", 256).alias("digest"), "license_id")
        .distinct()
    )


def _normalize_lines(text: Column) -> Column:
    """Normalise case and spelling, strip copyright lines and list numbers, and keep only alphanumerics and newlines."""
    lines = replace(lower(coalesce(text, lit(""))), lit("\r\n"), lit("\n"))
    lines = replace(lines, lit("\r"), lit("\n"))
    lines = regexp_replace(
        lines, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, canonical in CANONICAL_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")


def _join_lines(lines: Column) -> Column:
    """Concatenate normalised lines, dropping "All rights reserved" since it is part of a longer text's copyright line."""
    return replace(
        replace(lines, lit("\n")), lit(ALL_RIGHTS_RESERVED.lower().replace(" ", ""))
    )


def _split_paragraphs(lines: Column) -> Column:
    paragraphs = transform(split(lines, "\n\n+"), _join_lines)
    return when(contains(lines, lit("\n\n")), paragraphs).otherwise(array())
