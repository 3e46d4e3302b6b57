"""Shared helpers for corpus operators: document keys, filtering and sampling of training labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from crashlake.session import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# All fields are nullable to match persisted keys. Otherwise Spark casts one side of a join, adding an extra shuffle.
ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Build a composite key from the ID and text hash to distinguish rows with null or duplicate IDs.

    Keys sort by ID, nulls last. The key is a struct, so joins match even when the ID is null.
    """
    return struct(col("doc_id").isNull(), "doc_id", xxhash64("text")).cast(ROW_KEY_TYPE)


def sanitised_text() -> Column:
    """Make ``text`` safe for Python workers by converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def drop_documents_by_key(docs_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``dropped_df``.

    The keys are materialized first so that Spark knows their size and can broadcast a small set instead of shuffling
    the text.
    """
    return _anti_join_keys(docs_df, materialize(dropped_df.select("row_key")))


def filter_and_deduplicate(
    docs_df: DataFrame, results_df: DataFrame, drop_condition: Column
) -> DataFrame:
    """Drop documents whose result matches ``drop_condition`` and deduplicate the rest by row key.

    ``results_df`` has one ``row_key`` per row of ``docs_df``, so it shows whether deduplication can be skipped.
    """
    key_stats_df = results_df.groupBy("row_key").agg(
        bool_or(drop_condition.eqNullSafe(True)).alias("dropped"), count("*")
    )
    flagged_df = materialize(
        key_stats_df.toDF("row_key", "dropped", "rows").filter("dropped OR rows > 1")
    )
    has_duplicates = not flagged_df.filter("NOT dropped").isEmpty()
    return _anti_join_keys(
        docs_df, flagged_df.filter("dropped").select("row_key"), once=has_duplicates
    )


def sample_labels(docs_df: DataFrame, labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of ``doc_id`` and ``label`` (0 or 1) for IDs in ``docs_df``.

    Null labels and null IDs are excluded. Conflicting labels for an ID resolve to 1.
    """
    non_null_df = labels_df.filter(col("label").isNotNull())
    resolved_df = non_null_df.groupBy("doc_id").agg(
        F.max((col("label").cast("int") != 0).cast("int")).alias("label")
    )
    matched_df = resolved_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    return matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def _anti_join_keys(
    docs_df: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    join_key = make_unique_column_name(docs_df, "row_key")
    filtered_df = docs_df.withColumn(join_key, row_key()).join(
        keys_df.toDF(join_key), join_key, "left_anti"
    )
    return (filtered_df.dropDuplicates([join_key]) if once else filtered_df).drop(
        join_key
    )
