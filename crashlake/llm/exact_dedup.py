"""Exact deduplication with skew-safe aggregation, using only DataFrame functions.

Identical texts are aggregated in three stages: per task, per digest and salt, and across salts. The full content is
part of the grouping key at each stage, so the digest only partitions rows and never determines equality.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crashlake.llm.documents import WHITESPACE, filter_and_deduplicate, row_key
from crashlake.session import materialize

# Salt only the largest groups to bound the size of the broadcast table. Any other group holds less than
# 1 / MAX_SALTED_GROUPS of the rows and is fully aggregated after the first merge, so its text is shuffled only once.
MAX_SALTED_GROUPS = 20_000
MAX_SALTS = 1024


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    rows_per_salt: int = 16,
    hash_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (of the text without whitespace) and
    ``row_key``.

    Null, empty and blank texts are treated as equal, and long texts are not truncated. Null ids rank last in ties.
    Fully duplicated rows each count towards the group size and get the same result. Empty input yields empty output.
    """
    text = content = coalesce(col("text"), lit(""))
    for character in WHITESPACE:
        content = replace(content, lit(character))
    normalized = docs.select(
        row_key().alias("row_key"),
        length(text).alias("length"),
        content.alias("content"),
    )
    normalized = normalized.withColumn("digest", hash_fn(col("content")))

    digests = materialize(normalized.select("row_key", "digest"))
    salt_counts = broadcast(materialize(_compute_salt_counts(digests, rows_per_salt)))
    groups = materialize(
        _aggregate_by_content(normalized.join(salt_counts, "digest", "left"))
    )

    assignments = _salted_join_groups(
        digests.join(salt_counts, "digest", "left"), groups
    )
    if not groups.filter("ambiguous").isEmpty():
        assignments = _resolve_hash_collisions(assignments, normalized)
    return assignments.select(
        "row_key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("winner")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, with all columns. Fully duplicated rows are kept once."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs), ~col("kept"))


def _compute_salt_counts(digests: DataFrame, rows_per_salt: int) -> DataFrame:
    group_sizes = digests.groupBy("digest").count().filter(col("count") > rows_per_salt)
    largest = group_sizes.orderBy(desc("count"), "digest").limit(MAX_SALTED_GROUPS)
    return largest.select(
        "digest",
        least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).alias("salts"),
    )


def _aggregate_by_content(df: DataFrame) -> DataFrame:
    """Return one row per distinct content, with its ``digest``, ``salts``, ``winner`` and ``group_size``."""
    # Salt by partition id so that each task's partial aggregate emits one row per content.
    salt = (spark_partition_id() % col("salts")).alias("salt")
    ranked = df.select(
        "*", salt, struct((-col("length")).alias("brevity"), "row_key").alias("rank")
    )
    partial_groups = ranked.groupBy("digest", "salts", "salt", "content").agg(
        F.min("rank").alias("rank"), count("*").alias("group_size")
    )

    # Unsalted groups are already fully aggregated, so they are keyed by their own rank instead of their content.
    is_salted = col("salts").isNotNull()
    merge_keys = [
        when(is_salted, col("content")).alias("content"),
        when(~is_salted, col("rank")).alias("alone"),
    ]
    groups = partial_groups.groupBy("digest", "salts", *merge_keys).agg(
        F.min("rank")["row_key"].alias("winner"),
        F.sum("group_size").alias("group_size"),
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        "digest", "salts", "winner", "group_size", has_collision.alias("ambiguous")
    )


def _salted_join_groups(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows to groups on digest and salt. Never broadcast: Spark's size estimate ignores per-salt replication."""
    num_salts = coalesce("salts", lit(1))
    salted_rows = digests.select(
        "row_key", "digest", pmod(xxhash64("row_key"), num_salts).alias("salt")
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_groups.hint("merge"), ["digest", "salt"])


def _resolve_hash_collisions(
    assignments: DataFrame, normalized: DataFrame
) -> DataFrame:
    """Resolve digest collisions by assigning each row to the group whose ``winner`` has the same content."""
    contents = normalized.select("row_key", "content").distinct()
    resolved = (
        assignments.filter("ambiguous")
        .join(contents, "row_key")
        .join(contents.toDF("winner", "content"), ["winner", "content"], "left_semi")
    )
    return assignments.filter(~col("ambiguous")).unionByName(resolved.drop("content"))
