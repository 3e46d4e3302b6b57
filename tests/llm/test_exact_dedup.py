"""Tests for exact deduplication."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql.functions import length

from crashlake.llm import duckdb_sql, jobs
from crashlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import assert_matches_corpus_sql, documents, random_text
from tests.support.compare import collect_sorted
from tests.support.plans import get_physical_plan

LONG_TEXT = random_text(1, 100_000)
EDGE_CASE_ROWS = [
    (1, "ab"),
    (2, "a\x0b\r\nb"),
    (3, "a b"),
    (None, "a\t\x0c b"),
    (4, "A b"),
    (5, "a b"),
    (6, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
    (9, LONG_TEXT + "x"),
    (10, LONG_TEXT + "y"),
]
EXPECTED_DEDUP_RESULTS = [
    (None, 2, 4, False),
    (1, 2, 4, False),
    (2, 2, 4, True),
    (3, 2, 4, False),
    (4, 4, 1, True),
    (5, 5, 1, True),
    (6, 6, 2, True),
    (7, 6, 2, False),
    (8, 8, 2, True),
    (8, 8, 2, True),
    (9, 9, 1, True),
    (10, 10, 1, True),
]


def collect_dedup_results(result_df):
    return collect_sorted(result_df.select("doc_id", "keep_id", "group_size", "kept"))


def test_finds_duplicates_in_edge_case_rows(spark):
    result_df = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), rows_per_salt=2)
    assert collect_dedup_results(result_df) == EXPECTED_DEDUP_RESULTS
    assert result_df.filter("doc_id = 2").first().digest == sha256(b"ab").hexdigest()


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    for rows_per_salt in (2, 100):
        assert (
            collect_dedup_results(
                find_exact_duplicates(
                    docs_df, rows_per_salt, lambda text: length(text) % 2
                )
            )
            == EXPECTED_DEDUP_RESULTS
        )


def test_skewed_group_is_merged_across_salts(large_scale):
    rows = [
        (i, "hot" + " " * (i % 7) if i % 3 == 0 else f"text {i}") for i in range(3000)
    ]
    result_df = find_exact_duplicates(
        documents(large_scale, rows).repartition(8, "doc_id")
    )
    assert collect_sorted(
        result_df.filter("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(6, 1000, 1000)]


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "row_key")) == [
        (doc_id, "mine") for doc_id in (2, 4, 5, 6, 8, 9, 10)
    ]


def test_dropping_few_duplicates_avoids_shuffle_unless_a_retained_row_repeats(spark):
    rows = [(1, "a b"), (2, "ab"), (2, "ab"), (None, "c")]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert collect_sorted(deduped_df.select("doc_id")) == [(None,), (1,)]
    assert collect_sorted(
        drop_exact_duplicates(documents(spark, rows * 2))
    ) == collect_sorted(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_sample):
    result_df = jobs.exact_duplicate_groups(spark, small_sample)
    assert_matches_corpus_sql(
        result_df, duckdb_sql.EXACT_DUPLICATE_GROUPS, small_sample
    )
