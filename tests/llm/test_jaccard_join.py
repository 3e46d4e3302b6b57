"""Tests for the Jaccard join, checked against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from crashlake.llm import duckdb_sql, jobs
from crashlake.llm import jaccard_join as join_module
from crashlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import assert_matches_corpus_sql, changed, documents, random_text
from tests.support.compare import collect_sorted


def brute_force(rows, percent, width):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}
    components, edges = {doc_id: doc_id for doc_id in shingles}, []
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            edges.append(
                (
                    a,
                    b,
                    len(shingles[a] & shingles[b]),
                    len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
                )
            )
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return (
        sorted(
            (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
        ),
        edges,
    )


def make_near_duplicate_corpus():
    """Build clusters of edited excerpts near the threshold, a long overlap chain, and mostly boilerplate texts."""
    rng, texts = random.Random(5), []
    for cluster in range(6):
        words = random_text(cluster, 70).split()
        for member in range(30):
            excerpt = " ".join(words[rng.randrange(10) : 70 - rng.randrange(10)])
            texts.append(
                changed(
                    excerpt,
                    *rng.sample(range(60), rng.randrange(3)),
                    mark=f"m{member % 4}x",
                )
            )
    chain_words = random_text(50, 300).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 5)]
    texts += [
        f"{random_text(60, 30)} {random_text(100 + i, rng.randrange(2, 12))}"
        for i in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("percent", "width", "hot_documents"), [(80, 5, 20_000), (80, 5, 6), (55, 3, 25)]
)
def test_components_and_pairs_match_brute_force(
    large_scale, percent, width, hot_documents
):
    rows = make_near_duplicate_corpus()
    result = jaccard_join(
        documents(large_scale, rows), percent / 100, width, hot_documents
    )
    components, edges = brute_force(rows, percent, width)
    assert collect_sorted(result.components().drop("row_key")) == components
    representatives = {row.representative for row in result.membership().collect()}
    assert collect_sorted(result.pairs()) == [
        edge for edge in edges if representatives.issuperset(edge[:2])
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(1, 60_000)
    short_text = random_text(2, 9)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two\tWORDS"),
            (5, "two words"),
            (6, "words two"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, short_text),
            (10, short_text.rpartition(" ")[0]),
            (11, long_text),
            *[(12, changed(long_text, 59_999))] * 2,
        ],
        *[
            (13, f"{long_text[:200_000]} {random_text(3, 30_000)}"),
            (None, "two words"),
            (14, "two words"),
            (14, "other words"),
        ],
    ]
    docs_df = documents(spark, rows)
    components_df = jaccard_join(docs_df).components()
    assert collect_sorted(
        components_df.filter("doc_id IS NULL OR doc_id != 13").drop("row_key")
    ) == [
        *[
            (None, 1, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[
            (9, 5, 9),
            (10, 4, 9),
            (11, 59_996, 11),
            (12, 59_996, 11),
            (12, 59_996, 11),
            (14, 1, 14),
            (14, 1, 14),
        ],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted(deduped_df.select("doc_id"))] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        13,
        14,
        14,
    ]


def test_texts_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original = random_text(7, 400)
    rows = [
        (i, changed(original, *rng.sample(range(400), 7), mark=f"m{i}x"))
        for i in range(200)
    ]
    original_links = join_module._links
    pair_counts = []

    def spy_on_links(candidates_df, profiles, similar):
        pair_counts.append(
            candidates_df.select("node", "other.node").distinct().count()
        )
        return original_links(candidates_df, profiles, similar)

    monkeypatch.setattr(join_module, "_links", spy_on_links)
    components_df = jaccard_join(documents(spark, rows)).components()
    assert collect_sorted(components_df.drop("row_key")) == brute_force(rows, 80, 5)[0]
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize(("silent_copies", "profiles"), [(100, 0), (4, 3)])
def test_groups_any_number_of_exact_duplicates_without_counting_overlaps(
    spark, monkeypatch, silent_copies, profiles
):
    monkeypatch.setattr(join_module, "MAX_SILENT_COPIES", silent_copies)
    rows = [(i, random_text(i % 5, 40 + 10 * (i % 5))) for i in range(15)]
    result = jaccard_join(documents(spark, rows))
    assert result.profiles.count() == profiles
    assert (
        collect_sorted(result.components().drop("row_key"))
        == brute_force(rows, 80, 5)[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).components().isEmpty()


def test_job_matches_reference_sql(spark, small_sample):
    result_df = jobs.near_duplicate_groups(spark, small_sample)
    assert_matches_corpus_sql(result_df, duckdb_sql.NEAR_DUPLICATE_GROUPS, small_sample)
