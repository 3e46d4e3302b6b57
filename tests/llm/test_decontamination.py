"""Tests for benchmark decontamination, checked against a brute-force comparison of all windows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from crashlake.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
    drop_contaminated,
)
from crashlake.session import create_small_dataframe
from tests.llm.corpus import changed, documents, random_text
from tests.support.compare import collect_sorted
from tests.support.plans import get_physical_plan


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def brute_force(docs, items):
    for doc_id, text in docs:
        for item_id, item in items:
            doc_words, item_words = text.split(), item.split()
            windows = [
                (
                    start,
                    sum(
                        map(
                            str.__ne__,
                            doc_words[start : start + 13],
                            item_words[item_start : item_start + 13],
                        )
                    ),
                )
                for start in range(len(doc_words) - 12)
                for item_start in range(len(item_words) - 12)
            ]
            if matches := [window for window in windows if window[1] <= 2]:
                yield doc_id, item_id, matches[0][0], matches[-1][0] + 13, min(
                    distance for _, distance in matches
                )


def test_overlaps_match_brute_force(large_scale):
    rng = random.Random(3)
    docs, items = (
        [(i, " ".join(rng.choices("abc", k=rng.randint(13, 40)))) for i in range(count)]
        for count in (80, 12)
    )
    overlaps_df = find_benchmark_overlaps(
        documents(large_scale, docs), benchmark(large_scale, items)
    )
    assert (
        collect_sorted(overlaps_df.drop("row_key"))
        == sorted(brute_force(docs, items))
        != []
    )
    assert not any(
        operator in get_physical_plan(overlaps_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_flags_two_substitutions_at_any_position_but_not_three(spark):
    item = random_text(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (i, f"{random_text(2, 5)} {changed(item, *positions)} {random_text(3, 5)}")
        for i, positions in enumerate(edits)
    ]
    flagged_df = flag_contaminated(
        documents(spark, docs), benchmark(spark, [(7, item)])
    )
    assert collect_sorted(flagged_df.select("doc_id", "contaminated")) == list(
        enumerate(len(positions) == 2 for positions in edits)
    )


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    item = random_text(1, 30)
    short_item = random_text(2, 10)
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, short_item),
            (None, "What is it?"),
            (5, None),
            (6, ""),
        ],
    )
    docs_df = documents(
        spark,
        [
            *[
                (1, None),
                (2, ""),
                (3, "WHAT is\nit"),
                (4, "So what is it for?"),
                (5, f"{random_text(3, 80_000)} {item}"),
            ],
            *[
                (6, changed(short_item, 4)),
                (6, changed(short_item, 4)),
                (7, changed(short_item, 0, 9)),
                (None, item.replace(" ", ", ")),
            ],
        ],
    )
    clean = (False, 0, None, None, None, None)
    assert collect_sorted(flag_contaminated(docs_df, items_df)) == [
        *[
            (None, True, 2, 1, 0, 30, 0),
            (1, *clean),
            (2, *clean),
            (3, True, 1, None, 0, 3, 0),
            (4, *clean),
        ],
        *[
            (5, True, 2, 1, 80_000, 80_030, 0),
            (6, True, 1, 3, 0, 10, 1),
            (6, True, 1, 3, 0, 10, 1),
            (7, *clean),
        ],
    ]
    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted(decontaminated_df.select("doc_id")) == [
        (1,),
        (2,),
        (4,),
        (7,),
    ]


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, random_text(1, 20))])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))
