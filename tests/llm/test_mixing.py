"""Tests for weighted source mixing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from crashlake.llm import jobs
from crashlake.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    mix_sources,
    multivariate_hypergeometric,
    permute_indices,
    compute_shard_allocation,
)
from tests.llm.corpus import documents
from tests.support.compare import collect_sorted

SMALL_BLOCKS = MixSettings(block_words=16, blocks_per_shard=8)


def make_numbered_text(doc_id, num_words):
    return " ".join(f"{doc_id}:{position}" for position in range(num_words))


def test_excess_from_capped_source_is_redistributed():
    assert compute_capped_targets([10, 100, 890], [3, 2, 1], MixSettings()) == [
        30,
        300,
        670,
    ]
    assert compute_capped_targets([0, 50, 50], [1, 0, 2], MixSettings(budget=4)) == [
        0,
        0,
        150,
    ]


def test_draws_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(1)
    population = np.array([10, 30, 60, 0])
    draws = np.array(
        [multivariate_hypergeometric(rng, population, 40) for _ in range(5000)]
    )
    assert (draws.sum(axis=1) == 40).all()
    assert draws.mean(axis=0) == pytest.approx(0.4 * population, abs=0.1)
    assert draws.var(axis=0) == pytest.approx(
        40 * population / 100 * (1 - population / 100) * 60 / 99, rel=0.08
    )


def test_shards_partition_large_quotas_without_gaps_or_overlaps():
    quotas = np.array([7, 0, 10**13, 12345])
    allocated = np.zeros(4, np.int64)
    for shard in range(13):
        offsets, counts = compute_shard_allocation(quotas, 13, shard, seed=4)
        assert (offsets == allocated).all()
        assert abs(counts.sum() - quotas.sum() / 13) < 2
        allocated += counts
    assert (allocated == quotas).all()


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_keyed_permutation_includes_every_block_once(count):
    order = permute_indices(
        np.arange(count), np.full(count, count), np.full(count, 99, np.uint64)
    )
    assert sorted(order) == list(range(count))


def test_mix_meets_targets_and_samples_each_source_evenly(large_scale):
    sizes = {"big": [2000, *range(1, 41)], "small": [30, 7], None: [300, 243]}
    rows = [
        (1000 * i + j, source, num_words)
        for i, source in enumerate(sizes)
        for j, num_words in enumerate(sizes[source])
    ]
    docs_df = documents(
        large_scale,
        [
            (i, make_numbered_text(i, num_words), source)
            for i, source, num_words in rows
        ],
        "source",
    )
    mix = mix_sources(docs_df, jobs.rotating_weights, SMALL_BLOCKS)
    chunks = mix.texts().collect()

    for source, target in {"big": 1660, "small": 111, None: 1629}.items():
        word_counts = Counter(
            word
            for chunk in chunks
            if chunk.source == source
            for word in chunk.text.split()
        )
        assert word_counts.total() == target
        assert set(word_counts.values()) == {-(-target // sum(sizes[source]))}
    assert all(
        chunk.text.startswith(f"{chunk.doc_id}:{chunk.first_word}") for chunk in chunks
    )
    assert len({(chunk["_shard"], chunk["_position"]) for chunk in chunks}) == len(
        chunks
    )
    assert {chunk.shard for chunk in chunks} == {"mine"}

    sampled_counts = Counter(
        int(word.partition(":")[0]) for chunk in chunks for word in chunk.text.split()
    )
    usage = collect_sorted(mix.usage().select("doc_id", "size", "taken"))
    assert usage == [
        (doc_id, num_words, sampled_counts[doc_id]) for doc_id, _, num_words in rows
    ]
    repartitioned_mix = mix_sources(
        docs_df.repartition(5), jobs.rotating_weights, SMALL_BLOCKS
    )
    assert (
        collect_sorted(repartitioned_mix.usage().select("doc_id", "size", "taken"))
        == usage
    )


def test_edge_case_rows_get_expected_allocations(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x\ty", "b"),
        (3, "x\ty", "b"),
        (None, make_numbered_text(0, 99_996), None),
    ]
    mix = mix_sources(documents(spark, rows, "source"), jobs.rotating_weights)
    assert collect_sorted(mix.usage()) == [
        (None, 99_996, 99_996, 99_988.0, 99_988, None),
        (1, 0, 0, 0.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "a"),
        (3, 2, 4, 12.0, 6, "b"),
        (3, 2, 4, 12.0, 6, "b"),
    ]
    assert (
        collect_sorted(mix.texts().filter("source = 'b'").select("text"))
        == [("x\ty",)] * 6
    )


def test_empty_input_returns_no_rows(spark):
    mix = mix_sources(documents(spark, [], "source"), {"a": 1})
    assert mix.usage().isEmpty()
    assert mix.texts().isEmpty()
