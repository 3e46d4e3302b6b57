"""Tests that operators return correct results with balanced partitions when one key holds a third of the rows."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from crashlake.operators import components
from crashlake.operators.sequences import Sequences
from crashlake.operators.skew import (
    ROWS_PER_SALT_BUCKET_SETTING,
    aggregate_for_join,
    estimate_hot_keys,
    salted_join,
)
from crashlake.plans.merge import join_people_crash_vehicle
from crashlake.session import materialize, create_small_dataframe
from tests.support.compare import sort_rows, collect_sorted
from tests.support.plans import largest_partition_share, get_physical_plan
from tests.support.tables import crash, person, vehicle, write_tables


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "24",
        ROWS_PER_SALT_BUCKET_SETTING: "100",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(session, num_rows=9000):
    """Build a DataFrame in which a third of the keys are 0, a third are null and the rest are unique."""
    remainder = col("id") % 3
    return session.range(num_rows).withColumn(
        "key", when(remainder == 0, 0).when(remainder == 1, col("id"))
    )


def test_estimate_hot_keys_detects_frequent_keys_including_null(cluster):
    salt_buckets = estimate_hot_keys(make_skewed_df(cluster), "key")
    assert salt_buckets.keys() == {0, None}
    assert all(count == pytest.approx(30, abs=4) for count in salt_buckets.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(cluster, how):
    left_df = make_skewed_df(cluster)
    right_df = create_small_dataframe(
        cluster,
        [(None, -1), (0, -2), *((key, key) for key in range(7000))],
        "other long, value long",
    )
    unsalted_df = left_df.join(right_df, col("key") == col("other"), how)
    salted_df = salted_join(left_df, right_df, "key", how, other_key="other")
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted(salted_df) == collect_sorted(unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.45
    assert largest_partition_share(salted_df) < 0.2


def test_salted_left_join_splits_hot_key_on_right_side(cluster):
    left_df = cluster.range(-5, 50).toDF("wanted")
    right_df = make_skewed_df(cluster)
    unsalted_df = left_df.join(right_df, col("wanted") == col("key"), "left")
    salted_df = salted_join(
        left_df,
        right_df,
        "wanted",
        "left",
        "key",
        other_slices=estimate_hot_keys(right_df, "key"),
    )
    assert collect_sorted(salted_df) == collect_sorted(unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.9
    assert largest_partition_share(salted_df) < 0.25


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [(None, None), (1, "a"), (1, "a"), (1, "b"), (1, "b"), (2, None), (3, "c")],
        ),
        ("inner", [(1, "a"), (1, "a"), (1, "b"), (1, "b"), (3, "c")]),
        ("left_semi", [(1,), (1,), (3,)]),
    ],
)
def test_false_positive_hot_keys_on_both_sides_do_not_change_result(
    cluster, how, expected
):
    left_df = create_small_dataframe(
        cluster, [(None,), (1,), (1,), (2,), (3,)], "key long"
    )
    right_df = create_small_dataframe(
        cluster, [(None, "n"), (1, "a"), (1, "b"), (3, "c")], "key long, value string"
    )
    salt_buckets = {None: 5, 1: 7, 2: 3}
    assert (
        collect_sorted(
            salted_join(
                left_df,
                right_df,
                "key",
                how,
                slices=salt_buckets,
                other_slices=salt_buckets,
            )
        )
        == expected
    )


def test_wide_table_partitions_are_balanced_when_most_vehicles_share_placeholder_id(
    cluster, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        crashes=[crash(f"c{i}") for i in range(3000)],
        vehicles=[vehicle(str(i), f"c{i}", "0" if i else "7") for i in range(3000)],
        people=[
            person("in many", None, "-0.0"),
            person("in one", None, "7"),
            person("in none", None, "8"),
        ],
    )
    wide_df = join_people_crash_vehicle(cluster, data_dir)
    match_counts_df = wide_df.groupBy("person_id").agg(
        F.count("*"), count_distinct("crash_record_id_cv")
    )
    assert collect_sorted(match_counts_df) == [
        ("in many", 2999, 2999),
        ("in none", 1, 0),
        ("in one", 1, 1),
    ]
    assert largest_partition_share(wide_df) < 0.25


def test_salted_join_spreads_exact_duplicates_across_partitions(cluster):
    duplicates_df = cluster.range(9000, numPartitions=24).select(
        lit(0).cast("long").alias("key")
    )
    joined_df = salted_join(
        materialize(duplicates_df), cluster.range(3).toDF("key"), "key"
    )
    assert joined_df.count() == 9000
    assert largest_partition_share(joined_df) < 0.5


def test_aggregate_for_join_allows_aqe_skew_join(cluster):
    session = cluster.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = make_skewed_df(session, 60_000)
    joined_df = df.join(aggregate_for_join(df, ["key"], F.count("*")), "key")
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("condition", ["true", "id % 701 = 0 OR id < 20"])
def test_sequences_match_native_window_functions(cluster, condition):
    df = make_skewed_df(cluster, 3000).withColumns(
        {"key": coalesce("key", col("id") % 97), "tied": col("id") % 2}
    )
    sequences = Sequences(df, "key", ["tied", "id"])
    subset_df = df.filter(condition)
    value_col = col("id")
    window = Window.partitionBy("key").orderBy("tied", "id")

    def collect_expected(window_function):
        return collect_sorted(subset_df.withColumn("x", window_function.over(window)))

    assert collect_sorted(
        sequences.with_previous(subset_df, value_col, "x")
    ) == collect_expected(lag(value_col))
    assert collect_sorted(
        sequences.with_next(subset_df, value_col, "x")
    ) == collect_expected(lead(value_col))
    assert collect_sorted(sequences.with_position(subset_df, "x")) == collect_expected(
        row_number()
    )


def test_hot_key_sequence_is_spread_across_partitions(cluster):
    df = make_skewed_df(cluster).dropna()
    assert (
        largest_partition_share(
            Sequences(df, "key", ["id"]).with_position(df, "x").filter("x > 0")
        )
        < 0.2
    )


def reference_components(edges):
    neighbours = {}
    for a, b in edges:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    labels = {}
    for start in sorted(neighbours):
        if start not in labels:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - members
                )
            labels |= dict.fromkeys(members, (start, len(members)))
    return [(node, *label) for node, label in labels.items()]


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_connected_components_converges_quickly_on_chain_star_and_random_edges(
    spark, monkeypatch, edges_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(1)
    edges = [
        *pairwise(range(3000)),
        *((5000, spoke) for spoke in range(4000, 6000)),
        (9999, 9999),
        (1, 0),
    ]
    edges += [
        (rng.randrange(7000, 8000), rng.randrange(7000, 8000)) for _ in range(500)
    ]
    materialize_calls = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )

    labels_df = components.connected_components(
        create_small_dataframe(session, edges, "a long, b long")
    )
    assert collect_sorted(labels_df) == sort_rows(reference_components(edges))
    assert len(materialize_calls) < 45
