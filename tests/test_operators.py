"""Tests for the column, type conversion, aggregation, limit and versioning operators."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from crashlake.operators import aggregates
from crashlake.operators.columns import (
    SchemaError,
    drop_columns,
    select_columns,
    rename,
    require_distinct_names,
)
from crashlake.operators.conversion import (
    INTEGER,
    LENIENT_NUMBER,
    NUMBER,
    convert_or_fail,
    fill_nulls,
)
from crashlake.operators.limits import first_rows, uniform_sample
from crashlake.operators.versions import split_by_time
from crashlake.session import create_small_dataframe
from tests.support.compare import sort_rows, collect_sorted


def test_drop_columns_raises_on_missing_column_only_when_strict(spark):
    df = create_small_dataframe(spark, [], "a string, `b.c` string")
    assert drop_columns(df, ["a", "gone"], must_exist=False).columns == ["b.c"]
    assert select_columns(df, ["b.c", "a"]).columns == ["b.c", "a"]
    with pytest.raises(SchemaError, match="gone"):
        drop_columns(df, ["a", "gone"], must_exist=True)


def test_column_name_collision_check_is_case_insensitive(spark):
    df = create_small_dataframe(spark, [], "a string, b string")
    with pytest.raises(SchemaError, match="collide: b"):
        rename(df, {"a": "B"})
    with pytest.raises(SchemaError, match="collide: a"):
        require_distinct_names(df, df.select("a"))


def test_fill_nulls_preserves_empty_strings_and_casts_numeric_defaults_to_string(spark):
    df = create_small_dataframe(
        spark, [(None, None), ("", "")], "name string, total string"
    )
    assert collect_sorted(fill_nulls(df, {"name": "Unknown", "total": 0})) == [
        ("", ""),
        ("Unknown", "0"),
    ]


def test_conversion_casts_only_mapped_columns(spark):
    rows = [(" 7", "NaN", "n/a", "07"), ("8", "1.5", "2e3", None)]
    df = create_small_dataframe(
        spark, rows, "hour string, age string, year string, weekday string"
    )
    converted_df = convert_or_fail(
        df, {"hour": INTEGER, "age": NUMBER, "year": LENIENT_NUMBER}
    )
    assert collect_sorted(converted_df) == [
        (7, None, None, "07"),
        (8, 1.5, 2000.0, None),
    ]


@pytest.mark.parametrize(
    ("value_type", "text"),
    [(INTEGER, None), (INTEGER, "30.0"), (NUMBER, "abc"), (NUMBER, "")],
)
def test_strict_conversion_raises_on_invalid_value(spark, value_type, text):
    with pytest.raises(PySparkException, match=f"age is no {value_type.name}"):
        convert_or_fail(
            create_small_dataframe(spark, [(text,)], "age string"), {"age": value_type}
        ).collect()


def test_sum_by_skips_null_keys_and_defaults_to_zero(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("b", None), (None, 5)], "key string, value long"
    )
    assert collect_sorted(aggregates.sum_by(df, ["key"], col("value"), "total")) == [
        ("a", 3),
        ("b", 0),
    ]


def test_share_is_null_when_grand_total_is_zero(spark):
    totals_df = create_small_dataframe(
        spark, [("a", 2), ("b", -2)], "key string, total long"
    )
    assert [
        row.share for row in aggregates.with_share(totals_df, "total").collect()
    ] == [None, None]


def test_results_are_sorted_and_ties_share_a_rank(spark):
    counts_df = create_small_dataframe(
        spark, [("😀", 2), ("b", 5), ("～", 2), ("B", 1)], "key string, n long"
    )
    by_count = aggregates.rank_by_count(counts_df, "key", "n").collect()
    assert [(row.key, row.count_rank) for row in by_count] == [
        ("b", 1),
        ("～", 2),
        ("😀", 2),
        ("B", 4),
    ]
    by_key = aggregates.in_key_order(counts_df, "key").collect()
    assert [(row.key, row.sort_order) for row in by_key] == [
        ("B", 1),
        ("b", 2),
        ("～", 3),
        ("😀", 4),
    ]


def test_pivot_creates_one_parquet_compatible_column_per_value(spark, tmp_path):
    counts_df = create_small_dataframe(
        spark,
        [("y", "mon", 1), ("x", "MON", 2), ("x", "a.b", 3)],
        "row string, day string, n long",
    )
    pivoted_df = aggregates.pivot_matrix(counts_df, "row", "day", "n")
    assert pivoted_df.columns == ["row", "day1_MON", "day_a.b", "day3_mon"]
    assert [tuple(row) for row in pivoted_df.collect()] == [
        ("x", 2, 3, 0),
        ("y", 0, 0, 1),
    ]
    pivoted_df.write.parquet(str(tmp_path / "matrix"))


@pytest.fixture(scope="module")
def unsorted(spark, tmp_path_factory):
    """Return an unsorted DataFrame and its sorted keys.

    There are more keys than `first_rows` samples in one pass. About a third are identical and some are null.
    """
    rng = random.Random(1)
    keys = [
        rng.choice((f"{rng.random():.6f}", f"{rng.random():.6f}", "0.5"))
        for _ in range(40_000)
    ]
    keys += [None] * 50
    path = str(tmp_path_factory.mktemp("unsorted") / "rows")
    create_small_dataframe(
        spark, zip(keys, range(len(keys)), strict=True), "key string, row int"
    ).write.parquet(path)
    return spark.read.parquet(path), sort_rows((key,) for key in keys)


@pytest.mark.parametrize("count", [0, 1, 51, 5_000, 20_000, 40_049, 40_050, 99_999])
def test_first_rows_matches_full_sort_and_limit(unsorted, count):
    df, sorted_keys = unsorted
    selected_rows = first_rows(df, ["key"], count).collect()
    assert sort_rows((row.key,) for row in selected_rows) == sorted_keys[:count]
    assert len({row.row for row in selected_rows}) == len(selected_rows)


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    weights = [
        ("heavy", 250_000),
        (None, 100_000),
        *((f"rare {i}", 50) for i in range(1000)),
    ]
    df = create_small_dataframe(spark, weights, "kind string, weight long")
    sample_df, total_weight = uniform_sample(df, "weight", 10_000, seed=1)
    sample_counts = Counter(row.kind for row in sample_df.collect())
    assert (total_weight, sample_counts.total()) == (400_000, 10_000)
    assert sample_counts["heavy"] == pytest.approx(6250, abs=200)
    assert sample_counts[None] == pytest.approx(2500, abs=200)

    half_weight_df = df.withColumn("weight", expr("weight div 2"))
    assert collect_sorted(
        uniform_sample(
            half_weight_df.union(half_weight_df).repartition(5),
            "weight",
            10_000,
            seed=1,
        )[0]
    ) == collect_sorted(sample_df)
    assert collect_sorted(
        uniform_sample(df, "weight", 10_000, seed=2)[0]
    ) != collect_sorted(sample_df)


def test_sample_returns_all_rows_when_size_exceeds_population(spark):
    sample_df, _ = uniform_sample(
        create_small_dataframe(
            spark, [("a", 2), (None, 1)], "kind string, weight long"
        ),
        "weight",
        5,
        1,
    )
    assert collect_sorted(sample_df) == [(None,), ("a",), ("a",)]


@pytest.mark.parametrize(
    "micros", [[0], [0, 1], [0, 5, 10, 10], [3, 86_400_000_001, 7]]
)
def test_split_by_time_assigns_each_row_to_one_batch_in_order(spark, micros):
    timestamps = [
        (datetime(2024, 1, 1) + timedelta(microseconds=offset),) for offset in micros
    ]
    batches = split_by_time(
        create_small_dataframe(spark, timestamps, "at timestamp_ntz"), "at", 3
    )
    assert len(batches) == 3
    assert [
        row for batch_df in batches.values() for row in collect_sorted(batch_df)
    ] == sorted(timestamps)
