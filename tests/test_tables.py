"""Tests for table replace, append, merge and rewrite operations, including interrupted writes."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from crashlake.session import (
    materialize,
    materialized,
    run_concurrently,
    get_shared_folder,
    create_small_dataframe,
)
from crashlake.sources import folders, tables
from crashlake.sources.tables import IncompleteTableError, Table, read_parquet
from tests.support.compare import collect_sorted
from tests.support.stops import (
    SimulatedProcessFailure,
    stop_after_write,
    stop_during_write,
)

JOB_FAILURE = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ("key",))


def pairs(table, *rows):
    return create_small_dataframe(table.spark, rows, "key string, value int")


def failing_midway(rows):
    """Append a row that raises an error, so a task fails after the write has started."""
    error_df = rows.sparkSession.range(1).select(
        raise_error(lit("stopped")).cast("string").alias("key")
    )
    return rows.unionByName(error_df, allowMissingColumns=True).coalesce(1)


def test_replace_overwrites_all_existing_rows(table):
    table.replace(pairs(table, ("a", 1)))
    table.append(pairs(table, ("b", 2)), "more")
    assert (
        collect_sorted(table.replace(pairs(table, ("c", 3))))
        == collect_sorted(table.read())
        == [("c", 3)]
    )


def test_partially_written_table_is_treated_as_incomplete(table):
    with pytest.raises(JOB_FAILURE):
        table.replace(failing_midway(pairs(table)))
    assert not table.exists()
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError):
        table.append(pairs(table, ("b", 2)), "more")

    assert collect_sorted(table.create_if_absent(lambda: pairs(table, ("c", 3)))) == [
        ("c", 3)
    ]
    assert collect_sorted(
        table.create_if_absent(lambda: pytest.fail("built again"))
    ) == [("c", 3)]


def test_append_keeps_duplicate_rows_but_is_idempotent_per_batch(table):
    for batch in ("1", "11", "1"):
        table.append(pairs(table, ("a", 1)), batch)
    table.append(pairs(table, ("b", 2)).withColumnRenamed("value", "new.key"), "2")
    assert collect_sorted(read_parquet(table.spark, table.path)) == [
        ("a", 1, None),
        ("a", 1, None),
        ("b", None, 2),
    ]


def test_append_rejects_path_traversal_in_batch_name(table):
    with pytest.raises(ValueError, match="batch name"):
        table.append(pairs(table), "../elsewhere")


def test_merge_replaces_all_existing_rows_for_key(table):
    table.replace(
        pairs(table, ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4), ("kept", 5))
    )
    base_files = sorted(Path(table.path).glob("*.parquet"))
    table.merge(
        pairs(table, ("a", 10), (None, 40), ("d", 50)),
        removed=pairs(table, ("a", 0), ("b", 0), ("c", 0)),
    )
    table.merge(pairs(table, ("b", 20), ("b", 21), ("d", 51)))
    table.append(pairs(table, ("d", 52)), "later")

    expected = [
        (None, 40),
        ("a", 10),
        ("b", 20),
        ("b", 21),
        ("d", 51),
        ("d", 52),
        ("kept", 5),
    ]
    assert collect_sorted(table.read()) == expected
    assert sorted(Path(table.path).glob("*.parquet")) == base_files
    with pytest.raises(ValueError, match="without one"):
        Table(table.spark, table.path).read()

    table.rewrite()
    assert collect_sorted(table.spark.read.parquet(table.path)) == expected


def test_failed_merge_leaves_table_unchanged(table):
    table.replace(pairs(table, ("a", 1)))
    with pytest.raises(JOB_FAILURE):
        table.merge(failing_midway(pairs(table, ("a", 2))))
    assert collect_sorted(table.read()) == [("a", 1)]
    table.merge(pairs(table, ("a", 3)))
    assert collect_sorted(table.read()) == [("a", 3)]


def test_replayed_batch_is_not_evaluated_and_preserves_later_merges(table):
    table.append(pairs(table, ("a", 1)), "old")
    table.merge(pairs(table, ("b", 2)))
    table.append(failing_midway(pairs(table)), "old")
    table.merge(pairs(table, ("c", 3)))
    table.rewrite()
    table.append(pairs(table, ("a", 1)), "old")
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_appended_rows_are_plain_parquet_after_failure_and_retry(table):
    table.append(pairs(table, ("a", 1)), "1")
    with pytest.raises(JOB_FAILURE):
        table.append(failing_midway(pairs(table, ("b", 2))), "2")
    assert collect_sorted(table.read()) == [("a", 1)]
    with stop_after_write(table.path), pytest.raises(SimulatedProcessFailure):
        table.append(pairs(table, ("b", 2)), "2")
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]

    table.append(pairs(table, ("b", 2)), "2")
    assert table.is_plain()
    assert collect_sorted(table.spark.read.parquet(table.path)) == [("a", 1), ("b", 2)]


def test_merges_are_compacted_automatically(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 3)
    pending_change_counts = []
    for i in range(6):
        table.merge(pairs(table, ("a", i), (f"only {i % 2}", i)))
        pending_change_counts.append(len(table.changes()))
    assert pending_change_counts == [1, 2, 0, 1, 2, 0]
    assert collect_sorted(table.spark.read.parquet(table.path)) == [
        ("a", 5),
        ("only 0", 4),
        ("only 1", 5),
    ]


def test_replace_is_atomic_on_failure(table, tmp_path):
    table.replace(pairs(table, ("old", 1)))
    with pytest.raises(JOB_FAILURE):
        table.replace(failing_midway(pairs(table, ("new", 2))))
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.spark.read.parquet(table.path))
        == [("old", 1)]
    )
    assert list(tmp_path.glob("table.*")) == []

    with stop_during_write(table.path), pytest.raises(JOB_FAILURE):
        table.replace(pairs(table, ("new", 2)))
    assert collect_sorted(table.read()) == [("new", 2)]
    table.append(pairs(table, ("more", 3)), "more")
    assert collect_sorted(table.spark.read.parquet(table.path)) == [
        ("more", 3),
        ("new", 2),
    ]


def test_replace_interrupted_between_file_moves_keeps_all_new_rows(table, monkeypatch):
    table.replace(table.spark.range(-5, 0))
    new_df = table.spark.range(40, numPartitions=4)
    original_move = folders.move
    moved_paths = []

    def fail_after_first_move(spark, path, target):
        if moved_paths:
            raise SimulatedProcessFailure(f"Stopped before moving {path}")
        moved_paths.append(path)
        original_move(spark, path, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedProcessFailure):
        patch.setattr(folders, "move", fail_after_first_move)
        table.replace(new_df)
    assert not Path(table.path, "_SUCCESS").exists()
    assert collect_sorted(table.read()) == collect_sorted(new_df)
    table.append(table.spark.range(40, 41), "more")
    assert collect_sorted(table.spark.read.parquet(table.path)) == collect_sorted(
        table.spark.range(41)
    )


def test_rewrite_keeps_backup_until_replacement_completes(table, tmp_path):
    table.replace(pairs(table, ("a", 1), ("a", 1)))
    table.rewrite()
    assert list(tmp_path.glob("table.backup*")) == []

    with pytest.raises(JOB_FAILURE):
        table.rewrite(failing_midway)
    (backup,) = tmp_path.glob("table.backup*")
    assert collect_sorted(table.rewrite(lambda rows: rows.distinct())) == [("a", 1)]
    assert list(tmp_path.glob("table.backup*")) == [backup]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3).coalesce(1)) as df:
        (file,) = df.inputFiles()
        assert df.count() == 3
    assert not folders.exists(spark, file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        Path(get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))).parent
        == tmp_path
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
