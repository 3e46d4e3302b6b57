"""Spark session setup, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlake.sources.folders import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join when every build-side partition fits in memory, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the sort before writes with only a few output partitions, such as clean and rejected rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Many jobs share scan and cleaning logic, so a larger codegen cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for crashlake jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("crashlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crashlake-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed once and survive executor loss.

    Uses Parquet instead of a plain checkpoint so that downstream steps get column pruning and accurate sizes for
    join planning. The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if
    there is none.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return _stored(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote in this context. Required for each streaming micro-batch."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files when the context exits. Intended for long-running applications."""
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _stored(rows, folder)
    finally:
        folder.remove()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(job, item) for item in items)),
            strict=True,
        )
    )


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/scratch")


def _stored(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
