"""End-to-end batch pipeline, from the portal or raw tables to the wide table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crashlake.datasets import DATASETS, Dataset, DatasetFrames, read_all_raw, read_feed
from crashlake.functions.times import Period
from crashlake.lake import Lake
from crashlake.operators.columns import select_columns, union_with_label
from crashlake.plans.clean import write_clean_tables
from crashlake.plans.extract import STANDARD_PERIOD, read_downloaded_records, extract
from crashlake.plans.merge import WIDE_COLUMNS, load_wide_table, wide_rows
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import map_concurrently
from crashlake.sources import folders
from crashlake.sources.portal import Portal, RecordedPortal

log = logging.getLogger(__name__)


def full_load(
    portal: Portal, period: Period, lake: Lake, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Download, land, clean and merge the data for a period, and return the stored wide table.

    Every stage overwrites its output, so the load is idempotent.
    """
    log.info("Loading %s to %s into %s", period.start, period.end, lake.root)
    download_result = extract(portal, lake, period)

    def land_dataset(dataset: Dataset) -> DataFrame:
        table = lake.raw(dataset)
        chunks = read_downloaded_records(download_result, lake, dataset)
        first_chunk_df = table.replace(next(chunks))
        chunk_index = 0
        for chunk_index, chunk_df in enumerate(chunks, start=1):
            table.append(chunk_df, f"shelf-{chunk_index}")
        return table.read() if chunk_index else first_chunk_df

    return load_wide_table(
        map_concurrently(lake.spark, land_dataset, DATASETS), lake, rules
    )


def append_load(
    raw_dfs: DatasetFrames,
    lake: Lake,
    run: str,
    rules: Rules = STANDARD_RULES,
    keep_wide_table: bool = False,
    merged: Callable[[DatasetFrames], DataFrame] = wide_rows,
) -> None:
    """Append records to the raw zone, then rebuild the clean and wide tables from all raw data.

    Reusing a ``run`` name resumes that run: completed stages are skipped, an incomplete stage restarts, and
    no raw row is appended twice. With ``keep_wide_table``, the wide table is built only if no complete one
    exists. ``merged`` builds the wide table in a single query plan, so there are no staging tables to drop.
    """
    spark = lake.spark

    def land() -> None:
        map_concurrently(
            spark,
            lambda dataset: lake.raw(dataset).append(raw_dfs[dataset], run),
            raw_dfs,
        )

    def clean() -> None:
        write_clean_tables(
            map_concurrently(spark, lambda dataset: lake.raw(dataset).read(), DATASETS),
            lake,
            rules,
        )

    def merge() -> None:
        if not (keep_wide_table and lake.wide.exists()):
            lake.wide.replace(merged(lake.read_clean()))

    for stage in (land, clean, merge):
        _run_once(stage, lake, run)


def generate_run_name() -> str:
    """Return a default run name based on the current UTC timestamp."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _run_once(stage: Callable[[], None], lake: Lake, run: str) -> None:
    marker_path = lake.folder("runs", run, f"{stage.__name__}.done")
    if folders.exists(lake.spark, marker_path):
        log.info("Run %s: %s is done already", run, stage.__name__)
        return
    log.info("Run %s: %s", run, stage.__name__)
    stage()
    folders.touch(lake.spark, marker_path)


def table_sizes(lake: Lake) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each raw, clean and wide table."""
    tables = {f"raw_{dataset.name}": lake.raw(dataset) for dataset in DATASETS}
    tables |= {f"clean_{dataset.name}": lake.clean(dataset) for dataset in DATASETS}
    tables["wide"] = lake.wide
    row_count_dfs = map_concurrently(
        lake.spark,
        lambda name: tables[name].read().agg(count("*").alias("row_count")),
        tables,
    )
    return union_with_label("table_name", row_count_dfs)


def etl_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STANDARD_PERIOD,
) -> DataFrame:
    """Run a full load from the recorded portal responses and return the wide table."""
    portal = RecordedPortal(read_feed(spark, data_dir))
    return select_columns(
        full_load(portal, period, Lake.at(spark, output)), WIDE_COLUMNS
    )


def etl_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Append raw data to a lake, rebuild its clean and wide tables, and return each table's row count.

    Pass the name of an interrupted ``run`` to resume it. The name defaults to the current timestamp.
    """
    lake = Lake.at(spark, output)
    append_load(read_all_raw(spark, data_dir), lake, run or generate_run_name(), rules)
    return table_sizes(lake)


def etl_rerun_append(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Demonstrate the effect of repeatedly appending the same records without rebuilding the wide table.

    Starts from a new, empty lake and returns each table's row count after every run: the raw and clean tables
    grow, while the wide table becomes stale.
    """
    lake = Lake.at(spark)
    raw_dfs = read_all_raw(spark, data_dir)
    size_report = lake.report("table_sizes")
    for run_no in range(1, runs + 1):
        run = f"load-{run_no}"
        append_load(raw_dfs, lake, run, keep_wide_table=True)
        size_report.append(
            table_sizes(lake).select(lit(run_no).alias("run_no"), "*"), run
        )
    return size_report.read()
