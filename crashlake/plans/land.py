"""Landing stage: write downloaded records unchanged to the raw zone, as Parquet with string columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from crashlake.datasets import (
    COPIES,
    DATASETS,
    LANDING_COLUMNS,
    STORAGE_COLUMNS,
    Dataset,
    union_by_dataset,
    read_feed,
    read_raw,
)
from crashlake.functions.columns import quoted
from crashlake.lake import Lake
from crashlake.operators.profile import profile_columns
from crashlake.operators.versions import split_by_time
from crashlake.plans.extract import download_folder
from crashlake.session import map_concurrently, run_concurrently
from crashlake.sources.json_files import DownloadFolder, FileScan, scan_files
from crashlake.sources.portal import is_http_ok

log = logging.getLogger(__name__)


def land_files(downloads: DownloadFolder, lake: Lake, batch_name: str) -> None:
    """Stage each dataset's downloaded files as Parquet and append them to the raw zone under ``batch_name``.

    Known columns missing from the files are filled with nulls, so a sparse batch does not break the cleaning
    stage. Invalid files are written in full to the ``<dataset>_files`` quarantine table.
    """

    def quarantine_files(
        invalid_df: DataFrame, dataset: Dataset, chunk_name: str
    ) -> None:
        quarantine_table = lake.quarantine(f"{dataset.name}_files")
        quarantine_table.append(invalid_df, chunk_name)
        if invalid_count := invalid_df.count():
            log.warning(
                "%d files of batch %s are not valid; see %s",
                invalid_count,
                batch_name,
                quarantine_table.path,
            )

    def land_chunk(scan: FileScan, dataset: Dataset, chunk_name: str) -> None:
        run_concurrently(
            lake.spark,
            lambda: lake.raw(dataset).append(
                lake.staging(dataset).replace(scan.records), chunk_name
            ),
            lambda: quarantine_files(scan.invalid, dataset, chunk_name),
        )

    def land_dataset(dataset: Dataset) -> None:
        for chunk_index, files in enumerate(downloads.shelves(dataset.name)):
            land_chunk(
                scan_files(files, dataset.columns),
                dataset,
                f"{batch_name}-{chunk_index}",
            )

    map_concurrently(lake.spark, land_dataset, DATASETS)


def compact_raw(lake: Lake, dataset: Dataset) -> DataFrame:
    """Rewrite a raw table without exact duplicates and return the stored result.

    The ``_copies`` column tracks how many times each row was ingested, accumulating across compactions.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        copy_count = coalesce(COPIES, lit(1)) if COPIES in df.columns else lit(1)
        data_columns = [
            quoted(name) for name in df.columns if name not in STORAGE_COLUMNS
        ]
        return df.groupBy(*data_columns).agg(F.sum(copy_count).alias(COPIES))

    return lake.raw(dataset).rewrite(deduplicate)


def land_raw_zone(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Write successful recorded responses to files and land them in batches, ordered by fetch time.

    Returns a profile of the raw zone: row, value and distinct counts for each dataset's populated columns.
    """
    lake = Lake.at(spark, output)
    downloads = download_folder(lake)
    responses_df = read_feed(spark, data_dir).filter(is_http_ok())
    for time_range, batch_df in split_by_time(
        responses_df, "fetched_at", batches
    ).items():
        # Include a content checksum in the batch name so only an identical batch is treated as a duplicate.
        (checksum,) = batch_df.agg(
            F.hex(bit_xor(xxhash64("response_id", "body")))
        ).first()
        downloads.write_responses(batch_df)
        land_files(downloads, lake, f"fetched-{time_range}-{checksum}")

    def profile_dataset(dataset: Dataset) -> DataFrame:
        profile_df = profile_columns(lake.raw(dataset).read().drop(*LANDING_COLUMNS))
        return profile_df.filter(col("filled_count") > 0).drop("empty_count")

    return union_by_dataset(spark, profile_dataset)


def compact_raw_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load any missing tables into the raw zone, then remove exact duplicates left by repeated loads.

    Returns the ID, date and occurrence count of each deduplicated row.
    """
    lake = Lake.at(spark, output)

    def load_and_compact(dataset: Dataset) -> DataFrame:
        lake.raw(dataset).create_if_absent(lambda: read_raw(spark, data_dir, dataset))
        return compact_raw(lake, dataset).select(
            col(dataset.record_id).alias("record_id"),
            "crash_date",
            col(COPIES).alias("copies"),
        )

    return union_by_dataset(spark, load_and_compact)
