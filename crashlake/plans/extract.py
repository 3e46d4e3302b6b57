"""Extract stage: download each dataset from the portal for a given period."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    map_values,
    when,
)

from crashlake.datasets import (
    CRASH,
    DATASETS,
    Dataset,
    union_by_dataset,
    read_feed,
    read_raw,
)
from crashlake.functions.times import Period
from crashlake.lake import Lake
from crashlake.operators.limits import first_rows
from crashlake.session import run_concurrently
from crashlake.sources.json_files import (
    DownloadFolder,
    read_records,
    build_record_schema,
)
from crashlake.sources.portal import (
    Download,
    Portal,
    RecordedPortal,
    Request,
    download,
    missing_pages,
)
from crashlake.sources.tables import Table

log = logging.getLogger(__name__)

STANDARD_YEAR = 2023
STANDARD_PERIOD = Period.year(STANDARD_YEAR)
STANDARD_CAP = 500_000


def standard_requests(
    period: Period = STANDARD_PERIOD, limit: int | None = None
) -> list[Request]:
    """Build one request per dataset, selecting only known columns for crashes and all columns for the others."""
    return [
        Request(
            dataset.name, dataset.columns if dataset == CRASH else None, period, limit
        )
        for dataset in DATASETS
    ]


def download_folder(lake: Lake) -> DownloadFolder:
    """Return the lake folder that holds the most recent download."""
    return DownloadFolder(lake.spark, lake.folder("downloads"))


def extract(
    portal: Portal,
    lake: Lake,
    period: Period = STANDARD_PERIOD,
    limit: int | None = None,
) -> Download:
    """Download the period's records to JSON files and list failed pages in the ``missing_pages`` report.

    All existing files are overwritten, so a failed page never falls back to stale data from a previous download.
    """
    download_result = download(portal, standard_requests(period, limit))
    run_concurrently(
        lake.spark,
        lambda: download_folder(lake).write_records(download_result),
        lambda: report_missing_pages(download_result.pages, lake),
    )
    return download_result


def read_downloaded_records(
    download_result: Download, lake: Lake, dataset: Dataset
) -> Iterator[DataFrame]:
    """Read a dataset's downloaded files in chunks, using the columns discovered during the download."""
    schema = build_record_schema(
        download_result.keys.filter(col("dataset") == dataset.name), dataset.columns
    )
    return (
        read_records(files, schema)
        for files in download_folder(lake).shelves(dataset.name)
    )


def report_missing_pages(pages_df: DataFrame, lake: Lake) -> None:
    """Write a report of the pages to retry, and log a warning if there are any."""
    report = lake.report("missing_pages")
    if missing_count := report.replace(missing_pages(pages_df)).count():
        log.warning(
            "%d pages have no good response; see %s", missing_count, report.path
        )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return one row per downloaded record with its source position, ID, date and non-null field count."""

    def get_record_id(dataset: Dataset) -> Column:
        return when(col("dataset") == dataset.name, col("record")[dataset.record_id])

    return records_df.select(
        "dataset",
        "page_no",
        "record_no",
        coalesce(*map(get_record_id, DATASETS)).alias("record_id"),
        col("record")["crash_date"].alias("crash_date"),
        array_size(array_compact(map_values("record"))).alias("field_count"),
    )


def extract_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STANDARD_PERIOD,
    limit: int | None = None,
) -> DataFrame:
    """Extract all three datasets for a period from the recorded responses into JSON files.

    Returns one summary row per downloaded record.
    """
    portal = RecordedPortal(read_feed(spark, data_dir))
    return describe_records(
        extract(portal, Lake.at(spark, output), period, limit).records
    )


def capped_year_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STANDARD_PERIOD,
    cap: int = STANDARD_CAP,
) -> DataFrame:
    """Write each raw dataset's records for a period, limited to the first ``cap`` rows by record ID.

    Ordering makes the limit deterministic. Returns the retained IDs and whether their dataset was truncated.
    """
    lake = Lake.at(spark, output)

    def extract_capped(dataset: Dataset) -> DataFrame:
        period_df = read_raw(spark, data_dir, dataset).filter(
            period.contains("crash_date")
        )
        row_count = period_df.count()
        table = Table(spark, lake.folder("extracts", dataset.name))
        return table.replace(
            first_rows(period_df, [dataset.record_id], cap, row_count)
        ).select(
            col(dataset.record_id).alias("record_id"),
            lit(row_count > cap).alias("truncated"),
        )

    return union_by_dataset(spark, extract_capped)
