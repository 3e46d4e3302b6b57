"""Audits of the portal's responses: failed pages and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, when

from crashlake.datasets import read_all_raw, read_feed
from crashlake.functions.json_arrays import parse_records
from crashlake.lake import Lake
from crashlake.plans.extract import report_missing_pages
from crashlake.session import materialize, run_concurrently, create_small_dataframe
from crashlake.sources.portal import (
    summarize_page_status,
    is_http_ok,
    with_record_count,
)


def audit_pages(responses: DataFrame, lake: Lake) -> DataFrame:
    """Return the status of every page, write the list of pages to refetch, and quarantine malformed bodies."""
    is_malformed = is_http_ok() & col("record_count").isNull()
    responses_with_counts = materialize(
        with_record_count(responses).withColumn("body", when(is_malformed, col("body")))
    )
    page_status = summarize_page_status(responses_with_counts)
    run_concurrently(
        lake.spark,
        lambda: report_missing_pages(page_status, lake),
        lambda: lake.quarantine("unreadable_bodies").replace(
            responses_with_counts.filter(is_malformed).drop("record_count")
        ),
    )
    return page_status


def detect_schema_drift(
    responses: DataFrame, known_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Classify each dataset's fields as ``new``, ``known`` or ``unseen``, and count their non-null values."""
    metadata_columns = ["dataset", "response_id", "fetched_at"]
    observed_df = (
        responses.filter(is_http_ok())
        .select(*metadata_columns, explode(parse_records("body")).alias("record"))
        .select(*metadata_columns, explode("record").alias("column_name", "value"))
        .filter(col("value").isNotNull())
        .groupBy("dataset", "column_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("response_id").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    known_df = create_small_dataframe(
        responses.sparkSession,
        [
            (dataset, name, True)
            for dataset, names in known_columns.items()
            for name in names
        ],
        "dataset string, column_name string, is_known boolean",
    )
    drift = (
        when(col("is_known").isNull(), "new")
        .when(col("first_seen").isNull(), "unseen")
        .otherwise("known")
    )
    drift_df = (
        observed_df.join(known_df, ["dataset", "column_name"], "full")
        .fillna(0)
        .withColumn("drift", drift)
    )
    return drift_df.select(
        "dataset",
        "column_name",
        "drift",
        "record_count",
        "response_count",
        "first_seen",
    )


def feed_page_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each requested page has a valid response, and summarize its failed attempts."""
    return audit_pages(read_feed(spark, data_dir), Lake.at(spark, output))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that the portal added to its records, and raw table columns that it never populates."""
    known_columns = {
        dataset.name: df.columns
        for dataset, df in read_all_raw(spark, data_dir).items()
    }
    return detect_schema_drift(read_feed(spark, data_dir), known_columns)
