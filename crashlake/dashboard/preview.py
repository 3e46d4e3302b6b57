"""A small sample of the wide table for previewing the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from crashlake.dashboard.charts import PERSON_COUNT, REPORT_COLUMNS
from crashlake.dashboard.wide_source import WideSource, resolve_wide_source
from crashlake.lake import Lake
from crashlake.operators.limits import uniform_sample

PREVIEW_ROWS = 50_000


def write_preview(
    wide_source: WideSource, lake: Lake, size: int = PREVIEW_ROWS, seed: int = 1
) -> DataFrame:
    """Write a uniform sample to the ``preview`` report, and return estimated person counts by lighting condition."""
    sample_df, total_rows = uniform_sample(
        wide_source.counts(REPORT_COLUMNS), PERSON_COUNT, size, seed
    )
    stored_df = lake.report("preview").replace(sample_df)
    counts = stored_df.groupBy("lighting_condition").agg(
        count("*").alias("sample_count")
    )
    scale_factor = max(total_rows / size, 1.0)
    return counts.withColumns(
        {
            "person_estimate": col("sample_count") * scale_factor,
            "total_rows": lit(total_rows).cast("bigint"),
        }
    )


def dashboard_preview_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = PREVIEW_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Sample wide rows (50,000 by default) for a preview and scale up the counts. Deterministic for a given seed.

    Reads from the lake's wide table, including its corrections, if it exists.
    """
    return write_preview(
        resolve_wide_source(spark, data_dir, output), Lake.at(spark, output), size, seed
    )
