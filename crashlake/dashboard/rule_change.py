"""Measure the impact of cleaning rule changes on dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.dashboard.refresh import CELL_KEY, compute_dashboard_cells
from crashlake.datasets import CRASH, PEOPLE, DatasetFrames, read_all_raw
from crashlake.lake import Lake
from crashlake.operators.aggregates import sum_if
from crashlake.operators.columns import union_with_label
from crashlake.plans.merge import ensure_lake_tables, load_wide_table
from crashlake.plans.rules import Rules, cleaning_rules

# Keeps crashes with no street direction and next year's vehicle models, and distinguishes unrecorded from unknown sex.
LENIENT_RULES = cleaning_rules(
    fills={CRASH: {"street_direction": "Unknown"}, PEOPLE: {"sex": "NOT RECORDED"}},
    latest_model_year=2025,
)


def rebuild_with_rules(
    raw_frames: DatasetFrames, lake: Lake, rules: Rules
) -> DataFrame:
    """Rebuild the wide table from raw data using ``rules``, and return each chart cell's total before and after."""
    before, _ = compute_dashboard_cells(lake.wide.read())
    after, _ = compute_dashboard_cells(load_wide_table(raw_frames, lake, rules))
    snapshots = {"before": before, "after": after}
    totals = (
        sum_if(col("side") == label, "total").alias(f"total_{label}")
        for label in snapshots
    )
    comparison = union_with_label("side", snapshots).groupBy(*CELL_KEY).agg(*totals)
    return comparison.withColumn("difference", col("total_after") - col("total_before"))


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = LENIENT_RULES,
) -> DataFrame:
    """Overwrite the lake's clean and wide tables using new rules, and report the change in each dashboard metric.

    Missing tables are first built with the default rules. The result is stored as a report.
    """
    lake = ensure_lake_tables(spark, data_dir, output)
    return lake.report("rule_change_impact").replace(
        rebuild_with_rules(read_all_raw(spark, data_dir), lake, rules)
    )
