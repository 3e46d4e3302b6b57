"""Release quarantined rows into the clean and wide tables once value fixes or rule changes make them valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from crashlake.corrections.wide_table import (
    propagate_inserts_to_wide_table,
    compact_corrected_tables,
)
from crashlake.datasets import DATASETS, Dataset, read_input
from crashlake.functions.columns import column, named_struct
from crashlake.lake import UNIT_ID_TEXT, Lake
from crashlake.operators.cleaning import QUARANTINE_REASON_COLUMN, CleaningRules
from crashlake.operators.columns import select_columns
from crashlake.operators.skew import aggregate_for_join
from crashlake.plans.clean import clean_for_storage
from crashlake.plans.merge import WIDE_COLUMNS, ensure_lake_tables
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import map_concurrently
from crashlake.sources import folders
from crashlake.sources.tables import Table

FIXES_TABLE = "value_fixes"

_ORIGINAL = "_original"


def apply_fixes(
    df: DataFrame, fixes: DataFrame, dataset: Dataset, cleaning_rules: CleaningRules
) -> DataFrame:
    """Replace each value that fails type conversion with the ``new_value`` of the highest-priority matching fix.

    Fixes match on dataset, column and raw value (null-safe), and on record id if they specify one. Record-specific
    fixes take precedence over general ones, then the latest wins. Matching uses only the original values and ids.
    """
    checks = cleaning_rules.convertible()
    invalid_keys = (
        when(~is_valid, _fix_join_key(lit(name), column(name)))
        for name, is_valid in checks.items()
    )
    keyed_df = df.withColumn(
        "_case",
        named_struct(id=dataset.record_id, failing=array_compact(array(*invalid_keys))),
    )

    invalid_values = (
        keyed_df.select("_case")
        .distinct()
        .withColumn("value", explode("_case.failing"))
    )
    lookup_keys = invalid_values.withColumn(
        "record_id", explode(array("_case.id", lit(None)))
    )
    dataset_fixes = fixes.filter(col("dataset") == dataset.name).withColumn(
        "value", _fix_join_key("column_name", "raw_value")
    )
    join_key = struct("record_id", "value")
    priority = struct(
        col("record_id").isNotNull().alias("is_specific"), "fix_id", "new_value"
    )
    latest_fixes = aggregate_for_join(
        dataset_fixes.withColumn("target", join_key),
        ["target"],
        F.max(priority).alias("fix"),
    )
    matched_fixes = lookup_keys.withColumn("target", join_key).join(
        latest_fixes, "target"
    )
    best_fixes = matched_fixes.groupBy("_case", "value.column_name").agg(
        F.max("fix")["new_value"].alias("new_value")
    )
    new_values = map_from_entries(
        collect_list(struct("column_name", "new_value"))
    ).alias("_new")

    def resolve_value(name: str) -> Column:
        return when(map_contains_key("_new", name), col("_new")[name]).otherwise(
            column(name)
        )

    joined_df = keyed_df.join(
        aggregate_for_join(best_fixes, ["_case"], new_values), "_case", "left"
    )
    return joined_df.withColumns({name: resolve_value(name) for name in checks}).drop(
        "_case", "_new"
    )


def release_quarantined(
    lake: Lake, fixes: DataFrame, rules: Rules = STANDARD_RULES
) -> None:
    """Move quarantined rows that now pass type conversion into their clean tables, and update the wide table.

    Rows that still fail, or whose record was superseded by an update, stay in quarantine unchanged. Each run first
    persists the rows it will release, and all later steps are idempotent. An interrupted run is resumed first.
    """
    run_number = folders.count(lake.spark, lake.folder("runs", "release-*", "done"))
    if folders.exists(lake.spark, lake.folder("runs", f"release-{run_number}")):
        _run_release(f"release-{run_number}", lake, fixes, rules)
        run_number += 1
    _run_release(f"release-{run_number}", lake, fixes, rules)


def _fix_join_key(column_name: Column | str, raw_value: Column | str) -> Column:
    return named_struct(column_name=column_name, raw_value=raw_value)


def _run_release(run_id: str, lake: Lake, fixes: DataFrame, rules: Rules) -> None:
    def release_dataset(dataset: Dataset) -> DataFrame:
        staging_table = Table(lake.spark, lake.folder("runs", run_id, dataset.name))
        released_df = staging_table.create_if_absent(
            lambda: _get_releasable_rows(lake, fixes, dataset, rules)
        )

        def exclude_released(df: DataFrame) -> DataFrame:
            original_rows = released_df.select(_ORIGINAL).distinct()
            return (
                df.withColumn(_ORIGINAL, struct("*"))
                .join(original_rows, _ORIGINAL, "left_anti")
                .drop(_ORIGINAL)
            )

        if not released_df.isEmpty():
            lake.clean(dataset).append(released_df.drop(_ORIGINAL), run_id)
            quarantine = lake.quarantine(dataset.name)
            quarantine.rewrite(exclude_released)
        return released_df.drop(_ORIGINAL, UNIT_ID_TEXT)

    inserts = map_concurrently(lake.spark, release_dataset, DATASETS)
    if not all(df.isEmpty() for df in inserts.values()):
        propagate_inserts_to_wide_table(inserts, lake)
    folders.touch(lake.spark, lake.folder("runs", run_id, "done"))


def _get_releasable_rows(
    lake: Lake, fixes: DataFrame, dataset: Dataset, rules: Rules
) -> DataFrame:
    """Return the cleaned form of each quarantined row that is now valid, with the original row as a struct column."""
    quarantine = lake.quarantine(dataset.name)
    applied_updates = lake.applied_updates(dataset)
    df = (
        quarantine.read()
        if quarantine.exists()
        else lake.spark.createDataFrame([], dataset.schema)
    )
    df = df.withColumn(_ORIGINAL, struct("*")).drop(QUARANTINE_REASON_COLUMN)
    if applied_updates.exists():
        df = df.join(applied_updates.read(), dataset.record_id, "left_anti")
    return clean_for_storage(
        apply_fixes(df, fixes, dataset, rules[dataset]), dataset, rules
    )


def reprocess_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
    fold: bool = True,
) -> DataFrame:
    """Reprocess quarantined rows with the manual value fixes and the given rules, and return the wide table.

    Missing lake tables are first built from the immutable raw tables using the standard rules.
    """
    lake = ensure_lake_tables(spark, data_dir, output)
    release_quarantined(lake, read_input(spark, data_dir, FIXES_TABLE), rules)
    if fold:
        compact_corrected_tables(lake)
    return select_columns(lake.wide.read(), WIDE_COLUMNS)
