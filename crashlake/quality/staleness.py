"""Detect stale rows in a stored wide table by comparing it with the clean tables."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from crashlake.corrections.wide_table import correct_clean_tables
from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    PEOPLE,
    VEHICLE,
    DatasetFrames,
    read_all_updates,
)
from crashlake.functions.columns import column, quoted
from crashlake.lake import Lake
from crashlake.operators.membership import null_safe_semi_join, split_by_bloom_filter
from crashlake.plans.merge import (
    WIDE_CRASH_KEYS,
    WIDE_VEHICLE_KEYS,
    ensure_lake_tables,
    wide_rows,
)
from crashlake.session import materialize

STALE_ROWS = "stale_wide_rows"


def audit_wide_table(lake: Lake) -> DataFrame:
    """Compare the stored wide table with the joined clean tables, using all columns and counting duplicates.

    Returns row counts for each person with a mismatch. Each mismatched row is written in full to the
    ``stale_wide_rows`` report, with its ``staleness`` (``obsolete`` or ``missing``) and number of ``stale_copies``.
    The clean and wide tables are not modified. Full rows are shuffled only for people whose 64-bit checksums differ.
    """
    stored_df = lake.wide.read()
    clean = lake.read_clean()
    mismatched_ids = materialize(_find_checksum_mismatches(stored_df, clean))
    stored_df = null_safe_semi_join(stored_df, mismatched_ids, PEOPLE.record_id)
    expected_df = _build_expected_rows(clean, mismatched_ids)
    combined_df = stored_df.withColumn("_is_stored", lit(True)).unionByName(
        expected_df, allowMissingColumns=True
    )
    columns = [quoted(name) for name in combined_df.columns if name != "_is_stored"]
    row_counts = combined_df.groupBy(*columns).agg(
        count("_is_stored").alias("_stored"),
        count_if(col("_is_stored").isNull()).alias("_expected"),
    )
    count_diff = col("_stored") - col("_expected")
    mismatched_row = when(count_diff != 0, struct(*columns)).alias("row")
    comparison_df = materialize(
        row_counts.select(PEOPLE.record_id, "_stored", "_expected", mismatched_row)
    )

    staleness = when(count_diff > 0, "obsolete").otherwise("missing").alias("staleness")
    stale_df = comparison_df.filter(count_diff != 0).select(
        "row.*", staleness, F.abs(count_diff).alias("stale_copies")
    )
    lake.report(STALE_ROWS).replace(stale_df)
    counts_by_person = comparison_df.groupBy(PEOPLE.record_id).agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_expected").alias("expected_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("obsolete_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
    )
    return counts_by_person.filter("obsolete_rows > 0 OR missing_rows > 0")


def _checksum(values: Iterable[Column]) -> Column:
    """Hash the non-null values together with their positions."""
    indexed_values = (
        (when(value.isNotNull(), index), value) for index, value in enumerate(values)
    )
    return xxhash64(lit(0), *chain.from_iterable(indexed_values))


def _find_checksum_mismatches(stored_df: DataFrame, clean: DatasetFrames) -> DataFrame:
    """Return the person ids whose stored and expected rows differ, joining only each clean row's keys and checksum."""
    key_columns = {
        PEOPLE: [PEOPLE.record_id, "vehicle_id"],
        VEHICLE: ["vehicle_id", CRASH_ID],
        CRASH: [CRASH_ID],
    }
    key_aliases = {PEOPLE: {}, VEHICLE: WIDE_VEHICLE_KEYS, CRASH: WIDE_CRASH_KEYS}
    checksum_tables, stored_checksums, expected_checksums, unexpected_columns = (
        {},
        [],
        [],
        stored_df.columns,
    )
    for dataset, clean_df in clean.items():
        checksum_column, wide_names = f"_{dataset.name}", [
            key_aliases[dataset].get(name, name) for name in clean_df.columns
        ]
        checksum_tables[dataset] = clean_df.select(
            _checksum(map(column, clean_df.columns)).alias(checksum_column),
            *key_columns[dataset],
        )
        stored_checksums.append(
            _checksum(
                column(name) if name in stored_df.columns else lit(None)
                for name in wide_names
            )
        )
        expected_checksums.append(coalesce(checksum_column, _checksum([])))
        unexpected_columns = [
            name for name in unexpected_columns if name not in wide_names
        ]

    def compute_signed_checksums(
        df: DataFrame,
        dataset_checksums: list[Column],
        extra_columns: list[str],
        sign: int,
    ) -> DataFrame:
        checksum = xxhash64(
            *dataset_checksums, _checksum(map(column, extra_columns))
        ).cast("decimal(20)")
        return df.select(PEOPLE.record_id, (checksum * sign).alias("checksum"))

    combined_df = compute_signed_checksums(
        stored_df, stored_checksums, unexpected_columns, 1
    ).union(
        compute_signed_checksums(wide_rows(checksum_tables), expected_checksums, [], -1)
    )
    checksum_diffs = combined_df.groupBy(PEOPLE.record_id).agg(
        F.sum("checksum").alias("balance")
    )
    return checksum_diffs.filter(col("balance") != 0).select(PEOPLE.record_id)


def _build_expected_rows(clean: DatasetFrames, person_ids: DataFrame) -> DataFrame:
    """Build the wide rows for the given people only.

    False positives from prefiltering vehicles and crashes match none of these people, so they add no rows.
    """
    people = materialize(
        null_safe_semi_join(clean[PEOPLE], person_ids, PEOPLE.record_id)
    )
    vehicles = materialize(null_safe_semi_join(clean[VEHICLE], people, "vehicle_id"))
    crash_ids = vehicles.select(
        col(CRASH_ID).cast(clean[CRASH].schema[CRASH_ID].dataType)
    )
    crashes, _ = split_by_bloom_filter(clean[CRASH], crash_ids, [CRASH_ID])
    return wide_rows({CRASH: crashes, VEHICLE: vehicles, PEOPLE: people})


def stale_wide_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find people whose stored wide rows are out of sync with the current clean tables.

    An existing wide table is audited as is. Otherwise, the lake is first loaded from the raw tables and updates are
    applied to its clean tables only, simulating a rerun that creates the wide table only if it is missing.
    """
    lake = Lake.at(spark, output)
    if not lake.wide.exists():
        correct_clean_tables(
            read_all_updates(spark, data_dir),
            ensure_lake_tables(spark, data_dir, lake.root),
        )
    return audit_wide_table(lake)
