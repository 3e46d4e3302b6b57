"""Projections, filters, null fills and casts from the ETL and dashboard, each applied in isolation to a raw table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.dashboard.charts import (
    FILTER_COLUMNS,
    PLACEHOLDER_VEHICLE_TYPES,
    REPORT_COLUMNS,
    FilterSelection,
)
from crashlake.datasets import (
    CRASH,
    FATAL,
    PEOPLE,
    VEHICLE,
    Dataset,
    read_all_raw,
    read_raw,
)
from crashlake.functions.parsing import as_number
from crashlake.functions.predicates import is_at_most, is_none_of, is_present
from crashlake.functions.times import Period
from crashlake.operators.columns import drop_columns, select_columns, rename
from crashlake.operators.conversion import (
    ValueType,
    convert_or_fail,
    convert_or_report,
    fill_nulls,
)
from crashlake.operators.limits import first_rows
from crashlake.plans import rules
from crashlake.plans.extract import STANDARD_CAP, STANDARD_PERIOD
from crashlake.plans.merge import WIDE_VEHICLE_KEYS, build_wide_rows_from_raw

UNCONTROLLED_AFTER_DARK = FilterSelection(
    devices=("NO CONTROLS", None), lightings=("DARKNESS", "DARKNESS, STREET LIT")
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 19 wide table columns that the dashboard loads."""
    return select_columns(
        build_wide_rows_from_raw(read_all_raw(spark, data_dir)), REPORT_COLUMNS
    )


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the people columns that cleaning excludes, ignoring any that are missing."""
    return drop_columns(
        read_raw(spark, data_dir, PEOPLE), rules.PEOPLE_DROP_COLUMNS, must_exist=False
    )


def drop_columns_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the vehicle columns that cleaning excludes, failing if any are missing."""
    return drop_columns(
        read_raw(spark, data_dir, VEHICLE), rules.VEHICLE_DROP_COLUMNS, must_exist=True
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the vehicle key columns to match the wide table."""
    return rename(
        _read_raw_with_id(spark, data_dir, VEHICLE, *WIDE_VEHICLE_KEYS),
        WIDE_VEHICLE_KEYS,
    )


def filter_time_range(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return crashes within ``period``, inclusive of both bounds."""
    return _read_raw_with_id(spark, data_dir, CRASH, "crash_date").filter(
        period.contains("crash_date")
    )


def filter_upper_bound(
    spark: SparkSession, data_dir: str, max_year: int = rules.LATEST_MODEL_YEAR
) -> DataFrame:
    """Return vehicles whose model year is numeric and no later than ``max_year``."""
    return _read_raw_with_id(spark, data_dir, VEHICLE, "vehicle_year").filter(
        is_at_most("vehicle_year", max_year)
    )


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out non-vehicle units, keeping rows with a null unit type."""
    return _read_raw_with_id(spark, data_dir, VEHICLE, "unit_type").filter(
        is_none_of("unit_type", rules.NON_VEHICLE_UNITS)
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that have both a unit type and a license plate state."""
    units_df = _read_raw_with_id(
        spark, data_dir, VEHICLE, "unit_type", "lic_plate_state"
    )
    return units_df.filter(is_present("unit_type") & is_present("lic_plate_state"))


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out vehicles with a placeholder type, keeping rows with a null type."""
    vehicles_df = _read_raw_with_id(spark, data_dir, VEHICLE, "vehicle_type")
    return vehicles_df.filter(is_none_of("vehicle_type", PLACEHOLDER_VEHICLE_TYPES))


def filter_optional_in(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = UNCONTROLLED_AFTER_DARK,
) -> DataFrame:
    """Return crashes that match the dashboard's device and lighting filter selection."""
    return _read_raw_with_id(spark, data_dir, CRASH, *FILTER_COLUMNS).filter(
        selection.keeps()
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a fatal injury."""
    return read_raw(spark, data_dir, PEOPLE).filter(
        col("injury_classification") == FATAL
    )


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the vehicle string columns that have a default value and fill their nulls with it."""
    return fill_nulls(
        _read_raw_with_id(spark, data_dir, VEHICLE, *rules.VEHICLE_FILL_VALUES),
        rules.VEHICLE_FILL_VALUES,
    )


def fill_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null crash injury counts with 0, leaving the column as a string."""
    return fill_nulls(
        _read_raw_with_id(spark, data_dir, CRASH, "injuries_total"),
        {"injuries_total": 0},
    )


def parse_number_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's raw and parsed model year. Non-numeric values parse to null."""
    return _read_raw_with_id(spark, data_dir, VEHICLE, "vehicle_year").withColumn(
        "model_year", as_number("vehicle_year")
    )


def cast_double(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Cast each person's vehicle ID and age to double. Report invalid values per row, or raise if ``fail_fast``."""
    return _apply_conversions(
        _read_raw_with_id(spark, data_dir, PEOPLE, *rules.PEOPLE_TYPES),
        rules.PEOPLE_TYPES,
        fail_fast,
    )


def cast_long(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Cast crash counts and codes to long. Report null or invalid values per row, or raise if ``fail_fast``."""
    return _apply_conversions(
        _read_raw_with_id(spark, data_dir, CRASH, *rules.CRASH_TYPES),
        rules.CRASH_TYPES,
        fail_fast,
    )


def conform_schema(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Apply the vehicle type mapping in one step, reporting cast failures and leaving other columns unchanged."""
    return _apply_conversions(
        read_raw(spark, data_dir, VEHICLE), rules.VEHICLE_TYPES, fail_fast
    )


def limit_rows(
    spark: SparkSession, data_dir: str, max_rows: int = STANDARD_CAP
) -> DataFrame:
    """Return the first ``max_rows`` people by ID and date, defaulting to the extract's row limit."""
    return first_rows(
        _read_raw_with_id(spark, data_dir, PEOPLE, "crash_date"),
        [PEOPLE.record_id, "crash_date"],
        max_rows,
    )


def _read_raw_with_id(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    return select_columns(
        read_raw(spark, data_dir, dataset), [dataset.record_id, *columns]
    )


def _apply_conversions(
    df: DataFrame, column_types: Mapping[str, ValueType], fail_fast: bool
) -> DataFrame:
    return (
        convert_or_fail(df, column_types)
        if fail_fast
        else convert_or_report(df, column_types)
    )
