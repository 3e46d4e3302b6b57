"""Merge stage: join the clean tables. Null join keys never match, and duplicate keys multiply rows.

The data is skewed: a catch-all crash and its single vehicle account for a large share of all people, and all
pedestrians have a null vehicle id, so every join here is salted on its many side. A placeholder id may be shared
by just as many vehicles, so joins on the vehicle id are salted on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from crashlake.datasets import (
    CRASH,
    DATASETS,
    PEOPLE,
    STORAGE_COLUMNS,
    VEHICLE,
    DatasetFrames,
    read_all_raw,
)
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.columns import select_columns, rename, require_distinct_names
from crashlake.operators.skew import (
    SaltCounts,
    distinct_for_join,
    estimate_hot_keys,
    salted_join,
)
from crashlake.plans.clean import (
    read_and_clean,
    read_raw_for_missing_tables,
    write_clean_tables,
)
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import run_concurrently

# The subset of wide table columns that jobs return, grouped by source: person, crash, vehicle.
WIDE_COLUMNS = """
    person_id person_type crash_record_id vehicle_id seat_no sex age safety_equipment airbag_deployed ejection
    injury_classification driver_action physical_condition

    crash_record_id_cv posted_speed_limit device_condition weather_condition lighting_condition road_defect
    crash_type street_no street_direction street_name num_units most_severe_injury injuries_total crash_hour
    crash_day_of_week crash_month

    crash_unit_id crash_record_id_v crash_date unit_type vehicle_id_cv cmrc_veh_i make model lic_plate_state
    vehicle_year vehicle_defect vehicle_type maneuver fire_i occupant_cnt exceed_speed_limit_i
    first_contact_point hazmat_present_i hazmat_vio_cause_crash_i
""".split()

# Aliases for the crash and vehicle join keys in the wide table. The people table's keys are not renamed.
WIDE_CRASH_KEYS = {"crash_record_id": "crash_record_id_cv"}
WIDE_VEHICLE_KEYS = {
    "crash_record_id": "crash_record_id_v",
    "vehicle_id": "vehicle_id_cv",
}


def vehicle_crash_pairs(
    crashes: DataFrame, vehicles: DataFrame, salt_counts: SaltCounts | None = None
) -> DataFrame:
    """Inner join vehicles that have an id to their crashes, using the wide table's column names."""
    crashes = rename(crashes, WIDE_CRASH_KEYS)
    vehicles = rename(vehicles, WIDE_VEHICLE_KEYS)
    require_distinct_names(crashes, vehicles)
    vehicles_with_id = vehicles.filter(is_present("vehicle_id_cv"))
    pairs = salted_join(
        vehicles_with_id,
        crashes,
        "crash_record_id_v",
        "inner",
        "crash_record_id_cv",
        salt_counts,
    )
    return select_columns(pairs, crashes.columns + vehicles.columns)


def join_people_to_crash_vehicle_pairs(
    people: DataFrame,
    pairs: DataFrame,
    pair_salt_counts: SaltCounts,
    people_salt_counts: SaltCounts | None = None,
) -> DataFrame:
    """Left join people to crash-vehicle pairs on the vehicle id.

    ``pair_salt_counts`` and ``people_salt_counts`` hold the salt counts for the hot vehicle ids on each side.
    """
    require_distinct_names(people, pairs)
    return salted_join(
        people,
        pairs,
        "vehicle_id",
        "left",
        "vehicle_id_cv",
        people_salt_counts,
        pair_salt_counts,
    )


def validate_wide_schema(clean: DatasetFrames) -> None:
    """Raise if the clean tables' column names would collide in the wide table. Reads no rows."""
    crashes = rename(clean[CRASH], WIDE_CRASH_KEYS)
    vehicles = rename(clean[VEHICLE], WIDE_VEHICLE_KEYS)
    require_distinct_names(clean[PEOPLE], crashes, vehicles)


def wide_rows(
    clean: DatasetFrames, keys_like: DatasetFrames | None = None
) -> DataFrame:
    """Build the wide table's rows. People join to crashes only through their vehicle, never by their own crash id.

    If ``clean`` is expensive to compute, pass tables with a similar key distribution as ``keys_like`` to estimate
    hot keys from those instead.
    """
    validate_wide_schema(clean)
    vehicles = (keys_like or clean)[VEHICLE]
    people = (keys_like or clean)[PEOPLE]
    vehicle_id = nanvl(col("vehicle_id").try_cast("double"), lit(None)).alias(
        "vehicle_id"
    )
    crash_salt_counts, vehicle_salt_counts, people_salt_counts = run_concurrently(
        people.sparkSession,
        lambda: estimate_hot_keys(vehicles, "crash_record_id"),
        lambda: estimate_hot_keys(vehicles.select(vehicle_id), "vehicle_id"),
        lambda: estimate_hot_keys(people.select(vehicle_id), "vehicle_id"),
    )
    pairs = vehicle_crash_pairs(clean[CRASH], clean[VEHICLE], crash_salt_counts)
    return join_people_to_crash_vehicle_pairs(
        clean[PEOPLE], pairs, vehicle_salt_counts, people_salt_counts
    )


def build_wide_rows_from_raw(raw: DatasetFrames) -> DataFrame:
    """Clean the raw tables on the fly and build the wide rows. Hot keys are sampled from the raw key columns only."""
    return wide_rows(
        {dataset: STANDARD_RULES[dataset].clean(df) for dataset, df in raw.items()},
        keys_like=raw,
    )


def crashes_with_vehicles(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join crashes to their vehicles.

    Spark cannot split skewed partitions on the right side of a left join, which is where a catch-all crash's
    vehicles would be. This is therefore implemented as an inner join unioned with the unmatched crashes.
    """
    vehicle_crash_ids = distinct_for_join(vehicles, "crash_record_id")
    vehicles = rename(vehicles, {"crash_record_id": "crash_record_id_v"})
    require_distinct_names(crashes, vehicles)
    matched_df = salted_join(
        vehicles, crashes, "crash_record_id_v", other_key="crash_record_id"
    )
    unmatched_df = crashes.join(vehicle_crash_ids, "crash_record_id", "left_anti")
    return select_columns(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True),
        crashes.columns + vehicles.columns,
    )


def people_with_vehicles(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join people to their vehicles, whether or not the vehicle has a matching crash."""
    vehicles = rename(
        vehicles, {"crash_record_id": "crash_record_id_v", "vehicle_id": "vehicle_id_v"}
    )
    require_distinct_names(people, vehicles)
    people_salt_counts, vehicle_salt_counts = run_concurrently(
        people.sparkSession,
        lambda: estimate_hot_keys(people, "vehicle_id"),
        lambda: estimate_hot_keys(vehicles, "vehicle_id_v"),
    )
    return salted_join(
        people,
        vehicles,
        "vehicle_id",
        "left",
        "vehicle_id_v",
        people_salt_counts,
        vehicle_salt_counts,
    )


def crashes_with_people(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Inner join crashes to people on the crash id, including people without a vehicle."""
    person_details = people.drop("crash_record_id")
    require_distinct_names(crashes, person_details)
    return select_columns(
        salted_join(people, crashes, "crash_record_id"),
        crashes.columns + person_details.columns,
    )


def merge_stored_tables(lake: Lake) -> DataFrame:
    """Rebuild the wide table from the stored clean tables without modifying them."""
    return load_wide_table({}, lake)


def load_wide_table(
    raw: DatasetFrames, lake: Lake, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Overwrite the given datasets' clean tables, rebuild the wide table from all three, and return it as stored.

    Nothing is written if column names would collide.
    """
    existing_tables = lake.read_clean(
        tuple(dataset for dataset in DATASETS if dataset not in raw)
    )
    validate_wide_schema(
        existing_tables
        | {
            dataset: df.drop(*STORAGE_COLUMNS, *rules[dataset].drop)
            for dataset, df in raw.items()
        }
    )
    return lake.wide.replace(
        wide_rows(existing_tables | write_clean_tables(raw, lake, rules))
    )


def ensure_lake_tables(spark: SparkSession, data_dir: str, output: str | None) -> Lake:
    """Return the lake at ``output`` after building any missing clean or wide tables from the raw tables."""
    lake = Lake.at(spark, output)
    if (
        raw_to_load := read_raw_for_missing_tables(lake, data_dir)
    ) or not lake.wide.exists():
        load_wide_table(raw_to_load, lake)
    return lake


def build_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the lake's current clean tables into its wide table, with one row per person.

    Missing clean tables are built from the raw tables first; existing ones are used as is.
    """
    lake = Lake.at(spark, output)
    return select_columns(
        load_wide_table(read_raw_for_missing_tables(lake, data_dir), lake), WIDE_COLUMNS
    )


def join_crash_vehicle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left join clean crashes to clean vehicles and write the result, unless the table already exists."""

    def build() -> DataFrame:
        return crashes_with_vehicles(
            read_and_clean(spark, data_dir, CRASH),
            read_and_clean(spark, data_dir, VEHICLE),
        )

    return Lake.at(spark, output).report("crash_vehicle").create_if_absent(build)


def join_people_vehicle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left join clean people to clean vehicles and write the result, unless the table already exists."""

    def build() -> DataFrame:
        return people_with_vehicles(
            read_and_clean(spark, data_dir, PEOPLE),
            read_and_clean(spark, data_dir, VEHICLE),
        )

    return Lake.at(spark, output).report("people_vehicle").create_if_absent(build)


def join_crash_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people directly to crashes so that pedestrians and cyclists also get crash details."""
    return crashes_with_people(
        read_and_clean(spark, data_dir, CRASH), read_and_clean(spark, data_dir, PEOPLE)
    )


def join_people_crash_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean people to their vehicles and those vehicles' crashes. Returns all columns and writes nothing."""
    return build_wide_rows_from_raw(read_all_raw(spark, data_dir))
