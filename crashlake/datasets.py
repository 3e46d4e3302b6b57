"""Definitions of the portal's three datasets, and readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crashlake.functions.columns import string_schema
from crashlake.operators.columns import union_all
from crashlake.session import map_concurrently
from crashlake.sources.tables import read_parquet


@dataclass(frozen=True)
class Dataset:
    """A source dataset. All columns arrive as strings, and the portal may add columns at any time."""

    name: str
    table: str = field(repr=False)
    updates_table: str = field(repr=False)
    columns: tuple[str, ...] = field(repr=False)

    @property
    def record_id(self) -> str:
        """The name of the record id column. Its values are not guaranteed to be unique."""
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        """The all-string schema of the known columns."""
        return string_schema(self.columns)

    @property
    def update_schema(self) -> StructType:
        """The schema of an update: its id, update and landing timestamps, and the record's columns."""
        metadata_schema = (
            StructType().add("update_id", "long").add("updated_at", "timestamp_ntz")
        )
        return StructType(
            [*metadata_schema.add("landed_at", "timestamp_ntz"), *self.schema]
        )


# The known columns of each dataset, in the portal's order.
_CRASH_COLUMNS = """
    crash_record_id crash_date_est_i crash_date posted_speed_limit traffic_control_device device_condition
    weather_condition lighting_condition first_crash_type trafficway_type lane_cnt alignment
    roadway_surface_cond road_defect report_type crash_type intersection_related_i private_property_i
    hit_and_run_i damage date_police_notified prim_contributory_cause sec_contributory_cause street_no
    street_direction street_name beat_of_occurrence photos_taken_i statements_taken_i dooring_i work_zone_i
    work_zone_type workers_present_i num_units most_severe_injury injuries_total injuries_fatal
    injuries_incapacitating injuries_non_incapacitating injuries_reported_not_evident injuries_no_indication
    injuries_unknown crash_hour crash_day_of_week crash_month latitude longitude
"""
_VEHICLE_COLUMNS = """
    crash_unit_id crash_record_id crash_date unit_no unit_type num_passengers vehicle_id cmrc_veh_i make model
    lic_plate_state vehicle_year vehicle_defect vehicle_type vehicle_use travel_direction maneuver towed_i
    fire_i occupant_cnt exceed_speed_limit_i towed_by towed_to area_00_i area_01_i area_02_i area_03_i
    area_04_i area_05_i area_06_i area_07_i area_08_i area_09_i area_10_i area_11_i area_12_i area_99_i
    first_contact_point cmv_id usdot_no ccmc_no ilcc_no commercial_src gvwr carrier_name carrier_state
    carrier_city hazmat_placards_i hazmat_name un_no hazmat_present_i hazmat_report_i mcs_report_i
    hazmat_vio_cause_crash_i mcs_vio_cause_crash_i idot_permit_no wide_load_i trailer1_width trailer2_width
    trailer1_length trailer2_length total_vehicle_length axle_cnt vehicle_config cargo_body_type load_type
    hazmat_out_of_service_i mcs_out_of_service_i hazmat_class
"""
_PEOPLE_COLUMNS = """
    person_id person_type crash_record_id vehicle_id crash_date seat_no home_city home_state zipcode sex age
    drivers_license_state drivers_license_class safety_equipment airbag_deployed ejection
    injury_classification hospital ems_agency ems_run_no driver_action driver_vision physical_condition
    pedpedal_action pedpedal_visibility pedpedal_location bac_result bac_resultvalue cell_phone_use
"""

CRASH = Dataset("crash", "crashes", "crash_updates", tuple(_CRASH_COLUMNS.split()))
VEHICLE = Dataset(
    "vehicle", "vehicles", "vehicle_updates", tuple(_VEHICLE_COLUMNS.split())
)
PEOPLE = Dataset("people", "people", "person_updates", tuple(_PEOPLE_COLUMNS.split()))
DATASETS = (CRASH, VEHICLE, PEOPLE)
CRASH_ID = CRASH.record_id
FEED_TABLE = "feed_pages"

DatasetFrames = dict[Dataset, DataFrame]

# Storage metadata columns, not part of the source data. "_id" comes from document-store exports.
RESPONSE_ID = "_response_id"
RECORD_NO = "_record_no"
COPIES = "_copies"
LANDING_COLUMNS = (RESPONSE_ID, RECORD_NO, COPIES)
STORAGE_COLUMNS = ("_id", *LANDING_COLUMNS)

# The values of injury_classification.
NOT_INJURED = "NO INJURY"
FATAL = "FATAL"
SERIOUSLY_INJURED = ("INCAPACITATING", FATAL)
INJURED = ("POSSIBLE", "MINOR", *SERIOUSLY_INJURED)

# The values of person_type for vulnerable road users.
VULNERABLE_ROLES = ("PEDESTRIAN", "BICYCLE")


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, input_path(data_dir, table))


def read_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw records, including any columns that the portal has added."""
    return read_input(spark, data_dir, dataset.table).drop(*STORAGE_COLUMNS)


def read_all_raw(spark: SparkSession, data_dir: str) -> DatasetFrames:
    """Read the raw records of all three datasets."""
    return map_concurrently(
        spark, lambda dataset: read_raw(spark, data_dir, dataset), DATASETS
    )


def read_updates(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's record updates, each with ``update_id``, ``updated_at`` and ``landed_at``."""
    return read_input(spark, data_dir, dataset.updates_table)


def read_all_updates(spark: SparkSession, data_dir: str) -> DatasetFrames:
    """Read the record updates of all three datasets."""
    return map_concurrently(
        spark, lambda dataset: read_updates(spark, data_dir, dataset), DATASETS
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded portal responses, one row per page request.

    Bodies compress very well but are slow to parse, so input with fewer partitions than cores is repartitioned.
    """
    responses = read_input(spark, data_dir, FEED_TABLE)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        responses.repartition(parallelism, "response_id")
        if responses.rdd.getNumPartitions() < parallelism
        else responses
    )


def union_by_dataset(
    spark: SparkSession, job: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Run ``job`` concurrently for all three datasets and union the results with a leading ``dataset`` column."""
    results = map_concurrently(spark, job, DATASETS)
    return union_all(
        df.select(lit(dataset.name).alias("dataset"), "*")
        for dataset, df in results.items()
    )
