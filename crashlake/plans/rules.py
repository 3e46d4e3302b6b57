"""Standard cleaning rules for the three datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from crashlake.datasets import CRASH, PEOPLE, VEHICLE, Dataset
from crashlake.functions.predicates import is_at_most, is_none_of, is_present
from crashlake.operators.cleaning import CleaningRules, RowFilter
from crashlake.operators.conversion import INTEGER, LENIENT_NUMBER, NUMBER, FillValues

Rules = Mapping[Dataset, CleaningRules]

# Columns dropped during cleaning because they are mostly empty or not needed by the reports.
CRASH_DROP_COLUMNS = """
    crash_date_est_i crash_date lane_cnt report_type intersection_related_i private_property_i hit_and_run_i
    date_police_notified beat_of_occurrence photos_taken_i statements_taken_i dooring_i work_zone_i
    work_zone_type workers_present_i injuries_fatal injuries_incapacitating injuries_non_incapacitating
    injuries_reported_not_evident injuries_no_indication injuries_unknown latitude longitude
""".split()
VEHICLE_DROP_COLUMNS = """
    unit_no num_passengers travel_direction towed_i towed_by towed_to area_00_i area_01_i area_02_i area_03_i
    area_04_i area_05_i area_06_i area_07_i area_08_i area_09_i area_10_i area_11_i area_12_i area_99_i cmv_id
    usdot_no ccmc_no ilcc_no commercial_src gvwr carrier_name carrier_state carrier_city hazmat_placards_i
    hazmat_name un_no hazmat_report_i mcs_report_i mcs_vio_cause_crash_i idot_permit_no wide_load_i
    trailer1_width trailer2_width trailer1_length trailer2_length total_vehicle_length axle_cnt vehicle_config
    cargo_body_type load_type hazmat_out_of_service_i mcs_out_of_service_i hazmat_class
""".split()
PEOPLE_DROP_COLUMNS = """
    crash_date zipcode drivers_license_state drivers_license_class hospital ems_agency ems_run_no
    pedpedal_action pedpedal_visibility pedpedal_location bac_resultvalue cell_phone_use
""".split()

# Fill values for nulls in the clean tables. Seat 9 is the portal's code for an unknown seat.
CRASH_FILL_VALUES = {
    "street_name": "Unknown",
    "most_severe_injury": "Unknown",
    "injuries_total": 0,
}
VEHICLE_FILL_VALUES = {
    "cmrc_veh_i": "N",
    "make": "UNKNOWN",
    "model": "UNKNOWN",
    "vehicle_defect": "UNKNOWN",
    "vehicle_type": "UNKNOWN/NA",
    "maneuver": "UNKNOWN/NA",
    "fire_i": "N",
    "first_contact_point": "UNKNOWN",
    "hazmat_present_i": "U",
    "hazmat_vio_cause_crash_i": "U",
}
PEOPLE_FILL_VALUES = {
    "seat_no": "9",
    "sex": "UNKNOWN",
    "safety_equipment": "USAGE UNKNOWN",
    "ejection": "UNKNOWN",
    "driver_action": "UNKNOWN",
    "physical_condition": "UNKNOWN",
}

# Target types for the non-string columns of the clean tables. The weekday is categorical and stays a string.
CRASH_TYPES = dict.fromkeys(
    (
        "posted_speed_limit",
        "street_no",
        "num_units",
        "injuries_total",
        "crash_hour",
        "crash_month",
    ),
    INTEGER,
)
VEHICLE_TYPES = {
    "crash_unit_id": INTEGER,
    "vehicle_id": NUMBER,
    "vehicle_year": LENIENT_NUMBER,
    "occupant_cnt": NUMBER,
}
PEOPLE_TYPES = {"vehicle_id": NUMBER, "age": NUMBER}

LATEST_MODEL_YEAR = 2024

# Unit types that are not vehicles. Matching is exact, so an upper-case "PEDESTRIAN" with a plate is retained.
NON_VEHICLE_UNITS = ("pedestrian", "BICYCLE", "EQUESTRIAN", "NON-MOTOR VEHICLE")


def cleaning_rules(
    fills: Mapping[Dataset, FillValues] | None = None,
    latest_model_year: int = LATEST_MODEL_YEAR,
    excluded_unit_types: Collection[str] = NON_VEHICLE_UNITS,
) -> Rules:
    """Build the cleaning rules for each dataset. ``fills`` extends or overrides the standard fill values."""
    fills = fills or {}
    return {
        CRASH: CleaningRules(
            drop=tuple(CRASH_DROP_COLUMNS),
            fills={**CRASH_FILL_VALUES, **fills.get(CRASH, {})},
            filters=(RowFilter("no_direction", "street_direction", is_present),),
            types=CRASH_TYPES,
        ),
        VEHICLE: CleaningRules(
            drop=tuple(VEHICLE_DROP_COLUMNS),
            fills={**VEHICLE_FILL_VALUES, **fills.get(VEHICLE, {})},
            filters=(
                RowFilter(
                    "bad_year",
                    "vehicle_year",
                    partial(is_at_most, bound=latest_model_year),
                ),
                RowFilter(
                    "not_a_vehicle",
                    "unit_type",
                    partial(is_none_of, excluded=excluded_unit_types),
                ),
                RowFilter("no_unit_type", "unit_type", is_present),
                RowFilter("no_plate_state", "lic_plate_state", is_present),
            ),
            types=VEHICLE_TYPES,
        ),
        PEOPLE: CleaningRules(
            drop=tuple(PEOPLE_DROP_COLUMNS),
            dropped_must_exist=False,
            fills={**PEOPLE_FILL_VALUES, **fills.get(PEOPLE, {})},
            types=PEOPLE_TYPES,
        ),
    }


STANDARD_RULES = cleaning_rules()
