"""Definitions of the dashboard's thirteen charts, its two filters and their required columns."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from crashlake.functions.predicates import (
    all_of,
    matches_selection,
    is_none_of,
    is_present,
)

INJURIES = "injuries_total"
PERSON_COUNT = "person_count"
FILTER_COLUMNS = ("device_condition", "lighting_condition")

# The columns of the wide table that the dashboard loads.
REPORT_COLUMNS = """
    posted_speed_limit device_condition lighting_condition street_direction most_severe_injury airbag_deployed
    injury_classification sex vehicle_type first_contact_point vehicle_defect vehicle_year crash_month
    injuries_total weather_condition crash_type road_defect crash_hour crash_day_of_week
""".split()

# Placeholders for unknown or not applicable values, excluded because they would dominate the charts.
PLACEHOLDER_DEFECTS = ("UNKNOWN", "NONE", "OTHER")
PLACEHOLDER_CONTACT_POINTS = ("UNKNOWN",)
PLACEHOLDER_VEHICLE_TYPES = ("UNKNOWN/NA", "NONE", "OTHER")


@dataclass(frozen=True)
class FilterSelection:
    """Selected values for the two filters. An empty selection matches all rows; a ``None`` entry matches nulls."""

    devices: Collection[str | None] | None = None
    lightings: Collection[str | None] | None = None

    @property
    def choices(self) -> dict[str, Collection[str | None]]:
        """The selected values of each active filter, keyed by column name."""
        selections = zip(FILTER_COLUMNS, (self.devices, self.lightings), strict=True)
        return {name: values for name, values in selections if values}

    def keeps(self) -> Column:
        """Return a predicate matching the wide rows that pass both filters."""
        return all_of(
            matches_selection(name, values) for name, values in self.choices.items()
        )


NO_FILTERS = FilterSelection()


@dataclass(frozen=True)
class Chart:
    """A sum of ``measure`` grouped by one column, or by two columns for a heat map.

    Both measures aggregate wide rows, which are at person grain. A crash's injuries are therefore counted once per
    matched person; ``injury_overcount`` quantifies this overcount.
    """

    name: str
    keys: tuple[str, ...]
    measure: str
    placeholders: tuple[str, ...] = ()

    @property
    def is_heat_map(self) -> bool:
        """Whether this is a heat map. Heat maps fill missing cells with zero and ignore the filters."""
        return len(self.keys) == 2

    @property
    def columns(self) -> tuple[str, ...]:
        """The wide table columns that the chart reads."""
        return (*self.keys, INJURIES) if self.measure == INJURIES else self.keys

    def shows(self) -> Column:
        """Return a predicate matching rows with all grouping keys present and a non-placeholder first key."""
        return all_of(map(is_present, self.keys)) & is_none_of(
            self.keys[0], self.placeholders
        )

    def amount(self) -> Column:
        """Return the measure for a pre-aggregated row that represents ``person_count`` wide rows."""
        return (
            col(INJURIES) * col(PERSON_COUNT)
            if self.measure == INJURIES
            else col(PERSON_COUNT)
        )


BY_LIGHTING = Chart("injuries_by_lighting", ("lighting_condition",), INJURIES)
BY_WEATHER = Chart("injuries_by_weather", ("weather_condition",), INJURIES)
BY_DIRECTION = Chart("injuries_by_direction", ("street_direction",), INJURIES)
BY_HOUR = Chart("injuries_by_hour", ("crash_hour",), INJURIES)
BY_SEVERITY = Chart("injuries_by_severity", ("most_severe_injury",), INJURIES)
BY_ROAD_DEFECT = Chart("injuries_by_road_defect", ("road_defect",), INJURIES)
WEEKDAY_HEAT_MAP = Chart(
    "lighting_by_weekday", ("lighting_condition", "crash_day_of_week"), PERSON_COUNT
)
MONTH_HEAT_MAP = Chart(
    "lighting_by_month", ("lighting_condition", "crash_month"), PERSON_COUNT
)
BY_VEHICLE_YEAR = Chart("count_by_vehicle_year", ("vehicle_year",), PERSON_COUNT)
BY_VEHICLE_DEFECT = Chart(
    "count_by_vehicle_defect", ("vehicle_defect",), PERSON_COUNT, PLACEHOLDER_DEFECTS
)
BY_CONTACT_POINT = Chart(
    "count_by_contact_point",
    ("first_contact_point",),
    PERSON_COUNT,
    PLACEHOLDER_CONTACT_POINTS,
)
BY_VEHICLE_TYPE = Chart(
    "count_by_vehicle_type", ("vehicle_type",), PERSON_COUNT, PLACEHOLDER_VEHICLE_TYPES
)
BY_SEX = Chart("count_by_sex", ("sex",), PERSON_COUNT)

INJURY_CHARTS = (
    BY_LIGHTING,
    BY_WEATHER,
    BY_DIRECTION,
    BY_HOUR,
    BY_SEVERITY,
    BY_ROAD_DEFECT,
)
HEAT_MAPS = (WEEKDAY_HEAT_MAP, MONTH_HEAT_MAP)
COUNT_CHARTS = (
    BY_VEHICLE_YEAR,
    BY_VEHICLE_DEFECT,
    BY_CONTACT_POINT,
    BY_VEHICLE_TYPE,
    BY_SEX,
)
ALL_CHARTS = (*INJURY_CHARTS, *HEAT_MAPS, *COUNT_CHARTS)
