"""Four synthetic crashes with their units and people, small enough to compute every expected result by hand."""

from __future__ import annotations

from tests.support.tables import crash, person, vehicle

CRASHES = [
    crash(
        "c1",
        lighting_condition="DAYLIGHT",
        injuries_total="2",
        crash_hour="8",
        crash_day_of_week="2",
    ),
    crash(
        "c2",
        lighting_condition="DARKNESS",
        device_condition="FAULTY",
        crash_hour="23",
        crash_day_of_week="7",
    ),
    crash(
        "c3",
        lighting_condition="DUSK",
        injuries_total="5",
        crash_hour="18",
        street_direction=None,
    ),
    crash(
        "c4",
        lighting_condition="DAWN",
        injuries_total="1",
        crash_hour="5",
        crash_day_of_week="1",
    ),
]

VEHICLES = [
    vehicle("1", "c1", "10", vehicle_year="2024", vehicle_type="PASSENGER"),
    vehicle("2", "c1", "11", unit_type="PEDESTRIAN"),
    vehicle("3", "c2", "12", vehicle_year="1900", vehicle_type="OTHER"),
    vehicle("4", "c3", "13", vehicle_type="PASSENGER"),
    vehicle("5", "c4", "14", vehicle_year="2025"),
    vehicle("6", "c4", "15", vehicle_year="n/a"),
    vehicle("7", "c4", "16", unit_type="pedestrian"),
    vehicle("8", "c4", "17", unit_type=None),
    vehicle("9", "c4", "18", lic_plate_state=None),
    vehicle("10", "c2", None, unit_type="PARKED"),
]

PEOPLE_RECORDS = [
    person("p1", "c1", "10", sex="M", age="40"),
    person("p2", "c1", "10.0", sex="F"),
    person("p3", "c1", "11", age="-1"),
    person("p4", "c2", "12", sex="F", age="25"),
    person("p5", "c3", "13", sex="M", age="30"),
    person("p6", "c4", "14", sex="M", age="60"),
    person("p7", "c2", None, sex="X", age="12"),
]

TABLES = {"crashes": CRASHES, "vehicles": VEHICLES, "people": PEOPLE_RECORDS}

EXPECTED_PERSON_CRASH_PAIRS = [
    ("p1", "c1"),
    ("p2", "c1"),
    ("p3", "c1"),
    ("p4", "c2"),
    ("p5", None),
    ("p6", None),
    ("p7", None),
]
