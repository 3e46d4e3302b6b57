"""Generate small input tables with a high rate of every kind of data quality issue.

All data is synthetic, including the malformed responses. IDs, locations and timestamps are drawn from small
pools so that duplicates, ties, transitive matches and boundary values all occur.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from crashlake.datasets import CRASH, PEOPLE, VEHICLE, Dataset
from crashlake.plans.rules import STANDARD_RULES
from tests.support.tables import Record, fix, make_response, update, write_tables

_EDGE_CASE_INTEGERS = (
    None,
    "",
    " 7 ",
    "+3",
    "-2",
    "025",
    "30.0",
    "1,200",
    "NaN",
    "\t4",
    "5\n",
    "٣",
    "9223372036854775808",
)
_EDGE_CASE_NUMBERS = (
    None,
    None,
    "",
    "NaN",
    " NaN",
    "7.",
    ".5",
    "1e1",
    "-0",
    " 12 ",
    "12d",
    "Infinity",
    "1e999",
    "0x10",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2023-02-30T10:00:00",
    "2023-05-05",
    "2023-05-05 10:00:00",
    "2023-05-05T24:00:00",
    "2023-05-05T10:00:00Z",
    "2023-05-05T10:00:00.1234567",
    "2022-12-31T23:59:59.999999",
    "2023-01-01T00:00:00",
    "2023-12-31T23:59:59.000",
    "2023-12-31T23:59:59.5",
)
_EDGE_CASE_STRINGS = (
    None,
    None,
    "",
    " ",
    "UNKNOWN",
    "OTHER",
    "NONE",
    "null",
    "Ünï 😀",
    "～",
    'a"b\\c\n',
)
_INVALID_BODIES = (
    None,
    "",
    "null",
    "<html>Closed</html>",
    '{"error": true}',
    '[{"person_id": "cut off',
    '[{"person_id": "x"}] trailing',
    '[{"person_id": "x"}][]',
    '[{"person_id": "x"}, null]',
    '[{"person_id": "x"}, 1]',
    "[[]]",
    "[{'person_id': 'x'}]",
)
# Times generated from the second entry span the North American daylight saving time gap.
_HOT_TIMESTAMPS = (
    datetime(2022, 2, 1, 8),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 12, 31, 23),
)
_DEVICES = ("NO CONTROLS", "FAULTY", "faulty")
_LIGHTINGS = ("DAYLIGHT", "DARKNESS", "DARKNESS, STREET LIT", "daylight")
_INJURIES = ("NO INJURY", "NO INJURY", "POSSIBLE", "MINOR", "INCAPACITATING", "FATAL")
_NUM_CRASH_IDS = 260
_NUM_VEHICLE_IDS = 380


class _RecordGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(
        self,
        value: object,
        edge_cases: Sequence[str | None],
        edge_case_rate: float = 0.06,
    ) -> str | None:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else str(value)
        )

    def category(self, *values: str) -> str | None:
        return self.mostly(self.random.choice(values), _EDGE_CASE_STRINGS, 0.15)

    def integer(self, upper_bound: int) -> str | None:
        return self.mostly(
            self.random.randrange(upper_bound), _EDGE_CASE_INTEGERS, 0.04
        )

    def key(self, num_keys: int, hot_key_rate: float) -> int:
        return (
            0
            if self.random.random() < hot_key_rate
            else self.random.randrange(num_keys)
        )

    def moment(self) -> datetime:
        if self.random.random() < 0.7:
            return self.random.choice(_HOT_TIMESTAMPS) + timedelta(
                minutes=5 * self.random.randrange(26)
            )
        return datetime(2022, 1, 1) + timedelta(
            milliseconds=self.random.randrange(760 * 86_400_000)
        )

    def time(self, timestamp: datetime) -> str | None:
        return self.mostly(
            timestamp.isoformat(timespec="milliseconds"), _EDGE_CASE_TIMESTAMPS, 0.1
        )

    def filler(self, dataset: Dataset) -> Record:
        return {
            name: self.mostly("Y", (None, None, None, None, None, ""), 0.95)
            for name in dataset.columns
        }

    def crash(self) -> Record:
        timestamp = self.moment()
        choice = self.random.choice
        return self.filler(CRASH) | {
            "crash_record_id": f"c{self.key(_NUM_CRASH_IDS, 0.01)}",
            "crash_date": self.time(timestamp),
            "date_police_notified": self.time(
                timestamp + timedelta(seconds=choice((-1, 0, 59, 600, 86_459, 86_460)))
            ),
            "posted_speed_limit": self.integer(3),
            "street_no": self.mostly(
                self.random.randrange(-30, 70),
                (*_EDGE_CASE_INTEGERS, "9223372036854775807"),
            ),
            "num_units": self.integer(4),
            "injuries_total": self.mostly(
                choice((0, 0, 1, 2, 5)), (None, None, None, *_EDGE_CASE_INTEGERS), 0.15
            ),
            "crash_hour": self.mostly(
                timestamp.hour, ("08", "99", *_EDGE_CASE_INTEGERS)
            ),
            "crash_day_of_week": self.mostly(
                timestamp.isoweekday() % 7 + 1,
                ("07", "mon", "MON", "a.b", "", None),
                0.2,
            ),
            "crash_month": self.mostly(timestamp.month, ("13", *_EDGE_CASE_INTEGERS)),
            "street_direction": self.mostly(choice("NNNS"), (None, "", "n ", "W")),
            "street_name": self.category(
                "MAIN ST", " main st", "Große Straße", "GROSSE STRASSE", "élan", "ÉLAN"
            ),
            "beat_of_occurrence": self.category("11", "011"),
            "latitude": self.mostly(
                f"{1 + self.random.randrange(16) / 2000:.4f}",
                ("0", "91", "1001e-3", None, "NaN"),
            ),
            "longitude": self.mostly(
                f"{self.random.randrange(-16, 16) / 2000:.4f}",
                ("0", "181", "-2E-3", None, "x"),
            ),
            "device_condition": self.category(*_DEVICES),
            "lighting_condition": self.category(*_LIGHTINGS),
            "weather_condition": self.category("CLEAR", "RAIN", "SNOW"),
            "road_defect": self.category("NO DEFECTS", "RUT"),
            "crash_type": self.category("TOW", "DRIVE AWAY"),
            "first_crash_type": self.category("REAR END", "ANGLE"),
            "most_severe_injury": self.category(*_INJURIES),
            "prim_contributory_cause": self.category(
                "SPEED", "PHONE", "GLARE", "NOT DETERMINED"
            ),
            "sec_contributory_cause": self.category(
                "SPEED", "ANIMAL", "NOT DETERMINED"
            ),
        }

    def vehicle(self) -> Record:
        unit_id = self.random.randrange(500)
        choice = self.random.choice
        return self.filler(VEHICLE) | {
            "crash_unit_id": self.mostly(
                unit_id, (f"0{unit_id}", f" {unit_id}", f"{unit_id}-A"), 0.2
            ),
            "crash_record_id": self.mostly(
                f"c{self.key(_NUM_CRASH_IDS + 20, 0.3)}", (None, "C1", "")
            ),
            "vehicle_id": self.mostly(
                self.key(_NUM_VEHICLE_IDS, 0.005), _EDGE_CASE_NUMBERS, 0.1
            ),
            "crash_date": self.time(self.moment()),
            "unit_type": self.mostly(
                "DRIVER",
                (None, "PARKED", "pedestrian", "PEDESTRIAN", "BICYCLE", ""),
                0.2,
            ),
            "vehicle_year": self.mostly(
                choice(("2015", "2015.0", "2024", "1900")),
                ("2024.5", *_EDGE_CASE_NUMBERS),
                0.15,
            ),
            "lic_plate_state": self.category("IL"),
            "occupant_cnt": self.mostly(1, _EDGE_CASE_NUMBERS),
            "make": self.category("ALFA", "BETA"),
            "model": self.category("ONE", "TWO"),
            "vehicle_use": self.category("PERSONAL", "TAXI"),
            "vehicle_type": self.category("PASSENGER", "PICKUP", "BUS", "UNKNOWN/NA"),
            "vehicle_defect": self.category("BRAKES", "TIRES"),
            "first_contact_point": self.category("FRONT", "REAR"),
        }

    def person(self) -> Record:
        vehicle_id = f"{self.key(_NUM_VEHICLE_IDS + 20, 0.33)}{self.random.choice(('', '', '.0'))}"
        return self.filler(PEOPLE) | {
            "person_id": f"p{self.random.randrange(700)}",
            "person_type": self.category(
                "DRIVER", "PASSENGER", "PEDESTRIAN", "BICYCLE"
            ),
            "crash_record_id": self.mostly(
                f"c{self.key(_NUM_CRASH_IDS + 20, 0.33)}", (None, "c1 ")
            ),
            "vehicle_id": self.mostly(
                vehicle_id, (None,) * 10 + _EDGE_CASE_NUMBERS, 0.2
            ),
            "crash_date": self.time(self.moment()),
            "age": self.mostly(self.random.randrange(-2, 115), _EDGE_CASE_NUMBERS, 0.1),
            "sex": self.category("M", "F", "X"),
            "safety_equipment": self.category("BELT", "NOT USED"),
            "airbag_deployed": self.category("YES", "NO"),
            "injury_classification": self.category(*_INJURIES),
        }

    def with_copies(
        self, make_record: Callable[[], Record], count: int
    ) -> list[Record]:
        records = [make_record() for _ in range(count)]
        records += self.random.choices(records, k=count // 10)
        self.random.shuffle(records)
        return records

    def updates(
        self, dataset: Dataset, make_record: Callable[[], Record], count: int
    ) -> list[Record]:
        records = self.with_copies(make_record, count)
        hot_key = {dataset.record_id: records[0][dataset.record_id]}
        return [
            (
                update(
                    i,
                    record | hot_key,
                    self.random.randrange(50),
                    self.random.randrange(9),
                )
                if i % 3 == 0
                else update(
                    i, record, self.random.randrange(3), self.random.randrange(9)
                )
            )
            for i, record in enumerate(records)
        ]

    def fixes(self, count: int) -> list[Record]:
        choice, fixes = self.random.choice, []
        for i in range(count):
            dataset, make_record = choice(
                ((CRASH, self.crash), (VEHICLE, self.vehicle), (PEOPLE, self.person))
            )
            column = choice([*STANDARD_RULES[dataset].types, "no_such_column"])
            record_id = None if i % 20 == 0 else make_record()[dataset.record_id]
            raw_value = choice((None, "1", *_EDGE_CASE_NUMBERS))
            new_value = choice(("1", "2", "3", None, "abc"))
            fixes.append(fix(i, dataset.name, column, record_id, raw_value, new_value))
        return fixes

    def responses(self, count: int) -> list[Record]:
        factories = {
            CRASH.name: self.crash,
            VEHICLE.name: self.vehicle,
            PEOPLE.name: self.person,
        }
        responses = []
        for i in range(count):
            dataset = self.random.choice(list(factories))
            extra_fields = {
                f"new.{dataset} `key`": self.category("x"),
                f"never_filled_{dataset}": None,
            }
            records = [
                {
                    key: value
                    for key, value in factories[dataset]().items()
                    if value is not None
                }
                | (extra_fields if i % 4 == 0 else {})
                for _ in range(self.random.choice((0, 20, 40)))
            ]
            valid_body = json.dumps(
                records, indent=self.random.choice((None, 1)), ensure_ascii=i % 2 == 0
            )
            body = (
                _INVALID_BODIES[i // 5 % len(_INVALID_BODIES)]
                if i % 5 == 0
                else valid_body
            )
            status = self.random.choice((None, 503)) if i % 11 == 3 else 200
            responses.append(
                make_response(
                    i, dataset, self.random.randrange(16) * 9, body, status, i % 3
                )
            )
        return responses


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables and return the directory path."""
    generator = _RecordGenerator(seed)
    filter_values = (
        None,
        [],
        [None],
        ["", None],
        [*_DEVICES[:2], *_LIGHTINGS[:2]] * 2,
        ["NOWHERE"],
    )
    return write_tables(
        data_dir,
        crashes=generator.with_copies(generator.crash, 300),
        vehicles=generator.with_copies(generator.vehicle, 600),
        people=generator.with_copies(generator.person, 800),
        crash_updates=generator.updates(CRASH, generator.crash, 150),
        vehicle_updates=generator.updates(VEHICLE, generator.vehicle, 150),
        person_updates=generator.updates(PEOPLE, generator.person, 150),
        feed_pages=generator.responses(90),
        value_fixes=generator.fixes(4000),
        filter_selections=[
            {
                "selection_id": 10 * i + j,
                "device_conditions": devices,
                "lighting_conditions": lightings,
            }
            for i, devices in enumerate(filter_values)
            for j, lightings in enumerate(filter_values)
        ],
    )
