"""Helpers for building input tables from Python rows. All records are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crashlake.datasets import DATASETS, Dataset

Record = dict[str, object]

START = datetime(2024, 1, 1)

_TIME = pa.timestamp("us")
_SCHEMAS = {
    "feed_pages": {
        "response_id": pa.int64(),
        "dataset": pa.string(),
        "page_no": pa.int64(),
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "filter_selections": {
        "selection_id": pa.int64(),
        "device_conditions": pa.list_(pa.string()),
        "lighting_conditions": pa.list_(pa.string()),
    },
    "value_fixes": {"fix_id": pa.int64()}
    | dict.fromkeys(
        ("dataset", "column_name", "record_id", "raw_value", "new_value"), pa.string()
    ),
    **{
        dataset.table: dict.fromkeys(dataset.columns, pa.string())
        for dataset in DATASETS
    },
    **{
        dataset.updates_table: {
            "update_id": pa.int64(),
            "updated_at": _TIME,
            "landed_at": _TIME,
        }
        | dict.fromkeys(dataset.columns, pa.string())
        for dataset in DATASETS
    },
}


def crash(crash_record_id: str, **overrides: str | None) -> Record:
    """Build a crash record whose defaults pass the cleaning rules."""
    integer_fields = dict.fromkeys(
        ("posted_speed_limit", "street_no", "num_units", "crash_hour", "crash_month"),
        "1",
    )
    defaults = {
        "crash_date": "2023-06-01T12:00:00.000",
        "street_direction": "N",
        **integer_fields,
    }
    return {"crash_record_id": crash_record_id, **defaults, **overrides}


def vehicle(
    crash_unit_id: str,
    crash_record_id: str | None,
    vehicle_id: str | None,
    **overrides: str | None,
) -> Record:
    """Build a vehicle record whose defaults pass the cleaning rules."""
    keys = {
        "crash_unit_id": crash_unit_id,
        "crash_record_id": crash_record_id,
        "vehicle_id": vehicle_id,
    }
    defaults = {"unit_type": "DRIVER", "vehicle_year": "2015", "lic_plate_state": "IL"}
    return {**keys, "crash_date": "2023-06-01T12:00:00.000", **defaults, **overrides}


def person(
    person_id: str,
    crash_record_id: str | None,
    vehicle_id: str | None,
    **overrides: str | None,
) -> Record:
    """Build a person record whose defaults pass the cleaning rules."""
    keys = {
        "person_id": person_id,
        "crash_record_id": crash_record_id,
        "vehicle_id": vehicle_id,
    }
    return {**keys, "crash_date": "2023-06-01T12:00:00.000", **overrides}


def update(
    update_id: int, record: Record, made_on_day: int = 0, landed_on_day: int = 0
) -> Record:
    """Build an update row holding a new version of a record."""
    times = {
        "updated_at": START + timedelta(days=made_on_day),
        "landed_at": START + timedelta(days=landed_on_day),
    }
    return {"update_id": update_id, **times, **record}


def fix(
    fix_id: int,
    dataset: str,
    column: str,
    record_id: str | None,
    raw: str | None,
    new: str | None,
) -> Record:
    """Build a manual correction of a raw value for one record, or for all records if record_id is None."""
    return dict(
        zip(
            _SCHEMAS["value_fixes"],
            (fix_id, dataset, column, record_id, raw, new),
            strict=True,
        )
    )


def make_response(
    response_id: int,
    dataset: str,
    page_no: int,
    body: list[Record] | str | None,
    status: int | None = 200,
    minute: int = 0,
) -> Record:
    """Build a portal API response, serializing the body as JSON if it is a list of records."""
    return {
        "response_id": response_id,
        "dataset": dataset,
        "page_no": page_no,
        "fetched_at": START + timedelta(minutes=minute),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.pop(name, ())), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def make_dataframe(
    spark: SparkSession, table: Dataset | str, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from records using the full schema of a dataset or input table."""
    return spark.createDataFrame(
        _to_arrow_table(table if isinstance(table, str) else table.table, records)
    )


def _to_arrow_table(table: str, records: Iterable[Mapping[str, object]]) -> pa.Table:
    return pa.Table.from_pylist(list(records), pa.schema(_SCHEMAS[table]))
