"""Test data builders. Each returns a valid input row whose fields can be overridden."""

import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridflow.schemas import ARRIVAL_FIELDS, INPUT_SCHEMAS, to_ddl

START_TIME = datetime(2025, 5, 19, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_LOCATION = {
    "city": "Rivertown",
    "district": "North",
    "zone_type": "Residential",
    "concentrator_id": "C1",
    "latitude": 10.0,
    "longitude": 20.0,
}
_sequence = itertools.count(1)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(minutes=minutes, seconds=seconds)


def _make_arrival_fields(overrides: dict) -> dict:
    received_at = overrides.get("received_at", START_TIME)
    return {
        "seq": next(_sequence),
        "received_at": received_at,
        "timestamp": received_at.isoformat(),
    }


def make_reading(**overrides) -> dict:
    identifiers = {
        "level": "meter",
        "cycle_id": 1,
        "meter_id": "M1",
        "distributor_id": "D1",
    }
    measures = {
        "energy_consumption": 0.2,
        "voltage": 200.0,
        "current": 4.0,
        "status": "normal",
    }
    return (
        _make_arrival_fields(overrides)
        | identifiers
        | _DEFAULT_LOCATION
        | measures
        | overrides
    )


def report(**overrides) -> dict:
    """Build a distributor or concentrator report."""
    identifiers = {"level": "concentrator", "cycle_id": 1, "distributor_id": "D1"}
    measures = {
        "total_energy_consumption": 20.0,
        "avg_voltage": 220.0,
        "avg_current": 4.0,
    }
    counts = {"total_meters": 100, "overload_count": 0, "voltage_drop_count": 0}
    return (
        _make_arrival_fields(overrides)
        | identifiers
        | _DEFAULT_LOCATION
        | measures
        | counts
        | overrides
    )


def make_bulletin(**overrides) -> dict:
    content = {
        "title": "Avis",
        "description": "Rien à signaler",
        "category": "normal_news",
    }
    return (
        _make_arrival_fields(overrides)
        | {"district": "North", "severity": "low"}
        | content
        | overrides
    )


def make_observation(**overrides) -> dict:
    measures = {
        "temperature": 20.0,
        "humidity": 50.0,
        "cloudiness": 50.0,
        "wind_speed": 10.0,
    }
    return (
        _make_arrival_fields(overrides) | {"city": "Rivertown"} | measures | overrides
    )


def make_forecast(**overrides) -> dict:
    identifiers = {
        "seq": next(_sequence),
        "predicted_cycle_id": 1,
        "based_on_cycle_id": 0,
    }
    prediction = {
        "predicted_consumption": 20.0,
        "total_meters": 100,
        "prediction_generated_at": START_TIME,
    }
    return identifiers | _DEFAULT_LOCATION | prediction | overrides


def district(name: str, **overrides) -> dict:
    """Build a district registry row."""
    return (
        _DEFAULT_LOCATION
        | {"district": name, "concentrator_id": f"C-{name}"}
        | overrides
    )


def message(topic: str, row: dict) -> dict:
    """Wrap a row in a broker message with a JSON payload."""
    payload = json.dumps(
        {name: value for name, value in row.items() if name not in ARRIVAL_FIELDS}
    )
    return {
        "seq": row["seq"],
        "received_at": row["received_at"],
        "topic": topic,
        "payload": payload,
    }


def make_raw_message(topic: str, payload: str | None) -> dict:
    return _make_arrival_fields({}) | {"topic": topic, "payload": payload}


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> Path:
    """Add a Parquet file to an input table stored as a directory."""
    file_path = data_dir / f"{table_name}.parquet" / f"{next(_sequence)}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), file_path)
    return file_path


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns), *columns)
    ]


class FileStreamSource:
    """A streaming source for an input table, to which tests add one Parquet file at a time."""

    def __init__(self, spark: SparkSession, parent_dir: Path, table_name: str):
        self.folder = parent_dir / f"feed-{table_name}"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(
            to_ddl(INPUT_SCHEMAS[table_name])
        ).parquet(str(self.folder))
        self._table = table_name

    def deliver(self, rows: Sequence[dict]) -> DataFrame:
        pq.write_table(
            _to_arrow_table(self._table, rows),
            self.folder / f"{next(_sequence)}.parquet",
        )
        return self.stream
