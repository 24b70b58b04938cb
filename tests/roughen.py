"""Generate a dirty but valid copy of the input tables, with nulls, duplicates, ties and skew."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from gridflow.schemas import INPUT_SCHEMAS
from tests.builders import write_tables

_REGISTRY_TABLES = ("district_registry", "meter_registry", "cycle_ledger")
_REPLAYED_TABLES = (
    "meter_readings",
    "distributor_reports",
    "district_reports",
    "weather_observations",
)
_NON_NULL_COLUMNS = {
    "seq",
    "received_at",
    "topic",
    "predicted_cycle_id",
    "based_on_cycle_id",
    "prediction_generated_at",
    "run_id",
    "model_name",
    "task",
    "created_at",
}


def write_dirty_dataset(data_dir: str, output_dir: Path) -> str:
    """Write a copy of the input tables with synthetic data quality issues, using a fixed seed."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    hot_district = tables["district_registry"][0]["district"]
    for name, rows in tables.items():
        if name not in _REGISTRY_TABLES:
            non_null_cols = _NON_NULL_COLUMNS | (
                {"district"} if name == "forecast_log" else set()
            )
            for row in rows:
                # Seed by seq so that replayed messages remain duplicates after corruption.
                _corrupt_row(
                    row, non_null_cols, hot_district, random.Random(row["seq"])
                )
        if name in _REPLAYED_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _corrupt_row(
    row: dict, non_null_cols: set[str], hot_district: str, rng: random.Random
) -> None:
    if "district" in row and rng.random() < 0.2:
        row["district"] = hot_district
    if "received_at" in row and rng.random() < 0.5:
        received_at = row["received_at"]
        row["received_at"] = received_at.replace(
            minute=received_at.minute // 5 * 5, second=0, microsecond=0
        )
    for column, value in row.items():
        if column not in non_null_cols and rng.random() < 0.03:
            row[column] = None
        elif isinstance(value, float) and rng.random() < 0.2:
            row[column] = float(round(value))
