"""Views that expose warehouse tables as input tables, so reports can run on streaming output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from gridflow.schemas import (
    DISTRIBUTOR_TOPIC,
    INPUT_SCHEMAS,
    METER_TOPIC,
    conform_to_schema,
    empty_frame,
)
from gridflow.sources.tables import TableSpec, Warehouse
from gridflow.stores.districts import DISTRICT_LOAD
from gridflow.stores.forecasts import FORECASTS, MODEL_RUNS
from gridflow.stores.ledger import LEDGER
from gridflow.stores.raw import LANDING_TABLES, NEWS, WEATHER


def _read_district_reports(warehouse: Warehouse) -> DataFrame:
    return _read_with_surrogate_key(warehouse, DISTRICT_LOAD).withColumns(
        {
            "level": lit("concentrator"),
            "received_at": col("last_received_at"),
            "timestamp": col("last_meter_timestamp"),
            "total_distributors": lit(None),
        }
    )


def _read_with_surrogate_key(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a keyed table, adding a hash of its key columns as the surrogate key ``seq``."""
    return warehouse.keyed(spec).read().withColumn("seq", xxhash64(*spec.keys))


_VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "meter_readings": lambda warehouse: warehouse.log(
        LANDING_TABLES[METER_TOPIC]
    ).read(),
    "distributor_reports": lambda warehouse: warehouse.log(
        LANDING_TABLES[DISTRIBUTOR_TOPIC]
    ).read(),
    "district_reports": _read_district_reports,
    "weather_observations": lambda warehouse: warehouse.log(WEATHER)
    .read()
    .filter("readable"),
    "news_bulletins": lambda warehouse: warehouse.log(NEWS).read().filter("readable"),
    "forecast_log": lambda warehouse: _read_with_surrogate_key(warehouse, FORECASTS),
    "model_runs": lambda warehouse: warehouse.log(MODEL_RUNS).read(),
    "cycle_ledger": lambda warehouse: warehouse.keyed(LEDGER).read(),
}


def read_as_input_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the warehouse data for an input table, conformed to its schema. The result may be empty."""
    if table_name not in _VIEWS:
        return empty_frame(warehouse.spark, INPUT_SCHEMAS[table_name])
    return conform_to_schema(_VIEWS[table_name](warehouse), INPUT_SCHEMAS[table_name])
