"""Streaming comparison of district reports against forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.forecasts import compute_forecast_errors, filter_large_errors
from gridflow.sources.tables import Warehouse
from gridflow.stores.forecasts import FORECAST_ALERTS
from gridflow.streaming.runner import start_flow


def start_forecast_alerts(
    reports: DataFrame,
    forecasts: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append an alert for each report with a large forecast error, deduplicating replayed reports."""
    large_errors = filter_large_errors(compute_forecast_errors(reports, forecasts))
    sink = warehouse.log(FORECAST_ALERTS).append_new
    return start_flow(large_errors, warehouse, "forecast_alerts", sink, interval)
