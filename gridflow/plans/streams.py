"""Jobs that run streaming queries over stored tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.inputs import read_input, stream_input
from gridflow.models.text import fit_classifier
from gridflow.operators.forecasts import get_latest_forecasts
from gridflow.operators.news import prepare_bulletins
from gridflow.operators.readings import READING_KEY
from gridflow.session import cached, small_splits, ensure_parallelism
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.tables import Warehouse
from gridflow.stores.forecasts import FORECAST_ALERTS
from gridflow.stores.news import SCORED_NEWS, save_classifier, load_classifier
from gridflow.stores.raw import UNIQUE_READINGS
from gridflow.streaming.forecasts import start_forecast_alerts
from gridflow.streaming.news import (
    CHECKED_INCIDENTS,
    start_incident_checks,
    start_news_scoring,
)
from gridflow.streaming.readings import (
    FAULT_SESSIONS,
    QUARTER_HOUR_LOAD,
    start_deduplication,
    start_fault_sessions,
    start_quarter_hour_aggregation,
)
from gridflow.streaming.runner import supervise_queries


def stream_quarter_hour_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate district load in 15-minute event-time windows, quarantining mistimed readings."""
    warehouse = Warehouse(spark, output)
    readings = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    supervise_queries(start_quarter_hour_aggregation(readings, warehouse))
    return warehouse.keyed(QUARTER_HOUR_LOAD).read()


def stream_reading_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate streaming readings into a table with one row per meter and cycle."""
    warehouse = Warehouse(spark, output)
    readings = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    with small_splits(spark):
        supervise_queries(start_deduplication(readings, warehouse))
    measurement_columns = ("energy_consumption", "voltage", "current", "status")
    deduplicated = warehouse.log(UNIQUE_READINGS).read()
    return deduplicated.select(
        *READING_KEY, "seq", "district", *measurement_columns, "received_at"
    )


def stream_fault_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize the voltage drops and overloads in streaming readings by distributor."""
    warehouse = Warehouse(spark, output)
    readings = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    supervise_queries(start_fault_sessions(readings, warehouse))
    sessions = warehouse.keyed(FAULT_SESSIONS).read()
    return sessions.select(
        "distributor_id",
        "session_start",
        "last_fault_at",
        "voltage_drop_count",
        "overload_count",
        "min_voltage",
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compare streaming district reports with stored forecasts and alert on errors above 15%."""
    warehouse = Warehouse(spark, output)
    reports = stream_input(spark, data_dir, "district_reports", batch_bytes)
    with cached(
        get_latest_forecasts(read_input(spark, data_dir, "forecast_log"))
    ) as forecasts:
        supervise_queries(start_forecast_alerts(reports, forecasts, warehouse))
    return (
        warehouse.log(FORECAST_ALERTS)
        .read()
        .drop("absolute_error", FORECAST_ALERTS.stamp)
    )


def stream_news_fault_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Confirm streaming incident bulletins by joining to voltage drops on district and time."""
    warehouse = Warehouse(spark, output)
    bulletins = stream_input(spark, data_dir, "news_bulletins", batch_bytes)
    readings = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    supervise_queries(start_incident_checks(bulletins, readings, warehouse))
    return warehouse.keyed(CHECKED_INCIDENTS).read()


def stream_news_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Classify and risk-score streaming news with a classifier trained once on stored bulletins."""
    warehouse = Warehouse(spark, output)
    if load_classifier(warehouse) is None:
        model = fit_classifier(
            ensure_parallelism(
                prepare_bulletins(read_input(spark, data_dir, "news_bulletins"))
            )
        )
        if model is not None:
            save_classifier(warehouse, model)
    if (classifier := load_classifier(warehouse)) is not None:
        messages = stream_input(spark, data_dir, "broker_messages", batch_bytes)
        supervise_queries(start_news_scoring(messages, classifier, warehouse))
    scored_news = warehouse.log(SCORED_NEWS).read()
    return scored_news.select(
        "seq",
        "district",
        "severity",
        "original_category",
        "predicted_category",
        "risk_score",
    )
