"""Reports on stored forecasts and logged training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridflow.inputs import district_rows, read_input
from gridflow.operators import forecasts, model_log, shedding
from gridflow.operators.dashboard import filter_districts, rank_districts
from gridflow.operators.readings import get_billable_readings
from gridflow.schemas import MODEL_METRICS
from gridflow.sources.tables import Warehouse
from gridflow.stores.forecasts import COMPARISONS


def forecast_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each stored forecast with the actual load and upsert the results."""
    table = Warehouse(spark, output).keyed(COMPARISONS)
    table.upsert_changed(_read_forecast_errors(spark, data_dir))
    return table.read().select(*COMPARISONS.schema)


def latest_forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by predicted consumption for the highest forecast cycle."""
    cycle_forecasts = forecasts.filter_max_forecast_cycle(
        read_input(spark, data_dir, "forecast_log")
    )
    ranking = rank_districts(
        forecasts.get_latest_forecasts(cycle_forecasts),
        "predicted_consumption",
        "predicted_cycle_id",
    )
    return ranking.select(
        "district",
        "position",
        "predicted_cycle_id",
        "based_on_cycle_id",
        "zone_type",
        "predicted_consumption",
        "latest_real_consumption",
        "prediction_generated_at",
    )


def forecast_error_history(
    spark: SparkSession, data_dir: str, districts: Sequence[str] | None = None
) -> DataFrame:
    """Return actual and predicted load series, latest error and status light per district."""
    return forecasts.collect_error_series(
        filter_districts(_read_forecast_errors(spark, data_dir), districts)
    )


def forecast_accuracy_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast errors per zone type with the accuracy targets to detect geographic bias."""
    return forecasts.compute_accuracy_by_zone(_read_forecast_errors(spark, data_dir))


def predictive_saturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag forecasts that approach capacity, and report whether the actual load confirmed them."""
    actuals = district_rows(spark, data_dir)
    return forecasts.with_warning_outcome(
        _read_saturation_warnings(spark, data_dir), actuals
    ).select(
        *forecasts.FORECAST_KEY,
        "capacity",
        "predicted_percent",
        "light",
        "actual_percent",
        "confirmed",
    )


def load_shedding_plan(
    spark: SparkSession, data_dir: str, cycle: int | None = None
) -> DataFrame:
    """Select customers to shed, by priority, to bring a cycle's forecast load to green status.

    Defaults to the highest forecast cycle.
    """
    forecast_log = read_input(spark, data_dir, "forecast_log")
    if cycle is not None:
        forecast_log = forecast_log.filter(col("predicted_cycle_id") == cycle)
    cycle_forecasts = forecasts.filter_max_forecast_cycle(forecast_log)
    warnings = forecasts.build_saturation_warnings(
        forecasts.get_latest_forecasts(cycle_forecasts),
        read_input(spark, data_dir, "district_registry"),
    )
    queue = shedding.build_shedding_queue(
        get_billable_readings(read_input(spark, data_dir, "meter_readings")),
        read_input(spark, data_dir, "meter_accounts"),
    )
    return shedding.build_shedding_plan(warnings, queue)


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged metrics of the load models, newest first."""
    return model_log.rank_by_recency(_read_model_runs(spark, data_dir)).select(
        "seq", "position", "model_name", *MODEL_METRICS, "created_at"
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best load model from each logged training run, and flag the current one."""
    return model_log.select_best_models(_read_model_runs(spark, data_dir)).select(
        "run_id",
        col("model_name").alias("best_model_name"),
        "mae",
        "rmse",
        "r2_score",
        "is_current",
    )


def model_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a load model's R2 falls by more than 10% from one training run to the next."""
    return model_log.detect_model_drift(_read_model_runs(spark, data_dir)).select(
        "seq",
        "run_id",
        "model_name",
        "created_at",
        "r2_score",
        "previous_r2_score",
        "drop_percent",
    )


def _read_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.compute_forecast_errors(
        district_rows(spark, data_dir),
        forecasts.get_latest_forecasts(read_input(spark, data_dir, "forecast_log")),
    )


def _read_saturation_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.build_saturation_warnings(
        forecasts.get_latest_forecasts(read_input(spark, data_dir, "forecast_log")),
        read_input(spark, data_dir, "district_registry"),
    )


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_log.filter_load_model_runs(read_input(spark, data_dir, "model_runs"))
