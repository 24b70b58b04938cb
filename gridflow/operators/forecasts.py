"""Evaluation of stored forecasts against actual load and district capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gridflow.functions.exact import (
    compare_percent,
    exact_abs_diff,
    exact_mean,
    percent,
)
from gridflow.functions.labels import traffic_light_status
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.districts import collect_series
from gridflow.operators.joins import lookup_join, scalar_aggregate
from gridflow.operators.ordering import newest_per_key
from gridflow.operators.risk import SATURATION_THRESHOLDS, with_capacity

FORECAST_KEY = ("predicted_cycle_id", "district")

# Bounds of the control room's orange status for the forecast percentage error.
ERROR_THRESHOLDS = (5, 15)

# Accuracy targets: RMSE as a percentage of the mean load, and R2.
RMSE_TARGET_PERCENT = 8
R2_TARGET = 0.85


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast for each cycle and district."""
    return newest_per_key(
        forecast_log, FORECAST_KEY, ["prediction_generated_at", "seq"]
    )


def filter_max_forecast_cycle(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with the maximum ``predicted_cycle_id``."""
    max_cycle_id = scalar_aggregate(forecasts, F.max("predicted_cycle_id"))
    return forecasts.filter(col("predicted_cycle_id") == max_cycle_id)


def with_forecast(
    districts: DataFrame, forecasts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``predicted_consumption`` by joining on cycle and district."""
    predictions = forecasts.selectExpr(
        "predicted_cycle_id AS cycle_id", "district", "predicted_consumption"
    )
    return lookup_join(districts, predictions, DISTRICT_KEY, how)


def compute_forecast_errors(districts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute errors for district rows that have a forecast. ``districts`` may be a stream.

    Missing values are treated as 0. The percentage error is 0 for a zero load and negative for a
    negative load.
    """
    actual = col("actual_consumption")
    error = col("absolute_error")
    return (
        with_forecast(districts, forecasts, "inner")
        .withColumnRenamed("total_energy_consumption", "actual_consumption")
        .fillna(0.0, ["actual_consumption", "predicted_consumption"])
        .withColumn(
            "absolute_error", exact_abs_diff(actual, col("predicted_consumption"))
        )
        .withColumn("percentage_error", coalesce(percent(error, actual), lit(0.0)))
    )


def filter_large_errors(
    errors: DataFrame, threshold_percent: float = ERROR_THRESHOLDS[1]
) -> DataFrame:
    """Return rows whose percentage error exceeds ``threshold_percent``."""
    comparison = compare_percent(
        col("absolute_error"), col("actual_consumption"), threshold_percent
    )
    return errors.filter(comparison > 0)


def collect_error_series(errors: DataFrame) -> DataFrame:
    """Collect each district's actual and predicted load by cycle, with the latest error and status."""
    series = collect_series("actual_consumption", "predicted_consumption")
    status = traffic_light_status(
        col("absolute_error"), element_at("actuals", -1), ERROR_THRESHOLDS
    )
    return (
        errors.groupBy("district")
        .agg(
            series["cycle_id"].alias("cycle_ids"),
            series["actual_consumption"].alias("actuals"),
            series["predicted_consumption"].alias("predictions"),
            F.max("cycle_id").alias("latest_cycle_id"),
            max_by("absolute_error", "cycle_id").alias("absolute_error"),
            max_by("percentage_error", "cycle_id").alias("percentage_error"),
        )
        .withColumn("light", coalesce(status, lit("green")))
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregates for ``mae``, ``rmse`` and ``r2_score``. R2 is null for constant actuals."""
    error = actual - predicted
    mse = avg(error * error)
    unexplained_variance_ratio = try_divide(mse, var_pop(actual))
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), 1 - unexplained_variance_ratio).alias(
            "r2_score"
        ),
    ]


def compute_accuracy_by_zone(errors: DataFrame) -> DataFrame:
    """Compute error metrics per zone type and check them against the accuracy targets."""
    actual = col("actual_consumption")
    mean_actual = col("mean_actual")
    target_checks = {
        "meets_rmse_target": col("rmse_percent") < RMSE_TARGET_PERCENT,
        "meets_r2_target": col("r2_score") >= R2_TARGET,
    }
    return (
        errors.fillna({"zone_type": "unknown"})
        .groupBy("zone_type")
        .agg(
            count("*").alias("comparison_count"),
            exact_mean(actual).alias("mean_actual"),
            *error_metrics(actual, col("predicted_consumption")),
        )
        .withColumn(
            "rmse_percent", when(mean_actual > 0, percent(col("rmse"), mean_actual))
        )
        .withColumns(target_checks)
        .fillna(False, list(target_checks))
    )


def build_saturation_warnings(
    forecasts: DataFrame, district_registry: DataFrame
) -> DataFrame:
    """Return forecasts whose share of district capacity reaches the orange or red threshold."""
    predicted = col("predicted_consumption")
    capacity = col("capacity")
    return (
        with_capacity(forecasts, district_registry)
        .withColumn("predicted_percent", percent(predicted, capacity))
        .withColumn(
            "light", traffic_light_status(predicted, capacity, SATURATION_THRESHOLDS)
        )
        .filter(
            (capacity > 0)
            & (compare_percent(predicted, capacity, SATURATION_THRESHOLDS[0]) >= 0)
        )
    )


def with_warning_outcome(warnings: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the actual load as a percentage of capacity, and whether it ``confirmed`` the warning."""
    actuals = districts.selectExpr(
        "cycle_id AS predicted_cycle_id",
        "district",
        "total_energy_consumption AS actual",
    )
    actual = col("actual")
    capacity = col("capacity")
    return (
        warnings.join(actuals, list(FORECAST_KEY), "left")
        .withColumn("actual_percent", percent(actual, capacity))
        .withColumn(
            "confirmed",
            compare_percent(actual, capacity, SATURATION_THRESHOLDS[0]) >= 0,
        )
        .drop("actual")
    )
