"""Weather classification, grid risk flags and the temperature sensitivity of load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from gridflow.functions.clock import HOUR, event_time, floor_timestamp, sent_at
from gridflow.functions.exact import exact_mean
from gridflow.functions.labels import first_matching_label
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import ARRIVAL_ORDER
from gridflow.operators.temporal import as_of_join

MEASURES = ("temperature", "humidity", "cloudiness", "wind_speed")

# Thresholds at which weather strains the grid, in degrees Celsius, percent cloud cover and km/h.
COOLING_THRESHOLD = 30
HEATING_THRESHOLD = 10
SOLAR_VARIABILITY_THRESHOLD = 70
WIND_RISK_THRESHOLD = 35


def classify_weather(observations: DataFrame) -> DataFrame:
    """Add ``weather_condition`` and the four risk flags. Conditions on nulls count as false."""
    temperature, humidity, cloudiness, wind_speed = map(col, MEASURES)
    conditions = {
        "cloudy": (cloudiness > 75) & (humidity > 70),
        "windy": wind_speed > 35,
        "hot": temperature > 32,
        "cold": temperature < 10,
        "clear": cloudiness < 25,
    }
    risks = {
        "cooling_risk": temperature >= COOLING_THRESHOLD,
        "heating_risk": temperature <= HEATING_THRESHOLD,
        "solar_variability_risk": cloudiness >= SOLAR_VARIABILITY_THRESHOLD,
        "wind_risk": wind_speed >= WIND_RISK_THRESHOLD,
    }
    return (
        observations.withColumn(
            "weather_condition", first_matching_label(conditions, "partly_cloudy")
        )
        .withColumns(risks)
        .fillna(False, list(risks))
    )


def with_latest_weather(districts: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each row to its city's latest weather, using event time on both sides."""
    weather_history = observations.select(
        "city", event_time().alias("observed_at"), *ARRIVAL_ORDER, *MEASURES
    )
    loads = districts.select(
        "cycle_id",
        "district",
        "city",
        "total_energy_consumption",
        event_time().alias("reported_at"),
    )
    joined = as_of_join(
        loads, weather_history, ["city"], "reported_at", ["observed_at", *ARRIVAL_ORDER]
    )
    weather_cols = (f"as_of.{name}" for name in ("observed_at", *MEASURES))
    return joined.select(*loads.columns, *weather_cols).drop("reported_at")


def compute_temperature_sensitivity(
    districts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Correlate each district's hourly mean load with its city's hourly mean temperature."""
    hour = floor_timestamp(sent_at(), HOUR).alias("hour")
    loads = (
        filter_not_null(districts, "city", "total_energy_consumption")
        .groupBy("district", "city", hour)
        .agg(exact_mean(col("total_energy_consumption")).alias("energy"))
    )
    temperatures = (
        filter_not_null(observations, "city", "temperature")
        .select("seq", "city", hour, "temperature")
        .distinct()
        .groupBy("city", "hour")
        .agg(
            exact_mean(col("temperature")).alias("temperature"),
            (F.max("temperature") >= COOLING_THRESHOLD).alias("hot"),
        )
    )
    points = lookup_join(
        loads, filter_not_null(temperatures, "hour"), ["city", "hour"], "inner"
    )
    covariance = when(
        _has_variance("energy") & _has_variance("temperature"),
        covar_pop("energy", "temperature"),
    )
    stddev_product = stddev_pop("energy") * stddev_pop("temperature")
    return points.groupBy("district").agg(
        count("*").alias("point_count"),
        try_divide(covariance, stddev_product).alias("correlation"),
        try_divide(covariance, var_pop("temperature")).alias("kwh_per_degree"),
        avg(when(col("hot"), col("energy"))).alias("hot_mean_energy"),
        avg(when(~col("hot"), col("energy"))).alias("other_mean_energy"),
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)
