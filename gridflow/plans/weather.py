"""Reports on weather and its effect on load."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.inputs import district_rows, read_input
from gridflow.operators import weather
from gridflow.schemas import WEATHER_LABELS


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify weather observations and flag cooling, heating, solar and wind risks."""
    observations = read_input(spark, data_dir, "weather_observations")
    return weather.classify_weather(observations).select(
        "seq", "city", "timestamp", *WEATHER_LABELS
    )


def weather_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each district report to the latest weather observation for its city."""
    return weather.with_latest_weather(
        district_rows(spark, data_dir),
        read_input(spark, data_dir, "weather_observations"),
    )


def temperature_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's load-temperature correlation and its load level in hot hours."""
    return weather.compute_temperature_sensitivity(
        district_rows(spark, data_dir),
        read_input(spark, data_dir, "weather_observations"),
    )
