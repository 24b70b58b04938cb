"""Tariff bands based on forecast load, and per-meter consumption by band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridflow.functions.exact import exact_sum, percent
from gridflow.functions.labels import traffic_light_status
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.joins import lookup_join
from gridflow.operators.risk import SATURATION_THRESHOLDS, with_capacity

STANDARD_BAND = "standard"


def build_band_schedule(
    forecasts: DataFrame, district_registry: DataFrame
) -> DataFrame:
    """Assign each cycle and district a traffic-light ``band`` by forecast capacity utilization."""
    predicted = col("predicted_consumption")
    capacity = col("capacity")
    return (
        with_capacity(forecasts, district_registry)
        .filter((capacity > 0) & predicted.isNotNull())
        .select(
            col("predicted_cycle_id").alias("cycle_id"),
            "district",
            traffic_light_status(predicted, capacity, SATURATION_THRESHOLDS).alias(
                "band"
            ),
        )
    )


def aggregate_consumption_by_band(
    billable_readings: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Compute each meter's reading count, energy and share of its total energy by band.

    Readings without a scheduled band default to the standard band.
    """
    energy = col("energy")
    return (
        lookup_join(billable_readings, schedule, DISTRICT_KEY)
        .fillna({"band": STANDARD_BAND})
        .groupBy("meter_id", "band")
        .agg(
            count("*").alias("reading_count"),
            exact_sum(col("energy_consumption")).alias("energy"),
        )
        .withColumn(
            "share_percent",
            percent(energy, F.sum(energy).over(Window.partitionBy("meter_id"))),
        )
    )
