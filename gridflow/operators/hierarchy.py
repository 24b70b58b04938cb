"""Rollups from meters to distributors to concentrators, matching what the devices report.

Values are rounded at each level and the next level aggregates the rounded values, so the two steps
cannot be combined into a single SQL ``ROLLUP``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, min_by, when

from gridflow.functions.exact import exact_mean, exact_ratio, exact_sum, percent
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import newest_per_key, top_n_per_key
from gridflow.operators.readings import (
    get_billable_readings,
    fault_count_aggregates,
    filter_meter_readings,
)
from gridflow.operators.risk import capacity, concentrator_status, with_capacity
from gridflow.schemas import FAULT_COUNT_FIELDS, LOCATION_FIELDS

DISTRIBUTOR_KEY = ("cycle_id", "distributor_id")
CONCENTRATOR_KEY = ("cycle_id", "concentrator_id")
FEEDER_KEY = (*CONCENTRATOR_KEY, "distributor_id")

ENERGY_DECIMALS = 4
MEAN_DECIMALS = 2

DISTRICT_FIELDS = ("city", "district", "zone_type", "latitude", "longitude")
_ENERGY = "total_energy_consumption"
_MEAN_COLUMNS = ("voltage", "current")


def roll_up_to_distributors(
    readings: DataFrame, keys: Sequence[str] = DISTRIBUTOR_KEY
) -> DataFrame:
    """Aggregate readings by ``keys`` without deduplicating. Null measures are ignored.

    Selecting a string in an aggregate forces a sort-based aggregation. Readings are therefore
    pre-aggregated with the dimension columns in the grouping key, and only those partial aggregates
    are sorted to find the last non-null value of each dimension.
    """

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("seq"))).alias(name)

    def mean(name: str) -> Column:
        total = exact_sum(col(name))
        count = F.sum(f"{name}_count")
        return exact_ratio(total, count, MEAN_DECIMALS).alias(f"avg_{name}")

    dimensions = [
        name
        for name in ("city", *LOCATION_FIELDS)
        if name in readings.drop(*keys).columns
    ]
    partial_aggs = (
        filter_not_null(filter_meter_readings(readings), *keys)
        .groupBy(*keys, *dimensions)
        .agg(
            F.max("seq").alias("seq"),
            *(
                exact_sum(col(name)).alias(name)
                for name in ("energy_consumption", *_MEAN_COLUMNS)
            ),
            *(F.count(name).alias(f"{name}_count") for name in _MEAN_COLUMNS),
            F.count("*").alias("total_meters"),
            *fault_count_aggregates(),
        )
    )
    return partial_aggs.groupBy(*keys).agg(
        lit("distributor").alias("level"),
        *map(last_non_null, dimensions),
        F.round(exact_sum(col("energy_consumption")), ENERGY_DECIMALS).alias(_ENERGY),
        *map(mean, _MEAN_COLUMNS),
        *(F.sum(name).alias(name) for name in ("total_meters", *FAULT_COUNT_FIELDS)),
    )


def get_latest_feeder_reports(distributor_reports: DataFrame) -> DataFrame:
    """Return the latest report for each cycle, concentrator and distributor."""
    return newest_per_key(filter_not_null(distributor_reports, *FEEDER_KEY), FEEDER_KEY)


def roll_up_to_concentrators(
    distributors: DataFrame, district_registry: DataFrame
) -> DataFrame:
    """Aggregate distributors by concentrator, taking district fields from the lowest distributor ID."""
    return _with_status(
        with_capacity(_aggregate_by_concentrator(distributors), district_registry)
    )


def roll_up_to_registered_concentrators(
    distributors: DataFrame, district_registry: DataFrame
) -> DataFrame:
    """Aggregate distributors by concentrator, taking district fields from the registry."""
    totals = enrich_from_registry(
        _aggregate_by_concentrator(distributors), district_registry
    )
    return _with_status(totals.withColumn("capacity", capacity()))


def enrich_from_registry(df: DataFrame, district_registry: DataFrame) -> DataFrame:
    """Overwrite the district fields and add ``factor`` from the concentrator's registry entry."""
    entries = top_n_per_key(district_registry, ["concentrator_id"], ["district"], 1)
    district_lookup = entries.select("concentrator_id", *DISTRICT_FIELDS, "factor")
    return lookup_join(df.drop(*DISTRICT_FIELDS), district_lookup, ["concentrator_id"])


def reconcile_energy(distributor_reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile each distributor's reported energy with its metered energy over the same cycles."""
    reports = newest_per_key(
        filter_not_null(distributor_reports, *DISTRIBUTOR_KEY), DISTRIBUTOR_KEY
    )
    metered = (
        get_billable_readings(readings)
        .groupBy(*DISTRIBUTOR_KEY)
        .agg(
            F.count("*").alias("readings"), F.sum("energy_consumption").alias("metered")
        )
    )
    return (
        filter_not_null(reports, _ENERGY)
        .join(metered, list(DISTRIBUTOR_KEY))
        .groupBy("distributor_id")
        .agg(
            F.count("*").alias("cycles_compared"),
            F.sum("readings").alias("reading_count"),
            exact_sum(col(_ENERGY)).alias("reported_energy"),
            F.sum("metered").alias("metered_energy"),
        )
        .withColumn(
            "metered_percent", percent(col("metered_energy"), col("reported_energy"))
        )
    )


def _aggregate_by_concentrator(distributors: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    def meter_weighted_mean(name: str) -> Column:
        return exact_mean(col(name), col("total_meters"), MEAN_DECIMALS).alias(name)

    dimensions = [name for name in DISTRICT_FIELDS if name in distributors.columns]
    return distributors.groupBy(*CONCENTRATOR_KEY).agg(
        lit("concentrator").alias("level"),
        *(min_by(name, "distributor_id").alias(name) for name in dimensions),
        coalesce(exact_sum(col(_ENERGY)), lit(0.0)).alias(_ENERGY),
        meter_weighted_mean("avg_voltage"),
        meter_weighted_mean("avg_current"),
        sum_or_zero("total_meters"),
        F.count("*").alias("total_distributors"),
        sum_or_zero("overload_count"),
        sum_or_zero("voltage_drop_count"),
    )


def _with_status(concentrators: DataFrame) -> DataFrame:
    """Add ``district_status`` based on the unrounded energy, and round the energy."""
    return concentrators.withColumns(
        {
            "district_status": concentrator_status(),
            _ENERGY: F.round(_ENERGY, ENERGY_DECIMALS),
        }
    )
