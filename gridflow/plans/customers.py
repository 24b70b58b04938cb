"""Reports on meter-level consumption."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.inputs import read_input
from gridflow.models import fraud, profiles
from gridflow.operators import customers, tariffs
from gridflow.operators.forecasts import get_latest_forecasts
from gridflow.operators.readings import get_billable_readings
from gridflow.sources.tables import Warehouse


def meter_hourly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's consumption by hour for itemised billing."""
    return customers.build_hourly_statement(_read_billable_readings(spark, data_dir))


def meter_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's mean consumption with its district's, flagging those 30% above it."""
    return customers.compare_to_peers(_read_billable_readings(spark, data_dir))


def anonymous_load_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_meters: int = customers.ANONYMITY_THRESHOLD,
) -> DataFrame:
    """Export load for retention and sharing, with a minimum group size to anonymise households."""
    export = customers.anonymous_load(
        _read_billable_readings(spark, data_dir), min_meters
    )
    return Warehouse(spark, output).publish("anonymous_load", export)


def dynamic_tariff_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a tariff band per district and cycle, and aggregate consumption by meter and band."""
    forecasts = get_latest_forecasts(read_input(spark, data_dir, "forecast_log"))
    bands = tariffs.build_band_schedule(
        forecasts, read_input(spark, data_dir, "district_registry")
    )
    schedule = Warehouse(spark, output).publish("tariff_schedule", bands)
    return tariffs.aggregate_consumption_by_band(
        _read_billable_readings(spark, data_dir), schedule
    )


def load_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = profiles.NUM_CLUSTERS
) -> DataFrame:
    """Cluster meters by daily load profile to identify demand that a tariff could shift."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(_read_billable_readings(spark, data_dir)),
        clusters,
    )


def meter_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter for abnormal consumption that may indicate theft, and include the reason."""
    return fraud.score_fraud(
        fraud.compute_tampering_signals(_read_billable_readings(spark, data_dir))
    )


def _read_billable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_billable_readings(read_input(spark, data_dir, "meter_readings"))
