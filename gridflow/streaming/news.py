"""Streaming flows that score news and confirm incidents against meter readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gridflow.models.text import NewsClassifier, classify_news
from gridflow.operators import news
from gridflow.operators.filters import filter_not_null
from gridflow.operators.readings import filter_meter_readings
from gridflow.schemas import ARRIVAL_FIELDS
from gridflow.session import cached
from gridflow.sources.messages import decode_news
from gridflow.sources.tables import TableSpec, Warehouse
from gridflow.stores.layout import six_hour_partitioning, read_nearby_rows
from gridflow.stores.news import SCORED_NEWS
from gridflow.streaming.runner import start_flow

OUTAGE_SIGNALS = TableSpec(
    "outage_signs",
    {
        **ARRIVAL_FIELDS,
        "district": "string",
        "is_incident": "boolean",
        "voltage": "double",
    },
    blocks=six_hour_partitioning("received_at"),
)

CHECKED_INCIDENTS = TableSpec(
    "checked_incidents",
    {
        "seq": "bigint",
        "district": "string",
        "drop_count": "bigint",
        "confirmed": "boolean",
        "min_voltage": "double",
        "first_drop_at": "timestamp",
    },
    keys=("seq",),
)


def start_news_scoring(
    messages: DataFrame,
    classifier: NewsClassifier,
    warehouse: Warehouse,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Classify each news message that contains text and score its risk by predicted category."""
    bulletins = news.prepare_bulletins(decode_news(messages)).withColumnRenamed(
        "category", "original_category"
    )
    scored_df = news.with_risk_score(
        classify_news(bulletins, classifier), "predicted_category"
    )
    sink = warehouse.log(SCORED_NEWS).append
    return start_flow(scored_df, warehouse, "news_scoring", sink, interval)


def start_incident_checks(
    bulletins: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    window: timedelta = news.CONFIRMATION_WINDOW,
) -> StreamingQuery:
    """Incrementally check each incident bulletin against voltage drops within ``window`` of it.

    A stream-stream join would emit every incident-drop pair, and an outage in a large district
    produces many of both. Instead, both are appended to a table and each batch recomputes the
    incidents it affects, so the result does not depend on the lag between the streams.
    """
    incidents = news.filter_incident_bulletins(bulletins)
    voltage_drops = (
        filter_not_null(filter_meter_readings(readings), "district")
        .filter(col("status") == "voltage_drop")
        .select(*ARRIVAL_FIELDS, "district", lit(False).alias("is_incident"), "voltage")
    )
    signal_table = warehouse.log(OUTAGE_SIGNALS)

    def upsert_incident_checks(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            signal_table.append(batch_df, load)
            affected_df = read_nearby_rows(
                signal_table, batch_df, "district", window
            ).filter("is_incident")
            nearby_drops = read_nearby_rows(
                signal_table, batch_df, "district", window, 2
            ).filter("NOT is_incident")
            checked_df = news.confirm_incidents_with_voltage_drops(
                affected_df.select(*incidents.columns), nearby_drops, window
            )
            warehouse.keyed(CHECKED_INCIDENTS).upsert(checked_df, load)

    signals = voltage_drops.unionByName(
        incidents.withColumn("is_incident", lit(True)), allowMissingColumns=True
    )
    return start_flow(
        signals, warehouse, "incident_checks", upsert_incident_checks, interval
    )
