"""The ingestion service: meter reports, weather and news from a stream of messages.

Readings are accepted with unbounded lateness, so no watermark could evict a cycle's aggregates.
To avoid unbounded streaming state, the aggregates are stored in warehouse tables and each
micro-batch is merged into the affected rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.consumption import load_totals
from gridflow.operators.fleet import Fleet
from gridflow.operators.readings import (
    DEFAULT_LIMITS,
    ReadingLimits,
    with_validation_flags,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import METER_TOPIC, NEWS_TOPIC, WEATHER_TOPIC
from gridflow.session import cached, run_concurrently
from gridflow.sources.broker import Subscribe, make_topic_subscriber
from gridflow.sources.messages import decode_news, decode_topic, decode_weather
from gridflow.sources.tables import Warehouse
from gridflow.stores.districts import add_load_totals, add_representation
from gridflow.stores.quality import add_to_quality_report
from gridflow.stores.raw import NEWS, WEATHER
from gridflow.streaming.runner import start_flow

DEFAULT_INTERVAL = timedelta(seconds=30)

METER_REPORT_NAMES = ("districts", "quality", "representation")


@dataclass(frozen=True)
class MeterReports:
    """The ``names`` of the meter reports to maintain, with their validation limits and thresholds."""

    fleet: Fleet
    names: Sequence[str] = METER_REPORT_NAMES
    limits: ReadingLimits = DEFAULT_LIMITS
    fault_share: float = FAULT_SHARE_THRESHOLD

    def update(self, warehouse: Warehouse, messages: DataFrame, load: str) -> None:
        """Decode and validate a batch once, then merge it into each configured report."""
        readings = with_validation_flags(
            decode_topic(messages, METER_TOPIC), self.limits
        )
        fleet = self.fleet
        updates_by_name = {
            "districts": lambda: add_load_totals(
                warehouse,
                load_totals(readings),
                load,
                fleet.districts,
                self.fault_share,
            ),
            "quality": partial(add_to_quality_report, warehouse, readings, load, fleet),
            "representation": partial(
                add_representation, warehouse, readings, load, fleet.meters
            ),
        }
        first_update, *other_updates = (updates_by_name[name] for name in self.names)
        if other_updates:
            with cached(readings):
                readings.count()
                run_concurrently(warehouse.spark, first_update, *other_updates)
        else:
            first_update()


def start_meter_reports(
    messages: DataFrame,
    warehouse: Warehouse,
    config: MeterReports,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates the configured meter reports."""
    readings = make_topic_subscriber(messages)([METER_TOPIC])
    flow_name = "+".join(sorted(config.names))
    return start_flow(
        readings, warehouse, flow_name, partial(config.update, warehouse), interval
    )


def start_weather_ingestion(
    messages: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Append every weather message to the weather table."""
    sink = warehouse.log(WEATHER).append
    return start_flow(decode_weather(messages), warehouse, "weather", sink, interval)


def start_news_ingestion(
    messages: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Append every news message to the news table."""
    sink = warehouse.log(NEWS).append
    return start_flow(decode_news(messages), warehouse, "news", sink, interval)


def start_weather_and_news_ingestion(
    subscribe: Subscribe,
    warehouse: Warehouse,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> list[StreamingQuery]:
    """Start the weather and news flows, each subscribed to its own topic."""
    return [
        start_weather_ingestion(subscribe([WEATHER_TOPIC]), warehouse, interval),
        start_news_ingestion(subscribe([NEWS_TOPIC]), warehouse, interval),
    ]


def start_ingestion_service(
    subscribe: Subscribe,
    warehouse: Warehouse,
    config: MeterReports,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> list[StreamingQuery]:
    """Start the meter report, weather and news queries and return them for ``supervise_queries``."""
    return [
        start_meter_reports(subscribe([METER_TOPIC]), warehouse, config, interval),
        *start_weather_and_news_ingestion(subscribe, warehouse, interval),
    ]
