"""Ingest the three grid topics into landing tables, closing and purging cycles as reports arrive."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.cycles import PURGE_GRACE_PERIOD
from gridflow.operators.joins import scalar_aggregate
from gridflow.schemas import GRID_TOPICS, METER_TOPIC
from gridflow.session import cached, run_concurrently
from gridflow.sources.tables import AffectedValues, Warehouse
from gridflow.stores.ledger import CycleLedger
from gridflow.stores.quality import settle_quality_alerts
from gridflow.stores.raw import LANDING_TABLES, land_grid_messages
from gridflow.streaming.ingestion import MeterReports
from gridflow.streaming.runner import BatchSink, start_flow, supervise_queries


def start_landing(
    messages: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Append each grid topic to its landing table, skipping other topics and malformed payloads."""

    def land_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            land_grid_messages(warehouse, batch_df, load)

    return start_flow(
        _filter_grid_topics(messages), warehouse, "landing", land_batch, interval
    )


@dataclass(frozen=True)
class CycleCloser:
    """Lands the grid topics, closes each cycle once, runs an exact audit and purges its readings.

    The same flow maintains the configured ``reports``, if any. This makes it the single writer of
    the quality alerts, so it can replace a cycle's provisional alerts with exact ones on close.
    """

    warehouse: Warehouse
    reports: MeterReports
    purge: bool = True
    grace: timedelta = PURGE_GRACE_PERIOD

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that closes cycles after each micro-batch. Batches must be in arrival order.

        The grace period is measured in arrival time (``received_at``), so it never blocks the stream:
        a later batch performs the purge.
        """

        def land_and_close(batch_df: DataFrame, load: str) -> None:
            with cached(batch_df):
                self._land(batch_df, load)
                now = scalar_aggregate(batch_df, F.max("received_at"))
                self._close(CycleLedger(self.warehouse).last_landed_cycles(), now)

        return self._start(messages, land_and_close, interval)

    def backfill(self, messages: DataFrame, in_arrival_order: bool = False) -> None:
        """Process all available messages, then treat every grace period as expired.

        Unless ``in_arrival_order`` is set, any batch may contain a cycle's earliest messages, so all
        batches are landed before any cycle is closed.
        """
        supervise_queries(
            self.start(messages)
            if in_arrival_order
            else self._start(messages, self._land)
        )
        self._close(touched=None, now=None)

    def _start(
        self, messages: DataFrame, sink: BatchSink, interval: timedelta | None = None
    ) -> StreamingQuery:
        flow_name = "+".join(sorted(["closing", "landing", *self.reports.names]))
        return start_flow(
            _filter_grid_topics(messages), self.warehouse, flow_name, sink, interval
        )

    def _land(self, batch_df: DataFrame, load: str) -> None:
        steps = [
            land_grid_messages,
            *([self.reports.update] if self.reports.names else []),
        ]
        with cached(batch_df):
            actions = (partial(step, self.warehouse, batch_df, load) for step in steps)
            run_concurrently(self.warehouse.spark, *actions)

    def _close(self, touched: AffectedValues, now: Column | None) -> None:
        ledger = CycleLedger(self.warehouse)
        fleet = self.reports.fleet
        finalize_alerts = partial(settle_quality_alerts, self.warehouse, fleet=fleet)
        alerts_enabled = "quality" in self.reports.names
        ledger.close(
            fleet.reports_to_close, touched, finalize_alerts if alerts_enabled else None
        )
        if self.purge:
            ledger.purge(
                self.warehouse.log(LANDING_TABLES[METER_TOPIC]), now, self.grace
            )


def _filter_grid_topics(messages: DataFrame) -> DataFrame:
    return messages.filter(col("topic").isin(*GRID_TOPICS))
