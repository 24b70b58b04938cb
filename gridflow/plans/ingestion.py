"""Jobs that ingest raw broker messages."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from gridflow.inputs import (
    expected_districts,
    resolve_fleet,
    resolve_meter_count,
    read_input,
    stream_input,
)
from gridflow.operators.cycles import (
    AUDIT_COUNT_COLUMNS,
    PURGE_GRACE_PERIOD,
    READING_COUNT_COLUMNS,
)
from gridflow.operators.fleet import Fleet
from gridflow.operators.quality import (
    with_meter_coverage,
    with_duplicate_and_missing_counts,
)
from gridflow.operators.readings import DEFAULT_LIMITS, ReadingLimits
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import (
    GRID_TOPICS,
    INPUT_SCHEMAS,
    LOAD_METRIC_FIELDS,
    METER_TOPIC,
    empty_frame,
)
from gridflow.sources.broker import subscribe_to_log, make_topic_subscriber
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.messages import decode_readings, get_rejected_messages
from gridflow.sources.tables import LogTable, TableSpec, Warehouse
from gridflow.stores.districts import DISTRICT_LOAD, REPRESENTATION
from gridflow.stores.ledger import CycleLedger
from gridflow.stores.quality import QUALITY_REPORT, REPORT_SCHEMA
from gridflow.stores.raw import LANDING_TABLES, NEWS, WEATHER
from gridflow.streaming.ingestion import (
    MeterReports,
    start_meter_reports,
    start_news_ingestion,
    start_ingestion_service,
    start_weather_ingestion,
)
from gridflow.streaming.landing import CycleCloser, start_landing
from gridflow.streaming.runner import start_flow, supervise_queries


def meter_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw meter messages into typed readings with a parsed event time."""
    return decode_readings(read_input(spark, data_dir, "broker_messages")).drop(
        "received_at"
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages excluded from all reports, so that their producers can be fixed."""
    rejected = get_rejected_messages(read_input(spark, data_dir, "broker_messages"))
    quarantine = Warehouse(spark, output).publish("rejected_messages", rejected)
    return quarantine.select("seq", "topic", "reason", "payload")


def district_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream meter messages into the district load table, its risk alerts and cycle progress."""
    warehouse = Warehouse(spark, output)
    fleet = Fleet(expected_districts(spark, data_dir, districts))
    config = MeterReports(fleet, ["districts"], limits, fault_share)
    supervise_queries(
        start_meter_reports(
            _stream_messages(spark, data_dir, batch_bytes), warehouse, config
        )
    )
    district_load = warehouse.keyed(DISTRICT_LOAD).read()
    return district_load.select(
        "cycle_id",
        "district",
        "city",
        "zone_type",
        "latitude",
        "longitude",
        "concentrator_id",
        *LOAD_METRIC_FIELDS,
        "invalid_record_count",
        "quality_score",
        "district_status",
        "last_meter_timestamp",
    )


def quality_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    meters: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream meter messages into a quality report per cycle, with estimated coverage and alerts."""
    warehouse = Warehouse(spark, output)
    config = MeterReports(
        resolve_fleet(spark, data_dir, districts, meters), ["quality"], limits
    )
    supervise_queries(
        start_meter_reports(
            _stream_messages(spark, data_dir, batch_bytes), warehouse, config
        )
    )
    return warehouse.keyed(QUALITY_REPORT).read().select(*REPORT_SCHEMA)


def representation_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    meters: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream meter messages into a report of representation rates per district."""
    warehouse = Warehouse(spark, output)
    fleet = Fleet(meters=resolve_meter_count(spark, data_dir, meters))
    config = MeterReports(fleet, ["representation"])
    supervise_queries(
        start_meter_reports(
            _stream_messages(spark, data_dir, batch_bytes), warehouse, config
        )
    )
    return warehouse.keyed(REPRESENTATION).read().select(*REPRESENTATION.schema)


def weather_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream weather messages into a typed, append-only table."""
    warehouse = Warehouse(spark, output)
    supervise_queries(
        start_weather_ingestion(
            _stream_messages(spark, data_dir, batch_bytes), warehouse
        )
    )
    return warehouse.log(WEATHER).read().drop("received_at", WEATHER.stamp)


def news_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream news messages into a typed, append-only table."""
    warehouse = Warehouse(spark, output)
    supervise_queries(
        start_news_ingestion(_stream_messages(spark, data_dir, batch_bytes), warehouse)
    )
    return warehouse.log(NEWS).read().drop("received_at", NEWS.stamp)


def ingestion_service_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    meters: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Test recovery: stop the ingestion service midway, restart it and audit its tables.

    Input messages are delivered to the service's inbox in two halves, split by hash, with a
    restart in between.
    """
    warehouse = Warehouse(spark, output)
    fleet = resolve_fleet(spark, data_dir, districts, meters)
    config = MeterReports(fleet, limits=limits, fault_share=fault_share)
    inbox = _open_message_log(warehouse, "service")
    is_early = xxhash64("seq") < 0
    for flow_name, predicate in {
        "early_delivery": is_early,
        "late_delivery": ~is_early,
    }.items():
        messages = _stream_messages(spark, data_dir, batch_bytes).filter(predicate)
        supervise_queries(start_flow(messages, warehouse, flow_name, inbox.append))
        subscribe = make_topic_subscriber(inbox.stream(batch_bytes))
        supervise_queries(
            *start_ingestion_service(subscribe, warehouse, config, interval=None)
        )
    audit_specs = {
        "districts": (warehouse.keyed(DISTRICT_LOAD), col("total_meters")),
        "quality": (warehouse.keyed(QUALITY_REPORT), col("total_records")),
        "representation": (warehouse.keyed(REPRESENTATION), col("meter_count")),
        "weather": (warehouse.log(WEATHER), lit(1)),
        "news": (warehouse.log(NEWS), lit(1)),
    }
    audits = (
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(messages_per_row), lit(0)).alias("message_count"),
        )
        for name, (table, messages_per_row) in audit_specs.items()
    )
    return reduce(DataFrame.unionByName, audits)


def grid_landing_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Route the meter, distributor and concentrator topics into separate raw landing tables."""
    warehouse = Warehouse(spark, output)
    supervise_queries(
        start_landing(_stream_messages(spark, data_dir, batch_bytes), warehouse)
    )

    def read_landing_table(topic: str) -> DataFrame:
        energy_column = (
            "energy_consumption" if topic == METER_TOPIC else "total_energy_consumption"
        )
        messages = warehouse.log(LANDING_TABLES[topic]).read()
        return messages.select(
            "seq",
            lit(topic).alias("table_name"),
            "level",
            "cycle_id",
            "concentrator_id",
            "district",
            col(energy_column).alias("energy"),
            "event_time",
            "time_defaulted",
        )

    return reduce(DataFrame.unionByName, map(read_landing_table, LANDING_TABLES))


def cycle_close_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    purge: bool = True,
    grace_seconds: float = PURGE_GRACE_PERIOD.total_seconds(),
    districts: int | None = None,
    concentrators: int | None = None,
    in_arrival_order: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Close each cycle once all concentrators have reported, audit it and purge its readings.

    Set ``in_arrival_order`` if the input files were written in arrival order. Cycles then close
    per micro-batch, which limits the raw readings stored at any time. Otherwise they close after
    all input has been ingested.
    """
    warehouse = Warehouse(spark, output)
    fleet = Fleet(
        expected_districts(spark, data_dir, districts), concentrators=concentrators
    )
    ledger = CycleLedger(warehouse, opening=read_input(spark, data_dir, "cycle_ledger"))
    grace_period = timedelta(seconds=grace_seconds)
    closer = CycleCloser(warehouse, MeterReports(fleet, names=()), purge, grace_period)
    closer.backfill(_stream_messages(spark, data_dir, batch_bytes), in_arrival_order)
    return ledger.audits().select(
        "cycle_id",
        "status",
        "completed_at",
        *AUDIT_COUNT_COLUMNS,
        "late_meter_count",
        "raw_meter_deleted",
    )


def cycle_close_quality_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    purge: bool = True,
    grace_seconds: float = PURGE_GRACE_PERIOD.total_seconds(),
    districts: int | None = None,
    meters: int | None = None,
    concentrators: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    in_arrival_order: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute exact duplicate counts and coverage at cycle close, and reconcile streaming alerts.

    Extends ``cycle_close_job`` with the streaming quality report. The audit is stored before the
    purge.
    """
    warehouse = Warehouse(spark, output)
    fleet = resolve_fleet(spark, data_dir, districts, meters, concentrators)
    ledger = CycleLedger(warehouse, opening=read_input(spark, data_dir, "cycle_ledger"))
    grace_period = timedelta(seconds=grace_seconds)
    closer = CycleCloser(
        warehouse, MeterReports(fleet, ["quality"], limits), purge, grace_period
    )
    closer.backfill(_stream_messages(spark, data_dir, batch_bytes), in_arrival_order)
    audits = ledger.audits().select("cycle_id", "completed_at", *READING_COUNT_COLUMNS)
    return with_meter_coverage(
        with_duplicate_and_missing_counts(audits, fleet.districts), fleet.meters
    ).withColumns(
        {
            "duplicates_alert": col("duplicate_count") > 0,
            "district_coverage_alert": col("missing_districts_count") > 0,
        }
    )


def live_topic_subscription(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    meters: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Subscribe to the tail of a live message log, run all flows and count messages per topic.

    Input messages are published to the log after the subscription is established. To consume from
    a Kafka broker instead, run ``gridflow serve``.
    """
    warehouse = Warehouse(spark, output)
    fleet = resolve_fleet(spark, data_dir, districts, meters)
    config = MeterReports(fleet, limits=limits, fault_share=fault_share)
    log = _open_message_log(warehouse, "live")
    subscribe = partial(
        subscribe_to_log, warehouse, log.loads.folder.path, batch_bytes=batch_bytes
    )
    grid_messages = subscribe(GRID_TOPICS)
    input_messages = _stream_messages(spark, data_dir, batch_bytes)
    supervise_queries(start_flow(input_messages, warehouse, "publication", log.append))
    supervise_queries(
        start_landing(grid_messages, warehouse),
        *start_ingestion_service(subscribe, warehouse, config, interval=None),
    )
    messages_by_topic = {
        spec.name: warehouse.log(spec).read()
        for spec in (*LANDING_TABLES.values(), WEATHER, NEWS)
    }
    topic_stats = (
        messages.agg(
            lit(topic).alias("topic"),
            count("*").alias("stored_messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        for topic, messages in messages_by_topic.items()
    )
    return reduce(DataFrame.unionByName, topic_stats)


def _stream_messages(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    return stream_input(spark, data_dir, "broker_messages", batch_bytes)


def _open_message_log(warehouse: Warehouse, name: str) -> LogTable:
    """Open and initialise a message log so that it can be streamed even while empty."""
    inbox = warehouse.log(TableSpec(f"inbox/{name}", INPUT_SCHEMAS["broker_messages"]))
    inbox.append(empty_frame(warehouse.spark, inbox.spec.schema), "creation")
    return inbox
