"""Test duplicate and coverage alerts on a fleet too large for sketch-based counts to be exact."""

from pyspark.sql.functions import col, concat, explode, lit, sequence

from gridflow.operators.fleet import Fleet
from gridflow.schemas import CONCENTRATOR_TOPIC, METER_TOPIC
from gridflow.sources.messages import encode
from gridflow.stores.quality import QUALITY_ALERTS, QUALITY_REPORT
from gridflow.streaming.ingestion import MeterReports
from gridflow.streaming.landing import CycleCloser
from gridflow.streaming.runner import supervise_queries
from tests.builders import (
    FileStreamSource,
    at,
    make_input_df,
    message,
    make_reading,
    report,
    values,
)

FLEET = Fleet(districts=10_000, meters=91_000, concentrators=1)


def make_cycle_messages(spark, cycle, duplicates=0, silent_districts=0):
    seq_col = explode(sequence(lit(1), lit(FLEET.meters + duplicates)))
    readings_df = make_input_df(
        spark, "meter_readings", [make_reading(cycle_id=cycle)]
    ).withColumn("seq", seq_col)
    id_columns = {
        "meter_id": concat(lit(f"M{cycle}-"), col("seq") % FLEET.meters),
        "district": (col("seq") % (FLEET.districts - silent_districts)).cast("string"),
    }
    return encode(
        readings_df.withColumns(id_columns), METER_TOPIC, "seq", "received_at"
    )


def test_live_alerts_use_estimates_until_finalized_by_exact_audit(
    spark, tmp_path, warehouse
):
    source = FileStreamSource(spark, tmp_path, "broker_messages")

    def ingest_and_get_alerts(*messages):
        cycle_closer = CycleCloser(warehouse, MeterReports(FLEET, ["quality"]))
        supervise_queries(cycle_closer.start(source.deliver(messages)))
        return values(warehouse.keyed(QUALITY_ALERTS).read(), "cycle_id", "alert_type")

    faults = {1: {}, 2: {"duplicates": 10}, 3: {"silent_districts": 1}}
    for cycle, fault in faults.items():
        make_cycle_messages(spark, cycle, **fault).write.parquet(
            str(source.folder), mode="append"
        )

    live_alerts = ingest_and_get_alerts()
    estimated_df = warehouse.keyed(QUALITY_REPORT).read().filter("duplicate_count > 0")
    duplicate_alerts = [
        (cycle, "duplicates") for (cycle,) in values(estimated_df, "cycle_id")
    ]
    assert live_alerts == sorted([*duplicate_alerts, (3, "district_coverage")])

    exact_alerts = [(2, "duplicates"), (3, "district_coverage")]
    assert live_alerts != exact_alerts
    closing_messages = (
        message(CONCENTRATOR_TOPIC, report(cycle_id=c, received_at=at(1)))
        for c in faults
    )
    assert ingest_and_get_alerts(*closing_messages) == exact_alerts
    late_messages = (
        message(METER_TOPIC, make_reading(cycle_id=c, received_at=at(9)))
        for c in faults
    )
    assert ingest_and_get_alerts(*late_messages) == exact_alerts
