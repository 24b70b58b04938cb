"""Tests for the query plans and results of batches that exceed the per-task sort threshold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, unhex

from gridflow.operators import consumption
from gridflow.operators.readings import with_validation_flags
from gridflow.plans.consumption import district_consumption
from gridflow.plans.storage import late_reading_merge
from gridflow.plans.streams import stream_reading_dedup
from gridflow.sources import tables
from gridflow.stores import districts
from gridflow.stores.raw import READING_ARCHIVE, archive_readings
from tests.builders import at, make_input_df, make_reading, values, write_tables
from tests.compare import assert_same_rows, physical_plan

# Synthetic test data: valid and deliberately malformed timestamps.
TIMESTAMPS = [
    "2025-05-19T12:09:59",
    "2025-05-19T12:10:00",
    "2025-05-19T12:10:00Z",
    "2025-05-19T12:10:00.5Z",
    "2025-05-19T12:10:00.050+00:00",
    "2025-05-19T12:00:00.007+00:00",
    "2025-05-19T12:10:00.000001-05:00",
    "2025-05-19T12:10:00.1234567",
    "2025-05-19T12:99:99.",
    "2025-05-19T13:00:00",
    "2025-05-19T12:1",
    "2025-05-19 12:10:00",
    "été",
    "",
]


def has_sort_before_shuffle(df) -> bool:
    return "Sort" in physical_plan(df).rpartition("Exchange ")[2]


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that collects its subsequent return values."""
    results, original = [], getattr(module, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def test_large_batch_produces_same_totals_without_sorting(spark, monkeypatch):
    pairs = [(first, second) for first in TIMESTAMPS for second in TIMESTAMPS]
    rows = [
        make_reading(
            cycle_id=cycle,
            timestamp=timestamp,
            received_at=at(i),
            voltage=160.0 + 30 * i,
        )
        for cycle, pair in enumerate(pairs)
        for i, timestamp in enumerate(pair)
    ]
    rows += [
        make_reading(timestamp="", received_at=at(9), city=None, zone_type="Commercial")
    ]
    readings = with_validation_flags(make_input_df(spark, "meter_readings", rows))
    expected = consumption.load_totals(readings).toArrow()
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", 10)

    totals = consumption.load_totals(readings)

    assert not has_sort_before_shuffle(totals)
    assert_same_rows(totals.toArrow(), expected)
    assert values(totals, "cycle_id", "last_meter_timestamp") == list(
        enumerate(map(max, pairs))
    )


def test_subtotal_count_does_not_grow_with_input_for_any_timestamp_format(
    spark, monkeypatch
):
    timestamp_formats = [
        "2025-05-19 12:10:{:02}+00:00",
        "2025-05-19T12:10:00.1234567{:02}Z",
        "20250519T1210{:02}Z",
        "17476566000{:02}",
    ]
    rows = [
        make_reading(cycle_id=cycle, timestamp=fmt.format(i))
        for cycle, fmt in enumerate(timestamp_formats)
        for i in range(30)
    ]
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", 10)
    subtotals = capture_return_values(monkeypatch, consumption, "_subtotals")

    totals = consumption.load_totals(
        with_validation_flags(make_input_df(spark, "meter_readings", rows))
    )

    assert [batch.count() for batch in subtotals] == [len(timestamp_formats)]
    expected = [(cycle, fmt.format(29)) for cycle, fmt in enumerate(timestamp_formats)]
    assert values(totals, "cycle_id", "last_meter_timestamp") == expected


def test_large_batch_returns_max_timestamp_string_unchanged(spark, monkeypatch):
    # Synthetic test data: deliberately malformed timestamps. The last two are not valid UTF-8.
    timestamps = [
        b"9" * 38,
        b"9" * 39,
        b"0" * 38 + b"1",
        b"000",
        b"007",
        b"-1e5",
        b" 1\n",
        b"a\x001",
    ]
    timestamps += ["٣5😀".encode(), "٣7😀".encode(), b"1\xff2", b"1\xfe3"]
    pairs = [(first, second) for first in timestamps for second in timestamps]
    rows = [
        make_reading(cycle_id=cycle, timestamp=timestamp.hex())
        for cycle, pair in enumerate(pairs)
        for timestamp in pair
    ]
    readings = make_input_df(spark, "meter_readings", rows)
    readings = readings.withColumn("timestamp", unhex("timestamp").cast("string"))
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", 10)

    totals = consumption.load_totals(with_validation_flags(readings))

    actual = totals.withColumn("last", lower(F.hex("last_meter_timestamp")))
    assert values(actual, "cycle_id", "last") == list(
        enumerate(max(pair).hex() for pair in pairs)
    )


def test_large_batch_merges_late_readings_without_sorting(spark, tmp_path, monkeypatch):
    late_reading = make_reading(
        timestamp=at().isoformat(), received_at=at(60), status="overload", voltage=220.0
    )
    data_dir = write_tables(
        tmp_path, meter_readings=[*(make_reading() for _ in range(19)), late_reading]
    )
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", 10)
    totals = capture_return_values(monkeypatch, districts, "load_totals")

    revisions = late_reading_merge(spark, data_dir).drop("total_energy_consumption")

    assert revisions.collect() == [
        (1, "North", 1, 20, 201.0, "normal", "overload_risk")
    ]
    assert [has_sort_before_shuffle(batch.select("*")) for batch in totals] == [False]


def test_large_backfill_groups_by_district_attributes_without_sorting(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_reading(city=city, latitude=latitude, timestamp=timestamp)
        for city in ("Rivertown", None)
        for latitude in (10.0, None)
        for timestamp in TIMESTAMPS
    ]
    data_dir = write_tables(tmp_path, meter_readings=rows)
    expected = district_consumption(spark, data_dir).toArrow()
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", 10)

    backfill = district_consumption(spark, data_dir)

    assert not has_sort_before_shuffle(backfill)
    assert physical_plan(backfill).count("Exchange ") == 2
    assert expected.num_rows == 4
    assert_same_rows(backfill.toArrow(), expected)


def test_large_batch_is_archived_in_small_range_partitions(
    spark, warehouse, monkeypatch
):
    rows = [make_reading(seq=seq) for seq in range(200)]
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 20)

    for batch in (rows[:150] + rows[:10], rows[100:]):
        archive_readings(warehouse, make_input_df(spark, "meter_readings", batch))

    archive = warehouse.log(READING_ARCHIVE).read()
    assert values(archive, "seq") == [(seq,) for seq in range(200)]
    rows_per_file = (
        spark.read.parquet(*archive.inputFiles()).groupBy("_metadata.file_path").count()
    )
    assert max(values(rows_per_file, "count")) <= (20,)


def test_large_batch_deduplication_sorts_only_once(spark, tmp_path, monkeypatch):
    keys = [(cycle, f"M{meter}") for cycle in (1, 9, 17) for meter in range(10)]
    rows = [
        make_reading(cycle_id=cycle, meter_id=meter, received_at=at(minute))
        for minute in (0, 2, 1)
        for cycle, meter in keys
    ]
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 20)
    deduplicated_batches = capture_return_values(monkeypatch, tables, "_winners")

    result = stream_reading_dedup(spark, write_tables(tmp_path, meter_readings=rows))

    assert values(result, "cycle_id", "meter_id", "received_at") == [
        (*key, at(2)) for key in keys
    ]
    assert [has_sort_before_shuffle(batch) for batch in deduplicated_batches] == [False]
