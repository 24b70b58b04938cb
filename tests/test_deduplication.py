"""Tests for stream deduplication: scans and sorts per batch, and handling of edge-case rows."""

import pytest

from gridflow.session import estimate_row_count
from gridflow.sources import tables
from gridflow.stores.raw import UNIQUE_READINGS
from gridflow.streaming.readings import start_deduplication
from gridflow.streaming.runner import supervise_queries
from tests.builders import FileStreamSource, at, make_reading, values
from tests.costs import executed_plans


@pytest.mark.parametrize(
    ("rows_per_sort", "passes"), [(tables.ROWS_PER_SORT, 1), (20, 2)]
)
def test_writes_batch_without_extra_count_or_sort(
    spark, warehouse, tmp_path, monkeypatch, rows_per_sort, passes
):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", rows_per_sort)
    rows = [make_reading(cycle_id=cycle) for cycle in range(30)]
    stream = FileStreamSource(spark, tmp_path, "meter_readings").deliver(rows)

    with executed_plans(spark) as plans:
        supervise_queries(query := start_deduplication(stream, warehouse))

    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == passes * len(rows)
    (post_shuffle_plan,) = (
        plan.partition("Exchange")[0] for plan in plans if "WriteFiles" in plan
    )
    assert post_shuffle_plan.count(" Sort (") == 1


@pytest.mark.parametrize("rows_per_sort", [tables.ROWS_PER_SORT, 5])
def test_handles_null_keys_duplicates_and_empty_batches(
    spark, warehouse, tmp_path, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", rows_per_sort)
    source = FileStreamSource(spark, tmp_path, "meter_readings")
    null_key_rows = [
        make_reading(cycle_id=None),
        make_reading(meter_id=None),
        make_reading(level=None),
    ]
    first_batch = [
        make_reading(seq=1, cycle_id=7),
        make_reading(seq=2, cycle_id=7, received_at=at(1), district=None),
        make_reading(seq=3, cycle_id=-1, meter_id=""),
    ]
    second_batch = [
        make_reading(seq=4, cycle_id=7, received_at=at(2)),
        make_reading(seq=5, cycle_id=8),
    ]

    for batch in (
        null_key_rows,
        first_batch * 2 + null_key_rows,
        [],
        second_batch + first_batch,
    ):
        supervise_queries(start_deduplication(source.deliver(batch), warehouse))

    table = warehouse.log(UNIQUE_READINGS)
    expected = [(-1, "", 3), (7, "M1", 2), (8, "M1", 5)]
    assert values(table.read(), "cycle_id", "meter_id", "seq") == expected
    assert [values(table.read([cycle]), "seq") for cycle in (-1, 7, 8)] == [
        [(3,)],
        [(2,)],
        [(5,)],
    ]


def test_row_estimate_runs_count_only_when_source_size_is_unknown(spark, tmp_path):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)], 1), "seq bigint"
    )
    unknown_size_df.write.parquet(path := str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(path)

    with executed_plans(spark) as plans:
        assert estimate_row_count(parquet_df) >= 2

    assert plans == []
    assert estimate_row_count(unknown_size_df.union(parquet_df)) == 4
