"""Tests for merging late readings: scan and sort costs, and handling of edge-case rows."""

import pytest

from gridflow.operators import consumption
from gridflow.operators.readings import with_validation_flags
from gridflow.sources import tables
from gridflow.stores.districts import (
    DISTRICT_LOAD,
    add_punctual_then_late,
    get_late_revisions,
)
from gridflow.streaming.readings import start_late_merge
from gridflow.streaming.runner import supervise_queries
from tests.builders import FileStreamSource, at, make_input_df, make_reading, values
from tests.compare import physical_plan


def test_sorts_only_revised_districts(spark, warehouse, monkeypatch):
    rows = [make_reading(district=name) for name in ("North", "South", "West")]
    rows.append(
        make_reading(district="South", timestamp=at().isoformat(), received_at=at(60))
    )
    sorted_districts = set()
    original = tables.newest_per_key

    def spy(versions, *args):
        sorted_districts.update(values(versions, "district"))
        return original(versions, *args)

    monkeypatch.setattr(tables, "newest_per_key", spy)

    add_punctual_then_late(
        warehouse,
        with_validation_flags(make_input_df(spark, "meter_readings", rows)),
        "first",
    )
    revisions = values(
        get_late_revisions(warehouse), "district", "late_readings", "total_meters"
    )

    assert revisions == [("South", 1, 2)]
    assert sorted_districts == {("South",)}
    stored_rows = values(
        warehouse.keyed(DISTRICT_LOAD).read(), "district", "total_meters"
    )
    assert stored_rows == [("North", 1), ("South", 2), ("West", 1)]


@pytest.mark.parametrize("rows_per_sort", [consumption.ROWS_PER_SORT, 2])
def test_batches_with_nulls_and_duplicates_are_scanned_once(
    spark, warehouse, tmp_path, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(consumption, "ROWS_PER_SORT", rows_per_sort)
    source = FileStreamSource(spark, tmp_path, "meter_readings")
    late_reading = make_reading(
        timestamp=at().isoformat(), received_at=at(60), status="overload"
    )
    rows_with_nulls = [
        {**late_reading, name: None} for name in ("cycle_id", "district", "timestamp")
    ]

    for batch in (
        [],
        [make_reading(), late_reading, late_reading, *rows_with_nulls],
        [late_reading],
    ):
        supervise_queries(
            query := start_late_merge(
                with_validation_flags(source.deliver(batch)), warehouse
            )
        )
        assert sum(
            progress["numInputRows"] for progress in query.recentProgress
        ) == len(batch)

    revisions = get_late_revisions(warehouse)
    assert physical_plan(revisions).count("Window [") == 2
    columns = ("late_readings", "total_meters", "status_before", "district_status")
    assert values(revisions, *columns) == [(3, 4, "normal", "overload_risk")]
