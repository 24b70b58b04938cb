"""Test how much data archiving scans and shuffles, and how it handles edge-case rows."""

import pytest

from gridflow.sources import tables
from gridflow.stores.raw import READING_ARCHIVE, archive_readings
from gridflow.streaming.runner import start_flow
from tests.builders import FileStreamSource, make_input_df, make_reading, values
from tests.compare import physical_plan
from tests.test_large_batches import capture_return_values


@pytest.fixture
def archive(spark, warehouse):
    """Provide a function that archives a batch and returns the full archive."""

    def archive_batch(rows):
        archive_readings(warehouse, make_input_df(spark, "meter_readings", rows))
        return warehouse.log(READING_ARCHIVE).read()

    return archive_batch


def test_large_batch_is_shuffled_once_using_precomputed_bounds(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 10)
    deduped_dfs = capture_return_values(monkeypatch, tables, "_winners")

    archive([make_reading(seq=seq) for seq in range(30)])

    (plan,) = map(physical_plan, deduped_dfs)
    assert plan.count("Exchange ") == 1
    assert "rangepartitioning" not in plan


def test_range_partitions_stay_small_with_skewed_seq(spark, archive, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 20)
    seqs = [-(10**17), *range(99), *range(10**12, 10**12 + 100 * 2**16, 2**16)]

    archived_df = archive([make_reading(seq=seq) for seq in seqs])

    assert values(archived_df, "seq") == [(seq,) for seq in seqs]
    rows_per_file_df = (
        spark.read.parquet(*archived_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) <= (20,)


def test_shuffles_only_existing_readings_within_batch_seq_range(archive, monkeypatch):
    archive([make_reading(seq=seq) for seq in (1, 3, 5, 7, 9)])
    compared_seqs = []
    original_dedup = tables._winners

    def spy_on_dedup(incoming_df, existing_df, *args):
        compared_seqs.extend(values(existing_df, "seq"))
        return original_dedup(incoming_df, existing_df, *args)

    monkeypatch.setattr(tables, "_winners", spy_on_dedup)

    archived_df = archive([make_reading(seq=seq) for seq in (3, 4, 7)])

    assert compared_seqs == [(3,), (5,), (7,)]
    assert values(archived_df, "seq") == [(1,), (3,), (4,), (5,), (7,), (9,)]


@pytest.mark.parametrize("limits", [{}, {"ROWS_PER_SORT": 2}, {"_MAX_TOUCHED": 1}])
def test_handles_nulls_duplicates_and_empty_batches(archive, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(tables, name, value)
    min_long, max_long = -(2**63), 2**63 - 1
    batches = [
        [],
        [(None, 1), (5, None), (5, None)],
        [],
        [(None, 1)],
        [(None, 1), (5, None), (6, 1), (6, 99)],
        [(min_long, 1), (max_long, None), (5, 1)],
        [(min_long, 1), (max_long, None)],
    ]

    for batch in batches:
        archived_df = archive(
            [make_reading(seq=seq, cycle_id=cycle) for seq, cycle in batch]
        )

    assert values(archived_df, "seq") == [(None,), (min_long,), (5,), (6,), (max_long,)]


def test_micro_batches_can_be_archived(spark, warehouse, archive, tmp_path):
    archive([make_reading(seq=1)])
    stream = FileStreamSource(spark, tmp_path, "meter_readings").deliver(
        [make_reading(seq=1), make_reading(seq=2)]
    )

    query = start_flow(
        stream, warehouse, "raw", lambda df, _: archive_readings(warehouse, df)
    )

    assert query.awaitTermination(60)
    assert values(warehouse.log(READING_ARCHIVE).read(), "seq") == [(1,), (2,)]


@pytest.mark.parametrize("rows_per_sort", [tables.ROWS_PER_SORT, 10])
def test_batch_is_scanned_once_to_plan_and_once_to_write(
    spark, warehouse, archive, tmp_path, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", rows_per_sort)
    archive([make_reading(seq=1)])
    rows = [make_reading(seq=seq) for seq in (None, None, 2, *range(30))]
    stream = FileStreamSource(spark, tmp_path, "meter_readings").deliver(rows)

    query = start_flow(
        stream, warehouse, "raw", lambda df, _: archive_readings(warehouse, df)
    )

    assert query.awaitTermination(60)
    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == 2 * len(rows)
    archived_seqs = values(warehouse.log(READING_ARCHIVE).read(), "seq")
    assert archived_seqs == [(seq,) for seq in (None, *range(30))]
