"""Test that every streaming job's result is independent of micro-batch boundaries."""

import inspect
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridflow.cli import discover_jobs
from gridflow.plans.sql import load_statements
from tests.builders import add_file
from tests.compare import assert_same_rows, run_sql

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "batch_bytes" in inspect.signature(job).parameters
}
STREAMED_TABLES = (
    "broker_messages",
    "meter_readings",
    "district_reports",
    "news_bulletins",
)
FILE_COUNT = 3

# These columns depend on which duplicate reading is retained, or on a model fitted to totals
# that differ by floating-point rounding.
NONDETERMINISTIC_COLUMNS = {
    "stream_reading_dedup": (
        "seq",
        "district",
        "energy_consumption",
        "voltage",
        "current",
        "status",
        "received_at",
    ),
    "control_room_job": ("predicted_consumption",),
}

# These jobs chain streaming flows that the other jobs run individually.
CHAINED_JOBS = (
    "control_room_job",
    "ingestion_service_restart",
    "live_topic_subscription",
)


@pytest.fixture(scope="module")
def scattered_data(rough_data, tmp_path_factory):
    """Split each streamed table into several files that each span the full time range."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for file in Path(rough_data).iterdir():
        if file.stem in STREAMED_TABLES:
            rows = pq.read_table(file).to_pylist()
            for file_index in range(FILE_COUNT):
                add_file(data_dir, file.stem, rows[file_index::FILE_COUNT])
        else:
            shutil.copy(file, data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=[pytest.mark.exhaustive] * (name in CHAINED_JOBS))
        for name in STREAMING_JOBS
    ],
)
def test_one_file_per_batch_matches_single_batch_result(
    spark, rough_data, scattered_data, warehouse, name
):
    job = STREAMING_JOBS[name]
    ignored_cols = NONDETERMINISTIC_COLUMNS.get(name, ())

    result_df = job(spark, scattered_data, warehouse.root, batch_bytes=1).drop(
        *ignored_cols
    )

    assert list(Path(warehouse.root).glob(f"progress/*/commits/{FILE_COUNT - 1}"))
    if name in load_statements():
        assert_same_rows(
            result_df.toArrow(), run_sql(rough_data, load_statements()[name])
        )
    else:
        assert_same_rows(
            result_df.toArrow(), job(spark, rough_data).drop(*ignored_cols).toArrow()
        )
