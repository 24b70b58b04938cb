"""Jobs that shuffle full reading rows cap the input split size so each task can buffer its rows."""

import pytest

from gridflow.plans.storage import reading_archive
from gridflow.plans.streams import stream_reading_dedup
from gridflow.session import small_splits
from gridflow.sources import tables
from tests.builders import make_input_df, make_reading, values

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("job", [stream_reading_dedup, reading_archive])
def test_large_files_are_not_packed_into_one_partition(
    spark, tmp_path, configure, monkeypatch, job
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    readings_df = make_input_df(
        spark,
        "meter_readings",
        [make_reading(cycle_id=cycle) for cycle in range(num_files)],
    )
    readings_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    # A high open cost makes Spark treat these tiny files as large when planning partitions.
    configure(
        {"spark.sql.files.openCostInBytes": "16m", MAX_PARTITION_BYTES_KEY: "128m"}
    )
    partition_counts = []
    original_fn = tables._winners

    def record_partition_count(incoming_df, *args):
        partition_counts.append(incoming_df.rdd.getNumPartitions())
        return original_fn(incoming_df, *args)

    monkeypatch.setattr(tables, "_winners", record_partition_count)

    result_df = job(spark, str(tmp_path))

    assert partition_counts == [num_files]
    assert values(result_df, "cycle_id") == [(cycle,) for cycle in range(num_files)]
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"


@pytest.mark.parametrize(
    ("configured", "used"), [("1g", str(16 * 2**20)), ("1m", "1m")]
)
def test_split_size_is_never_increased_and_is_restored_on_failure(
    spark, configure, configured, used
):
    configure({MAX_PARTITION_BYTES_KEY: configured})

    with pytest.raises(OSError), small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
        raise OSError

    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == configured
