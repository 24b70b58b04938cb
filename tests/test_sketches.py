import math

from gridflow.plans import quality
from tests.builders import add_file, at, make_reading, collect_records, values
from tests.compare import query


def assert_quantiles_within_half_a_percent(row, population):
    sorted_values = sorted(population)
    count = len(population)
    assert row["reading_count"] == count
    for column in row.keys() & {"p01", "p05", "p50", "p95", "p99"}:
        quantile = int(column[1:]) / 100
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
        assert sorted_values[min_rank - 1] <= row[column] <= sorted_values[max_rank - 1]


def test_voltage_quantiles(spark, small_data):
    groups = query(
        small_data,
        """
        SELECT district, list(voltage) AS voltages FROM readings
        WHERE district IS NOT NULL AND voltage IS NOT NULL GROUP BY ALL ORDER BY district
        """,
    )

    estimates = collect_records(
        quality.approx_voltage_quantiles(spark, small_data), "district"
    )

    for row, group in zip(estimates, groups, strict=True):
        voltages = group["voltages"]
        assert (row["min_voltage"], row["max_voltage"]) == (
            min(voltages),
            max(voltages),
        )
        assert_quantiles_within_half_a_percent(row, voltages)


def test_delivery_latency(spark, rough_data):
    groups = query(
        rough_data,
        """
        SELECT cycle_id, list((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS delays
        FROM readings JOIN instants USING (timestamp)
        WHERE cycle_id IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL ORDER BY cycle_id
        """,
    )

    estimates = collect_records(
        quality.approx_delivery_latency(spark, rough_data), "cycle_id"
    )

    for row, group in zip(estimates, groups, strict=True):
        assert row["max_delay"] == max(group["delays"])
        assert row["over_target_count"] == sum(delay >= 30 for delay in group["delays"])
        assert_quantiles_within_half_a_percent(row, group["delays"])


def test_meter_coverage_at_every_scope(spark, small_data):
    exact_counts = query(
        small_data,
        """
        SELECT district, day, count(*) AS readings, count(DISTINCT meter_id) AS meters
        FROM (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS day FROM readings)
        WHERE district IS NOT NULL AND meter_id IS NOT NULL
        GROUP BY CUBE (district, day) ORDER BY district NULLS FIRST, day NULLS FIRST
        """,
    )

    estimates = collect_records(
        quality.approx_meter_coverage(spark, small_data), "district", "day"
    )

    for row, group in zip(estimates, exact_counts, strict=True):
        assert (row["district"], row["day"]) == (group["district"], group["day"])
        assert row["reading_count"] == group["readings"]
        assert abs(row["distinct_meters"] - group["meters"]) <= max(
            2, 0.05 * group["meters"]
        )


def test_coverage_survives_source_purge_and_counts_older_and_equal_timestamps(
    spark, tmp_path, warehouse
):
    def ingest_and_purge(*arrivals):
        rows = [
            make_reading(meter_id=meter, received_at=at(minute))
            for meter, minute in arrivals
        ]
        input_file = add_file(tmp_path / "data", "meter_readings", rows)
        estimates_df = quality.approx_meter_coverage(
            spark, str(tmp_path / "data"), warehouse.root
        )
        input_file.unlink()
        return values(
            estimates_df.filter("scope = 'total'"), "reading_count", "distinct_meters"
        )

    assert ingest_and_purge(("", 0), ("b", 9)) == [(2, 2)]
    assert ingest_and_purge(("b", 9), ("c", 1)) == [(4, 3)]
