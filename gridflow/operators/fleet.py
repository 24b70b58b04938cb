"""Meter fleet audits: duplicate readings, reporting gaps and registry mismatches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    getbit,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gridflow.functions.exact import percent
from gridflow.functions.labels import traffic_light_status
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import broadcast_if_small, scalar_aggregate, semi_join
from gridflow.operators.readings import (
    READING_KEY,
    filter_keyed_readings,
    filter_meter_readings,
)
from gridflow.session import reliable_checkpoint

# Bounds of the control room's orange status for the percentage of non-reporting meters.
SILENT_METER_THRESHOLDS = (1, 5)

_MEASURES = ("energy_consumption", "voltage", "current", "status")
_TOPOLOGY_MISMATCH_COLUMNS = {
    "wrong_distributor": "distributor_id",
    "wrong_concentrator": "concentrator_id",
    "wrong_district": "district",
}
_DEVICE_COUNT_COLUMNS = {
    "meter_id": "meter_count",
    "distributor_id": "distributor_count",
    "concentrator_id": "concentrator_count",
    "district": "district_count",
}

# One cycle per bit of a bigint.
_CYCLES_PER_BITMAP = 64


@dataclass(frozen=True)
class Fleet:
    """Number of devices expected to report in each cycle.

    Jobs omit the counts they do not need. Defaults to one concentrator per district.
    """

    districts: int | None = None
    meters: int | None = None
    concentrators: int | None = None

    @property
    def reports_to_close(self) -> int:
        """Number of concentrators that must report before a cycle can close."""
        return self.districts if self.concentrators is None else self.concentrators


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find meters with multiple rows in the same cycle.

    ``row_count > message_count`` indicates replays, ``message_count > version_count`` indicates
    re-sent messages, and ``version_count > 1`` indicates corrections. Duplicates are rare, so
    candidates are found by counting key hashes and only the matching rows are fully aggregated.
    """
    hashed = filter_keyed_readings(readings).withColumn(
        "key_hash", xxhash64(*READING_KEY)
    )
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    latest = F.max(struct("received_at", "seq", "energy_consumption"))
    return (
        semi_join(hashed, duplicate_hashes, ["key_hash"])
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("seq").alias("message_count"),
            count_distinct(struct(*_MEASURES)).alias("version_count"),
            F.min("received_at").alias("first_received_at"),
            latest["received_at"].alias("last_received_at"),
            latest["seq"].alias("newest_seq"),
            latest["energy_consumption"].alias("newest_energy"),
        )
        .filter("row_count > 1")
    )


def collect_reported_cycles(readings: DataFrame) -> DataFrame:
    """Collect each meter's reported ``cycles`` in order, one row per 64-cycle bucket (``stretch``).

    Aggregating into a bitmap removes duplicates before the shuffle and leaves downstream steps
    with far fewer rows than there are readings.
    """
    bit_offset = pmod("cycle_id", lit(_CYCLES_PER_BITMAP))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset.cast("int"))
    reported_offsets = F.filter(
        sequence(lit(0), lit(_CYCLES_PER_BITMAP - 1)), lambda i: getbit("bits", i) == 1
    )
    return (
        filter_keyed_readings(readings)
        .groupBy("meter_id", (col("cycle_id") - bit_offset).alias("stretch"))
        .agg(bit_or(bit_mask).alias("bits"))
        .withColumn("cycles", transform(reported_offsets, lambda i: col("stretch") + i))
        .drop("bits")
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find each meter's missing cycle ranges, from its first report to the fleet's latest cycle."""
    window = Window.partitionBy("meter_id").orderBy("stretch")
    reported_cycles = (
        collect_reported_cycles(readings)
        .withColumn("resumes", lead(col("cycles")[0]).over(window))
        .select("*", posexplode("cycles").alias("index", "cycle_id"))
        .withColumn("next_report", coalesce(get("cycles", col("index") + 1), "resumes"))
    )
    last_cycle = scalar_aggregate(filter_keyed_readings(readings), F.max("cycle_id"))
    gap_end = coalesce(col("next_report") - 1, last_cycle)
    return (
        reported_cycles.withColumn("last_missing_cycle", gap_end)
        .filter(col("last_missing_cycle") > col("cycle_id"))
        .select(
            "meter_id",
            (col("cycle_id") + 1).alias("first_missing_cycle"),
            "last_missing_cycle",
            (col("last_missing_cycle") - col("cycle_id")).alias("missing_cycles"),
            col("next_report").isNull().alias("still_silent"),
        )
    )


def compute_silent_meter_shares(
    readings: DataFrame, meter_registry: DataFrame
) -> DataFrame:
    """Compute the percentage of non-reporting meters per cycle and registered district."""
    reporting_counts = (
        collect_reported_cycles(readings)
        .join(meter_registry.select("meter_id", "district"), "meter_id")
        .select(explode_outer("cycles").alias("cycle_id"), "district")
        .groupBy("cycle_id", "district")
        .agg(count("*").alias("reporting_meters"))
    )
    # The collected cycle array grows by only 96 entries per day, regardless of grid size.
    expected_counts = (
        meter_registry.groupBy("district")
        .agg(count("*").alias("registered_meters"))
        .withColumn(
            "cycles",
            scalar_aggregate(filter_meter_readings(readings), collect_set("cycle_id")),
        )
        .select(explode("cycles").alias("cycle_id"), "district", "registered_meters")
    )
    registered_count = col("registered_meters")
    silent_count = registered_count - col("reporting_meters")
    return (
        expected_counts.join(reporting_counts, ["cycle_id", "district"], "left")
        .fillna({"reporting_meters": 0})
        .withColumn("silent_percent", percent(silent_count, registered_count))
        .withColumn(
            "light",
            traffic_light_status(
                silent_count, registered_count, SILENT_METER_THRESHOLDS
            ),
        )
    )


def find_registry_mismatches(
    readings: DataFrame, meter_registry: DataFrame
) -> DataFrame:
    """Compare readings with the registry and return one row per meter and mismatch type."""
    topology_columns = list(_TOPOLOGY_MISMATCH_COLUMNS.values())
    reported = (
        filter_not_null(filter_meter_readings(readings), "meter_id")
        .groupBy("meter_id", *topology_columns)
        .agg(
            count("*").alias("reading_count"),
            F.min("cycle_id").alias("first_cycle"),
            F.max("cycle_id").alias("last_cycle"),
        )
    )
    registered = meter_registry.select(
        "meter_id", struct(*topology_columns).alias("registered")
    )
    checks = {
        "unregistered": col("registered").isNull(),
        "never_reported": col("reading_count").isNull(),
        **{
            issue: col(field) != col("registered")[field]
            for issue, field in _TOPOLOGY_MISMATCH_COLUMNS.items()
        },
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        reported.join(registered, "meter_id", "full")
        .withColumn("issue", explode(issues))
        .groupBy("meter_id", "issue")
        .agg(
            coalesce(F.sum("reading_count"), lit(0)).alias("reading_count"),
            F.min("first_cycle").alias("first_cycle"),
            F.max("last_cycle").alias("last_cycle"),
        )
    )


def count_distinct_devices(readings: DataFrame) -> DataFrame:
    """Count distinct meters, distributors and concentrators per district and for the whole grid."""
    district_readings = filter_not_null(filter_meter_readings(readings), "district")
    topology = reliable_checkpoint(
        district_readings.select(*_DEVICE_COUNT_COLUMNS).distinct()
    )

    def count_devices(scope: str, district: Column, *keys: str) -> DataFrame:
        counts = (
            count_distinct(field).alias(name)
            for field, name in _DEVICE_COUNT_COLUMNS.items()
        )
        totals = topology.groupBy(*keys).agg(*counts)
        return totals.select(
            lit(scope).alias("scope"),
            district.alias("district"),
            *_DEVICE_COUNT_COLUMNS.values()
        )

    per_district = count_devices("district", col("district"), "district")
    return per_district.unionByName(count_devices("total", lit(None).cast("string")))
