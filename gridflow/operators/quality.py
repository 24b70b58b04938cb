"""Per-cycle data quality: validation failures, fleet coverage and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from gridflow.functions.exact import percent
from gridflow.functions.labels import first_matching_label
from gridflow.operators.filters import filter_not_null
from gridflow.operators.readings import CHECK_COUNT_COLUMNS, check_count_aggregates

# Minimum quality score for each grade.
QUALITY_GRADES = {"excellent": 98, "good": 95, "acceptable": 90}
ALERT_SCORE_THRESHOLD = 95

# Maps each field to the report column that holds its distinct count.
DISTINCT_COUNT_COLUMNS = {
    "meter_id": "distinct_meters",
    "district": "district_count",
    "zone_type": "zone_type_count",
}

# HLL sketches with 2**16 registers use at most 64 kB each and have a standard error near 0.4%.
SKETCHED_FIELDS = ("meter_id", "zone_type")
_SKETCH_PRECISION = 16

# Alert types that depend on distinct counts.
COVERAGE_ALERTS = ("duplicates", "district_coverage")

_ADDITIVE_COLUMNS = (
    "total_records",
    *CHECK_COUNT_COLUMNS.values(),
    "invalid_records_count",
)

# Maps each alert type to the count column that triggers it and the operator-facing message.
_COUNT_BASED_ALERTS = {
    "missing_values": ("missing_values_count", "Some readings lack a required field."),
    "invalid_voltage": (
        "invalid_voltage_count",
        "Some readings have an implausible voltage.",
    ),
    "invalid_current": (
        "invalid_current_count",
        "Some readings have an implausible current.",
    ),
    "invalid_energy": (
        "invalid_energy_count",
        "Some readings have an implausible energy.",
    ),
    "inconsistent_energy": (
        "inconsistent_energy_count",
        "In some readings the energy does not follow from voltage and current.",
    ),
    "duplicates": ("duplicate_count", "The cycle has more readings than meters."),
    "district_coverage": (
        "missing_districts_count",
        "Some districts have not been heard from.",
    ),
}


def compute_exact_cycle_counts(flagged: DataFrame) -> DataFrame:
    """Count readings, failed checks and distinct meters, districts and zone types per cycle.

    Meters are counted in a separate aggregation over fewer columns. Computing three distinct counts
    at once would make Spark expand every reading into four rows before the shuffle.
    """
    readings = filter_not_null(flagged, "cycle_id")
    meter_counts = readings.groupBy("cycle_id").agg(
        count_distinct("meter_id").alias("distinct_meters")
    )
    cycle_counts = (
        readings.groupBy("cycle_id", "district", "zone_type")
        .agg(*_record_count_aggregates())
        .groupBy("cycle_id")
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            count_distinct("district").alias("district_count"),
            count_distinct("zone_type").alias("zone_type_count"),
        )
    )
    return cycle_counts.join(meter_counts, "cycle_id")


def compute_approx_cycle_counts(flagged: DataFrame) -> DataFrame:
    """Approximate ``compute_exact_cycle_counts`` with mergeable sketches, omitting districts."""
    sketches = (
        hll_sketch_agg(field, _SKETCH_PRECISION).alias(f"{field}_sketch")
        for field in SKETCHED_FIELDS
    )
    counts = (
        filter_not_null(flagged, "cycle_id")
        .groupBy("cycle_id")
        .agg(*_record_count_aggregates(), *sketches)
    )
    return _with_distinct_estimates(counts)


def merge_sketched_counts(counts: DataFrame) -> DataFrame:
    """Merge partial counts and HLL sketches into one row per cycle."""
    merged = counts.groupBy("cycle_id").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        *(
            hll_union_agg(f"{field}_sketch").alias(f"{field}_sketch")
            for field in SKETCHED_FIELDS
        ),
    )
    return _with_distinct_estimates(merged)


def with_quality_grade(counts: DataFrame, expected_districts: int) -> DataFrame:
    """Add each cycle's score and grade, plus unclamped duplicate and missing-district counts."""
    invalid_rate = percent(col("invalid_records_count"), col("total_records"))
    score = 100 - invalid_rate
    grades = {grade: score >= min_score for grade, min_score in QUALITY_GRADES.items()}
    return with_duplicate_and_missing_counts(counts, expected_districts).withColumns(
        {
            "invalid_rate": invalid_rate,
            "quality_score": score,
            "quality_status": first_matching_label(grades, "poor"),
        }
    )


def with_duplicate_and_missing_counts(
    counts: DataFrame, expected_districts: int
) -> DataFrame:
    """Add ``duplicate_count`` and ``missing_districts_count``. Neither is clamped at zero."""
    return counts.withColumns(
        {
            "duplicate_count": col("total_records") - col("distinct_meters"),
            "missing_districts_count": expected_districts - col("district_count"),
        }
    )


def with_meter_coverage(counts: DataFrame, expected_meters: int | None) -> DataFrame:
    """Add the percentage of the expected meters that reported."""
    coverage = percent(col("distinct_meters"), lit(expected_meters).cast("bigint"))
    return counts.withColumn("meter_coverage_rate", coverage)


def quality_report(
    counts: DataFrame, expected_districts: int, expected_meters: int | None
) -> DataFrame:
    """Add the quality grade and meter coverage to each cycle's counts."""
    return with_meter_coverage(
        with_quality_grade(counts, expected_districts), expected_meters
    )


def apply_audit_counts(report: DataFrame, audits: DataFrame) -> DataFrame:
    """Override duplicate and missing-district counts with exact audit values where available."""
    count_cols = ("duplicate_count", "missing_districts_count")
    exact_counts = audits.select("cycle_id", struct(*count_cols).alias("exact"))
    overrides = {name: coalesce(f"exact.{name}", name) for name in count_cols}
    return (
        report.join(exact_counts, "cycle_id", "left")
        .withColumns(overrides)
        .drop("exact")
    )


def build_quality_alerts(
    report: DataFrame, min_score: float = ALERT_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per graded cycle and triggered alert type."""
    rules = {
        alert_type: (col(count_col) > 0, message)
        for alert_type, (count_col, message) in _COUNT_BASED_ALERTS.items()
    }
    rules["low_quality_score"] = (
        col("quality_score") < min_score,
        f"Fewer than {min_score:g}% of the readings pass every check.",
    )
    candidates = (
        struct(
            lit(alert_type).alias("alert_type"),
            lit(message).alias("message"),
            condition.alias("fires"),
        )
        for alert_type, (condition, message) in rules.items()
    )
    evaluated = report.select("cycle_id", inline(array(*candidates)), "quality_score")
    return evaluated.filter("fires").drop("fires")


def _record_count_aggregates() -> list[Column]:
    return [
        count("*").alias("total_records"),
        *check_count_aggregates(),
        F.sum("invalid_record").alias("invalid_records_count"),
    ]


def _with_distinct_estimates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            DISTINCT_COUNT_COLUMNS[name]: hll_sketch_estimate(f"{name}_sketch")
            for name in SKETCHED_FIELDS
        }
    )
