import random
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from gridflow.functions import clock, exact, labels, text
from tests.builders import collect_records


def evaluate(spark, expression):
    return collect_records(spark.range(1).select(expression.alias("result")))[0][
        "result"
    ]


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("2025-05-18T13:40:21Z", datetime(2025, 5, 18, 13, 40, 21, tzinfo=UTC)),
        ("2025-05-18T13:40:21", datetime(2025, 5, 18, 13, 40, 21, tzinfo=UTC)),
        (
            "2025-05-18T13:40:21.000250-03:30",
            datetime(2025, 5, 18, 17, 10, 21, 250, tzinfo=UTC),
        ),
        (
            "2024-02-29T00:00:00.5+01:00",
            datetime(2024, 2, 28, 23, 0, 0, 500_000, tzinfo=UTC),
        ),
        ("2025-02-29T00:00:00Z", None),
        ("2025-05-18T24:00:00Z", None),
        ("2025-05-18 13:40:21", None),
        ("2025-05-18T13:40:21.1234567Z", None),
        ("2025-05-18T13:40:21Z\n", None),
        ("2025-05-18T13:40:21UTC", None),
        ("2025-05-18", None),
        ("", None),
    ],
)
def test_parses_only_full_iso_timestamps(spark, written, instant):
    assert evaluate(spark, clock.parse_timestamp(lit(written))) == instant


@pytest.mark.parametrize(
    "instant",
    [
        datetime(2025, 5, 18, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 29, 0, 5, tzinfo=UTC),
    ],
)
def test_calendar_fields_use_utc_regardless_of_session_timezone(spark, instant):
    column = lit(instant)
    fields = struct(
        clock.hour_of_day(column),
        clock.day_of_week(column),
        clock.format_date(column),
        clock.format_hour_minute(column),
        clock.floor_timestamp(column, clock.HOUR),
        clock.parse_timestamp(clock.format_iso_timestamp(column)),
    )

    assert list(evaluate(spark, fields).values()) == [
        instant.hour,
        instant.weekday(),
        f"{instant:%Y-%m-%d}",
        f"{instant:%H:%M}",
        instant.replace(minute=0, second=0, microsecond=0),
        instant,
    ]


def test_sums_and_rounded_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = {
        group: [
            (round(rng.uniform(-300, 300), rng.choice([2, 2, 3, 7])), rng.randint(1, 3))
            for _ in range(rng.randint(1, 4))
        ]
        for group in range(500)
    }
    rows = [(group, *entry) for group, entries in groups.items() for entry in entries]
    value, weight = col("value"), col("weight")

    results = (
        spark.createDataFrame(rows, "group int, value double, weight bigint")
        .groupBy("group")
        .agg(exact.exact_sum(value), exact.exact_mean(value, weight, places=2))
    )

    for group, total, mean in results.collect():
        entries = [(Decimal(str(number)), count) for number, count in groups[group]]
        weighted_mean = sum(number * count for number, count in entries) / sum(
            c for _, c in entries
        )
        assert total == float(sum(number for number, _ in entries))
        assert mean == float(weighted_mean.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_values_outside_decimal_range_fall_back_to_double(spark):
    large_value = lit(1.5e200)
    results = struct(
        exact.exact_sum(large_value),
        exact.exact_mean(large_value, places=2),
        exact.exact_product(large_value, lit(2.0)),
        exact.exact_abs_diff(large_value, lit(1.0)),
        exact.compare_percent(large_value, lit(1.0), 80),
    )

    assert list(evaluate(spark, results).values()) == pytest.approx(
        [1.5e200, 1.5e200, 3e200, 1.5e200, 1]
    )


@pytest.mark.parametrize(
    ("part", "whole", "light"),
    [
        (0.6599, 1.1, "green"),
        (0.66, 1.1, "orange"),
        (0.56, 0.7, "orange"),
        (0.5601, 0.7, "red"),
        (5.0, -1.0, "green"),
        (5.0, 0.0, None),
    ],
)
def test_traffic_light_status_is_exact_at_thresholds(spark, part, whole, light):
    assert (
        evaluate(spark, labels.traffic_light_status(lit(part), lit(whole), (60, 80)))
        == light
    )


@pytest.mark.parametrize(
    ("number", "shown"),
    [(2.675, "2.68"), (-1.005, "-1.01"), (0.0, "0.00"), (1e7, "10000000.00")],
)
def test_formatting_rounds_half_away_from_zero(spark, number, shown):
    assert evaluate(spark, exact.format_two_decimals(lit(number))) == shown


def test_tokens_preserve_accents_and_split_on_combining_marks(spark):
    tokens = text.tokens(lit("L'ÉTÉ à 30_kV, réseau"), min_length=2)

    assert evaluate(spark, tokens) == ["été", "30_kv", "re", "seau"]
    assert evaluate(spark, text.append_bigrams(tokens))[4:] == [
        "été 30_kv",
        "30_kv re",
        "re seau",
    ]
    assert evaluate(spark, text.append_bigrams(text.tokens(lit("…")))) == []


def test_tokens_follow_full_unicode_case_mapping(spark):
    input_text = "İstanbul ΟΔΟΣ x²y straße ǅabc 😀 ٣٤"

    assert evaluate(spark, text.tokens(lit(input_text))) == re.findall(
        r"\w+", input_text.lower()
    )


def test_unicode_whitespace_is_blank(spark):
    assert evaluate(spark, text.is_not_blank(lit(" \t\n  "))) is False
    assert evaluate(spark, text.is_not_blank(lit(" … "))) is True
