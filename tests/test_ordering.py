"""Test order-dependent operators against brute-force results on skewed data with many ties."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, lit, spark_partition_id

from gridflow.operators.joins import broadcast_if_small, lookup_join
from gridflow.operators.ordering import (
    get_latest_rows,
    newest_per_key,
    with_running_totals,
    with_position,
)
from gridflow.operators.temporal import as_of_join, aggregate_events_in_window
from tests.builders import at, collect_records, values
from tests.compare import physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id int, key string, time timestamp, amount int"


def make_random_rows(seed, num_rows):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    amounts = [None, *range(-5, 9)]
    return [
        (row_id, rng.choice(keys), at(rng.randrange(0, 240, 5)), rng.choice(amounts))
        for row_id in range(num_rows)
    ]


def test_positions_are_consecutive_per_key_across_partitions(spark):
    rows = make_random_rows(1, 400)
    key_counts, expected = Counter(), []
    for row_id, key, _, _ in sorted(
        rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[0])
    ):
        key_counts[key] += 1
        expected.append((row_id, key_counts[key]))

    ranked_df = with_position(
        spark.createDataFrame(rows, SCHEMA), [desc_nulls_last("amount"), "id"], ["key"]
    )

    assert values(ranked_df, "id", "position") == sorted(expected)
    partition_sizes_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("position").alias("rows")
    )
    assert max(values(partition_sizes_df, "rows")) < (len(rows) / 4,)


@pytest.mark.parametrize(
    ("aggregate", "combine"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_running_totals_skip_nulls(spark, aggregate, combine):
    rows = make_random_rows(2, 200)
    amounts_by_key, expected = defaultdict(list), []
    for row_id, key, _, amount in rows:
        amounts_by_key[key] += [] if amount is None else [amount]
        expected.append(
            (row_id, combine(amounts_by_key[key]) if amounts_by_key[key] else None)
        )

    totals_df = with_running_totals(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["id"], {"amount": aggregate}
    )

    assert values(totals_df, "id", "amount") == expected


def test_as_of_join_matches_latest_record_at_or_before_each_row(spark):
    rows = make_random_rows(3, 200)
    history = make_random_rows(4, 80)
    expected = []
    for row_id, key, time, _ in rows:
        candidates = [
            (t, i)
            for i, k, t, _ in history
            if key is not None and k == key and t <= time
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))

    joined_df = as_of_join(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(history, SCHEMA),
        keys=["key"],
        at="time",
        order=["time", "id"],
    )

    assert (
        values(joined_df.selectExpr("id", "as_of.id AS entry"), "id", "entry")
        == expected
    )


@pytest.mark.parametrize(("before", "after"), [(15, 15), (60, 0), (0, 0), (7, 200)])
def test_event_window_bounds_are_inclusive(spark, before, after):
    rows = make_random_rows(5, 150)
    events = make_random_rows(6, 300)
    before, after = timedelta(minutes=before), timedelta(minutes=after)
    expected = []
    for row_id, key, time, _ in rows:
        ids_in_window = [
            i
            for i, k, t, _ in events
            if key and k == key and -before <= t - time <= after
        ]
        expected.append(
            (row_id, len(ids_in_window) or None, min(ids_in_window, default=None))
        )

    totals_df = aggregate_events_in_window(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(events, SCHEMA).selectExpr(
            "key", "time", "1 AS n", "id AS least"
        ),
        ["key"],
        "time",
        before,
        after,
        {"n": F.sum, "least": F.min},
    )

    assert values(totals_df, "id", "n", "least") == expected


def test_latest_rows_break_ties_by_secondary_sort_column(spark):
    df = spark.createDataFrame(
        [
            (1, "a", at(5), 0),
            (2, "a", at(5), 0),
            (3, "a", at(0), 0),
            (4, None, at(9), 0),
        ],
        SCHEMA,
    )

    assert values(newest_per_key(df, ["key"], ["time", "id"]), "id") == [(2,), (4,)]
    assert values(get_latest_rows(df, 2, ["time", "id"]), "position", "id") == [
        (1, 4),
        (2, 2),
    ]


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    sizes_df = joined_df.groupBy("key").agg(F.max("count").alias("size"), F.sum("id"))

    assert max(row["size"] for row in collect_records(sizes_df)) == 45_000
    assert "skew=true" in physical_plan(sizes_df)


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_below_size_limit(
    spark, configure, name_length, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(10).withColumn("name", lit("x" * name_length))

    joined_df = lookup_join(
        spark.range(20), broadcast_if_small(lookup_df, max_bytes=1000), ["id"]
    )

    assert len(joined_df.collect()) == 20
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
