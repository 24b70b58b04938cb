"""Time intervals, and as-of and range joins that avoid a per-key Cartesian product."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gridflow.functions.clock import to_micros
from gridflow.operators.filters import filter_not_null
from gridflow.operators.ordering import (
    Aggregate,
    aliased_aggregates,
    with_running_totals,
)


def split_by_arrival_time(df: DataFrame, num_slices: int) -> list[DataFrame]:
    """Split ``df`` into equal ``received_at`` intervals that cover every row, oldest first."""
    arrival_us = unix_micros("received_at")
    min_us, max_us = df.agg(F.min(arrival_us), F.max(arrival_us)).first()
    if min_us is None:
        return [df]
    span_us = max_us + 1 - min_us
    bounds = (
        timestamp_micros(lit(min_us + span_us * n // num_slices))
        for n in range(num_slices + 1)
    )
    received_at = col("received_at")
    return [
        df.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key at or before the row's ``at``.

    ``order`` lists the history's timestamp column followed by its tie-breakers. The match is added
    as the struct ``as_of``, which is null if there is none; null keys never match. Both sides are
    unioned into one timeline and the latest record is forward-filled.
    """
    value_cols = [name for name in history.columns if name not in (*keys, *order)]
    entries = filter_not_null(history, *keys).select(
        *keys, col(order[0]).alias("_at"), struct(*order, *value_cols).alias("as_of")
    )
    return _cumulative_event_totals(
        df.withColumn("_at", col(at)), entries, keys, {"as_of": F.max}
    )


def aggregate_events_in_window(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    before: timedelta,
    after: timedelta,
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    """For each row, aggregate its key's ``events`` within ``[at - before, at + after]``.

    Bounds are inclusive, ``at`` names the timestamp column in both DataFrames, and ``df`` must not
    contain duplicate rows. ``totals`` maps columns of ``events`` to ``F.sum``, ``F.min`` or
    ``F.max``; the results are null for rows with no matching events.

    Time is split into buckets of the window's length, so each window is a suffix of one bucket plus
    a prefix of the next. Prefixes use forward running totals and suffixes use backward ones, which
    keeps the cost linear no matter how many rows match the same events.
    """
    window_us = to_micros(before + after) + 1
    time_us = unix_micros(at)
    start = time_us - to_micros(before)
    end = time_us + to_micros(after)

    def to_bucket(instant: Column) -> Column:
        return instant - pmod(instant, lit(window_us))

    def build_scan_key(bucket_start: Column, direction: int, instant: Column) -> Column:
        fields = {
            "_period": bucket_start,
            "_way": lit(direction),
            "_at": direction * instant,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    boundary_keys = array(
        build_scan_key(to_bucket(start), -1, start),
        build_scan_key(to_bucket(start) + window_us, 1, end),
    )
    event_keys = array(
        build_scan_key(to_bucket(time_us), -1, time_us),
        build_scan_key(to_bucket(time_us), 1, time_us),
    )
    partials = _cumulative_event_totals(
        df.select("*", inline(boundary_keys)),
        filter_not_null(events, *keys).select(*keys, *totals, inline(event_keys)),
        [*keys, "_period", "_way"],
        totals,
    )
    return partials.groupBy(*df.columns).agg(*aliased_aggregates(totals))


def _cumulative_event_totals(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    """For each row, aggregate its key's events at or before the row's ``_at``.

    Events with the same timestamp are pre-aggregated, and rows with the same timestamp use a hash
    as a tie-breaker, so even a burst at a single timestamp is distributed across tasks.
    """
    event_totals = events.groupBy(*keys, "_at").agg(*aliased_aggregates(totals))
    timeline = df.withColumn("_row", xxhash64(*df.columns)).unionByName(
        event_totals, allowMissingColumns=True
    )
    cumulative = with_running_totals(
        timeline, keys, ["_at", asc_nulls_first("_row")], totals
    )
    return cumulative.filter(col("_row").isNotNull()).drop("_at", "_row")


def with_run_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` ID for each sequence of consecutive cycles per key (gaps and islands).

    ``df`` must have at most one row per key and cycle, so each window partition is bounded by the
    length of the history rather than the size of the grid.
    """
    window = Window.partitionBy(*keys).orderBy("cycle_id")
    return df.withColumn("run", col("cycle_id") - row_number().over(window))
