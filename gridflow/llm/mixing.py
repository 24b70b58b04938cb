"""Mix possibly overlapping sources to target weights using min-cost flow.

Document sizes are aggregated by *pattern*, the set of sources a document belongs to. One row per
pattern is collected to the driver, where :mod:`gridflow.llm.quotas` allocates each pattern's tokens
to the source quotas. Documents are then sampled in seeded hash order, without shuffling their text.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridflow.llm.frames import unique_column_name, with_lookup
from gridflow.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from gridflow.llm.text import word_count
from gridflow.operators.joins import broadcast_if_small, lookup_join
from gridflow.operators.ordering import with_running_totals
from gridflow.session import reliable_checkpoint

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    sources: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample, from 0 to ``max_passes``.

    A total of ``budget`` times the corpus size is split across sources according to ``weights``,
    which is either a mapping or a function of the sources (sorted by code point, nulls last). Each
    target is capped at ``max_passes`` times the size of its source. ``sources`` is an array column
    that defaults to ``array(source)``, and ``size`` defaults to the word count of ``text``.

    Also adds ``size``, along with ``source_size`` and ``target`` summed over the document's
    sources. The sampled size of each pattern is within half a document of its allocated flow.

    Null is treated as a regular source. Documents with no size or no weighted source are never
    sampled. Rows with the same id and size are all counted and get the same sampling decision.
    The result is deterministic for the same rows and seed.
    """
    sources = array("source") if sources is None else sources
    size = word_count(col("text")) if size is None else size
    source_set = array_sort(array_distinct(sources.cast("array<string>")))
    pattern_col = unique_column_name(docs, "pattern")
    sample_hash = xxhash64(lit(seed), "doc_id", "size")
    docs = docs.withColumns(
        {
            pattern_col: coalesce(to_json(source_set), lit("[]")),
            "size": greatest(size.cast("long"), lit(0)),
        }
    )
    doc_sizes = reliable_checkpoint(
        docs.select(col(pattern_col).alias("key"), sample_hash.alias("draw"), "size")
    )
    pattern_sizes = dict(sorted(doc_sizes.groupBy("key").agg(F.sum("size")).collect()))
    plan = docs.sparkSession.createDataFrame(
        _build_sampling_plan(pattern_sizes, weights, budget, max_passes)
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        extra_copy = when(
            (sample_hash <= match.last_draw) | (sample_hash == match.filler), 1
        ).otherwise(0)
        return {
            "source_size": match.source_size,
            "target": match.target,
            "copies": when(col("size") > 0, match.passes + extra_copy).otherwise(0),
        }

    plan_with_cutoffs = broadcast_if_small(_with_sampling_cutoffs(plan, doc_sizes))
    return with_lookup(
        docs, col(pattern_col), plan_with_cutoffs, build_output_columns
    ).drop(pattern_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("copy", explode(copy_indices))


def _build_sampling_plan(
    pattern_sizes: Mapping[str, int], weights: Weights, budget: float, max_passes: int
) -> pa.Table:
    """Split each pattern's allocated flow into full ``passes`` and a ``remainder``."""
    patterns: dict[str, Pattern] = {
        key: tuple(json.loads(key)) for key in pattern_sizes
    }
    source_sizes: Counter[Source] = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    caps = {
        source: Fraction(max_passes * size) for source, size in source_sizes.items()
    }
    targets = allocate_capped_shares(
        Fraction(budget) * sum(pattern_sizes.values()), weights, caps
    )
    flow = solve_min_cost_flow(
        {pattern: pattern_sizes[key] for key, pattern in patterns.items()},
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )
    flow_by_pattern: Counter[Pattern] = Counter()
    for source_flow in flow.values():
        flow_by_pattern.update(source_flow)
    rows = [
        (
            key,
            sum(source_sizes[source] for source in pattern),
            float(sum(targets[source] for source in pattern)),
            *divmod(flow_by_pattern[pattern], max(pattern_sizes[key], 1)),
        )
        for key, pattern in patterns.items()
    ]
    output_fields = {
        "key": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "passes": pa.int32(),
        "remainder": pa.int64(),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(output_fields)))


def _with_sampling_cutoffs(plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the hash cutoffs that select the documents for each pattern's remainder.

    All hashes up to ``last_draw``, the last one whose cumulative size fits, are selected. So is
    ``filler``, the unselected hash whose size is closest to the remaining gap, provided that
    including it reduces the error.
    """
    size, cumulative_size, remainder, gap = map(
        col, ("size", "through", "remainder", "gap")
    )
    sizes_by_hash = doc_sizes.groupBy("key", "draw").agg(F.sum(size).alias("size"))
    running_totals = with_running_totals(
        sizes_by_hash.withColumn("through", size), ["key"], ["draw"], {"through": F.sum}
    )
    cutoffs = reliable_checkpoint(
        lookup_join(running_totals, plan.select("key", "remainder"), ["key"])
        .groupBy("key")
        .agg(
            F.max(when(cumulative_size <= remainder, col("draw"))).alias("last_draw"),
            F.min(
                remainder
                - when(cumulative_size <= remainder, cumulative_size).otherwise(0)
            ).alias("gap"),
        )
    )
    fillers = (
        lookup_join(sizes_by_hash, cutoffs, ["key"])
        .filter(
            (isnull("last_draw") | (col("draw") > col("last_draw"))) & (size < 2 * gap)
        )
        .groupBy("key")
        .agg(F.min(struct(F.abs(size - gap), "draw")).draw.alias("filler"))
    )
    return plan.join(cutoffs, "key").join(fillers, "key", "left")
