"""Column expressions for lookups and conditional labels."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, when

from gridflow.functions.exact import compare_percent


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default``. Null counts as false."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(default)


def map_lookup(key: Column, mapping: Mapping[str, float], default: float) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` if the key is null or missing."""
    return coalesce(
        *(when(key == name, value) for name, value in mapping.items()), lit(default)
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in a single JVM call, whereas ``F.lit`` makes one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def traffic_light_status(
    part: Column, total: Column, orange_band: tuple[float, float]
) -> Column:
    """Classify a percentage as green (below ``orange_band``), orange (within) or red (above)."""
    low, high = orange_band
    low_comparison = compare_percent(part, total, low)
    return first_matching_label(
        {
            "green": low_comparison < 0,
            "red": compare_percent(part, total, high) > 0,
            "orange": low_comparison >= 0,
        }
    )
