"""Feature engineering and categorical encodings for load models.

District cardinality grows with the grid, so encodings are never collected to the driver: each is a
lookup table joined to the input.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    when,
)

from gridflow.functions.clock import day_of_week, hour_of_day
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import broadcast_if_small, lookup_join, scalar_aggregate
from gridflow.operators.ordering import with_position

TARGET_COLUMN = "total_energy_consumption"
CATEGORICAL_FEATURES = ("district", "zone_type")

# Imputed values for nulls: the nominal mains voltage, and zero for everything else.
FEATURE_DEFAULTS = {
    "avg_voltage": 220.0,
    "avg_current": 0.0,
    "total_meters": 0,
    "overload_count": 0,
    "voltage_drop_count": 0,
}
NUMERIC_FEATURES = ("cycle_id", *FEATURE_DEFAULTS, "hour", "dayofweek")


def build_feature_table(
    districts: DataFrame, time_column: str = "received_at"
) -> DataFrame:
    """Drop rows with a null target, impute missing features and add calendar features."""
    return (
        filter_not_null(districts, TARGET_COLUMN)
        .fillna(FEATURE_DEFAULTS)
        .select(
            "cycle_id",
            *CATEGORICAL_FEATURES,
            *FEATURE_DEFAULTS,
            hour_of_day(col(time_column)).alias("hour"),
            day_of_week(col(time_column)).alias("dayofweek"),
            TARGET_COLUMN,
        )
    )


def delivered_power() -> Column:
    """Return a district's power in watts.

    Energy tracks this interaction term, which no linear combination of the features can express.
    """
    return col("avg_voltage") * col("avg_current") * col("total_meters")


def one_hot_encode(features: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add a sparse feature vector as ``width`` (size), ``slots`` (indices) and ``slot_values``.

    The vector has one index per category in ``reference_df``, sorted with nulls last, followed by
    the numeric features. Unseen categories are encoded as all zeros.
    """
    entries = []
    offset = lit(0).cast("bigint")
    for category in CATEGORICAL_FEATURES:
        vocabulary = with_position(
            reference_df.select(category).distinct(), [asc_nulls_last(category)]
        )
        index_lookup = vocabulary.withColumnRenamed("position", f"_{category}_number")
        features = lookup_join(features, index_lookup, [category])
        features = features.withColumn(
            f"_{category}_count", scalar_aggregate(vocabulary, count("*"))
        )
        entries.append((offset + col(f"_{category}_number") - 1, lit(1.0)))
        offset += col(f"_{category}_count")
    entries += [
        (offset + index, col(name).cast("double"))
        for index, name in enumerate(NUMERIC_FEATURES)
    ]
    nonzero_mask = [index.isNotNull() & (value != 0) for index, value in entries]
    indices, values = (
        array_compact(array(*map(when, nonzero_mask, exprs)))
        for exprs in zip(*entries, strict=True)
    )
    output_columns = (name for name in features.columns if not name.startswith("_"))
    return features.select(
        *output_columns,
        (offset + len(NUMERIC_FEATURES)).alias("width"),
        indices.alias("slots"),
        values.alias("slot_values"),
    )


@dataclass(frozen=True)
class CategoryLevels:
    """A numeric encoding of a categorical column, with a default for values unseen in training."""

    category: str
    levels: DataFrame
    default: float

    @classmethod
    def fit(cls, df: DataFrame, category: str, mean_expr: Column) -> "CategoryLevels":
        """Aggregate ``mean_expr`` per category value, and over all rows for the default."""
        levels = broadcast_if_small(df.groupBy(category).agg(mean_expr.alias("_level")))
        return cls(category, levels, df.agg(mean_expr).first()[0])

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's encoded value as ``output_col``."""
        joined = lookup_join(df, self.levels, [self.category])
        return joined.withColumn(
            output_col, coalesce("_level", lit(self.default))
        ).drop("_level")
