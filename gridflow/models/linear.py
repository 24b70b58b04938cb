"""Ordinary least squares with district fixed effects, scalable to any number of districts.

A design matrix with a one-hot column per district grows too large to solve directly. By the
Frisch-Waugh-Lovell theorem, the other coefficients can be estimated on data demeaned by district,
which needs only one equation per numeric feature and zone type. Each district's coefficient is then
its mean residual.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from gridflow.models.features import NUMERIC_FEATURES, TARGET_COLUMN, CategoryLevels
from gridflow.models.least_squares import fit_with_categories


@dataclass(frozen=True)
class LinearLoadModel:
    """A linear combination of numeric features, plus an effect for each categorical feature."""

    formula: Column
    effects: Sequence[CategoryLevels]

    def predict(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("predicted", self.formula)
        for effect in self.effects:
            df = effect.attach(df, "_effect")
            df = df.withColumn("predicted", col("predicted") + col("_effect"))
        return df.drop("_effect")


def fit_linear(train: DataFrame, extra_terms: Sequence[Column] = ()) -> LinearLoadModel:
    """Fit an unregularised regression, with intercept, on the features and any ``extra_terms``."""
    terms = [
        term.cast("double") for term in (*map(col, NUMERIC_FEATURES), *extra_terms)
    ]
    formula, effects = fit_with_categories(
        train, terms, col(TARGET_COLUMN), "district", "zone_type"
    )
    levels = {
        "zone_type": pa.array(list(effects), pa.string()),
        "_level": list(effects.values()),
    }
    zone_effects = CategoryLevels(
        "zone_type", train.sparkSession.createDataFrame(pa.table(levels)), 0.0
    )
    partial_predictions = LinearLoadModel(formula, [zone_effects]).predict(train)
    mean_residual = avg(col(TARGET_COLUMN) - col("predicted"))
    district_effects = CategoryLevels.fit(
        partial_predictions, "district", mean_residual
    )
    return LinearLoadModel(formula, [zone_effects, district_effects])
