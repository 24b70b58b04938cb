"""Train and compare the load models, and forecast with the best one.

The models estimate a cycle's energy from features of the same cycle, using a random train/test
split. Their metrics measure goodness of fit, not forecast accuracy; use ``backtest`` for that.
"""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, var_pop

from gridflow.models.features import TARGET_COLUMN
from gridflow.models.holdout import get_test_rows, get_train_rows
from gridflow.models.linear import fit_linear
from gridflow.models.trees import BOOSTING_STAGES, FOREST_DEPTH, TreeExamples
from gridflow.operators.forecasts import error_metrics
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.model_log import MODEL_NAMES
from gridflow.operators.ordering import newest_per_key
from gridflow.session import run_concurrently


class LoadModel(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to the feature rows."""


Trainer = Callable[[DataFrame], LoadModel]


@dataclass(frozen=True)
class Trial:
    """A fitted model and its test set metrics."""

    name: str
    model: LoadModel
    metrics: Mapping[str, float | int | None]


def fit_and_predict(split: DataFrame, trainer: Trainer) -> DataFrame:
    """Fit on the training set and return the ``actual`` and ``predicted`` load for every row."""
    if split.isEmpty():
        predictions = split.withColumn("predicted", lit(None).cast("double"))
    else:
        predictions = trainer(get_train_rows(split)).predict(split)
    return predictions.select(
        "cycle_id", "district", "split", col(TARGET_COLUMN).alias("actual"), "predicted"
    )


def run_trials(
    split: DataFrame,
    forest_depth: int = FOREST_DEPTH,
    boosting_stages: int = BOOSTING_STAGES,
    at_once: bool = True,
) -> list[Trial]:
    """Fit and evaluate every model on the same split. Return no trials if the split is empty.

    With ``at_once``, the models are fitted concurrently. This is faster, but resource contention
    inflates each model's timings. Timings exclude the feature encoding shared by the tree models.
    """
    train = get_train_rows(split)
    if train.isEmpty():
        return []
    examples = TreeExamples.of(train)
    fit_functions = (
        partial(fit_linear, train),
        partial(examples.fit_forest, depth=forest_depth),
        partial(examples.fit_boosted, boosting_stages),
    )
    tasks = [
        partial(_run_trial, split, examples.row_count, name, fit)
        for name, fit in zip(MODEL_NAMES, fit_functions, strict=True)
    ]
    return (
        run_concurrently(split.sparkSession, *tasks)
        if at_once
        else [task() for task in tasks]
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest test RMSE, or the first on a tie. Null RMSE ranks last."""

    def get_rmse(trial: Trial) -> float:
        return math.inf if trial.metrics["rmse"] is None else trial.metrics["rmse"]

    return min(trials, key=get_rmse)


def forecast_next_cycle(features: DataFrame, model: LoadModel) -> DataFrame:
    """Forecast cycle ``max(cycle_id) + 1`` from each district's latest row, with a minimum of 0."""
    max_cycle_id = scalar_aggregate(features, F.max("cycle_id"))
    next_cycle_features = newest_per_key(
        features, ["district"], ["cycle_id"]
    ).withColumn("cycle_id", max_cycle_id + 1)
    return model.predict(next_cycle_features).select(
        "district",
        col("cycle_id").alias("predicted_cycle_id"),
        (col("cycle_id") - 1).alias("based_on_cycle_id"),
        "zone_type",
        greatest("predicted", lit(0.0)).alias("predicted_consumption"),
        col(TARGET_COLUMN).alias("latest_real_consumption"),
        "avg_voltage",
        "avg_current",
        "total_meters",
    )


def _run_trial(
    split: DataFrame, train_rows: int, name: str, fit: Callable[[], LoadModel]
) -> Trial:
    start_time = time.monotonic()
    model = fit()
    fit_end_time = time.monotonic()
    metrics_df = model.predict(get_test_rows(split)).agg(
        *error_metrics(col(TARGET_COLUMN), col("predicted")),
        var_pop(TARGET_COLUMN).alias("test_variance"),
        count("*").alias("test_rows"),
    )
    metrics = metrics_df.first().asDict()
    end_time = time.monotonic()
    metrics.update(
        training_time_seconds=end_time - start_time,
        inference_time_seconds=end_time - fit_end_time,
        train_rows=train_rows,
        total_rows=train_rows + metrics["test_rows"],
    )
    return Trial(name, model, metrics)
