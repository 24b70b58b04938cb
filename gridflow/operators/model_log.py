"""Training log queries: run history, best model selection and drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridflow.functions.exact import compare_percent, percent
from gridflow.functions.labels import map_lookup
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.ordering import descending, top_n_per_key, with_position

LOAD_TASK = "energy_consumption_regression"

# Ordered by increasing complexity; ties on error go to the simpler model.
MODEL_NAMES = ("linear_regression", "random_forest", "gradient_boosting")

DRIFT_THRESHOLD_PERCENT = 10

_LOG_ORDER = ("created_at", "seq")


def filter_load_model_runs(runs: DataFrame) -> DataFrame:
    """Return the training runs for the load forecasting task."""
    return runs.filter(col("task") == LOAD_TASK)


def rank_by_recency(runs: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column, ordered from newest to oldest."""
    return with_position(runs, descending(_LOG_ORDER))


def select_best_models(runs: DataFrame) -> DataFrame:
    """Select the lowest-RMSE model per run, flagging the latest run's model as ``is_current``."""
    scored_runs = filter_not_null(runs, "rmse")
    best_models = top_n_per_key(
        scored_runs, ["run_id"], ["rmse", _model_complexity_rank(), "seq"], 1
    ).drop("position")
    return best_models.withColumn(
        "is_current", col("run_id") == scalar_aggregate(scored_runs, F.max("run_id"))
    )


def detect_model_drift(
    runs: DataFrame, threshold_percent: float = DRIFT_THRESHOLD_PERCENT
) -> DataFrame:
    """Return fits whose R2 dropped by more than ``threshold_percent`` from the model's previous fit."""
    fits = with_position(filter_not_null(runs, "r2_score"), _LOG_ORDER, ["model_name"])
    previous_fits = fits.selectExpr(
        "model_name", "position + 1 AS position", "r2_score AS previous_r2_score"
    )
    r2 = col("r2_score")
    previous_r2 = col("previous_r2_score")
    return (
        fits.join(previous_fits, ["model_name", "position"])
        .filter(
            (previous_r2 > 0)
            & (compare_percent(r2, previous_r2, 100 - threshold_percent) < 0)
        )
        .withColumn("drop_percent", percent(previous_r2 - r2, previous_r2))
        .drop("position")
    )


def _model_complexity_rank() -> Column:
    ranks = {name: rank for rank, name in enumerate(MODEL_NAMES)}
    return map_lookup(col("model_name"), ranks, len(ranks))
