"""Tables for forecasts, forecast errors and model training runs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from gridflow.models.selection import Trial, select_best_trial
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.forecasts import FORECAST_KEY
from gridflow.operators.model_log import LOAD_TASK
from gridflow.schemas import (
    FORECAST,
    INPUT_SCHEMAS,
    MODEL_METRICS,
    Schema,
    literal_frame,
)
from gridflow.sources.tables import TableSpec, Warehouse
from gridflow.stores.layout import DAILY_PARTITIONING

_ERROR_SCHEMA: Schema = {
    "actual_consumption": "double",
    "predicted_consumption": "double",
    "absolute_error": "double",
    "percentage_error": "double",
}

FORECASTS = TableSpec(
    "forecasts",
    FORECAST,
    keys=FORECAST_KEY,
    blocks=replace(DAILY_PARTITIONING, column="predicted_cycle_id"),
)

COMPARISONS = TableSpec(
    "forecast_comparisons",
    {
        "cycle_id": "bigint",
        "district": "string",
        "zone_type": "string",
        **_ERROR_SCHEMA,
    },
    keys=DISTRICT_KEY,
    blocks=DAILY_PARTITIONING,
    stamp="compared_at",
)

FORECAST_ALERTS = TableSpec(
    "forecast_alerts",
    {"seq": "bigint", "cycle_id": "bigint", "district": "string", **_ERROR_SCHEMA},
    keys=("seq",),
    blocks=DAILY_PARTITIONING,
    stamp="created_at",
)

MODEL_RUNS = TableSpec("model_runs", INPUT_SCHEMAS["model_runs"])

BEST_MODEL = "best_model"
BEST_MODEL_SCHEMA: Schema = {
    "best_model_name": "string",
    "mae": "double",
    "rmse": "double",
    "r2_score": "double",
}


def upsert_forecasts(warehouse: Warehouse, forecasts: DataFrame) -> None:
    """Upsert forecasts by target cycle and district."""
    timestamped_df = forecasts.withColumn(
        "prediction_generated_at", current_timestamp()
    )
    warehouse.keyed(FORECASTS).upsert(timestamped_df)


def log_training_run(warehouse: Warehouse, trials: Sequence[Trial]) -> None:
    """Append the trials to the model log as a new run, and publish the best as the current model."""
    runs_table = warehouse.log(MODEL_RUNS)
    last_seq, last_run_id = (
        runs_table.read().agg(F.max("seq"), F.max("run_id")).fillna(0).first()
    )
    entries = [
        {"seq": last_seq + offset, "model_name": trial.name, **trial.metrics}
        for offset, trial in enumerate(trials, start=1)
    ]
    schema = {"seq": "bigint", "model_name": "string", **MODEL_METRICS}
    run_df = literal_frame(warehouse.spark, schema, entries).withColumns(
        {
            "run_id": lit(last_run_id + 1),
            "task": lit(LOAD_TASK),
            "created_at": current_timestamp(),
        }
    )
    runs_table.append(run_df)
    store_best_model(
        warehouse, run_df.filter(col("model_name") == select_best_trial(trials).name)
    )


def store_best_model(warehouse: Warehouse, entry: DataFrame) -> None:
    """Publish a model log entry as the current best model."""
    best_model_df = entry.selectExpr(
        "run_id",
        "model_name AS best_model_name",
        "mae",
        "rmse",
        "r2_score",
        "created_at AS updated_at",
    )
    warehouse.publish(BEST_MODEL, best_model_df)
