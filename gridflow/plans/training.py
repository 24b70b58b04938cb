"""Jobs that train, compare and evaluate load models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridflow.inputs import district_rows, read_input
from gridflow.models import backtest, day_ahead
from gridflow.models.features import (
    TARGET_COLUMN,
    delivered_power,
    build_feature_table,
    one_hot_encode,
)
from gridflow.models.holdout import MIN_LOAD_ROWS, random_split
from gridflow.models.linear import fit_linear
from gridflow.models.selection import (
    select_best_trial,
    forecast_next_cycle,
    run_trials,
    fit_and_predict,
)
from gridflow.models.trees import BOOSTING_STAGES, FOREST_DEPTH, TreeExamples
from gridflow.operators.consumption import DISTRICT_KEY, assessed, load_totals
from gridflow.operators.forecasts import compute_forecast_errors, get_latest_forecasts
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.readings import (
    DEFAULT_LIMITS,
    ReadingLimits,
    with_validation_flags,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import LOAD_METRIC_FIELDS, Schema, empty_frame, literal_frame
from gridflow.session import reliable_checkpoint
from gridflow.sources.tables import Warehouse
from gridflow.stores.forecasts import (
    COMPARISONS,
    FORECASTS,
    MODEL_RUNS,
    log_training_run,
    upsert_forecasts,
)

_NEW_FORECASTS_SCHEMA: Schema = {
    "district": "string",
    "predicted_cycle_id": "bigint",
    "based_on_cycle_id": "bigint",
    "zone_type": "string",
    "model_name": "string",
    "predicted_consumption": "double",
    "latest_real_consumption": "double",
    "avg_voltage": "double",
    "avg_current": "double",
    "total_meters": "bigint",
}

_MODEL_COMPARISON_SCHEMA: Schema = {
    "model_name": "string",
    "mae": "double",
    "rmse": "double",
    "r2_score": "double",
    "test_variance": "double",
    "training_time_seconds": "double",
    "inference_time_seconds": "double",
    "total_rows": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "is_best": "boolean",
}


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned feature table for load model training from the district history."""
    return build_feature_table(district_rows(spark, data_dir))


def forecast_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the features as sparse vectors, fitting the one-hot encoding on past cycles."""
    features = reliable_checkpoint(forecast_features(spark, data_dir))
    past_features = features.filter(
        col("cycle_id") < scalar_aggregate(features, F.max("cycle_id"))
    )
    return one_hot_encode(features, past_features).select(
        *DISTRICT_KEY,
        "width",
        "slots",
        "slot_values",
        col(TARGET_COLUMN).alias("target")
    )


def forecast_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random train/test split of the district history."""
    keys = reliable_checkpoint(forecast_features(spark, data_dir).select(*DISTRICT_KEY))
    return random_split(keys, DISTRICT_KEY)


def linear_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares to district load and score the training and test sets."""
    return fit_and_predict(_split_features(spark, data_dir), fit_linear)


def forest_load_model(
    spark: SparkSession, data_dir: str, forest_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Fit a random forest to district load and score the training and test sets."""
    split_df = _split_features(spark, data_dir)
    return fit_and_predict(
        split_df,
        lambda train_df: TreeExamples.of(train_df).fit_forest(depth=forest_depth),
    )


def boosted_load_model(
    spark: SparkSession, data_dir: str, boosting_stages: int = BOOSTING_STAGES
) -> DataFrame:
    """Fit gradient-boosted trees to district load and score the training and test sets."""
    split_df = _split_features(spark, data_dir)
    return fit_and_predict(
        split_df,
        lambda train_df: TreeExamples.of(train_df).fit_boosted(boosting_stages),
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    forest_depth: int = FOREST_DEPTH,
    boosting_stages: int = BOOSTING_STAGES,
) -> DataFrame:
    """Compare the three load models' error and runtime on the same test set and flag the best."""
    split_df = _split_features(spark, data_dir)
    trials = run_trials(split_df, forest_depth, boosting_stages, at_once=False)
    rows = [
        {
            "model_name": trial.name,
            "is_best": trial is select_best_trial(trials),
            **trial.metrics,
        }
        for trial in trials
    ]
    return literal_frame(spark, _MODEL_COMPARISON_SCHEMA, rows)


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_rows: int = MIN_LOAD_ROWS,
    forest_depth: int = FOREST_DEPTH,
    boosting_stages: int = BOOSTING_STAGES,
) -> DataFrame:
    """Train three load models and use the best to forecast each district's next cycle.

    Writes the run's metrics, the current best model, the forecasts, and the errors of all stored
    forecasts that now have actuals. Writes nothing if there are fewer than ``min_rows`` rows.
    """
    required_columns = (*DISTRICT_KEY, "zone_type", *LOAD_METRIC_FIELDS, "received_at")
    history = reliable_checkpoint(
        district_rows(spark, data_dir).select(*required_columns)
    )
    split_df = random_split(build_feature_table(history), DISTRICT_KEY, min_rows)
    trials = run_trials(split_df, forest_depth, boosting_stages)
    if not trials:
        return empty_frame(spark, _NEW_FORECASTS_SCHEMA)
    best_trial = select_best_trial(trials)
    forecasts = reliable_checkpoint(forecast_next_cycle(split_df, best_trial.model))

    warehouse = Warehouse(spark, output)
    warehouse.log(MODEL_RUNS).append(
        read_input(spark, data_dir, "model_runs"), "opening"
    )
    log_training_run(warehouse, trials)
    forecast_table = warehouse.keyed(FORECASTS)
    forecast_table.upsert(
        get_latest_forecasts(read_input(spark, data_dir, "forecast_log")), "opening"
    )
    upsert_forecasts(warehouse, forecasts)
    errors = compute_forecast_errors(history, forecast_table.read())
    warehouse.keyed(COMPARISONS).upsert_changed(errors)
    return forecasts.withColumn("model_name", lit(best_trial.name)).select(
        *_NEW_FORECASTS_SCHEMA
    )


def readings_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Aggregate raw readings into district totals and forecast the next cycle in one run."""
    warehouse = Warehouse(spark, output)
    readings = with_validation_flags(
        read_input(spark, data_dir, "meter_readings"), limits
    )
    totals = warehouse.publish(
        "district_totals", assessed(load_totals(readings), fault_share)
    )
    if totals.count() < MIN_LOAD_ROWS:
        return empty_frame(spark, _NEW_FORECASTS_SCHEMA).drop("zone_type", "model_name")
    features = build_feature_table(totals, time_column="last_received_at")
    model = fit_linear(features, extra_terms=[delivered_power()])
    forecasts = reliable_checkpoint(forecast_next_cycle(features, model))
    upsert_forecasts(warehouse, forecasts)
    return forecasts.drop("zone_type")


def district_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each district's out-of-sample forecast accuracy on a time-based train/test split."""
    return backtest.backtest_districts(district_rows(spark, data_dir))


def weather_informed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-cycle forecasts on the latest cycles, using recent load and city weather."""
    observations = read_input(spark, data_dir, "weather_observations")
    examples = backtest.build_weather_examples(
        district_rows(spark, data_dir), observations
    )
    return backtest.backtest_with_weather(examples)


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's load for the next 96 cycles and backtest on the preceding day."""
    registry = read_input(spark, data_dir, "district_registry")
    return day_ahead.forecast_city_load(district_rows(spark, data_dir), registry)


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_split(
        reliable_checkpoint(forecast_features(spark, data_dir)), DISTRICT_KEY
    )
