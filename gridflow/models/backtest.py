"""Next-cycle forecasting models, backtested on a chronological train/test split.

The input has one row per cycle and district, so a district's window holds at most 96 rows per day.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    first,
    greatest,
    isnull,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sin,
    sqrt,
    struct,
    when,
)

from gridflow.functions.clock import fraction_of_day
from gridflow.models.features import TARGET_COLUMN
from gridflow.models.least_squares import fit_ridge_formulas
from gridflow.operators.filters import filter_not_null
from gridflow.operators.ordering import ARRIVAL_ORDER
from gridflow.operators.temporal import as_of_join
from gridflow.session import reliable_checkpoint

MIN_PAIRS = 36
TEST_PERIOD_SHARE = 0.25

_DAILY_HARMONICS = 4
_RECENT_CYCLES = 4
# Ordered from strongest (close to the last-value baseline) to weakest (almost unregularised).
_RIDGE_PENALTIES = (1e4, 100.0, 10.0, 1.0, 0.1, 1e-3)


def join_previous_cycle(districts: DataFrame, *columns: str) -> DataFrame:
    """Add the district's previous cycle as ``before``, keeping rows where both have a target."""
    district_window = Window.partitionBy("district").orderBy("cycle_id")
    previous_row = lag(struct("cycle_id", TARGET_COLUMN, *columns)).over(
        district_window
    )
    return (
        filter_not_null(districts, TARGET_COLUMN)
        .withColumn("before", previous_row)
        .filter(col("before.cycle_id") == col("cycle_id") - 1)
    )


def backtest_districts(districts: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Fit a lag-1 linear regression of load per district and test it on the last 25% of its pairs.

    The baseline is ``last_value_rmse``, the error of predicting the previous cycle's load.
    """
    district_window = Window.partitionBy("district")
    pair_count = count("*").over(district_window)
    recency_rank = row_number().over(district_window.orderBy(desc("cycle_id")))
    x = col("x")
    y = col("y")
    is_test = col("is_test")
    train_x = when(~is_test, x)
    pairs = join_previous_cycle(districts).select(
        "district",
        col(f"before.{TARGET_COLUMN}").alias("x"),
        col(TARGET_COLUMN).alias("y"),
        (recency_rank <= ceil(pair_count * TEST_PERIOD_SHARE)).alias("is_test"),
    )
    coefficients = {
        "slope": regr_slope(y, train_x).over(district_window),
        "intercept": regr_intercept(y, train_x).over(district_window),
    }

    def rmse(predicted: Column) -> Column:
        return sqrt(avg(when(is_test, (y - predicted) ** 2)))

    prediction = greatest(col("intercept") + col("slope") * x, lit(0.0))
    return (
        pairs.withColumns(coefficients)
        .groupBy("district")
        .agg(
            count_if(~is_test).alias("train_pairs"),
            count_if(is_test).alias("test_pairs"),
            *(first(name).alias(name) for name in coefficients),
            rmse(prediction).alias("model_rmse"),
            rmse(x).alias("last_value_rmse"),
            ((count("*") >= min_pairs) & (F.min(train_x) < F.max(train_x))).alias(
                "usable"
            ),
        )
        .filter("usable")
        .drop("usable")
    )


def build_weather_examples(districts: DataFrame, observations: DataFrame) -> DataFrame:
    """Pair each load with features as of the previous cycle: recent loads, time and weather."""
    rolling_window = (
        Window.partitionBy("district")
        .orderBy("cycle_id")
        .rangeBetween(1 - _RECENT_CYCLES, 0)
    )
    smoothed = filter_not_null(districts, TARGET_COLUMN).withColumn(
        "recent_mean", avg(TARGET_COLUMN).over(rolling_window)
    )
    examples = join_previous_cycle(
        smoothed, "city", "received_at", "recent_mean"
    ).select(
        "cycle_id",
        "district",
        "before.city",
        "before.recent_mean",
        col("before.received_at").alias("known_at"),
        col(f"before.{TARGET_COLUMN}").alias("previous"),
        col(TARGET_COLUMN).alias("actual"),
    )
    temperatures = filter_not_null(observations, "temperature").select(
        "city", *ARRIVAL_ORDER, "temperature"
    )
    joined = as_of_join(examples, temperatures, ["city"], "known_at", ARRIVAL_ORDER)
    return joined.select(*examples.columns, "as_of.temperature")


def backtest_with_weather(examples: DataFrame) -> DataFrame:
    """Train one global model on the first 75% of cycles and predict the last 25%.

    The model adds two parts to the last-value baseline: reversion to the recent mean, and a change
    based on time of day and temperature. That change is relative, so one model suits districts of
    any size. The ridge penalty is selected by validating on the last 25% of the training cycles.
    """
    examples = reliable_checkpoint(examples)
    is_test = _is_in_test_period(examples)
    previous = col("previous")
    train = examples.filter(~is_test)

    def fit_predictors(df: DataFrame, penalties: Sequence[float]) -> list[Column]:
        terms = [
            col("recent_mean") - previous,
            *(previous * feature for feature in _seasonal_and_weather_features()),
        ]
        weight = 1 / (1 + F.abs("recent_mean"))
        deltas = fit_ridge_formulas(
            df, terms, col("actual") - previous, weight, penalties
        )
        return [greatest(previous + delta, lit(0.0)) for delta in deltas]

    is_validation = _is_in_test_period(train)
    mae_exprs = (
        avg(F.abs(col("actual") - pred))
        for pred in fit_predictors(train.filter(~is_validation), _RIDGE_PENALTIES)
    )
    maes = train.filter(is_validation).agg(array(*mae_exprs)).first()[0]
    (predicted,) = fit_predictors(
        train, [_RIDGE_PENALTIES[0 if None in maes else maes.index(min(maes))]]
    )
    return examples.filter(is_test).select(
        "cycle_id",
        "district",
        "previous",
        "temperature",
        "actual",
        predicted.alias("predicted"),
    )


def _is_in_test_period(examples: DataFrame) -> Column:
    """Return a predicate for rows in the last 25% of the distinct cycles in ``examples``."""
    cycles = examples.select("cycle_id").distinct()
    num_cycles = cycles.count()
    num_test_cycles = math.ceil(num_cycles * TEST_PERIOD_SHARE)
    (cutoff,) = (
        cycles.orderBy(desc("cycle_id"))
        .limit(num_test_cycles)
        .agg(F.min("cycle_id"))
        .first()
    )
    return col("cycle_id") >= lit(cutoff)


def _seasonal_and_weather_features() -> list[Column]:
    """Return the bias, daily Fourier and temperature terms that model the relative load change."""
    angle = 2 * math.pi * fraction_of_day(col("known_at"))
    fourier_terms = (
        fn(angle * k) for k in range(1, _DAILY_HARMONICS + 1) for fn in (sin, cos)
    )
    weather = (coalesce("temperature", lit(0.0)), isnull("temperature").cast("double"))
    return [lit(1.0), *fourier_terms, *weather]
