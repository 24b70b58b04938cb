"""Day-ahead load forecasts per city, for energy purchasing.

A district's forecast is the recency-weighted mean of its load at the same time on previous days,
falling back to its overall mean for times it has never reported. A city's forecast sums the overall
means and the deviations from them, which avoids exploding each district to every cycle of the day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from gridflow.functions.clock import CYCLE, DAY
from gridflow.functions.exact import exact_mean, exact_sum
from gridflow.models.features import TARGET_COLUMN
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

CYCLES_PER_DAY = DAY // CYCLE

# Weights by day, most recent first. All older days have weight 1.
_DAY_WEIGHTS = (81, 27, 9, 3)

_ORIGIN_COLUMN = "based_on_cycle_id"


def forecast_city_load(districts: DataFrame, registry: DataFrame) -> DataFrame:
    """Forecast one day ahead from the latest cycle and, as a backtest, from one day earlier.

    At each forecast origin, a city includes only the districts that have reported by then, and no
    later data is used in the forecast. The output also has those districts' actual total and their
    previous-day total, each null unless all of them reported.
    """
    loads = reliable_checkpoint(
        filter_not_null(districts, TARGET_COLUMN)
        .select("cycle_id", "district", col(TARGET_COLUMN).alias("load"))
        .join(registry.select("district", "city"), "district")
    )
    latest_cycle = lit(loads.agg(F.max("cycle_id")).first()[0]).cast("bigint")
    by_origin = loads.withColumn(
        _ORIGIN_COLUMN, explode(array(latest_cycle, latest_cycle - CYCLES_PER_DAY))
    )
    by_origin = by_origin.withColumn("ahead", col("cycle_id") - col(_ORIGIN_COLUMN))
    horizon, load = col("ahead"), col("load")
    age_days = floor(-horizon / CYCLES_PER_DAY).try_cast("int")
    weighted_mean = exact_mean(
        when(horizon <= 0, load),
        coalesce(get(lit(list(_DAY_WEIGHTS)), age_days), lit(1)),
    )
    district_means = reliable_checkpoint(
        by_origin.filter(horizon <= 0)
        .groupBy(_ORIGIN_COLUMN, "city", "district")
        .agg(weighted_mean.alias("level"))
    )
    step = (pmod(horizon - 1, lit(CYCLES_PER_DAY)) + 1).alias("step")
    by_step = (
        by_origin.groupBy(_ORIGIN_COLUMN, "district", step)
        .agg(
            weighted_mean.alias("usual"),
            F.max(when(horizon > 0, load)).alias("actual"),
            F.max(when(age_days == 0, load)).alias("previous_day"),
        )
        .join(district_means, [_ORIGIN_COLUMN, "district"])
        .groupBy(_ORIGIN_COLUMN, "city", "step")
        .agg(
            exact_sum(col("usual") - col("level")).alias("departure"),
            *(exact_sum(col(name)).alias(name) for name in ("actual", "previous_day")),
            *(
                count(name).alias(f"{name}_count")
                for name in ("actual", "previous_day")
            ),
        )
    )
    cities = (
        district_means.groupBy(_ORIGIN_COLUMN, "city")
        .agg(count("*").alias("district_count"), exact_sum(col("level")).alias("level"))
        .withColumn("step", explode(sequence(lit(1), lit(CYCLES_PER_DAY))))
    )
    predicted = greatest(col("level") + coalesce("departure", lit(0.0)), lit(0.0))
    return lookup_join(cities, by_step, [_ORIGIN_COLUMN, "city", "step"]).select(
        _ORIGIN_COLUMN,
        "city",
        (col(_ORIGIN_COLUMN) + col("step")).alias("predicted_cycle_id"),
        "district_count",
        predicted.alias("predicted_consumption"),
        *(
            expr(
                f"if({name}_count = district_count, {name}, NULL) AS {name}_consumption"
            )
            for name in ("actual", "previous_day")
        ),
    )
