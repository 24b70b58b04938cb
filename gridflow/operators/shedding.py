"""Load shedding: select the customers to shed to keep forecast load below saturation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit

from gridflow.functions.exact import compare_percent, exact_mean
from gridflow.functions.labels import map_lookup
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import (
    newest_per_key,
    with_running_totals,
    top_n_per_key,
)
from gridflow.operators.risk import SATURATION_THRESHOLDS
from gridflow.session import reliable_checkpoint

# Opted-in industrial customers are shed first, and residential ones only as a last resort.
# Customers with an unlisted class (such as essential) or an unknown class are never shed.
SHED_PRIORITY = {
    "voluntary_industrial": 1,
    "commercial": 2,
    "tertiary": 3,
    "residential": 4,
}


def build_shedding_queue(
    billable_readings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Rank each district's meters by priority, then by descending load to affect fewer customers.

    Each meter is assigned its most frequently reported district and the class of its latest
    account. ``share`` is its fraction of the district's mean load, and ``share_ahead`` is the
    cumulative share of the meters ranked before it.
    """
    meter_district_stats = (
        filter_not_null(billable_readings, "district")
        .groupBy("meter_id", "district")
        .agg(
            count("*").alias("readings"),
            exact_mean(col("energy_consumption")).alias("usual_energy"),
        )
    )
    primary_districts = top_n_per_key(
        meter_district_stats, ["meter_id"], [desc("readings"), "district"], 1
    )
    customer_classes = newest_per_key(accounts, ["meter_id"]).select(
        "meter_id", "customer_class"
    )
    customers = reliable_checkpoint(
        primary_districts.join(customer_classes, "meter_id", "left")
    )
    eligible_meters = (
        customers.withColumn(
            "priority", map_lookup(col("customer_class"), SHED_PRIORITY, 0)
        )
        .filter((col("priority") > 0) & (col("usual_energy") > 0))
        .withColumns(
            {"shed_order": lit(1).cast("bigint"), "so_far": col("usual_energy")}
        )
    )
    queue = with_running_totals(
        eligible_meters,
        ["district"],
        ["priority", desc("usual_energy"), "meter_id"],
        {"shed_order": F.sum, "so_far": F.sum},
    )
    totals = customers.groupBy("district").agg(
        F.sum("usual_energy").alias("district_energy")
    )
    return lookup_join(queue, totals, ["district"]).selectExpr(
        "district",
        "shed_order",
        "meter_id",
        "customer_class",
        "usual_energy / district_energy AS share",
        "greatest(so_far - usual_energy, 0) / district_energy AS share_ahead",
    )


def build_shedding_plan(
    warnings: DataFrame,
    queue: DataFrame,
    target_percent: float = SATURATION_THRESHOLDS[0],
) -> DataFrame:
    """For each warning, select the shortest queue prefix that reduces the load to the target.

    ``warnings`` must come from a single cycle. If shedding the entire queue is not enough, the last
    meter's ``percent_after`` stays above the target.
    """
    predicted = col("predicted_consumption")
    capacity = col("capacity")
    required_reductions = (
        warnings.filter(compare_percent(predicted, capacity, target_percent) > 0)
        .select(
            "predicted_cycle_id",
            "district",
            "predicted_consumption",
            "predicted_percent",
        )
        .withColumn("share_needed", 1 - target_percent / col("predicted_percent"))
    )
    remaining_share = greatest(1 - col("share_ahead") - col("share"), lit(0.0))
    return (
        queue.join(required_reductions, "district")
        .filter(col("share_ahead") < col("share_needed"))
        .select(
            "predicted_cycle_id",
            "district",
            "shed_order",
            "meter_id",
            "customer_class",
            (col("share") * predicted).alias("shed_energy"),
            "predicted_percent",
            (remaining_share * col("predicted_percent")).alias("percent_after"),
        )
    )
