"""Anomaly scores for meters whose consumption deviates from the fleet in ways that suggest theft.

Each reading is compared with its district's mean for the same cycle, which controls for weather and
time of day. A high score warrants inspection but is not proof: a vacant home also scores high.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    max_by,
    struct,
)

from gridflow.functions.clock import CYCLE_HOURS
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

FRAUD_SCORE_THRESHOLD = 3.5

# Maps each tampering signal to the minimum standard deviation assumed for an untampered fleet.
SIGNALS = {
    "shortfall": 0.1,
    "step_down": 0.1,
    "volatility": 0.05,
    "unrecorded_share": 0.02,
}

# Offset in kWh added before the log transform so that zero readings stay finite.
_STANDBY_ENERGY = 0.005
# A reading is under-recorded below this fraction of the energy its voltage and current imply.
_RECORDED_SHARE = 0.8
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_tampering_signals(billable: DataFrame) -> DataFrame:
    """Compute four tampering signals per meter. The first three are in units of log energy.

    ``shortfall``: mean gap below the district average. ``step_down``: largest sustained drop
    relative to the district. ``volatility``: mean absolute change between consecutive readings.
    ``unrecorded_share``: fraction of readings well below what voltage and current imply.
    """
    energy = col("energy_consumption")
    delivered_energy = col("voltage") * col("current") / 1000 * CYCLE_HOURS
    readings = reliable_checkpoint(
        filter_not_null(billable, "district").select(
            "meter_id",
            *DISTRICT_KEY,
            log(energy + _STANDBY_ENERGY).alias("level"),
            (energy + _STANDBY_ENERGY < _RECORDED_SHARE * delivered_energy).alias(
                "unrecorded"
            ),
        )
    )
    district_means = readings.groupBy(*DISTRICT_KEY).agg(
        avg("level").alias("peer_level")
    )
    meter_window = Window.partitionBy("meter_id")
    running_window = meter_window.orderBy("cycle_id")
    residual = col("level") - col("peer_level")
    # CUSUM of deviations from the meter's own mean, which peaks where a sustained drop begins.
    cusum = F.sum(residual).over(running_window) - count("*").over(
        running_window
    ) * avg(residual).over(meter_window)
    return (
        lookup_join(readings, district_means, DISTRICT_KEY)
        .withColumns(
            {"surplus": cusum, "change": residual - lag(residual).over(running_window)}
        )
        .groupBy("meter_id")
        .agg(
            max_by("district", "cycle_id").alias("district"),
            count("*").alias("reading_count"),
            (-avg(residual)).alias("shortfall"),
            # A drop of size d halfway through n readings gives a CUSUM peak of d * n / 4.
            (4 * F.max("surplus") / count("*")).alias("step_down"),
            coalesce(avg(F.abs("change")), lit(0.0)).alias("volatility"),
            (count_if("unrecorded") / count("*")).alias("unrecorded_share"),
        )
    )


def score_fraud(
    signals: DataFrame, threshold: float = FRAUD_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``fraud_score``, a meter's highest robust z-score, and that signal's name as ``reason``.

    The z-scores use the fleet's median and IQR, which tampered meters barely affect.
    """
    signals = reliable_checkpoint(signals)
    quartiles = signals.approxQuantile(
        list(SIGNALS), [0.25, 0.5, 0.75], relativeError=1e-4
    )
    z_scores = []
    for (name, min_std), signal_quartiles in zip(
        SIGNALS.items(), quartiles, strict=True
    ):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        robust_std = max((q3 - q1) / _NORMAL_IQR, min_std)
        z_score = (col(name) - median) / robust_std
        z_scores.append(struct(z_score.alias("size"), lit(name).alias("name")))
    top_signal = greatest(*z_scores)
    return signals.withColumns(
        {
            "fraud_score": greatest(top_signal["size"], lit(0.0)),
            "reason": top_signal["name"],
            "suspicious": top_signal["size"] >= threshold,
        }
    )
