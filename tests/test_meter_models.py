"""Tests for load profile clustering, fraud scoring and load shedding."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from gridflow.plans.customers import load_profile_clusters, meter_fraud_scores
from gridflow.plans.forecasts import load_shedding_plan, predictive_saturation_alerts
from tests.builders import at, make_forecast, make_reading, values, write_tables
from tests.compare import assert_same_rows, query


def test_kmeans_converges_on_daily_load_profiles(spark, rough_data):
    hourly_means = query(
        rough_data,
        """
        SELECT meter_id, hour(sent_at AT TIME ZONE 'UTC') AS hour, avg(energy_consumption) AS mean
        FROM billable JOIN instants USING (timestamp) WHERE sent_at IS NOT NULL GROUP BY ALL
        """,
    )
    means_pdf = pd.DataFrame(hourly_means).pivot(
        index="hour", columns="meter_id", values="mean"
    )
    means_pdf = (
        means_pdf.reindex(range(24))
        .fillna(means_pdf.mean())
        .loc[:, means_pdf.sum() > 0]
    )

    result = load_profile_clusters(spark, rough_data).toArrow()

    clusters_pdf = result.to_pandas().sort_values("meter_id")
    profiles = np.stack(clusters_pdf.profile)
    assert profiles == pytest.approx(
        (means_pdf / means_pdf.sum()).T.to_numpy(), abs=1e-12
    )
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster)
    assert list(clusters_pdf.distance) == pytest.approx(distances.min(axis=1))
    assert_same_rows(load_profile_clusters(spark, rough_data).toArrow(), result)


@pytest.mark.parametrize("shapes", [1, 3])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, tmp_path, shapes):
    rows = [
        make_reading(
            meter_id=f"M{meter}",
            cycle_id=hour,
            received_at=at(60 * hour),
            energy_consumption=(meter + 1) / 10 * (2 if hour == meter % shapes else 1),
        )
        for meter in range(9)
        for hour in range(4)
    ]

    clusters_pdf = load_profile_clusters(
        spark, write_tables(tmp_path, meter_readings=rows)
    ).toPandas()

    assert set(clusters_pdf.cluster) == set(range(shapes))
    assert clusters_pdf.distance.max() < 1e-9


def test_tampered_meters_are_flagged_with_correct_reason(spark, tmp_path):
    # Each synthetic tampering pattern scales recorded energy. All but the last also scale current.
    rng = random.Random(1)
    tampering_patterns = {
        "shortfall": lambda cycle: 0.2,
        "step_down": lambda cycle: 1.4 if cycle < 30 else 0.5,
        "volatility": lambda cycle: 2.0 if cycle % 2 else 0.5,
        "unrecorded_share": lambda cycle: 0.7,
    }
    rows = []
    for meter in [*tampering_patterns, *(f"honest {n}" for n in range(60))]:
        load_scale = 1 if meter in tampering_patterns else rng.uniform(0.7, 1.4)
        for cycle in range(48):
            actual_energy = (
                load_scale * (0.4 + 0.2 * math.sin(cycle / 6)) * rng.uniform(0.93, 1.07)
            )
            recorded_energy = actual_energy * (
                tampering_patterns[meter](cycle) if meter in tampering_patterns else 1
            )
            current = 20 * (
                actual_energy if meter == "unrecorded_share" else recorded_energy
            )
            rows.append(
                make_reading(
                    meter_id=meter,
                    cycle_id=cycle,
                    energy_consumption=recorded_energy,
                    current=current,
                )
            )

    scores_df = meter_fraud_scores(spark, write_tables(tmp_path, meter_readings=rows))

    assert scores_df.count() == 64
    flagged_meters = values(scores_df.where("suspicious"), "meter_id", "reason")
    assert flagged_meters == sorted((name, name) for name in tampering_patterns)


def test_sheds_voluntary_load_first_residential_last_and_never_essential(
    spark, tmp_path
):
    meters = {
        "clinic": ("essential", 1.0),
        "villa": ("residential", 4.0),
        "flat": ("residential", 2.0),
        "office": ("tertiary", 1.5),
        "shop": ("commercial", 0.5),
        "mill": ("voluntary_industrial", 1.0),
    }
    customer_classes = [
        ("clinic", "commercial"),
        *((name, kind) for name, (kind, _) in meters.items()),
    ]
    data_dir = write_tables(
        tmp_path,
        meter_readings=[
            make_reading(meter_id=m, energy_consumption=e)
            for m, (_, e) in meters.items()
        ],
        meter_accounts=[
            make_reading(meter_id=name, customer_class=kind)
            for name, kind in customer_classes
        ],
        forecast_log=[
            make_forecast(predicted_cycle_id=cycle, predicted_consumption=load)
            for cycle, load in enumerate([33.0, 35.0, 55.0])
        ],
    )

    def get_shed_order(**kwargs):
        plan_df = load_shedding_plan(spark, data_dir, **kwargs)
        return [meter for _, meter in values(plan_df, "shed_order", "meter_id")]

    assert get_shed_order() == ["mill", "shop", "office", "villa"]
    assert get_shed_order(cycle=1) == ["mill"]
    assert get_shed_order(cycle=0) == []


def test_shedding_plan_covers_every_alert_in_cycle_without_excess_shedding(
    spark, small_data
):
    alerts_df = predictive_saturation_alerts(spark, small_data).where(
        "predicted_percent > 60"
    )
    alert_keys = values(alerts_df, "predicted_cycle_id", "district")
    cycle = alert_keys[-1][0]
    metered_districts = {
        row["district"]
        for row in query(small_data, "SELECT DISTINCT district FROM billable")
    }

    plan_pdf = (
        load_shedding_plan(spark, small_data, cycle)
        .toPandas()
        .sort_values("shed_order")
    )

    district_plans = plan_pdf.groupby(["predicted_cycle_id", "district"])
    assert set(district_plans.groups) == {
        key for key in alert_keys if key[0] == cycle and key[1] in metered_districts
    }
    for _, steps in district_plans:
        assert list(steps.shed_order) == list(range(1, len(steps) + 1))
        assert (steps.percent_after[:-1] > 60).all()
