import itertools
import math
import random

import pytest

from gridflow.operators.graph import connected_components
from gridflow.operators.incidents import EARTH_RADIUS_KM, assign_incident_areas
from tests.builders import values

DEGREES_PER_KM = math.degrees(1 / EARTH_RADIUS_KM)


def distance_km(alert_a, alert_b):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, alert[2:]) for alert in (alert_a, alert_b)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def brute_force_origins(alerts):
    groups = {alert: {alert} for alert in alerts}
    for alert_a, alert_b in itertools.combinations(alerts, 2):
        is_adjacent = (
            abs(alert_a[0] - alert_b[0]) <= 1 and distance_km(alert_a, alert_b) <= 2
        )
        if is_adjacent and groups[alert_a] is not groups[alert_b]:
            merged = groups[alert_a] | groups[alert_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (*alert[:2], *min(group)[:2], len(group)) for alert, group in groups.items()
    )


def compute_origins(spark, alerts):
    schema = "cycle_id bigint, district string, latitude double, longitude double"
    areas = assign_incident_areas(spark.createDataFrame(alerts, schema))
    return values(
        areas,
        "cycle_id",
        "district",
        "origin_cycle_id",
        "origin_district",
        "alert_count",
    )


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1000, 1200)]

    components = connected_components(
        spark.createDataFrame(chain_edges + star_edges, "node int, neighbour int")
    )

    assert values(components.groupBy("component").count(), "count") == [(200,), (301,)]


def test_origins_match_brute_force_near_pole_and_antimeridian(spark):
    rng = random.Random(1)

    def random_offset():
        return rng.uniform(-6, 6) * DEGREES_PER_KM

    locations = [
        (random_offset(), (random_offset() + 360) % 360 - 180) for _ in range(40)
    ]
    locations += [
        (90 - abs(random_offset()), rng.uniform(-180, 180)) for _ in range(40)
    ]
    alerts = [
        (cycle, f"district {index}", *location)
        for index, location in enumerate(locations)
        for cycle in rng.sample(range(12), 3)
    ]

    assert compute_origins(spark, alerts) == brute_force_origins(alerts)


@pytest.mark.parametrize(
    ("outposts_apart_km", "incident_size"), [(1.99, 202), (2.01, 101)]
)
def test_clusters_merge_only_if_nearest_points_are_in_range(
    spark, outposts_apart_km, incident_size
):
    rng = random.Random(2)
    alerts = []
    for name, boundary_km, direction in (
        ("west", 0.0, -1),
        ("east", outposts_apart_km, 1),
    ):
        eastings = [boundary_km] + [
            boundary_km + direction * rng.uniform(0.1, 0.3) for _ in range(100)
        ]
        alerts += [
            (1, f"{name} {n}", 0.0, (km + 0.5) * DEGREES_PER_KM)
            for n, km in enumerate(eastings)
        ]

    actual = compute_origins(spark, alerts)

    assert actual == brute_force_origins(alerts)
    assert {row[-1] for row in actual} == {incident_size}
