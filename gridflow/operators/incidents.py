"""Spatiotemporal clustering of voltage alerts into wide-area incidents.

Two alerts are connected if they are within a distance threshold and at most one cycle apart.
Enumerating these pairs would be quadratic in a dense city, so space is divided into cubic grid
cells small enough that all alerts in a cell are within the threshold. Each cell forms one graph
node per run of consecutive cycles, so only nearby nodes need an adjacency check. Using 3D
coordinates avoids special cases at the poles and the date line.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    exists,
    explode,
    floor,
    greatest,
    lit,
    radians,
    rint,
    sequence,
    sin,
    size,
    struct,
    xxhash64,
)

from gridflow.operators.graph import connected_components
from gridflow.operators.joins import lookup_join, semi_join, anti_join
from gridflow.operators.ordering import top_n_per_key
from gridflow.operators.risk import exceeds_fault_share
from gridflow.operators.temporal import with_run_id
from gridflow.session import reliable_checkpoint

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 2.0

_AXES = ("x", "y", "z")
_EDGE_COLUMNS = ("node", "neighbour")

# Maximum number of points sampled per cell for distance checks against other cells.
_SAMPLE_POINTS_PER_CELL = 8
# Number of subdivisions per axis when a cell's sample is inconclusive.
_CELL_SPLIT_FACTOR = 4
# Size of the blocks used for the neighbour search, in cells per axis.
_BLOCK_SIZE = 8
# Coordinates are snapped to this many steps per km to guarantee that subdivision terminates.
_STEPS_PER_KM = 1e12


def geolocate_voltage_alerts(
    districts: DataFrame, district_registry: DataFrame
) -> DataFrame:
    """Return voltage alerts for registered districts, with coordinates from the registry."""
    alerts = districts.filter(exceeds_fault_share("voltage_drop_count")).select(
        "cycle_id", "district"
    )
    return alerts.join(
        district_registry.select("district", "latitude", "longitude"), "district"
    )


def assign_incident_areas(
    alerts: DataFrame, max_distance_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Annotate each geolocated alert with the origin, size and last cycle of its incident."""
    labelled_alerts = _with_incident_id(alerts, max_distance_km)
    origin = F.min(struct("cycle_id", "district"))
    incidents = labelled_alerts.groupBy("incident").agg(
        origin["cycle_id"].alias("origin_cycle_id"),
        origin["district"].alias("origin_district"),
        count("*").alias("alert_count"),
        count_distinct("district").alias("district_count"),
        F.max("cycle_id").alias("last_cycle_id"),
    )
    return lookup_join(labelled_alerts, incidents, ["incident"]).drop("incident")


def _with_incident_id(alerts: DataFrame, max_distance_km: float) -> DataFrame:
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
    cell_size = chord_km / math.sqrt(len(_AXES))
    alert_points = alerts.select(
        "cycle_id", "district", _cartesian_point().alias("point")
    )
    alert_points = reliable_checkpoint(
        alert_points.withColumn("cube", _grid_cell(cell_size))
    )
    nodes = (
        with_run_id(alert_points.select("cube", "cycle_id").distinct(), ["cube"])
        .withColumn("since", F.min("cycle_id").over(Window.partitionBy("cube", "run")))
        .select("cube", "cycle_id", struct("cube.*", "since").alias("node"))
    )
    alert_nodes = reliable_checkpoint(
        lookup_join(alert_points, nodes, ["cube", "cycle_id"])
    )
    points = alert_nodes.select("node", "cycle_id", "point").distinct()
    components = connected_components(_find_adjacent_nodes(points, cell_size, chord_km))
    return lookup_join(alert_nodes, components, ["node"]).select(
        "cycle_id", "district", coalesce("component", "node").alias("incident")
    )


def _find_adjacent_nodes(
    points: DataFrame, cell_size: float, chord_km: float
) -> DataFrame:
    """Find node pairs with a pair of points within ``chord_km`` and at most one cycle apart.

    Each cell pair is checked using a few sample points per cell. If no sampled pair is in range
    and the samples may be incomplete, both cells are subdivided and their subcells are compared.
    """
    pairs = _prune_cell_pairs(
        _pair_nearby_cells(_build_grid_cells(points, cell_size)), cell_size, chord_km
    )
    edges = pairs.filter("touch").select(*_EDGE_COLUMNS)
    while not pairs.filter("NOT touch").isEmpty():
        unresolved_pairs = anti_join(pairs.filter("NOT touch"), edges, _EDGE_COLUMNS)
        unresolved_nodes = unresolved_pairs.select(
            explode(array(*_EDGE_COLUMNS)).alias("node")
        )
        cell_size /= _CELL_SPLIT_FACTOR
        subcells = _build_grid_cells(
            semi_join(points, unresolved_nodes, ["node"]), cell_size
        )
        pairs = _prune_cell_pairs(
            _subdivide_cell_pairs(unresolved_pairs, subcells), cell_size, chord_km
        )
        edges = edges.unionByName(pairs.filter("touch").select(*_EDGE_COLUMNS))
    return edges


def _build_grid_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Build one ``near`` struct per non-empty cell and cycle.

    ``witnesses`` holds the sampled points, and ``crowded`` flags cells that may contain more.
    """
    keys = ["node", "cycle_id", "cube"]
    sample_order = [xxhash64("point"), "point"]
    return (
        top_n_per_key(
            points.withColumn("cube", _grid_cell(cell_size)),
            keys,
            sample_order,
            _SAMPLE_POINTS_PER_CELL,
        )
        .groupBy(*keys)
        .agg(collect_list("point").alias("witnesses"))
        .withColumn("crowded", size("witnesses") == _SAMPLE_POINTS_PER_CELL)
        .select(struct("*").alias("near"))
    )


def _pair_nearby_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with candidate cells in nearby blocks, in the same or the next cycle."""
    join_keys = ["cycle_id", *_AXES]
    cells_by_block = cells.select(
        col("near").alias("far"),
        "near.cycle_id",
        *(floor(col(f"near.cube.{axis}") / _BLOCK_SIZE).alias(axis) for axis in _AXES),
    )
    cycle = col("near.cycle_id")
    probes = cells.withColumn("cycle_id", explode(array(cycle, cycle + 1)))
    for axis in _AXES:
        # The chord length equals the cell diagonal, so it spans at most two cells along an axis.
        bounds = (
            floor((col(f"near.cube.{axis}") + offset) / _BLOCK_SIZE)
            for offset in (-2, 2)
        )
        probes = probes.withColumn(axis, explode(sequence(*bounds)))
    is_canonical_pair = (col("far.cycle_id") > cycle) | (
        col("near.node") < col("far.node")
    )
    return probes.join(cells_by_block, join_keys).filter(
        is_canonical_pair & (col("near.node") != col("far.node"))
    )


def _subdivide_cell_pairs(pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of their non-empty subcells."""
    parent_cell = struct(
        *(
            floor(col(f"near.cube.{axis}") / _CELL_SPLIT_FACTOR).alias(axis)
            for axis in _AXES
        )
    )
    subcells_by_parent = subcells.select(
        "near.cycle_id", parent_cell.alias("cube"), col("near").alias("part")
    )
    for side, other_side in (("near", "far"), ("far", "near")):
        parents = pairs.select(other_side, f"{side}.cycle_id", f"{side}.cube")
        pairs = parents.join(subcells_by_parent, ["cycle_id", "cube"]).select(
            other_side, col("part").alias(side)
        )
    return pairs


def _prune_cell_pairs(pairs: DataFrame, cell_size: float, chord_km: float) -> DataFrame:
    """Keep cell pairs that are confirmed adjacent (``touch``) or cannot yet be ruled out."""
    offsets = (
        F.abs(col(f"near.cube.{axis}") - col(f"far.cube.{axis}")) for axis in _AXES
    )
    gaps = (greatest(offset - 1, lit(0)) * cell_size for offset in offsets)

    def is_in_range(a: Column, b: Column) -> Column:
        return _squared_norm(a[axis] - b[axis] for axis in _AXES) <= chord_km**2

    is_adjacent = exists(
        "near.witnesses", lambda a: exists("far.witnesses", lambda b: is_in_range(a, b))
    )
    return reliable_checkpoint(
        pairs.filter(_squared_norm(gaps) <= chord_km**2)
        .select(
            "near",
            "far",
            "near.node",
            col("far.node").alias("neighbour"),
            is_adjacent.alias("touch"),
        )
        .filter("touch OR near.crowded OR far.crowded")
    )


def _cartesian_point() -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in km."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    snapped = (
        rint(coord * EARTH_RADIUS_KM * _STEPS_PER_KM) / _STEPS_PER_KM
        for coord in unit_vector
    )
    return struct(
        *(value.alias(axis) for axis, value in zip(_AXES, snapped, strict=True))
    )


def _grid_cell(cell_size: float) -> Column:
    return struct(
        *(floor(col("point")[axis] / cell_size).alias(axis) for axis in _AXES)
    )


def _squared_norm(vector: Iterable[Column]) -> Column:
    return reduce(add, (x * x for x in vector))
