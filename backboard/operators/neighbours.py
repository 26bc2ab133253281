"""Exact k-nearest-neighbour search over shot profiles, using a spatial grid and a doubling radius.

The initial radius is small enough that no grid cell exceeds its capacity. A profile is resolved once
it has enough neighbours within the radius. Unresolved profiles lie in sparse regions, so only a few
of them can be close to any one candidate when the radius doubles. The number of pairs compared per
iteration is therefore linear in the number of players, without truncating the candidate set.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backboard.operators.joins import skew_safe_join
from backboard.operators.ordering import top_n_per_group
from backboard.operators.shooting import PROFILE_SHARES
from backboard.session import materialize, get_shuffle_partitions, stage

# Maximum number of distinct profiles per cell in the initial grid.
CELL_CAPACITY = 128

# Shares sum to 1, so the grid can omit the last dimension and the distance between profiles is bounded.
_GRID_AXES = PROFILE_SHARES[:-1]
_MAX_DISTANCE = math.sqrt(2)


def find_similar_shooters(profiles: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each player's ``num_neighbours`` nearest neighbours by shot profile, breaking ties by lowest id."""
    players = stage(profiles.select("player_id", *PROFILE_SHARES))
    # Add one to allow for the self-match. Among identical profiles, only the k lowest ids can be selected.
    k = num_neighbours + 1
    candidates = stage(
        top_n_per_group(players, PROFILE_SHARES, ["player_id"], k, rank="twin")
    )
    nearest = _find_nearest_neighbours(
        candidates.filter(F.col("twin") == 1).select(*PROFILE_SHARES), candidates, k
    )

    neighbours = skew_safe_join(players, nearest, PROFILE_SHARES).filter(
        "neighbour_id != player_id"
    )
    ranked = top_n_per_group(
        neighbours,
        ["player_id"],
        ["profile_distance", "neighbour_id"],
        num_neighbours,
        rank="neighbour_rank",
    )
    return ranked.select(
        "player_id", "neighbour_rank", "neighbour_id", "profile_distance"
    )


def _find_nearest_neighbours(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates for each distinct profile in ``points``."""
    results = []
    radius = _find_initial_radius(points)
    while True:
        neighbours = _find_neighbours_within_radius(points, candidates, radius, k)
        if radius > _MAX_DISTANCE:
            return reduce(DataFrame.union, [*results, neighbours])
        has_k_neighbours = F.count("*").over(Window.partitionBy(*PROFILE_SHARES)) == k
        neighbours = materialize(neighbours.withColumn("finished", has_k_neighbours))
        results.append(neighbours.filter("finished").drop("finished"))
        # Every profile matches at least itself, so all unresolved profiles appear in the result.
        points = neighbours.filter("NOT finished AND place = 1").select(*PROFILE_SHARES)
        if points.isEmpty():
            return reduce(DataFrame.union, results)
        radius *= 2


def _grid_cell_sql(
    radius: float,
    shift: float = 0.0,
    cell_offsets: Sequence[int] = (0,) * len(_GRID_AXES),
) -> str:
    """Build SQL for a profile's grid cell of width ``2 * radius``, applying a coordinate ``shift`` and ``cell_offsets``."""
    index_exprs = (
        f"floor(({axis} + {shift!r}D) / {2 * radius!r}D) + {offset}"
        for axis, offset in zip(_GRID_AXES, cell_offsets)
    )
    return f"array({', '.join(index_exprs)})"


def _find_initial_radius(points: DataFrame) -> float:
    """Find a radius at which no cell contains more than ``CELL_CAPACITY`` distinct profiles."""
    radius = 0.125
    while True:
        [(max_occupancy,)] = (
            points.groupBy(F.expr(_grid_cell_sql(radius)))
            .count()
            .agg(F.max("count"))
            .collect()
        )
        if (max_occupancy or 0) <= CELL_CAPACITY:
            return radius
        radius /= max(1.5, (max_occupancy / CELL_CAPACITY) ** (1 / len(_GRID_AXES)))


def _find_neighbours_within_radius(
    points: DataFrame, candidates: DataFrame, radius: float, k: int
) -> DataFrame:
    """Return up to ``k`` nearest candidates within ``radius`` of each point, probing two cells along each axis."""
    probe_cells_sql = ", ".join(
        _grid_cell_sql(radius, -radius, offsets)
        for offsets in product((0, 1), repeat=len(_GRID_AXES))
    )
    probes = points.repartition(
        get_shuffle_partitions(points.sparkSession), *PROFILE_SHARES
    )
    probes = probes.withColumn("cell", F.expr(f"explode(array({probe_cells_sql}))"))
    indexed_candidates = candidates.select(
        F.expr(_grid_cell_sql(radius)).alias("cell"),
        F.col("player_id").alias("neighbour_id"),
        F.struct(*PROFILE_SHARES).alias("other"),
    )
    pairs = probes.join(indexed_candidates, "cell").select(
        *PROFILE_SHARES, "neighbour_id", _euclidean_distance().alias("profile_distance")
    )
    within_radius = pairs.filter(F.col("profile_distance") < radius)
    return top_n_per_group(
        within_radius,
        PROFILE_SHARES,
        ["profile_distance", "neighbour_id"],
        k,
        rank="place",
    )


def _euclidean_distance() -> Column:
    diffs = [F.col(share) - F.col("other")[share] for share in PROFILE_SHARES]
    return F.sqrt(reduce(Column.__add__, (diff * diff for diff in diffs)))
