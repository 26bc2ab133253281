"""K-means clustering of court zones and player archetypes."""

import json
import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.models.ratings import ConvergenceError
from backboard.operators.shooting import PROFILE_SHARES, usable_shots
from backboard.session import materialize, stage

Centroid = tuple[float, ...]

NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 300

# A run has converged when updating its centroids would lower the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 2e-4


def weighted_points(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Deduplicate points, keeping each point's row count as ``weight``."""
    return stage(df.groupBy(*feature_cols).agg(F.count("*").alias("weight")))


def fit_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Centroid]:
    """Return up to ``k`` sorted centroids of distinct ``points`` with a ``weight``. Each iteration scans all points.

    Spark's built-in k-means ignores weights during initialization and would waste centroids on
    rare outliers, so this uses weighted k-means++. Several runs share each pass, and the one with
    the lowest cost is kept. Raises :class:`ConvergenceError` if the centroids do not converge.
    """
    runs = _init_centroids(points, feature_cols, k, seed)
    weight = F.col("weight")
    if not runs[0]:
        return []
    shifts = [
        F.expr(f"sum(({col} - centres[index][{dim}]) * weight) / sum(weight)")
        for dim, col in enumerate(feature_cols)
    ]
    for _ in range(max_iterations):
        clusters = _with_nearest_centroid(points, feature_cols, runs).groupBy(
            "start", "index"
        )
        cluster_stats = clusters.agg(
            F.sum(weight), F.sum(weight * F.col("gap")), *shifts
        ).collect()
        costs, gains = [0.0] * NUM_INITIALIZATIONS, [0.0] * NUM_INITIALIZATIONS
        for run, index, total_weight, cost, *shift in cluster_stats:
            runs[run][index] = tuple(map(sum, zip(runs[run][index], shift)))
            costs[run] += cost
            gains[run] += total_weight * math.hypot(*shift) ** 2
        if all(
            gain <= CONVERGENCE_TOLERANCE * cost for gain, cost in zip(gains, costs)
        ):
            return sorted(runs[costs.index(min(costs))])
    raise ConvergenceError(
        f"The centres did not settle within {max_iterations} iterations."
    )


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> list[list[Centroid]]:
    """Sample initial centroids in proportion to weight times squared distance (k-means++), using exponential keys."""
    runs = [[] for _ in range(NUM_INITIALIZATIONS)]
    for index in range(k):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(index), "start", *feature_cols), 12
            )
            + 0.5
        ) / 2.0**52
        # A point that is already a centroid gets a null key, so it cannot be sampled again.
        sampling_key = F.try_divide(
            -F.log(uniform), F.col("weight") * F.coalesce("gap", F.lit(1.0))
        )
        candidates = _with_nearest_centroid(points, feature_cols, runs).withColumn(
            "time", sampling_key
        )
        # Aggregate each coordinate separately: aggregating an array would make Spark sort all points.
        sampled = (
            candidates.groupBy("start")
            .agg(*(F.min_by(col, "time") for col in feature_cols))
            .dropna()
            .collect()
        )
        if len(sampled) < NUM_INITIALIZATIONS:
            break
        for run, *centroid in sampled:
            runs[run].append(tuple(centroid))
    return runs


def _with_nearest_centroid(
    points: DataFrame, feature_cols: Sequence[str], runs: list[list[Centroid]]
) -> DataFrame:
    """Return one row per point and run (``start``), with the run's ``centres`` and the ``index`` of the nearest.

    ``gap`` is the squared distance to that centroid. Coordinates are passed as data, one per column, so
    every pass reuses the same generated code, which is plain arithmetic and allocates no array per point.
    """
    centroid_cols = [
        [f"_centre_{index}_{dim}" for dim in range(len(feature_cols))]
        for index in range(len(runs[0]))
    ]
    fields = ", ".join(
        [
            "start int",
            "centres array<array<double>>",
            *(f"{name} double" for name in chain(*centroid_cols)),
        ]
    )
    records = [
        {
            "start": run,
            "centres": centroids,
            **dict(zip(chain(*centroid_cols), chain(*centroids))),
        }
        for run, centroids in enumerate(runs)
    ]
    with_centroids = points.select(
        "*",
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")),
    )
    distances = {
        f"_gap_{index}": F.expr(
            " + ".join(
                f"pow({col} - {name}, 2)"
                for col, name in zip(feature_cols, coordinate_cols)
            )
        )
        for index, coordinate_cols in enumerate(centroid_cols)
    }
    null = F.lit(None).cast("double")
    index = F.coalesce(
        *(
            F.expr(f"if({distance_col} <= gap, {i}, NULL)")
            for i, distance_col in enumerate(distances)
        ),
        null.cast("int"),
    )
    return (
        with_centroids.withColumns(distances)
        .withColumn("gap", F.least(null, null, *distances))
        .withColumn("index", index)
    )


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the index of the centroid nearest to each row. Ties go to the lowest index."""
    if len(centroids) < 2:
        return F.lit(0)

    def squared_distance(centroid: Centroid) -> str:
        return " + ".join(
            f"({col} - {value!r}D) * ({col} - {value!r}D)"
            for col, value in zip(feature_cols, centroid)
        )

    distances = F.expr(f"array({', '.join(map(squared_distance, centroids))})")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def learned_shot_zones(
    shots: DataFrame, centroids_path: str, num_zones: int = 12
) -> DataFrame:
    """Cluster usable shots into ``num_zones`` zones and write the centroids to a new directory."""
    valid_shots = usable_shots(shots)
    centroids = fit_centroids(weighted_points(valid_shots, "xy"), "xy", num_zones)
    coordinates = {
        f"centre_{axis}": F.get(
            F.lit([centroid[index] for centroid in centroids]).cast("array<double>"),
            "zone_id",
        )
        for index, axis in enumerate("xy")
    }
    zone_ids = shots.sparkSession.range(len(centroids), numPartitions=1).select(
        F.col("id").cast("int").alias("zone_id")
    )
    zone_ids.withColumns(coordinates).write.parquet(centroids_path)
    return valid_shots.select(
        "id", "x", "y", nearest_centroid("xy", centroids).alias("zone_id")
    ).withColumns(coordinates)


def player_archetypes(profiles: DataFrame, num_archetypes: int = 5) -> DataFrame:
    """Cluster shot profiles and add ``archetype``, numbered from 0 in order of each cluster's lowest ``player_id``."""
    players = materialize(profiles)
    centroids = fit_centroids(
        weighted_points(players, PROFILE_SHARES), PROFILE_SHARES, num_archetypes
    )
    cluster = nearest_centroid(PROFILE_SHARES, centroids)
    min_player_ids = (
        players.groupBy(cluster.alias("group"))
        .agg(F.min("player_id").alias("founder"))
        .collect()
    )
    cluster_order = [
        row.group for row in sorted(min_player_ids, key=lambda row: row.founder)
    ]
    position = F.array_position(F.lit(cluster_order).cast("array<int>"), cluster)
    return players.withColumn("archetype", (position - 1).cast("int"))
