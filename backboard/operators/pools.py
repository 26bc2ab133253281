"""Group players connected by shared games into pools, to infer competitions that the source does not identify."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.operators.joins import skew_safe_join
from backboard.session import stage


def find_player_pools(shots: DataFrame) -> DataFrame:
    """Return each player's pool, identified by its minimum player id, with the pool's player and game counts.

    Each player is linked only to the minimum player id in each game, which yields the same connected
    components as linking all pairs.
    """
    appearances = stage(shots.select("player_id", "game_id").dropna().distinct())
    min_player_ids = appearances.groupBy("game_id").agg(
        F.min("player_id").alias("host")
    )
    edges = skew_safe_join(appearances, min_player_ids, ["game_id"])
    roots = connected_components(
        edges.select(F.col("player_id").alias("node"), F.col("host").alias("parent"))
    )

    game_counts = edges.groupBy("player_id").agg(
        F.count_if(F.col("player_id") == F.col("host")).alias("games")
    )
    members = stage(
        game_counts.join(
            roots.withColumnRenamed("node", "player_id"), "player_id", "left"
        ).select(
            "player_id", F.coalesce("parent", "player_id").alias("pool_id"), "games"
        )
    )
    pool_sizes = members.groupBy("pool_id").agg(
        F.count("*").alias("pool_players"), F.sum("games").alias("pool_games")
    )
    return skew_safe_join(members.drop("games"), pool_sizes, ["pool_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one row per node, with ``parent`` set to its component's minimum node.

    The minimum node itself is omitted. The algorithm alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases, and long chains are halved in each iteration.
    """
    edges = stage(
        edges.filter("node != parent")
        .select(
            F.greatest("node", "parent").alias("node"),
            F.least("node", "parent").alias("parent"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to its parent's minimum parent, if any."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        skew_safe_join(edges, _get_min_parents(edges), ["node"])
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("has_parent").alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees.filter("has_parent AND edges > 1").isEmpty()
