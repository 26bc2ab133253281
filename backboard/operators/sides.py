"""Infer home and away lineups for each game, which the source does not record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.operators.joins import skew_safe_join
from backboard.session import stage

_GAME, _PLAYER = "game_id", "player_id"


def player_sides(shots: DataFrame) -> DataFrame:
    """Return each player's ``side`` in each game and the ``basis`` for the inference.

    The side is first inferred from how the player's baskets changed the score differential (``own``).
    If that is inconclusive, the game's resolved players vote (``others``). Each casts one vote per
    other game in which both players are resolved: for the voter's side if they were teammates in
    that game, otherwise for the opposite side. A tie is ``unknown``.
    """
    made = F.col("result") == 1
    after = F.col("score_differential_after_shot")
    before = F.col("score_differential_before_shot")
    appearances = stage(
        shots.dropna(subset=[_GAME, _PLAYER])
        .groupBy(_GAME, _PLAYER)
        .agg(
            F.count_if(made & (after > before)).alias("home_baskets"),
            F.count_if(made & (after < before)).alias("away_baskets"),
        )
        .withColumn("sign", F.expr("int(signum(home_baskets - away_baskets))"))
    )
    with_sizes = appearances.select(_GAME, _PLAYER, "sign")
    for key in (_GAME, _PLAYER):
        with_sizes = skew_safe_join(
            with_sizes,
            appearances.filter("sign != 0")
            .groupBy(key)
            .agg(F.count("*").alias(f"{key}_size")),
            [key],
        )
    with_sizes = stage(with_sizes)

    # Join on the key with fewer rows first, to avoid a self-join blowup on a skewed game or player.
    resolved = with_sizes.filter("sign != 0")
    unresolved = with_sizes.filter("sign = 0")
    is_game_smaller = F.col(f"{_GAME}_size") <= F.col(f"{_PLAYER}_size")
    votes = _compute_net_votes(
        unresolved.filter(is_game_smaller), resolved, _GAME, _PLAYER
    ).unionByName(
        _compute_net_votes(
            unresolved.filter(~is_game_smaller), resolved, _PLAYER, _GAME
        )
    )
    is_resolved = F.col("sign") != 0
    side_score = F.coalesce("votes", "sign")
    return appearances.join(votes, [_GAME, _PLAYER], "left").select(
        *appearances.drop("sign").columns,
        F.when(side_score > 0, "home").when(side_score < 0, "away").alias("side"),
        F.when(is_resolved, "own")
        .when(side_score != 0, "others")
        .otherwise("unknown")
        .alias("basis"),
    )


def _compute_net_votes(
    unresolved: DataFrame, resolved: DataFrame, join_key: str, pair_key: str
) -> DataFrame:
    """Compute home votes minus away votes for each unresolved appearance.

    A vote is the product of the three known signs in a cycle of two games and two players. The cycle
    is symmetric, so either id can be the ``join_key``. Joining on it yields pairs of ``pair_key`` values,
    and a pair's agreement is the sum of its sign products over all shared ``join_key`` values.
    """

    def select_edges(df: DataFrame, node_alias: str, sign_alias: str) -> DataFrame:
        return df.selectExpr(
            join_key,
            f"struct({pair_key}_size AS size, {pair_key} AS id) AS {node_alias}",
            f"sign AS {sign_alias}",
        )

    paths = skew_safe_join(
        select_edges(unresolved, "own", "zero"),
        select_edges(resolved, "other", "sign"),
        [join_key],
    ).withColumns(
        {"rare": F.least("own", "other"), "common": F.greatest("own", "other")}
    )
    rare_edges = skew_safe_join(
        paths.select("rare", "common").distinct(),
        select_edges(resolved, "rare", "one"),
        ["rare"],
    )
    shared_neighbors = skew_safe_join(
        rare_edges, select_edges(resolved, "common", "two"), ["common", join_key]
    )
    agreement = shared_neighbors.groupBy("rare", "common").agg(
        F.expr("sum(one * two) AS agreement")
    )
    return (
        skew_safe_join(paths, agreement, ["rare", "common"])
        .groupBy(join_key, F.col("own.id").alias(pair_key))
        .agg(F.expr("sum(sign * agreement) AS votes"))
    )
