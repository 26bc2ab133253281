"""Test sketches, sampling, nearest neighbours and player pools against exact brute-force results."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from backboard import schemas
from backboard.operators import neighbours, pools, shooting, sketches
from backboard.operators.shooting import PROFILE_SHARES
from backboard.queries import analysis
from backboard.queries.definitions import definition
from backboard.sources.database import read_export
from tests.helpers import connect_duckdb, make_df, shot, collect_sorted


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = {}
    query = "SELECT player_id, x, y FROM shots WHERE x BETWEEN 0 AND 50 AND y BETWEEN 0 AND 94"
    for player, x, y in connect_duckdb(data_dir).sql(query).fetchall():
        for group in {player, None}:
            groups.setdefault(group, []).append(
                math.sqrt((x - 25) * (x - 25) + (y - 4.25) * (y - 4.25))
            )
    rows = analysis.approx_distance_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        distances = sorted(groups[row.player_id])
        count = row.attempts
        assert count == len(distances)
        for name, prob in sketches.QUANTILES.items():
            low = max(math.floor((prob - 0.01) * count), 1)
            high = min(math.ceil((prob + 0.01) * count + 1), count)
            assert distances[low - 1] <= row[name] <= distances[high - 1]


def test_approx_active_player_counts_are_within_five_percent(spark, data_dir):
    query = connect_duckdb(data_dir).sql(
        "SELECT date, player_id FROM shot_events WHERE type = 'SHOT' AND player_id IS NOT NULL"
    )
    events = query.fetchall()
    rows = analysis.approx_active_players(spark, data_dir).collect()
    assert sorted(row.date for row in rows) == sorted({day for day, _ in events})
    for row in rows:
        assert row.events == sum(day == row.date for day, _ in events)
        for name, days in (
            ("players_day", 1),
            ("players_week", 7),
            ("players_to_date", 10_000),
        ):
            start = row.date - timedelta(days)
            exact_count = len(
                {player for day, player in events if start < day <= row.date}
            )
            assert row[name] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_sample_is_unbiased_weighted_and_independent_of_row_order(spark, data_dir):
    shots_df = read_export(spark, data_dir, "shots")
    sample = collect_sorted(sketches.career_chart_sample(shots_df), "id", "weight")
    assert sample == collect_sorted(
        sketches.career_chart_sample(shots_df.repartition(5, "x")), "id", "weight"
    )
    query = """
        SELECT id, player_id, count(*) OVER (PARTITION BY player_id),
               row_number() OVER (PARTITION BY player_id ORDER BY id)
        FROM shots WHERE player_id IS NOT NULL AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    """
    eligible = {
        shot_id: rest
        for shot_id, *rest in connect_duckdb(data_dir).sql(query).fetchall()
    }
    shot_counts = {player: count for player, count, _ in eligible.values()}
    assert sorted(eligible[shot_id][0] for shot_id, _ in sample) == sorted(
        player for player, count in shot_counts.items() for _ in range(min(count, 50))
    )
    assert all(
        weight == max(eligible[shot_id][1] / 50, 1) for shot_id, weight in sample
    )
    offsets = [
        (eligible[shot_id][2] - 0.5) / eligible[shot_id][1] - 0.5
        for shot_id, weight in sample
        if weight > 1
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))


def brute_force_nearest_neighbours(profiles):
    def euclidean(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += (a - b) * (a - b)
        return math.sqrt(total)

    return sorted(
        (player, rank, neighbour, distance)
        for player, *shares in profiles
        for rank, (distance, neighbour) in enumerate(
            sorted(
                (euclidean(shares, vector), other)
                for other, *vector in profiles
                if other != player
            )[:5],
            1,
        )
    )


def test_similar_shooters_match_brute_force_nearest_neighbours(spark, data_dir):
    profiles = (
        connect_duckdb(data_dir)
        .sql(definition("shot_profiles"))
        .select("player_id", *PROFILE_SHARES)
        .fetchall()
    )
    assert collect_sorted(
        analysis.similar_shooters(spark, data_dir)
    ) == brute_force_nearest_neighbours(profiles)


@pytest.mark.parametrize("crowd, twins", [(300, 40), (0, 0)])
def test_nearest_neighbours_handle_dense_clusters_duplicates_and_outliers(
    spark, crowd, twins
):
    dense_cluster = np.random.default_rng(0).dirichlet([300] * 5, crowd).tolist()
    shares = [*dense_cluster, *[[0.2] * 5] * twins, *np.eye(5)[:3].tolist()]
    profiles = [(player, *share) for player, share in enumerate(shares)]
    df = make_df(
        spark,
        ", ".join(["player_id long", *(f"{name} double" for name in PROFILE_SHARES)]),
        profiles,
    )
    assert collect_sorted(
        neighbours.find_similar_shooters(df)
    ) == brute_force_nearest_neighbours(profiles)


def brute_force_player_pools(appearances):
    rosters = {}
    for player, game in appearances:
        rosters.setdefault(game, set()).add(player)
    components = []
    for roster in rosters.values():
        overlapping = [pool for pool in components if pool & roster]
        components = [pool for pool in components if not pool & roster] + [
            roster.union(*overlapping)
        ]
    return sorted(
        (
            player,
            min(pool),
            len(pool),
            sum(roster <= pool for roster in rosters.values()),
        )
        for pool in components
        for player in pool
    )


def test_player_pools_match_connected_components(spark, data_dir):
    edges = (
        connect_duckdb(data_dir)
        .sql("SELECT player_id, game_id FROM shots")
        .filter("COLUMNS(*) IS NOT NULL")
    )
    assert collect_sorted(
        analysis.player_pools(spark, data_dir)
    ) == brute_force_player_pools(edges.fetchall())


def test_player_pools_handle_long_chains(spark):
    chains = [
        list(range(200)),
        random.Random(0).sample(range(1000, 1200), 200),
        [5000, 5000],
    ]
    appearances = [
        (player, chain[0] * 1000 + game)
        for chain in chains
        for game in range(199)
        for player in chain[game : game + 2]
    ]
    df = make_df(
        spark, "player_id long, game_id long", [*appearances, (None, 1), (7000, None)]
    )
    assert collect_sorted(pools.find_player_pools(df)) == brute_force_player_pools(
        appearances
    )


def test_hotspots_merge_adjacent_cells_across_entire_court(spark):
    zigzag_cells = [
        (x, y)
        for x in range(17)
        for y in range(31)
        if x % 2 == 0 or y == (30 if x % 4 == 1 else 0)
    ]
    cells = [(7, *cell) for cell in zigzag_cells] + [(8, 0, 1), (8, 1, 0), (8, 3, 0)]
    shots = [
        shot(0, player_id=player, x=3.0 * x, y=3.0 * y)
        for player, x, y in cells * 3 + [(8, 2, 0)] * 2
    ]
    hotspots_df = shooting.shot_hotspots(make_df(spark, schemas.SHOTS, shots))
    actual = collect_sorted(hotspots_df, "player_id", "cell_x", "cell_y", "cells")
    assert actual == [(7, 0, 0, len(zigzag_cells)), (8, 0, 1, 2), (8, 3, 0, 1)]
