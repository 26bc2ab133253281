"""Test ML models against exact solutions where available, and by accuracy on holdout games otherwise."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from backboard import schemas
from backboard.models import (
    anomalies,
    clusters,
    forecast,
    make_probability,
    ratings,
    win_probability,
)
from backboard.operators.shooting import PROFILE_SHARES
from backboard.queries import learning
from backboard.queries.definitions import definition
from backboard.sources.database import read_export
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    shot,
    collect_sorted,
)


def usable_shots(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(definition("usable_shots"))
        .to_arrow_table()
        .to_pylist()
    )


def get_holdout_games(shots):
    games = sorted({row["game_id"] for row in shots})
    return set(games[len(games) - len(games) // 5 :])


def compute_reference_ratings(shots):
    players, games, results = zip(*shots)
    (player_ids, player_idx), (game_ids, game_idx) = (
        np.unique(ids, return_inverse=True) for ids in (players, games)
    )
    design = np.hstack(
        [np.eye(len(player_ids))[player_idx], np.eye(len(game_ids))[game_idx]]
    )
    penalty = np.diag([50] * len(player_ids) + [200] * len(game_ids))
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (results - np.mean(results))
    )
    return dict(zip(player_ids.tolist(), np.mean(results) + effects))


def test_ratings_match_least_squares_solution(spark, data_dir):
    query = "FROM shots WHERE player_id IS NOT NULL AND game_id IS NOT NULL AND result IN (0, 1)"
    shots = (
        connect_duckdb(data_dir)
        .sql(query)
        .select("player_id", "game_id", "result")
        .fetchall()
    )
    actual = dict(
        collect_sorted(
            learning.adjusted_shooter_ratings(spark, data_dir),
            "player_id",
            "adjusted_rate",
        )
    )
    assert actual == pytest.approx(
        compute_reference_ratings(shots) if shots else {}, abs=1e-9
    )


def test_ratings_converge_on_skewed_data(spark):
    shots = (
        [(1, 1, 1)] * 30_000
        + [(2, 1, 0)] * 40
        + [(2, 2, 1), (2, 2, 0), (3, 2, 0)] * 9000
    )
    df = make_df(spark, "player_id long, game_id long, result long", shots)
    actual = dict(
        collect_sorted(
            ratings.adjusted_shooter_ratings(df, max_iterations=8),
            "player_id",
            "adjusted_rate",
        )
    )
    assert actual == pytest.approx(compute_reference_ratings(shots), abs=1e-9)
    with pytest.raises(ratings.ConvergenceError):
        ratings.adjusted_shooter_ratings(df, max_iterations=1)


def test_make_model_scores_every_usable_shot(spark, data_dir):
    shots = [row for row in usable_shots(data_dir) if row["game_id"] is not None]
    holdout = get_holdout_games(shots)
    scored = collect_sorted(
        learning.make_probability_model(spark, data_dir),
        "id",
        "held_out",
        "make_probability",
    )
    assert [row[:2] for row in scored] == sorted(
        (row["id"], row["game_id"] in holdout) for row in shots
    )
    assert all(0 < prob < 1 for _, _, prob in scored)


def test_make_model_meets_distance_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    shots_pdf = pd.DataFrame(
        row for row in usable_shots(sample_dir) if row["game_id"] is not None
    )
    first_holdout_game = min(get_holdout_games(shots_pdf.to_dict("records")))
    distance_bin = shots_pdf.hoop_distance // 4
    is_test = shots_pdf.game_id >= first_holdout_game
    train_stats = shots_pdf.result[~is_test].groupby(distance_bin).agg(["sum", "count"])
    baseline_prob = (
        distance_bin[is_test]
        .map((train_stats["sum"] + 1) / (train_stats["count"] + 2))
        .fillna(0.5)
    )
    baseline_loss = -np.log(
        np.where(shots_pdf.result[is_test] == 1, baseline_prob, 1 - baseline_prob)
    ).mean()

    source_df = read_export(spark, sample_dir, "shots")
    scored_df, loss = make_probability.train_and_score(
        source_df, str(tmp_path / "model")
    )
    assert loss <= 1.01 * baseline_loss
    flipped_df = source_df.withColumn(
        "result", F.expr(f"if(game_id >= {first_holdout_game}, 1 - result, result)")
    )
    rescored_df, _ = make_probability.train_and_score(
        flipped_df, str(tmp_path / "flipped")
    )
    assert_same_rows(rescored_df.drop("result"), scored_df.drop("result"))


def test_forecasts_cover_holdout_games_with_correct_history(spark, data_dir):
    shots = [row for row in usable_shots(data_dir) if row["game_id"] is not None]
    holdout = get_holdout_games(shots)
    careers = {}
    expected = []
    for row in sorted(shots, key=lambda row: row["game_id"]):
        games = careers.setdefault(row["player_id"], {})
        games[row["game_id"]] = games.get(row["game_id"], 0) + row["result"] * (
            3 if row["shot_type"] == "3pt" else 2
        )
    for player, games in careers.items():
        for num_prior, (game, points) in enumerate(games.items()):
            if player is not None and game in holdout and num_prior >= 3:
                expected.append(
                    (
                        player,
                        game,
                        num_prior,
                        points,
                        sum(list(games.values())[:num_prior]) / num_prior,
                    )
                )
    forecasts = collect_sorted(learning.next_game_points_forecast(spark, data_dir))
    assert [row[:-1] for row in forecasts] == sorted(expected)
    assert all(0 <= row[-1] < np.inf for row in forecasts)


def test_forecast_meets_mean_baseline_without_target_leakage(spark, sample_dir):
    source_df = read_export(spark, sample_dir, "shots")
    forecasts_df, errors = forecast.next_game_points_forecast(source_df)
    assert errors.model <= 1.02 * errors.baseline
    games = collect_sorted(forecasts_df, "game_id")
    [cutoff_game] = games[len(games) // 2]
    flipped_df, _ = forecast.next_game_points_forecast(
        source_df.withColumn(
            "result", F.expr(f"if(game_id >= {cutoff_game}, 1 - result, result)")
        )
    )
    assert_same_rows(
        *(
            df.where(F.col("game_id") <= cutoff_game).drop("points")
            for df in (flipped_df, forecasts_df)
        )
    )


def test_models_learn_from_small_datasets(spark, tmp_path):
    near_and_far_shots = [
        shot(i, y=5.0 + 30 * (i % 2), result=1 - i % 2) for i in range(6)
    ]
    scored_df, _ = make_probability.train_and_score(
        make_df(spark, schemas.SHOTS, near_and_far_shots), str(tmp_path / "model")
    )
    (_, near_prob), (_, far_prob) = collect_sorted(scored_df, "id", "make_probability")[
        :2
    ]
    assert near_prob > 0.5 > far_prob

    uptrend_shots = [
        shot(20 * game + i, game) for game in range(1, 11) for i in range(game)
    ]
    _, errors = forecast.next_game_points_forecast(
        make_df(spark, schemas.SHOTS, uptrend_shots)
    )
    assert errors.model < errors.baseline


def test_win_probability_covers_decided_games_and_is_monotonic_in_margin(
    spark, data_dir
):
    shots = connect_duckdb(data_dir).sql(
        f"SELECT id, game_id, score_differential_after_shot AS margin, final_margin > 0 AS won, period, time "
        f"FROM shots JOIN ({definition('game_flow')}) USING (game_id) WHERE final_margin != 0 AND margin IS NOT NULL"
    )
    shots = shots.order("id").to_arrow_table().to_pylist()
    scored = collect_sorted(learning.win_probability_model(spark, data_dir))
    holdout = get_holdout_games(shots)
    probs_by_time = {}
    assert [row[:5] for row in scored] == [
        (*list(row.values())[:4], row["game_id"] in holdout) for row in shots
    ]
    for row, (*_, prob) in sorted(
        zip(shots, scored), key=lambda pair: pair[0]["margin"]
    ):
        probs_by_time.setdefault((row["period"], row["time"]), []).append(prob)
    assert all(
        0 < probs[0] and probs == sorted(probs) and probs[-1] < 1
        for probs in probs_by_time.values()
    )


def test_win_model_beats_baseline_on_random_walks_without_holdout_leakage(spark):
    margins = np.random.default_rng(0).choice([-3, -2, 2, 3], (1000, 40)).cumsum(axis=1)
    rows = [
        (40 * game + step, game, step // 10 + 1, f"0:0{step % 10}:59", int(margin))
        for (game, step), margin in np.ndenumerate(margins)
    ]
    df = make_df(
        spark,
        "id long, game_id long, period long, time string, score_differential_after_shot long",
        rows,
    )
    scored_df, errors = win_probability.win_probabilities(df)
    assert errors.model <= 0.95 * errors.baseline
    flipped_margin = F.expr("if(game_id >= 900, -1, 1) * score_differential_after_shot")
    rescored_df, _ = win_probability.win_probabilities(
        df.withColumn("score_differential_after_shot", flipped_margin)
    )
    assert_same_rows(
        rescored_df.where("game_id < 900"), scored_df.where("game_id < 900")
    )


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def total_sum_of_squares(points):
    return ((points - points.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_shot_zones_are_compact_converged_and_persisted(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    path = str(tmp_path / "centres")
    zones_pdf = clusters.learned_shot_zones(
        read_export(spark, data_dir, "shots"), path
    ).toPandas()
    centroids = [row[1:] for row in collect_sorted(spark.read.parquet(path))]
    assert sorted(zones_pdf.id) == sorted(row["id"] for row in usable_shots(data_dir))
    assert len(centroids) == 12 and centroids == sorted(centroids)
    points = zones_pdf[["x", "y"]]
    sq_distances = squared_distances(zones_pdf[["x", "y"]], centroids)
    assert (sq_distances.argmin(axis=1) == zones_pdf.zone_id).all()
    assert (
        np.array(centroids)[zones_pdf.zone_id]
        == zones_pdf[["centre_x", "centre_y"]].to_numpy()
    ).all()
    cost = sq_distances.min(axis=1).sum()
    assert cost <= 0.12 * total_sum_of_squares(points)
    assert (
        sum(total_sum_of_squares(zone) for _, zone in points.groupby(zones_pdf.zone_id))
        >= 0.99 * cost
    )


def test_low_weight_outliers_do_not_displace_centroids(spark):
    hotspots = [(4.0 * step, 5.0, 10**7) for step in range(12)]
    outliers = [(float(x), float(y), 1) for x in range(50) for y in range(50, 94)]
    centroids = clusters.fit_centroids(
        make_df(spark, "x double, y double, weight long", hotspots + outliers), "xy", 12
    )
    assert (
        squared_distances([point[:2] for point in hotspots], centroids)
        .min(axis=1)
        .max()
        < 0.01
    )


def test_kmeans_plans_avoid_sort_aggregates_and_arrays(spark, monkeypatch):
    points_df = make_df(spark, "x double, weight long", [(0.0, 1), (1.0, 3), (50.0, 2)])
    plans = []
    original_collect = type(points_df).collect

    def capture_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", capture_plan_and_collect)
    assert clusters.fit_centroids(points_df, "x", 2) == [(0.75,), (50.0,)]
    assert plans and not any(
        "SortAggregate" in plan or "array(" in plan for plan in plans
    )


def test_kmeans_raises_when_not_converged(spark):
    points_df = make_df(
        spark, "x double, weight long", [(float(x), 1) for x in range(100)]
    )
    with pytest.raises(ratings.ConvergenceError):
        clusters.fit_centroids(points_df, "x", 3, max_iterations=1)


@pytest.mark.parametrize("positions", [[], [1.0], [1.0, 1.000001, 40.0]])
def test_distinct_positions_become_centroids_when_fewer_than_k(
    spark, tmp_path, positions
):
    shots_df = make_df(
        spark,
        schemas.SHOTS,
        [shot(shot_id, x=x) for shot_id, x in enumerate(positions * 5)],
    )
    zones_df = clusters.learned_shot_zones(shots_df, str(tmp_path / "centres"))
    assert set(collect_sorted(zones_df, "zone_id", "x", "centre_x")) == {
        (zone, x, x) for zone, x in enumerate(positions)
    }


def test_archetypes_preserve_profiles_and_have_sequential_labels(spark, data_dir):
    archetypes_df = learning.player_archetypes(spark, data_dir)
    assert_same_rows(
        archetypes_df.drop("archetype"),
        connect_duckdb(data_dir).sql(definition("shot_profiles")).to_arrow_table(),
    )
    labels = list(
        dict.fromkeys(
            label
            for _, label in collect_sorted(archetypes_df, "player_id", "archetype")
        )
    )
    assert labels == list(range(min(5, archetypes_df.count())))


def test_archetypes_are_compact_and_converged(spark, sample_dir):
    players_pdf = learning.player_archetypes(spark, sample_dir).toPandas()
    shares = players_pdf[PROFILE_SHARES]
    groups = shares.groupby(players_pdf.archetype)
    assert sum(
        total_sum_of_squares(group) for _, group in groups
    ) <= 0.4 * total_sum_of_squares(shares)
    assert (
        squared_distances(shares, groups.mean()).argmin(axis=1) == players_pdf.archetype
    ).mean() >= 0.95


def test_all_games_are_ranked_by_finite_anomaly_score(spark, data_dir):
    games = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT game_id FROM shots WHERE game_id IS NOT NULL")
        .fetchall()
    )
    ranked = collect_sorted(
        learning.unusual_games(spark, data_dir),
        "anomaly_rank",
        "game_id",
        "anomaly_score",
    )
    assert sorted((game,) for _, game, _ in ranked) == sorted(games)
    assert [rank for rank, _, _ in ranked] == list(range(1, len(games) + 1))
    scores = [score for _, _, score in ranked]
    assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_games_with_injected_faults_rank_above_normal_games(spark, sample_dir):
    shots_df = read_export(spark, sample_dir, "shots")
    ranked = [
        game
        for _, game in collect_sorted(
            anomalies.rank_anomalous_games(shots_df), "anomaly_rank", "game_id"
        )
    ]
    normal_games = ranked[len(ranked) // 2 :]
    # Synthetic faults in the scorer's feed, all of which pass silver's static validation rules.
    faults = {
        "repeated_clocks": ("time", F.lit("0:00:00")),
        "type_against_line": ("y", 94 - F.col("y")),
        "player_count": ("player_id", F.lit(99)),
        "first_half_shots": ("period", F.greatest(F.col("period") + 2, F.lit(3))),
    }
    injected = dict(zip(normal_games[::-1], faults))
    for game, signal in injected.items():
        column, value = faults[signal]
        shots_df = shots_df.withColumn(
            column, F.when(F.col("game_id") == game, value).otherwise(F.col(column))
        )
    reranked_df = anomalies.rank_anomalous_games(shots_df).where(
        F.col("game_id").isin(normal_games)
    )
    assert {
        game: signal
        for _, game, signal in collect_sorted(
            reranked_df, "anomaly_rank", "game_id", "top_signal"
        )[:4]
    } == injected
