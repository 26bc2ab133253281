SELECT player_id, game_id, run_id,
       1 AS games_played,
       count(*) AS career_shots,
       CAST(sum(shot_made) AS BIGINT) AS career_made,
       avg(shot_made) AS career_fg_pct,
       CAST(sum(points_scored) AS BIGINT) AS career_points,
       avg(shot_distance) AS avg_career_distance,
       max(points_scored) AS best_single_shot_value,
       max(processing_timestamp) AS last_updated,
       CAST(career_shots AS DOUBLE) AS shots_per_game,
       CAST(career_points AS DOUBLE) AS points_per_game
FROM ${silver_shots}
GROUP BY player_id, game_id, run_id
