SELECT player_id, game_id, run_id, shot_zone,
       count(*) AS attempts,
       CAST(sum(shot_made) AS BIGINT) AS made,
       avg(shot_made) AS percentage,
       CAST(sum(points_scored) AS BIGINT) AS points,
       avg(shot_distance) AS avg_distance,
       attempts - made AS missed
FROM ${silver_shots}
GROUP BY player_id, game_id, run_id, shot_zone
