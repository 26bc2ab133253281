-- Game statistics of the enclosing query's table "silver".
SELECT game_id, run_id,
       count(*) AS total_shots,
       CAST(sum(shot_made) AS BIGINT) AS total_made,
       CAST(sum(points_scored) AS BIGINT) AS total_points,
       avg(shot_made) AS overall_shooting_percentage,
       avg(shot_distance) AS avg_shot_distance,
       count(DISTINCT player_id) AS unique_players,
       max(period) AS periods_played,
       count(*) FILTER (shot_type = '3pt') AS three_point_attempts,
       count(*) FILTER (shot_type = '2pt') AS two_point_attempts,
       count(*) AS pace,
       max(processing_timestamp) AS last_updated,
       total_shots / nullif(unique_players, 0) AS shots_per_player,
       three_point_attempts / total_shots * 100 AS three_point_rate
FROM silver
GROUP BY game_id, run_id
