SELECT game_id, run_id, period,
       count(*) AS shots_count,
       avg(shot_made) AS shooting_percentage,
       avg(shot_distance) AS avg_distance,
       CAST(sum(points_scored) AS BIGINT) AS total_points,
       count(*) FILTER (shot_type = '3pt') AS three_point_attempts
FROM ${silver_shots}
GROUP BY ALL
