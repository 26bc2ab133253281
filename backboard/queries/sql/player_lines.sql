-- Player statistics of the enclosing query's table "silver".
SELECT player_id, game_id, run_id,
       count(*) AS total_shots,
       CAST(sum(shot_made) AS BIGINT) AS made_shots,
       avg(shot_made) AS field_goal_percentage,
       CAST(sum(points_scored) AS BIGINT) AS total_points,
       avg(shot_distance) AS avg_shot_distance,
       min(shot_distance) AS min_shot_distance,
       max(shot_distance) AS max_shot_distance,
       count(*) FILTER (shot_type = '3pt') AS three_point_attempts,
       count(*) FILTER (shot_type = '3pt' AND shot_made = 1) AS three_point_made,
       count(*) FILTER (shot_type = '2pt') AS two_point_attempts,
       count(*) FILTER (shot_type = '2pt' AND shot_made = 1) AS two_point_made,
       count(*) FILTER (shot_zone = 'paint') AS shots_in_paint,
       count(*) FILTER (shot_zone = 'mid_range') AS shots_mid_range,
       count(*) FILTER (shot_zone = 'three_point') AS shots_beyond_arc,
       max(processing_timestamp) AS last_updated,
       total_shots - made_shots AS missed_shots,
       three_point_made / nullif(three_point_attempts, 0) * 100 AS three_point_percentage,
       two_point_made / nullif(two_point_attempts, 0) * 100 AS two_point_percentage,
       (made_shots + three_point_made / 2) / total_shots * 100 AS effective_fg_percentage
FROM silver
GROUP BY player_id, game_id, run_id
