-- The cleaning rules, applied to the enclosing query's table "landed".
-- Adding 0.0 makes a negative zero count as zero in the angle, as it does in Spark.
SELECT type, run_id, event_id, game_id, period, player_id, result, score_after_shot, score_diff_after,
       score_diff_before, shot_type, time, x, y, emitted_at, date,
       sqrt(x * x + y * y) AS shot_distance,
       if(shot_type = '3pt', 1, 0) AS is_three_pointer,
       atan2(y + 0.0, x + 0.0) * 180 / 3.14159265359 AS shot_angle_degrees,
       try_cast(result AS INTEGER) AS shot_made,
       if(shot_type = '3pt', 3, 2) AS shot_value,
       try_cast(CAST(result AS HUGEINT) * shot_value AS INTEGER) AS points_scored,
       TIMESTAMP '2024-02-01' AS processing_timestamp,
       CASE WHEN shot_distance < 10 THEN 'paint' WHEN shot_distance < 23.75 THEN 'mid_range' ELSE 'three_point' END
           AS shot_zone,
       period AS quarter,
       x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100 AS is_valid_coordinates,
       shot_type IN ('2pt', '3pt') AS is_valid_shot_type
FROM landed
WHERE type = 'SHOT' AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  AND event_id IS NOT NULL AND game_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, run_id, event_id
    ORDER BY emitted_at, period, player_id, result, score_after_shot, score_diff_after, score_diff_before,
             shot_type, time, x, y, date
) = 1
